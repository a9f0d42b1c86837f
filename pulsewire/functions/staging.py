"""Staging helpers that shape how Catalyst evaluates expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that the optimizer may not copy into each of their uses.

    Parsed JSON is read field by field further on; left as plain projections,
    Catalyst would inline the parse into every field access and parse the
    same text many times. Producing the columns from a one-element ``inline``
    (a generator) keeps each parse to one evaluation per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
