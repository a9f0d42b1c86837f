"""Literal hash sets: constant-time membership tests in a Spark expression.

A set of strings travels as one JSON literal holding an array of small
buckets; ``xxhash64`` of a token picks its bucket and ``array_contains`` scans
the few entries there. Spark itself assigns the buckets, with the same hash
the lookup uses, so no hash function is reimplemented in Python.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ENTRIES_PER_BUCKET = 4


def bucket_of(token: Column, n_buckets: int) -> Column:
    """The bucket number of a token among ``n_buckets``."""
    return F.pmod(F.xxhash64(token), F.lit(n_buckets)).cast("int")


class WordSet:
    """A set of words usable inside column expressions."""

    def __init__(self, words: Iterable[str], spark: SparkSession | None = None):
        self.words = sorted({w for w in words if w is not None})
        self.n_buckets = max(1, math.ceil(len(self.words) / ENTRIES_PER_BUCKET))
        buckets: list[list[str]] = [[] for _ in range(self.n_buckets)]
        if self.words:
            session = spark or SparkSession.getActiveSession()
            frame = session.createDataFrame([(w,) for w in self.words], "w string")
            # Spark hashes each word; pmod of the hash (Python's % for a
            # positive divisor) is the bucket the lookup will pick.
            for r in frame.select("w", F.xxhash64("w").alias("h")).collect():
                buckets[r["h"] % self.n_buckets].append(r["w"])
        self._literal = json.dumps(buckets, ensure_ascii=False)
        self._table: Column | None = None

    def __len__(self) -> int:
        return len(self.words)

    def contains(self, token: Column) -> Column:
        """True when ``token`` is in the set (null for a null token)."""
        if self._table is None:
            self._table = F.from_json(F.lit(self._literal), "array<array<string>>")
        return F.array_contains(F.element_at(self._table, bucket_of(token, self.n_buckets) + 1), token)
