"""Scoring with a caller-supplied scorer in place of the lexicon rules.

The scorer is a vectorised function from a pandas Series of cleaned texts to
a Series of polarities. It runs in an iterator pandas UDF, so texts reach
Python in Arrow batches and any set-up (loading a model, say) happens once
per task rather than once per row. Cleaning and labelling stay native.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.scoring import NORMALIZER_ALPHA, sentiment_label
from pulsewire.functions.text import clean_text

Scorer = Callable[[pd.Series], pd.Series]


def score_with_scorer(posts: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """Add processed_text, polarity from ``scorer`` (as float) and sentiment."""
    @F.pandas_udf("float")
    def polarity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = pd.Series(scorer(texts), index=texts.index, dtype="float64")
            yield scores.where(texts.notna()).astype("float32")

    cleaned = posts.withColumn("processed_text", clean_text(F.col(text)))
    scored = cleaned.withColumn("polarity", polarity(F.col("processed_text")))
    return scored.withColumn("sentiment", sentiment_label("polarity"))


def word_list_scorer(lexicon: DataFrame) -> Scorer:
    """A simple plug-in scorer: summed valences of lower-cased words, squashed to [-1, 1].

    Shows the plug-in shape; the lexicon is shipped to the tasks inside the
    function's closure.
    """
    valence = lexicon.where((F.col("kind") == "valence") & F.col("weight").isNotNull())
    weights = {r["token"]: float(r["weight"]) for r in valence.select("token", "weight").collect()}

    def score(texts: pd.Series) -> pd.Series:
        words = texts.fillna("").str.lower().str.split()
        totals = words.map(lambda ws: sum(weights.get(w, 0.0) for w in ws))
        values = totals.to_numpy(dtype="float64")
        return pd.Series(np.round(values / np.sqrt(values * values + NORMALIZER_ALPHA), 4), index=texts.index)

    return score
