"""Fit lexicon valence weights to reproduce stored polarities of an outside scorer.

The lexicon scorer's sum of valences is linear in the weights once each word's
boost and factor are known, and is then squashed into [-1, 1]. The squared
error of the result is lowered by damped Gauss-Newton steps, one per token,
with a ridge pull towards the current lexicon.

Each document's valence words are found once and saved as one row. A round
reads these rows with the current weights and adds up one step for each
token; only the weights, as many as the lexicon has, come to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.scoring import NORMALIZER_ALPHA, Lexicon, add_valence_hits, compound
from pulsewire.functions.staging import computed_once
from pulsewire.session import saved


def _valence_sum(lexicon: Lexicon) -> Column:
    """The sum of valences of the column ``hits`` under the weights of ``lexicon``."""
    def add(total: Column, x: Column) -> Column:
        weight = F.coalesce(lexicon.lookup(x["token"])["weight"], F.lit(0.0))
        return total + (weight + F.signum(weight) * x["boost"]) * x["factor"]

    return F.aggregate("hits", F.lit(0.0), add)


def valence_documents(store: DataFrame, lexicon: Lexicon) -> DataFrame:
    """polarity, processed_text and ``hits`` of the scored documents with a valence word; see ``add_valence_hits``."""
    scored = store.where(F.col("polarity").isNotNull() & ~F.isnan("polarity")).select("polarity", "processed_text")
    found = add_valence_hits(scored, "processed_text", lexicon, "found")
    # Otherwise the filter would find the words again, once for each place that it looks at.
    return computed_once(found, {"hits": F.col("found")}).drop("found").where(F.size("hits") > 0)


def fit_lexicon_weights(store: DataFrame, lexicon_table: DataFrame, iterations: int = 8, ridge: float = 1.0,
                        damping: float = 0.5) -> DataFrame:
    """token, kind, weight (current), fitted_weight, n_docs for every valence token.

    Fitted are the weights of ``add_polarity``, with its boosts for capitals and
    modifiers, negations and contrasts. Tokens are matched in lower case. Those
    that occur in no scored document keep their current weight.
    """
    spark = store.sparkSession
    entries = lexicon_table.where((F.col("kind") == "valence") & F.col("weight").isNotNull() & F.col("token").isNotNull())
    entries = entries.select("token", F.lower("token").alias("form"), "weight").collect()
    current = {r["form"]: float(r["weight"]) for r in entries}
    docs = saved(valence_documents(store, Lexicon.from_table(lexicon_table)), "valence_hits")
    tokens = docs.select(F.explode(F.array_distinct(F.transform("hits", lambda x: x["token"]))).alias("token"))
    n_docs = {r["token"]: r["count"] for r in tokens.groupBy("token").count().collect()}

    weights = dict(current)
    for _ in range(iterations):
        lexicon = Lexicon.from_table(spark.createDataFrame([(t, "valence", w) for t, w in weights.items()], "token string, kind string, weight double"))
        result = compound(_valence_sum(lexicon), F.col("processed_text"))
        errors = docs.select("hits", "polarity", result.alias("result"))
        # The squashing function's slope at a result y is (1 - y^2)^1.5 / sqrt(alpha).
        slope = F.pow(1 - F.col("result") * F.col("result"), 1.5) / NORMALIZER_ALPHA ** 0.5
        pulls = errors.select((F.col("result") - F.col("polarity")).alias("error"), slope.alias("slope"), F.inline("hits"))
        steps = pulls.groupBy("token").agg(
            F.sum(F.col("error") * F.col("slope") * F.col("factor")).alias("gradient"), F.sum(F.pow(F.col("slope") * F.col("factor"), 2)).alias("curvature"))
        for r in steps.collect():
            if (token := r["token"]) in weights:
                pull = r["gradient"] + ridge * (weights[token] - current[token])
                weights[token] -= damping * pull / (r["curvature"] + ridge)
    rows = [(r["token"], "valence", float(r["weight"]), float(weights[r["form"]]), n_docs.get(r["form"], 0)) for r in entries]
    return spark.createDataFrame(rows, "token string, kind string, weight double, fitted_weight double, n_docs bigint")
