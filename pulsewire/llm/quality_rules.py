"""Text quality by a sparse ensemble of readable rules.

Each text is described by a few statistics. Shallow decision trees over the
statistics of labelled texts propose rules: every path from a root is a
conjunction of bounds, such as "upper_share > 0.4 and n_words > 20". A lasso
logistic regression gives most rules a weight of zero. The others become one
Spark column expression, so scoring needs neither Python nor a model file.
"""

from __future__ import annotations

import functools
import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.functions.staging import computed_once
from pulsewire.llm.components import saved
from pulsewire.session import work_path

STATISTICS = ["n_words", "word_length", "letter_share", "upper_share", "digit_share", "symbol_share", "symbol_run_share", "distinct_words", "distinct_lines", "line_words"]


def with_statistics(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the STATISTICS of the whole texts in column ``text``; all are 0 for a null text or one of white space."""
    kept = docs.columns
    whole = computed_once(docs, {"~text": F.make_valid_utf8(F.coalesce(F.col(text).cast("string"), F.lit("")))})
    left = lambda column, drop: F.regexp_replace(column, drop, "")  # the characters that are not dropped
    split = computed_once(whole, {
        "~words": F.array_remove(F.split(F.lower("~text"), r"\s+"), ""), "~lines": F.array_remove(F.split("~text", r"\s*\n\s*"), ""),
        # Most of a text is small letters and white space. With one space for each run of them, little is left to search for all else.
        "~rest": F.regexp_replace("~text", r"[\p{Ll}\p{Lo}\s]+", " ")})
    counted = computed_once(split, {
        "~n_words": F.size("~words"), "~n_lines": F.size("~lines"), "~printed": F.length(left(F.replace("~text", F.lit(" "), F.lit("")), r"\s+")),
        "~no_letters": F.length(left("~rest", r"[\p{L}\s]+")), "~upper": F.length(left("~rest", r"[^\p{Lu}]+")), "~digits": F.length(left("~rest", r"[^\p{Nd}]+")),
        "~symbols": F.length(left("~rest", r"[\p{L}\p{M}\p{N}\s.,;:'’\-]+")), "~symbol_runs": F.regexp_count("~rest", F.lit(r"[^\p{L}\p{M}\p{N}\s]{2,}")),
        "~distinct_words": F.size(F.array_distinct("~words")), "~distinct_lines": F.size(F.array_distinct("~lines"))})
    counted = counted.withColumn("~letters", F.col("~printed") - F.col("~no_letters"))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    return computed_once(counted, {
        "n_words": F.col("~n_words").cast("double"), "word_length": share("~printed", "~n_words"), "letter_share": share("~letters", "~printed"),
        "upper_share": share("~upper", "~letters"), "digit_share": share("~digits", "~printed"), "symbol_share": share("~symbols", "~printed"),
        "symbol_run_share": share("~symbol_runs", "~n_words"), "distinct_words": share("~distinct_words", "~n_words"),
        "distinct_lines": share("~distinct_lines", "~n_lines"), "line_words": share("~n_words", "~n_lines")}).select(*kept, *STATISTICS)


class Rule(NamedTuple):
    """Bounds that must all hold: (statistic, whether it must exceed the bound or else stay within it, bound)."""

    bounds: tuple[tuple[str, bool, float], ...]

    def holds(self) -> Column:
        conditions = [F.col(name) > bound if above else F.col(name) <= bound for name, above, bound in self.bounds]
        return functools.reduce(Column.__and__, conditions).cast("double")

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {bound:.4g}" for name, above, bound in self.bounds)


class RuleEnsemble(NamedTuple):
    """Weighted rules; a text's score is the logistic function of ``intercept`` and the weights of the rules that hold."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + rule.holds() * weight
        return 1 / (1 + F.exp(-total))


def tree_rules(nodes: list[tuple[int, int, int, int, int, float | None]]) -> set[Rule]:
    """The rules of all paths in trees given as (tree, node, left, right, statistic, bound); leaves have left < 0."""
    by_id = {(tree, node): rest for tree, node, *rest in nodes}
    rules, waiting = set(), [(tree, 0, {}) for tree in {n[0] for n in nodes}]
    while waiting:
        tree, node, bounds = waiting.pop()
        if bounds:
            rules.add(Rule(tuple((name, above, bound) for (name, above), bound in sorted(bounds.items()))))
        left, right, statistic, bound = by_id[tree, node]
        if left >= 0:
            name = STATISTICS[statistic]
            # Below another bound of the same kind, only the tighter one matters.
            waiting.append((tree, left, bounds | {(name, False): min(bound, bounds.get((name, False), math.inf))}))
            waiting.append((tree, right, bounds | {(name, True): max(bound, bounds.get((name, True), -math.inf))}))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 100_000, trees: int = 20, depth: int = 3, lasso: float = 0.001) -> RuleEnsemble:
    """Learn which rules tell the texts of ``docs`` (doc_id, text) with a label of 1 from those with 0.

    ``labels`` has doc_id and label. At most ``sample_rows`` labels are used, those
    with the smallest hashes of their doc_id, so that they can be broadcast.
    Null labels are ignored. If only one label occurs, every text scores that
    label's share (smoothed); without labels, 0.5.
    """
    spark = docs.sparkSession
    chosen = labels.where("label is not null").select(F.col("doc_id").alias("id"), F.col("label").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("label", "text")
    known = saved(with_statistics(known, "text").select("label", *STATISTICS), "labelled-statistics")
    n, good = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleEnsemble([], math.log((good + 1) / (n - good + 1)))

    vectors = known.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=1).fit(vectors)
    forest.write().save(path := work_path(spark, "trees"))
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
                                                      F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)))
    rules = sorted(tree_rules([tuple(x) for x in nodes.collect()]))
    held = saved(known.select("label", array_to_vector(F.array(*[r.holds() for r in rules])).alias("features")), "held-rules")
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=100).fit(held)
    weights = [(rule, float(w)) for rule, w in zip(rules, model.coefficients, strict=True) if w]
    return RuleEnsemble(weights, float(model.intercept))


def score_texts(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``docs`` with the column score, from 0 to 1, for its column text; a null text scores like an empty one."""
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])  # so that no name clashes with a statistic
    found = with_statistics(plain, f"c{names.index('text')}")
    return found.select(*plain.columns, ensemble.score().alias("score")).toDF(*names, "score")


def document_quality(spark: SparkSession, root: str, least_score: float = 0.3) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_texts(docs, fit_rules(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least_score).cast("int").alias("predicted"))
