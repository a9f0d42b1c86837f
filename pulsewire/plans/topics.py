"""Group documents into topics by the words they share."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.lookup import WordSet
from pulsewire.functions.text import drop_stop_words, term_tokens
from pulsewire.session import saved


def discover_topics(store: DataFrame, stop_words: WordSet | list[str], out_path: str, k: int = 10, least_share: float = 0.01) -> DataFrame:
    """(_id, topic): a topic from 0 to k - 1 for every document, null if it has no terms.

    Documents are clustered by k-means over their distinct terms, case ignored,
    weighted by rarity. Only terms that a ``least_share`` of all documents hold
    take part, so the vocabulary doesn't grow with the collection. Equal terms
    give equal topics. If no term is that common, all documents share topic 0.

    The model for later documents goes to ``out_path``/model. The table
    ``out_path``/words (topic, term, n, lift) lists the vocabulary's terms in each
    topic: the documents that hold it there, and how many times as common it is as overall.
    """
    words = F.array_sort(F.array_distinct(F.transform(drop_stop_words(term_tokens("processed_text"), stop_words), F.lower)))
    held = saved(store.select("_id", words.alias("terms")), "topic-terms")
    n_documents = held.count()
    common = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= least_share * n_documents)
    vocabulary = sorted(r.term for r in common.collect())  # at most 1 / least_share times the terms of a document
    has_terms = F.size("terms") > 0
    if not vocabulary:
        return held.select("_id", F.when(has_terms, 0).alias("topic"))
    counts = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "counts")
    some = held.where(has_terms)
    weights = IDF(inputCol="counts", outputCol="weights").fit(counts.transform(some))
    stages = [counts, weights, Normalizer(inputCol="weights", outputCol="features")]
    features = PipelineModel(stages).transform(some)
    model = PipelineModel([*stages, KMeans(k=k, seed=1, maxIter=30, initSteps=5, predictionCol="topic").fit(features)])
    model.write().save(f"{out_path}/model")
    found = saved(model.transform(held).select("_id", "terms", F.when(has_terms, F.col("topic")).alias("topic")), "topics")
    sizes = found.where(has_terms).groupBy("topic").agg(F.count("*").alias("size"))
    leading = found.select("topic", F.explode("terms").alias("term")).groupBy("topic", "term").agg(F.count("*").alias("n_here"))
    leading = leading.join(common, "term").join(sizes, "topic")
    lift = F.col("n_here") / F.col("size") / (F.col("n") / n_documents)
    leading.select("topic", "term", F.col("n_here").alias("n"), lift.alias("lift")).write.parquet(f"{out_path}/words")
    return found.select("_id", "topic")
