"""Label posts by their words, with a model trained on the stored labels.

This needs neither a lexicon nor the outside scorer. Words are hashed to a fixed
number of features, and a logistic regression learns one weight for each feature
and label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_features(text: Column) -> Column:
    """The distinct lower-case words of a text; other characters, such as '!' and emoji, are words of their own."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}_']+|[^\p{L}\p{N}\s_']"), 0))


def train_labels(store: DataFrame, path: str, features: int = 1 << 18, ridge: float = 0.001) -> PipelineModel | None:
    """Learn the label ``sentiment`` of ``processed_text`` from the documents of ``store`` and save the model at ``path``.

    Documents without a label teach nothing. Returns None, and saves nothing, if none has one.
    """
    known = store.where(F.col("sentiment").isNotNull()).select("sentiment", word_features(F.col("processed_text")).alias("words"))
    if not known.limit(1).count():
        return None
    labels = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="frequencyDesc").fit(known)
    stages = [HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True), labels,
              LogisticRegression(family="multinomial", regParam=ridge, standardization=False, maxIter=100), IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)]
    model = Pipeline(stages=stages).fit(known)
    model.stages.pop(1)  # new posts have no label to index
    model.write().save(path)
    return model


def predict_labels(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """``posts`` with the column predicted, from ``processed_text`` alone; equal texts get equal labels."""
    found = model.transform(posts.withColumn("words", word_features(F.col("processed_text"))))
    return found.select(*posts.columns, "predicted")


def held_out(text: Column) -> Column:
    """Whether a text belongs to the fifth that models are tested on; equal texts fall on the same side."""
    return F.crc32(F.coalesce(text, F.lit(""))) % 5 == 0


def label_accuracy(labelled: DataFrame) -> DataFrame:
    """One row: n_posts, accuracy, and the share of the commonest stored label, which a model must beat."""
    counts = labelled.groupBy("sentiment").agg(F.count("*").alias("n"), F.count_if(F.col("sentiment") == F.col("predicted")).alias("right"))
    return counts.agg(F.sum("n").alias("n_posts"), (F.sum("right") / F.sum("n")).alias("accuracy"), (F.max("n") / F.sum("n")).alias("commonest_share"))


def learn_labels(store: DataFrame, model_path: str, report_path: str) -> DataFrame:
    """Train on four fifths of ``store``, label the rest and write its accuracy to ``report_path``: _id, sentiment, predicted.

    If no training document has a label, nothing can be predicted and the result is empty.
    """
    test = store.where(held_out(F.col("processed_text"))).select("_id", "sentiment", "processed_text")
    if train_labels(store.where(~held_out(F.col("processed_text"))), model_path) is None:
        return test.limit(0).select("_id", "sentiment", F.lit("").alias("predicted"))
    labelled = predict_labels(test, PipelineModel.load(model_path)).select("_id", "sentiment", "predicted")
    label_accuracy(labelled).write.parquet(report_path)
    return labelled
