"""Prepare a text corpus for training: from raw documents to packed token sequences.

Each stage takes what the one before it kept, as written Parquet:

1. ``language``: documents whose main language is not one of the learned ones go.
2. ``near_duplicates``: of each group of near copies, one document stays.
3. ``benchmarks``: passages of the ``benchmark`` table are cut out of the texts.
4. ``personal_data``: personal data become pseudonyms of the same format.
5. ``packing``: documents become pieces of sequences of 2,048 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.components import saved
from pulsewire.llm.decontamination import cut_passages
from pulsewire.llm.languages import UNKNOWN, fit_languages, identify_languages
from pulsewire.llm.near_duplicates import drop_near_duplicates
from pulsewire.llm.packing import pack_documents
from pulsewire.llm.pseudonyms import pseudonymise


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if there is such a column, as the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts, texts without a letter, and texts in languages that no document names.

    The last are those whose letters the learned languages, in any mixture,
    explain no better than chance. If no document names its language, nothing is
    learned and they stay.
    """
    names = docs.columns
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    plain = [f"c{i}" for i in range(len(names) + 4)]  # so that no name clashes with the added ones
    main_language, explained = (F.col(plain[len(names) + i]) for i in (0, 3))
    found = identify_languages(docs, model).toDF(*plain)
    return found.where((main_language != UNKNOWN) & (explained > 0)).select(*plain[:len(names)]).toDF(*names)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete benchmark passages of ten words or more; what is left of a document stays."""
    return recounted(cut_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms, under the key in PSEUDONYM_KEY if it is set."""
    return recounted(pseudonymise(docs, os.environ.get("PSEUDONYM_KEY", "trial key")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
