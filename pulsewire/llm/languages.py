"""Language proportions of documents by expectation-maximisation.

Every language is a distribution over hashed letter n-grams. A document is a
mixture of languages; its proportions maximise the likelihood of its n-grams,
and a language only counts if it raises that likelihood by more than a
penalty. Documents are fitted many at a time as dense matrices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.words import text_buffer

BUCKETS = 8192
GRAM = 4  # bytes
UNKNOWN = "und"
DOUBT = 10.0

# ASCII letters and all bytes of other characters stay; anything else separates words.
_LETTERS = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32).astype(np.uint32)


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # BUCKETS x languages: probability of each n-gram bucket


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Rows x BUCKETS: how often each row has n-grams of each bucket, letter case ignored."""
    body, offsets = text_buffer(pc.utf8_lower(texts))
    counts = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
    for row in range(len(counts)):
        for at in range(offsets[row], offsets[row + 1], 1 << 20):
            text = np.concatenate([[32], _LETTERS[body[at:min(at + (1 << 20) + GRAM - 2, offsets[row + 1])]], [32]]).astype(np.uint32)
            text = text[np.append(True, (text[1:] != 32) | (text[:-1] != 32))]
            if len(text) < GRAM:
                text = np.append(text, np.full(GRAM - len(text), 32, np.uint32))
            grams = text[:len(text) - GRAM + 1].copy()
            for k in range(1, GRAM):
                grams = (grams << np.uint32(8)) | text[k:len(text) - GRAM + 1 + k]
            counts[row] += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)
    return counts


def fit_languages(docs: DataFrame, per_language: int = 20_000) -> LanguageModel:
    """Learn the languages named in ``lang`` from the texts of ``docs``.

    Of a language with more documents, about ``per_language`` are used, chosen
    by a hash of their text. Rows without text or language teach nothing.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS))
        for batch in batches:
            own = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for at in range(0, batch.num_rows, 64):
                np.add.at(total, own[at:at + 64], gram_counts(batch["text"].slice(at, 64)))
        language, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(language.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(total[language, bucket])], ["language", "bucket", "n"])

    counts = np.full((BUCKETS, len(languages)), 0.5)
    table = chosen.mapInArrow(count, "language int, bucket int, n double").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[table["bucket"].to_numpy(), table["language"].to_numpy()] += table["n"].to_numpy()
    return LanguageModel(languages, counts / counts.sum(0))


def _maximise(counts: np.ndarray, grams: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions after some rounds of expectation-maximisation, and their log-likelihood."""
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    for _ in range(rounds):
        shares = shares * ((counts / (shares @ grams.T)) @ grams) / total
        shares /= np.maximum(shares.sum(1, keepdims=True), 1e-30)
    return shares, (counts * np.log(shares @ grams.T)).sum(1)


def language_shares(counts: np.ndarray, grams: np.ndarray, penalty: float = 4.0, rounds: int = 12) -> np.ndarray:
    """Rows x languages: proportions, zero for languages that a row does not need.

    Languages are ranked by a first fit with all of them. The set grows in
    that order; it is the one whose log-likelihood, less ``penalty`` times
    log(n-grams) for each language, is highest.
    """
    grams = grams.astype(np.float32)
    first, _ = _maximise(counts, grams, np.full((len(counts), grams.shape[1]), 1 / grams.shape[1], np.float32), rounds)
    ranked, cost = np.argsort(-first, axis=1, kind="stable"), penalty * np.log(np.maximum(counts.sum(1), 2))
    best, best_value = np.zeros_like(first), np.full(len(counts), -np.inf)
    for size in range(1, grams.shape[1] + 1):
        rows = np.flatnonzero(np.take_along_axis(first, ranked[:, size - 1:size], 1)[:, 0] > (0.01 if size > 1 else -1))
        if not len(rows):
            break
        start = np.zeros((len(rows), grams.shape[1]), np.float32)
        np.put_along_axis(start, ranked[rows, :size], 1 / size, 1)
        shares, value = _maximise(counts[rows], grams, start, rounds if size > 1 else 0)
        value = value - size * cost[rows]
        better = value > best_value[rows]
        best[rows[better]], best_value[rows[better]] = shares[better], value[better]
    return best


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, its share of the text as score, all shares as a map, and ``explained``.

    A null text or one without a letter is ``und`` with score 0. Only the text
    is looked at. ``explained`` is by how much, in the mean over the text's n n-grams,
    the logarithm of their likelihood exceeds that of n-grams drawn blindly, plus
    DOUBT / sqrt(n), since few n-grams say little. Texts in languages that the
    model doesn't know are below 0.
    """
    names, at_text, width = docs.columns, docs.columns.index("text"), len(docs.columns)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    plain = docs.toDF(*[f"c{i}" for i in range(width)])
    plain = plain.withColumn("known", F.coalesce(F.col(f"c{at_text}").rlike(r"\p{L}"), F.lit(False)))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, grams = shared.value
        for batch in batches:
            known = batch.column(width).to_numpy(zero_copy_only=False) & bool(languages)
            best, score, found = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows), [[] for _ in known]
            explained = np.zeros(batch.num_rows)
            rows = np.flatnonzero(known)
            for at in range(0, len(rows), 64):
                own = rows[at:at + 64]
                counts = gram_counts(batch.column(at_text).take(pa.array(own)))
                shares = language_shares(counts, grams)
                n_grams = np.maximum(counts.sum(1), 1)
                explained[own] = (counts * np.log(shares @ grams.T * BUCKETS)).sum(1) / n_grams + DOUBT / np.sqrt(n_grams)
                top = shares.argmax(1)
                best[own], score[own] = np.array(languages, object)[top], np.clip(shares[np.arange(len(own)), top], 0, 1)
                for row, values in zip(own, shares, strict=True):
                    found[row] = [(languages[i], float(values[i])) for i in np.flatnonzero(values)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(best, pa.string()), pa.array(score), pa.array(found, pa.map_(pa.string(), pa.float64())), pa.array(explained)],
                                             [f"c{i}" for i in range(width + 4)])

    schema = plain.drop("known").schema.add("lang_pred", "string").add("score", "double")
    schema = schema.add("shares", docs.sparkSession.range(0).select(F.map_from_arrays(F.array(F.lit("")), F.array(F.lit(0.0)))).schema[0].dataType)
    return plain.mapInArrow(predict, schema.add("explained", "double")).toDF(*names, "lang_pred", "score", "shares", "explained")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("string").alias("text")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
