"""Score documents by how well the rest of the corpus predicts their words.

The model is stupid backoff: a word's score is the share of its context's
occurrences that it follows, or a fixed fraction of its score with a shorter
context if it never follows the longer one. Documents form blocks; each block
sends its distinct n-grams, with their counts, to count tables that are
partitioned by the n-gram's hash, and gets the corpus counts back. So a
frequent n-gram costs a table one entry for each block, not for each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.packed import pack, unpack
from pulsewire.llm.words import Words, hash_runs, hash_words

BACKOFF = 0.4
BLOCK_BYTES = 6 << 20
_SPARE_BITS = 26


def _grams(words: Words, order: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of ``bits`` bits, the length and the position of the last word of every n-gram of up to ``order`` words."""
    runs = [hash_runs(words, n) for n in range(1, order + 1)]
    lengths = np.repeat(np.arange(1, order + 1), [len(h) for h, _ in runs])
    # Hash 0 stands for the empty n-gram, the context of every single word.
    hashes = np.concatenate([h for h, _ in runs]) >> np.uint64(64 - bits)
    return np.maximum(hashes, np.uint64(1)), lengths, np.concatenate([first for _, first in runs]) + lengths - 1


def word_scores(words: Words, totals: np.ndarray, order: int, bits: int) -> np.ndarray:
    """log10 of each word's backoff score. ``totals`` counts the distinct n-grams in order of their hash; a row's own counts are taken off.

    A word that no other row has scores as if it occurred once, without context.
    """
    hashes, lengths, last = _grams(words, order, bits)
    if not len(hashes):
        return np.zeros(0)
    by_hash = np.argsort(hashes, kind="stable")  # rows stay in order within an n-gram
    new = np.diff(hashes[by_hash], prepend=np.uint64(0)) != 0
    new_row = new | (np.diff(words.rows[last[by_hash]], prepend=-1) != 0)
    own = np.diff(np.append(np.flatnonzero(new_row), len(new)))
    counts = np.zeros((order + 1, len(words.hashes)))
    counts[lengths[by_hash], last[by_hash]] = totals[np.cumsum(new)] - own[np.cumsum(new_row) - 1]
    counts[0] = totals[0] - np.diff(words.first)[words.rows]
    position = np.arange(len(words.hashes)) - words.first[words.rows]
    longest = np.minimum(position + 1, order)
    scores = longest * np.log10(BACKOFF) - np.log10(np.maximum(counts[0], 1))
    for n in range(1, order + 1):
        context = counts[0] if n == 1 else np.append(0, counts[n - 1][:-1])
        # No n-gram is more frequent than its context, unless its hash is also another's.
        seen = (counts[n] > 0) & (counts[n] <= context) & (position >= n - 1)
        scores[seen] = (longest[seen] - n) * np.log10(BACKOFF) + np.log10(counts[n][seen] / context[seen])
    return scores


def backoff_scores(docs: DataFrame, order: int = 2) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) scored against the n-grams of all other rows.

    Words are what white space separates, A-Z lower-cased. Returns doc_id,
    n_words, log10_score (the sum over all words) and mean_log10 (per word; null
    without words). A null text has no words. A repeated row is scored like any other.

    N-grams are told apart by hashes that grow with the corpus: at any size,
    fewer than one n-gram in ten million is taken for another.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, n_tables = 1 + size // BLOCK_BYTES, 1 + size // (2 * BLOCK_BYTES)
    bits = min(size.bit_length() + _SPARE_BITS, 64)

    def count(block: pa.Table) -> pa.Table:
        words = hash_words(block["text"])
        grams, n = np.unique(_grams(words, order, bits)[0], return_counts=True)
        grams, n = np.append(np.uint64(0), grams), np.append(len(words.hashes), n)
        table = (grams.astype(np.float64) * (n_tables / 2.0**bits)).astype(np.int64)
        used, first = np.unique(table, return_index=True)
        cuts = [slice(a, b) for a, b in zip(first, np.append(first[1:], len(table)), strict=True)]
        return pa.table([pa.array(used), pa.array([block["block"][0].as_py()] * len(used), pa.int64()), pa.array([c.stop - c.start for c in cuts], pa.int64()),
                         pa.array([pack(np.diff(grams[c], prepend=np.uint64(0))) for c in cuts], pa.binary()), pa.array([pack(n[c]) for c in cuts], pa.binary())],
                        ["table", "block", "n", "steps", "counts"])

    def total(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        grams = np.concatenate([np.cumsum(unpack(x.as_py(), n)) for x, n in zip(table["steps"], sizes, strict=True)])
        counts = np.concatenate([unpack(x.as_py(), n) for x, n in zip(table["counts"], sizes, strict=True)])
        _, of = np.unique(grams, return_inverse=True)
        totals = np.bincount(of, weights=counts)[of]
        return pa.table([table["block"], table["table"], table["n"], pa.array([pack(x) for x in np.split(totals, np.cumsum(sizes)[:-1])], pa.binary())], ["block", "table", "n", "totals"])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, answers = hash_words(block["text"]), answers.sort_by("table")
        totals = [unpack(x.as_py(), n.as_py()) for x, n in zip(answers["totals"], answers["n"], strict=True)]
        n_words = np.diff(words.first)
        sums = np.bincount(words.rows, weights=word_scores(words, np.concatenate(totals).astype(np.int64), order, bits), minlength=block.num_rows)
        mean = pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table([block["doc_id"], pa.array(n_words, pa.int64()), pa.array(sums, pa.float64()), mean], ["doc_id", "n_words", "log10_score", "mean_log10"])

    # Both uses of the blocks read the same shuffled texts.
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))).repartition("block")
    asked = blocks.groupBy("block").applyInArrow(count, "table long, block long, n long, steps binary, counts binary")
    answers = asked.groupBy("table").applyInArrow(total, "block long, table long, n long, totals binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, log10_score double, mean_log10 double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Trigram backoff scores of all documents, each against all the others."""
    return backoff_scores(spark.read.parquet(f"{root}/documents.parquet"), order=3)
