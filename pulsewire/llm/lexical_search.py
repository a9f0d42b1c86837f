"""Ranked full-text search over an inverted index in blocks.

Documents form shards, each with an index of its own: for every term, the
documents that hold it and how often, in packed blocks with the greatest count
and the smallest document length of each. A search takes a query's terms in the
order of the most that they can add to a score. Once the terms left can't lift
a new document into the best ones, they are only looked up for the documents
found so far, and only in blocks whose own bound could still matter (Block-Max
MaxScore). The best documents of all shards are then merged.

Documents are sorted by length within a shard, so a block's documents have
about the same length and its bound is close to the scores in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.llm.components import saved
from pulsewire.llm.words import PLAIN_WORDS, hash_words, text_buffer, text_slices

BLOCK = 128  # documents in a full block
_PACKED = {"terms": np.uint64, "holders": np.int32, "first": np.int32, "last": np.int32, "most": np.int32, "bytes": np.uint8, "doc_ids": np.int64, "lengths": np.int64}
INDEX = "n_docs long, n_terms long, " + ", ".join(f"{name} binary" for name in _PACKED)


def _pack(rows: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """First row, last row, greatest count and bytes of each block of postings that begins at ``starts``.

    A posting is its distance from the block's first row, then its count, in one byte each if all of the block's fit, else in four.
    """
    sizes = np.diff(np.append(starts, len(rows)))
    first, last, most = rows[starts], rows[starts + sizes - 1], np.maximum.reduceat(counts, starts)
    width = np.where((last - first < 256) & (most < 256), 1, 4)
    per_row = np.repeat(width, sizes)
    place = np.repeat(np.cumsum(2 * width * sizes) - 2 * width * sizes, sizes) + per_row * (np.arange(len(rows)) - np.repeat(starts, sizes))
    out = np.zeros(int((2 * width * sizes).sum()), np.uint8)
    for values, shift in ((rows - np.repeat(first, sizes), 0), (counts, 1)):
        at = place + shift * np.repeat(width * sizes, sizes)
        out[at] = values & 255
        wide = np.flatnonzero(per_row == 4)
        for byte in range(1, 4):
            out[at[wide] + byte] = values[wide] >> 8 * byte & 255
    return first, last, most, out


class Shard:
    """The index of one shard, read from its row."""

    def __init__(self, row: dict[str, bytes]):
        for name, kind in _PACKED.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        n_blocks = -(-self.holders // BLOCK)
        self.first_block = np.cumsum(n_blocks) - n_blocks
        self.n_blocks = n_blocks
        self.sizes = np.full(len(self.first), BLOCK)
        self.sizes[self.first_block + n_blocks - 1] = self.holders - BLOCK * (n_blocks - 1)
        self.width = np.where((self.last - self.first < 256) & (self.most < 256), 1, 4)
        ends = np.cumsum(2 * self.width * self.sizes)
        self.starts = ends - 2 * self.width * self.sizes

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and counts of the given blocks, unpacked."""
        rows, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for kind, width in ((np.uint8, 1), (np.uint32, 4)):
            own = blocks[self.width[blocks] == width]
            if len(own):
                sizes = self.sizes[own]
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                at = np.repeat(self.starts[own], sizes) + width * within
                read = lambda at: (self.bytes[at] if width == 1 else self.bytes[at[:, None] + np.arange(4)].view(kind).reshape(-1)).astype(np.int64)
                rows.append(read(at) + np.repeat(self.first[own], sizes))
                counts.append(read(at + np.repeat(width * sizes, sizes)))
        return np.concatenate(rows), np.concatenate(counts)


def build_index(docs: DataFrame, shard_bytes: int = 16 << 20) -> DataFrame:
    """The index of ``docs`` (doc_id, text): one row for each shard of about ``shard_bytes`` of text.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
    Rows without a doc_id are left out; rows that share one are documents of their own.
    """
    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for part in (x for batch in batches for x in text_slices(batch, "text")):
            words = hash_words(part["text"], PLAIN_WORDS)
            order = np.lexsort((words.rows, words.hashes))
            hashes, rows = words.hashes[order], words.rows[order]
            new = np.flatnonzero((np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0) | (np.diff(rows, prepend=-1) != 0))
            parts.append((part["doc_id"].to_numpy(), np.diff(words.first), hashes[new], rows[new], np.diff(np.append(new, len(rows)))))
            size += len(text_buffer(part["text"])[0])
            if size >= shard_bytes:
                yield shard(parts)
                parts, size = [], 0
        if parts:
            yield shard(parts)

    def shard(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        before = np.cumsum([0, *(len(p[0]) for p in parts)])
        doc_ids, lengths, hashes, _, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        rows = np.concatenate([p[3] + n for p, n in zip(parts, before, strict=False)])
        by_length = np.argsort(lengths, kind="stable")
        place = np.empty_like(by_length)
        place[by_length] = np.arange(len(by_length))
        rows = place[rows]
        order = np.lexsort((rows, hashes))
        hashes, rows, counts = hashes[order], rows[order], counts[order]
        terms, begin = np.unique(hashes, return_index=True)
        holders = np.diff(np.append(begin, len(hashes)))
        starts = np.flatnonzero((np.arange(len(hashes)) - np.repeat(begin, holders)) % BLOCK == 0)
        first, last, most, packed = _pack(rows, counts, starts) if len(rows) else [np.zeros(0, np.int64)] * 4
        data = dict(zip(_PACKED, [terms, holders, first, last, most, packed, doc_ids[by_length], lengths[by_length]], strict=True))
        columns = [pa.array([np.count_nonzero(lengths)], pa.int64()), pa.array([lengths.sum()], pa.int64())]
        columns += [pa.array([x.astype(_PACKED[name]).tobytes()], pa.binary()) for name, x in data.items()]
        return pa.RecordBatch.from_arrays(columns, ["n_docs", "n_terms", *_PACKED])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null").mapInArrow(shards, INDEX)


class Queries(NamedTuple):
    """A slice of the queries: query q has terms[first[q]:first[q + 1]]."""

    first: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _impact(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


def best_of_shard(shard: Shard, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best documents of a shard and of those already found (``scores``, ``ids``, 0 where there is none), for one query.

    ``lengths`` are the documents' relative lengths, 100 being the mean.
    """
    at = np.minimum(np.searchsorted(shard.terms, terms), max(len(shard.terms) - 1, 0))
    held = (shard.terms[at] == terms) & (weights > 0) if len(shard.terms) else np.zeros(len(terms), bool)
    at, weights = at[held], weights[held]
    blocks = [np.arange(b, b + n) for b, n in zip(shard.first_block[at], shard.n_blocks[at], strict=True)]
    bounds = [w * _impact(shard.most[b].astype(np.int64), lengths[shard.first[b]]) for w, b in zip(weights, blocks, strict=True)]
    most = np.array([b.max() for b in bounds], np.int64)
    order = np.argsort(-most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # the most that the terms from here on can add
    least, found, turn = scores[-1], np.zeros(len(lengths), np.int64), 0
    while turn < len(order) and rest[turn] >= max(least, 1):  # essential terms: any of their documents may be among the best
        term = order[turn]
        rows, counts = shard.postings(blocks[term])
        found[rows] += weights[term] * _impact(counts, lengths[rows])
        if len(rows) >= len(scores):
            least = max(least, np.partition(found[rows], -len(scores))[-len(scores)])
        turn += 1
    rows = np.flatnonzero(found)
    rows = rows[found[rows] + rest[turn] >= least]
    for turn in range(turn, len(order)):
        term = order[turn]
        # Each document's block; a document before the first row of the block isn't in the list.
        near = np.minimum(np.searchsorted(shard.last[blocks[term]], rows), len(blocks[term]) - 1)
        inside = (shard.first[blocks[term]][near] <= rows) & (rows <= shard.last[blocks[term]][near])
        keep = found[rows] + np.where(inside, bounds[term][near], 0) + rest[turn + 1] >= least
        rows, near, inside = rows[keep], near[keep], inside[keep]
        if inside.any():
            holders, counts = shard.postings(blocks[term][np.unique(near[inside])])
            order_of = np.argsort(holders, kind="stable")
            holders, counts = holders[order_of], counts[order_of]
            place = np.minimum(np.searchsorted(holders, rows), len(holders) - 1)
            hit = holders[place] == rows
            found[rows[hit]] += weights[term] * _impact(counts[place[hit]], lengths[rows[hit]])
    k, scores, ids = len(scores), np.append(scores, found[rows]), np.append(ids, shard.doc_ids[rows])
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search(index: DataFrame, queries: DataFrame, k: int = 10, max_terms: int = 1 << 18) -> DataFrame:
    """The ``k`` best documents of ``index`` for each item of ``queries`` (item_id, text): item_id, rank (from 1), doc_id, score.

    The score is BM25 in whole numbers. A term in df of all N documents that have
    terms weighs w = floor(1000 ln((2N + 2) / (2df + 1))). Occurring tf times in
    a document, it adds w * (10^9 tf div (1000 tf + 8m)), where m is 10 plus 90
    times the document's length over the mean length. Equal scores go by doc_id. A
    null text has no terms; rows that share an item_id are one item with all
    their terms. Above ``max_terms`` terms, the index is read once for each
    slice of the items.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch["text"], PLAIN_WORDS)
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(words.rows)), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])

    spark, kind = index.sparkSession, queries.schema["item_id"].dataType.simpleString()
    terms = saved(queries.select("item_id", F.col("text").cast("string")).mapInArrow(cut, f"item_id {kind}, term long").distinct(), "query-terms")
    size = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = size[0] or 0, size[1] or 0
    n_slices = 1 + terms.count() // max_terms
    results = None
    for part in range(n_slices):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n_slices)) == part).toArrow().sort_by("item_id")
        found = _search_slice(index, own, kind, n_docs, n_terms, k)
        results = found if results is None else results.unionByName(found)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_slice(index: DataFrame, terms: pa.Table, kind: str, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of every task for the items of ``terms`` (item_id, term), sorted by item: item_id (of type ``kind``), doc_id, score."""
    spark = index.sparkSession
    items = terms["item_id"].combine_chunks()
    hashes = terms["term"].to_numpy().view(np.uint64)
    asked = np.unique(hashes)
    shared = spark.sparkContext.broadcast(asked)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for own, holders in zip(batch["terms"], batch["holders"], strict=True):
                own, holders = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(holders.as_py(), np.int32)
                _, mine, theirs = np.intersect1d(shared.value, own, assume_unique=True, return_indices=True)
                total[mine] += holders[theirs]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    holders = np.zeros(len(asked), np.int64)
    counted = index.select("terms", "holders").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holders[counted["term"].to_numpy()] = counted["n"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    new = np.array(items.dictionary_encode().indices.fill_null(-1)) if len(items) else np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(new, prepend=-2) != 0)
    names = items.take(pa.array(first))
    data = spark.sparkContext.broadcast((Queries(np.append(first, len(hashes)), hashes, weights[np.searchsorted(asked, hashes)]), names))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, names = data.value
        scores, ids = np.zeros((len(names), k), np.int64), np.full((len(names), k), np.iinfo(np.int64).max)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                lengths = np.array([10 + 90 * n * n_docs // n_terms for n in shard.lengths.tolist()] if n_terms else [], np.int64)
                for q, (a, b) in enumerate(zip(queries.first[:-1], queries.first[1:], strict=True)):
                    scores[q], ids[q] = best_of_shard(shard, lengths, queries.terms[a:b], queries.weights[a:b], scores[q], ids[q])
        which, place = np.nonzero(scores)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(which)), pa.array(ids[which, place]), pa.array(scores[which, place])], ["item_id", "doc_id", "score"])

    return index.mapInArrow(scan, f"item_id {kind}, doc_id long, score long")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    index = saved(build_index(spark.read.parquet(f"{root}/documents.parquet")), "text-index")
    return search(index, spark.read.parquet(f"{root}/benchmark.parquet"))
