"""Exact top-k search by inner product over a vector-approximation file.

The file keeps, for blocks of vectors, a coarse cell of every component next
to the exact values. A search scans the cells, which bound each score from
both sides, and reads exact vectors best bound first until no unread vector
can enter the top k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.session import work_path

BLOCK = "dims int, ids binary, cells binary, vectors binary"
_NEVER = np.iinfo(np.int64).min // 2  # below every score
_BLOCKS_PER_PART = 8


def integer_vectors(embeddings: DataFrame, scale: int = 256, others: tuple[str, ...] = ()) -> DataFrame:
    """(vec_id, vector) and the columns ``others``, with every component x as floor(scale * x).

    Rows whose vector is null, or holds a null, an infinity or a NaN, are left out.
    """
    numbers = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select("vec_id", numbers.alias("vector"), *others)


def build_file(vectors: DataFrame, path: str, cell_bits: int = 6, block_rows: int = 2048) -> int:
    """Write ``vectors`` (vec_id, vector of integers) as an approximation file; returns the width of a cell.

    A component's cell is its value divided by that width, which leaves
    ``cell_bits`` bits. Vectors of different lengths go to different blocks, and
    exact values take as few bytes as the largest needs.
    """
    most = vectors.agg(F.max(F.array_max(F.transform("vector", lambda x: F.greatest(x, -x - 1))))).first()[0] or 0
    kind = next(f"i{size}" for size in (2, 4, 8) if int(most).bit_length() < 8 * size)
    shift = max(0, int(most).bit_length() + 1 - cell_bits)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            ids, values = batch["vec_id"].to_numpy(), batch["vector"].flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for dims in np.unique(sizes):
                own = np.flatnonzero(sizes == dims)
                for at in range(0, len(own), block_rows):
                    rows = own[at:at + block_rows]
                    exact = values[starts[rows][:, None] + np.arange(dims)]
                    yield pa.RecordBatch.from_pydict({
                        "dims": pa.array([dims], pa.int32()), "ids": [ids[rows].tobytes()],
                        "cells": [(exact >> shift).astype(np.int8).tobytes()], "vectors": [exact.astype(kind).tobytes()]})

    vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).mapInArrow(blocks, BLOCK).write.parquet(path)
    return 1 << shift


def search_block(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray,
                 width: int, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of one block for each query: (query row, vector row, score), without the query itself.

    Vectors that score below ``least``, one number for each query, may be missing.

    With v = width * cell + r and 0 <= r < width, a score is at most
    width * near + high, where near comes from the cells alone. Only vectors
    that can reach ``least`` by that are read.
    """
    # Single precision gives whole numbers exactly up to 2^24.
    small = 128.0 * float(np.abs(queries).max(initial=0)) * queries.shape[1] < 2.0 ** 24
    kind = np.float32 if small else np.float64
    near = queries.astype(kind) @ cells.T.astype(kind)
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    high = (width - 1) * np.maximum(queries, 0).sum(1)
    new = np.flatnonzero(least == _NEVER)
    if len(new) and len(ids) > 4 * k:  # the k-th best of a few likely vectors is a first bound
        likely = np.argpartition(-near[new], 4 * k, axis=1)[:, :4 * k]
        scores = np.einsum("qcd,qd->qc", vectors[likely], queries[new])
        scores[np.take_along_axis(near[new], likely, 1) == -np.inf] = _NEVER
        least = least.copy()
        least[new] = np.sort(scores, axis=1)[:, -k]
    enough = np.maximum(-((high - least) // width).astype(kind), np.finfo(kind).min)
    who, what = np.divmod(np.flatnonzero(near >= enough[:, None]), len(ids))
    scores = np.einsum("cd,cd->c", vectors[what], queries[who])
    order = np.lexsort((ids[what], -scores, who))
    who, what, scores = who[order], what[order], scores[order]
    best = np.arange(len(who)) - np.searchsorted(who, who) < k
    return who[best], what[best], scores[best]


def search(file: DataFrame, queries: DataFrame, width: int, k: int = 5) -> DataFrame:
    """For every vector of the file ``queries``, the k vectors of ``file`` with the highest inner product.

    Both are approximation files with cells of ``width``. A vector isn't
    matched with its own id or with vectors of another length; ties go to the
    smaller id. Each part of the file keeps only its k best for a query. Returns
    query_id, rank (from 1), vec_id and score.
    """
    def exact(values: bytes, rows: int, dims: int) -> np.ndarray:
        size = len(values) // (rows * dims) if dims else 8
        return np.frombuffer(values, f"i{size}").reshape(rows, dims).astype(np.int64)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest = None
        for batch in batches:
            for row in range(batch.num_rows):
                dims, *asked, ids, cells, vectors = (batch.column(i)[row].as_py() for i in range(6))
                if latest != asked:
                    if latest:
                        yield answers(query_ids, best_ids, best_scores)
                    latest, query_ids = asked, np.frombuffer(asked[0], np.int64)
                    queries = exact(asked[1], len(query_ids), dims)
                    best_ids, best_scores = np.zeros((len(query_ids), k), np.int64), np.full((len(query_ids), k), _NEVER)
                ids = np.frombuffer(ids, np.int64)
                cells, vectors = np.frombuffer(cells, np.int8).reshape(len(ids), dims), exact(vectors, len(ids), dims)
                for at in range(0, len(queries), 128):
                    own = slice(at, at + 128)
                    who, what, scores = search_block(queries[own], query_ids[own], ids, cells, vectors, width, k, best_scores[own, -1])
                    add(best_ids[own], best_scores[own], who, ids[what], scores)
        if latest:
            yield answers(query_ids, best_ids, best_scores)

    def add(best_ids: np.ndarray, best_scores: np.ndarray, who: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed, first, row, n = np.unique(who, return_index=True, return_inverse=True, return_counts=True)
        more_ids, more_scores = np.zeros((len(changed), k), np.int64), np.full((len(changed), k), _NEVER)
        place = np.arange(len(who)) - first[row]  # a query's rows follow each other
        more_ids[row, place], more_scores[row, place] = ids, scores
        ids, scores = np.hstack([best_ids[changed], more_ids]), np.hstack([best_scores[changed], more_scores])
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        best_ids[changed], best_scores[changed] = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)

    def answers(query_ids: np.ndarray, best_ids: np.ndarray, best_scores: np.ndarray) -> pa.RecordBatch:
        who, place = np.nonzero(best_scores > _NEVER)
        return pa.RecordBatch.from_arrays([pa.array(query_ids[who]), pa.array(best_ids[who, place]), pa.array(best_scores[who, place])], ["query_id", "vec_id", "score"])

    # Every block of the file meets every block of queries: the file is dealt
    # into parts, and each part gets a copy of the queries. The copies are too
    # large to broadcast; a merge join also keeps a block of queries together
    # while the part's blocks pass.
    parts = min(int(file.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + file.count() // _BLOCKS_PER_PART)
    asked = queries.select("dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = file.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    met = asked.hint("merge").join(dealt, ["part", "dims"]).select("dims", "query_ids", "query_vectors", "ids", "cells", "vectors")
    best = met.mapInArrow(scan, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by integer inner product."""
    vectors = integer_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    width = build_file(vectors, path := work_path(spark, "vector-cells"))
    asked = vectors.where(F.col("vec_id") % 50 == 0)
    build_file(asked.repartition("vec_id"), asked_path := work_path(spark, "query-cells"))
    read = spark.read.schema(BLOCK)
    return search(read.parquet(path), read.parquet(asked_path), width)
