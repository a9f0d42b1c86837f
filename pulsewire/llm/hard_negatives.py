"""Hard negatives for contrastive training, mined exactly with inverted multi-indexes.

An index block halves its vectors, clusters each half on its own, and files
every vector under its pair of clusters, its cell. A cell's two centres and
radii bound the inner product of any of its vectors with an anchor. A search
takes cells in the order of these bounds and stops when no unread cell can
hold a row that it wants.

A first search finds an anchor's positives, the nearest rows of its own label.
A second one finds, for each positive, the nearest rows of other labels that
score no more than it, but not much less either.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.llm.components import saved

QUERY_VALUES = 1 << 16  # numbers in a block of queries
SAMPLE_ROWS = 2048  # a block's centres are fitted on this many of its vectors; all are filed
CELL_ROWS = 32  # wanted vectors in a cell, on average
INDEX = "dims int, ids binary, labels binary, vectors binary, starts binary, centres binary, radii binary"
QUERIES = "dims int, query_ids binary, query_labels binary, query_vectors binary, low binary, high binary"
_NEVER = np.iinfo(np.int64).min + 1  # can be negated


def cluster(values: np.ndarray, n_centres: int, turns: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres of the rows of ``values`` by k-means, each row's nearest centre, and the farthest distance from each centre."""
    def nearest(rows: np.ndarray) -> np.ndarray:
        return np.argmin((centres ** 2).sum(1) - 2 * rows @ centres.T, axis=1)

    sample = values[np.linspace(0, len(values) - 1, min(len(values), SAMPLE_ROWS)).astype(int)]
    centres = sample[np.linspace(0, len(sample) - 1, n_centres).astype(int)]
    for _ in range(turns):
        own = nearest(sample)
        sizes = np.bincount(own, minlength=n_centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    own, radii = nearest(values), np.zeros(n_centres)
    np.maximum.at(radii, own, np.linalg.norm(values - centres[own], axis=1))
    return centres, own, radii


def build_index(vectors: DataFrame, block_values: int = 1 << 19) -> DataFrame:
    """Index blocks of ``vectors`` (vec_id, label, vector of integers), one row for about ``block_values`` numbers. Vectors of different lengths go to different blocks."""
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            columns = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            values, starts = batch["vector"].flatten().to_numpy(), np.cumsum(sizes) - sizes
            for dims in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == dims)
                parts = waiting.setdefault(dims, [])
                parts.append((*(c[own] for c in columns), values[starts[own][:, None] + np.arange(dims)]))
                if sum(x[2].size for x in parts) >= block_values:
                    yield from index(dims, waiting.pop(dims))
        for dims, parts in waiting.items():
            yield from index(dims, parts)

    def index(dims: int, parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        joined = [np.concatenate(x) for x in zip(*parts, strict=True)]
        most = max(1, block_values // max(dims, 1))
        for at in range(0, len(joined[0]), most):
            ids, labels, vectors = (x[at:at + most] for x in joined)
            n_centres = max(1, int((len(ids) / CELL_ROWS) ** 0.5))
            halves = [cluster(x.astype(np.float64), n_centres) for x in (vectors[:, :dims // 2], vectors[:, dims // 2:])]
            cell = halves[0][1] * n_centres + halves[1][1]
            order = np.argsort(cell, kind="stable")
            starts = np.searchsorted(cell[order], np.arange(n_centres ** 2 + 1))
            data = [ids[order], labels[order], vectors[order], starts, np.concatenate([h[0] for h in halves], axis=1), np.stack([h[2] for h in halves])]
            yield pa.RecordBatch.from_arrays([pa.array([dims], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in data)],
                                             ["dims", "ids", "labels", "vectors", "starts", "centres", "radii"])

    plain = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
    return plain.mapInArrow(blocks, INDEX)


def query_blocks(queries: DataFrame) -> DataFrame:
    """``queries`` (vec_id, label, vector, windows) in blocks; ``windows`` are arrays of (low, high), the scores wanted, equally many in each row."""
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for dims in np.unique(sizes).tolist():
                rows, step = np.flatnonzero(sizes == dims), max(1, QUERY_VALUES // max(dims, 1))
                for at in range(0, len(rows), step):
                    own = batch.take(pa.array(rows[at:at + step]))
                    windows = own["windows"].flatten()
                    data = [own["vec_id"], own["label"], own["vector"].flatten(), windows.field("low"), windows.field("high")]
                    yield pa.RecordBatch.from_arrays([pa.array([dims], pa.int32()), *(pa.array([x.to_numpy().tobytes()], pa.binary()) for x in data)],
                                                     ["dims", "query_ids", "query_labels", "query_vectors", "low", "high"])

    return queries.mapInArrow(blocks, QUERIES)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs (i, j) with first[i] + second[j], the greatest sum first (the multi-sequence algorithm)."""
    by_first, by_second = np.argsort(-first), np.argsort(-second)
    a, b = first[by_first].tolist(), second[by_second].tolist()
    i_of, j_of = by_first.tolist(), by_second.tolist()
    waiting = [(-a[0] - b[0], 0, 0)]
    while waiting:
        bound, i, j = heapq.heappop(waiting)
        yield -bound, i_of[i], j_of[j]
        if j + 1 < len(b):
            heapq.heappush(waiting, (-a[i] - b[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heapq.heappush(waiting, (-a[i + 1] - b[0], i + 1, 0))


class Best:
    """For each query of a block and each of its windows, the ``k`` best rows so far."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores = np.full((*low.shape, k), _NEVER)
        self.ids = np.full((*low.shape, k), np.iinfo(np.int64).max)

    def needed(self, query: int) -> int:
        """The least score with which a row could still change a window of ``query``."""
        return int(np.maximum(self.low[query], self.scores[query, :, -1])[self.low[query] <= self.high[query]].min(initial=np.iinfo(np.int64).max))

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for w, (low, high) in enumerate(zip(self.low[query], self.high[query], strict=True)):
            fit = (scores >= max(low, self.scores[query, w, -1])) & (scores <= high)
            if fit.any():
                s, i = np.append(self.scores[query, w], scores[fit]), np.append(self.ids[query, w], ids[fit])
                order = np.lexsort((i, -s))[:self.k]
                self.scores[query, w], self.ids[query, w] = s[order], i[order]


def search_block(block: dict[str, np.ndarray], query_ids: np.ndarray, query_labels: np.ndarray, queries: np.ndarray, best: Best, same_label: bool) -> None:
    """Add to ``best`` what one index block holds for each query: rows of its own label if ``same_label``, else of other labels, never itself."""
    ids, labels, vectors, starts, centres, radii = (block[x] for x in ("ids", "labels", "vectors", "starts", "centres", "radii"))
    half, n_centres = queries.shape[1] // 2, radii.shape[1]
    # Products are whole numbers; floating point gives them exactly up to 2^53.
    exact = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(queries.shape[1], 1) < 2.0 ** 53
    rows, asked = (vectors.astype(np.float64), queries.astype(np.float64)) if exact else (vectors, queries)
    middles, reaches = [], []
    for part, own in enumerate((slice(None, half), slice(half, None))):
        q = queries[:, own].astype(np.float64)
        length = np.linalg.norm(q, axis=1)[:, None]
        slack = 1 + 1e-9 * length * (radii[part] + np.linalg.norm(centres[:, own], axis=1))  # for rounding
        middles.append(q @ centres[:, own].T)
        reaches.append(length * radii[part] + slack)
    tops = [m + r for m, r in zip(middles, reaches, strict=True)]
    bottoms = [m - r for m, r in zip(middles, reaches, strict=True)]
    # Cells are looked up one by one, which lists do faster than arrays.
    starts, places = starts.tolist(), np.arange(len(ids))
    at_once = max(1, queries.shape[1] // 4)  # products take no more memory than the vectors
    for query in range(len(queries)):
        if query % at_once == 0:
            products = asked[query:query + at_once] @ rows.T
        scores = products[query % at_once]
        needed, highest = best.needed(query), int(best.high[query].max(initial=_NEVER))
        first, second = (b[query].tolist() for b in bottoms)
        taken, n_taken, enough = [], 0, 8 * CELL_ROWS
        for bound, i, j in cells_by_bound(tops[0][query], tops[1][query]):
            if bound < needed:
                break
            start, stop = starts[i * n_centres + j:i * n_centres + j + 2]
            if start < stop and first[i] + second[j] <= highest:
                taken.append(places[start:stop])
                n_taken += stop - start
            if n_taken >= enough:
                _add(scores, ids, labels, np.concatenate(taken), query, query_ids, query_labels, best, same_label)
                # The first rows raise the least score most, later ones hardly.
                needed, taken, n_taken, enough = best.needed(query), [], 0, 2 * enough
        if taken:
            _add(scores, ids, labels, np.concatenate(taken), query, query_ids, query_labels, best, same_label)


def _add(scores, ids, labels, at, query, query_ids, query_labels, best, same_label) -> None:
    at = at[((labels[at] == query_labels[query]) == same_label) & (ids[at] != query_ids[query])]
    best.add(query, scores[at].astype(np.int64), ids[at])


def search(index: DataFrame, queries: DataFrame, same_label: bool, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``index`` with the highest scores in each window of each query: query_id, window, rank, vec_id, score.

    Ties go to the smaller id. ``queries`` are blocks; each meets every index
    block of its dimension, in parts of the index that work at the same time,
    and keeps its best rows from one index block to the next.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest = best = None
        for batch in batches:
            for row in range(batch.num_rows):
                dims, *query = (batch.column(c)[row].as_py() for c in range(6))
                if latest != query:
                    if latest:
                        yield from answers(latest, best)
                    latest = query
                    query_ids, query_labels, vectors, low, high = (np.frombuffer(x, np.int64) for x in query)
                    best = Best(low.reshape(len(query_ids), -1), high.reshape(len(query_ids), -1), k)
                shapes = {"ids": (-1,), "labels": (-1,), "vectors": (-1, dims), "starts": (-1,), "centres": (-1, dims), "radii": (2, -1)}
                block = {name: np.frombuffer(batch[name][row].as_py(), np.float64 if name in ("centres", "radii") else np.int64) for name in shapes}
                if dims:
                    block = {name: x.reshape(shapes[name]) for name, x in block.items()}
                    search_block(block, query_ids, query_labels, vectors.reshape(-1, dims), best, same_label)
                else:  # the product of two vectors without components is 0
                    for i in range(len(query_ids)):
                        own = ((block["labels"] == query_labels[i]) == same_label) & (block["ids"] != query_ids[i])
                        best.add(i, np.zeros(own.sum(), np.int64), block["ids"][own])
        if latest:
            yield from answers(latest, best)

    def answers(query: list[bytes], best: Best) -> Iterator[pa.RecordBatch]:
        who, window, place = np.nonzero(best.scores > _NEVER)
        columns = [np.frombuffer(query[0], np.int64)[who], window, best.ids[who, window, place], best.scores[who, window, place]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "window", "vec_id", "score"])

    parts = max(1, min(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), index.count()))
    asked = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = index.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    # A merge join keeps a block of queries together while the part's index blocks pass.
    met = asked.hint("merge").join(dealt, ["part", "dims"]).drop("part")
    best = met.mapInArrow(scan, "query_id long, window long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that score between ``least_percent`` of the positive and as much as it.

    ``vectors`` and ``anchors`` have vec_id, label and vector (of integers), without
    nulls. A score is the inner product with the anchor; ties go to the smaller
    vec_id. The positives are the ``n_positives`` nearest rows of the anchor's label,
    or all if there are fewer. A positive with a negative score has no
    negatives. Rows never match their own vec_id or vectors of another length;
    of anchors that share a vec_id, one is used. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    index = saved(build_index(vectors), "multi-index")
    anchors = saved(anchors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).dropDuplicates(["vec_id"]), "anchors")
    span = lambda low, high: F.struct(F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"))
    everything = anchors.withColumn("windows", F.array(span(-(1 << 62), 1 << 62)))
    found = saved(search(index, saved(query_blocks(everything), "queries"), True, n_positives), "positives")
    found = found.select(F.col("query_id").alias("anchor_id"), (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    scores = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("found"))
    low = lambda score: F.ceil(score.cast("decimal(20,0)") * least_percent / 100).cast("long")
    windows = F.transform("found", lambda x: F.struct(low(x["positive_score"]).alias("low"), x["positive_score"].alias("high")))
    # Positives that an anchor lacks have an empty window.
    padded = F.slice(F.concat(windows, F.array_repeat(span(1, 0), n_positives)), 1, n_positives)
    asked = anchors.join(scores, anchors["vec_id"] == scores["anchor_id"]).select("vec_id", "label", "vector", padded.alias("windows"))
    negatives = search(index, saved(query_blocks(asked), "queries"), False, n_negatives)
    negatives = negatives.select(F.col("query_id").alias("anchor_id"), "window", F.col("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return negatives.join(found, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
