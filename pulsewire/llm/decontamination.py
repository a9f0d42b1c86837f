"""Find and remove benchmark passages in documents.

The benchmark's word windows are hashed, broadcast in slices of bounded size
and looked up while each document's own windows are scanned. Texts are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.llm.words import PLAIN_WORDS, Words, hash_runs, hash_words, text_slices
from pulsewire.session import work_path

_FILTER_BITS = np.uint64(22)
SPAN = T.StructType().add("start", "long").add("stop", "long")
FOUND = T.StructType().add("n_words", "long").add("hit_spans", T.ArrayType(SPAN)).add("hit_items", T.ArrayType(T.StringType()))


class Windows(NamedTuple):
    """Distinct benchmark windows and the items that hold each."""

    hashes: np.ndarray  # sorted
    first: np.ndarray  # window w is in items[first[w]:first[w + 1]]
    items: np.ndarray
    lengths: list[int]  # in words
    filter: np.ndarray  # by the top bits of a hash: whether any window has them


def benchmark_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Distinct (item_id, window, n_words) of ``benchmark`` (item_id, text).

    A window is ``length`` consecutive words; an item of fewer words, but not
    none, is one window as a whole.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch["text"], PLAIN_WORDS)
            counts = np.diff(words.first)
            for n in range(1, length + 1):
                runs, at = hash_runs(words, n)
                keep = np.ones(len(at), bool) if n == length else counts[words.rows[at]] == n
                items = batch["item_id"].take(pa.array(words.rows[at][keep]))
                yield pa.RecordBatch.from_arrays([items, pa.array(runs[keep].view(np.int64)), pa.array(np.full(len(items), n, np.int32))], ["item_id", "window", "n_words"])

    return benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        cut, "item_id string, window long, n_words int").distinct()


def _collect(windows: DataFrame) -> Windows:
    table = windows.select("item_id", "window", "n_words").toArrow()
    hashes = table["window"].to_numpy().view(np.uint64)
    order = np.argsort(hashes, kind="stable")
    unique, first = np.unique(hashes[order], return_index=True)
    held = np.zeros(1 << int(_FILTER_BITS), bool)
    held[unique >> (np.uint64(64) - _FILTER_BITS)] = True
    return Windows(unique, np.append(first, len(order)), table["item_id"].to_numpy(zero_copy_only=False)[order],
                   np.unique(table["n_words"].to_numpy()).tolist(), held)


def find_windows(words: Words, windows: Windows) -> tuple[np.ndarray, ...]:
    """Occurrences of windows: (row, first word, end word, window)."""
    rows, starts, stops, found = ([np.zeros(0, np.int64)] for _ in range(4))
    for length in windows.lengths:
        runs, at = hash_runs(words, length)
        maybe = np.flatnonzero(windows.filter[runs >> (np.uint64(64) - _FILTER_BITS)])
        where = np.searchsorted(windows.hashes, runs[maybe])
        sure = windows.hashes[np.minimum(where, len(windows.hashes) - 1)] == runs[maybe]
        at, row = at[maybe[sure]], words.rows[at[maybe[sure]]]
        rows.append(row)
        starts.append(at - words.first[row])
        stops.append(at - words.first[row] + length)
        found.append(where[sure])
    return tuple(np.concatenate(x) for x in (rows, starts, stops, found))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(stop, out[-1][1])
        else:
            out.append([start, stop])
    return [tuple(x) for x in out]


def _without_spans(text: str, spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray) -> str:
    """``text`` without its words in ``spans``, each span from its first word to its last; words lie at bytes starts:ends."""
    text, kept, end = text.encode(), [], 0
    for first, stop in spans:
        kept.append(text[end:starts[first]])
        end = ends[stop - 1]
    return b"".join([*kept, text[end:]]).decode()


def scan_documents(docs: DataFrame, benchmark: DataFrame, length: int = 10, max_windows: int = 1 << 21, cut: bool = False) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Adds n_words, hit_spans (word positions inside any window's occurrence,
    merged) and hit_items (sorted ids of the items whose windows occur; an
    item without an id only marks words). Null text has no words. With ``cut``,
    the spans are then deleted from the text. Above ``max_windows`` windows, the
    documents are scanned once for each slice of the benchmark and the finds
    are joined up.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, length)
    n_windows = windows.count()
    n_slices = max(1, -(-n_windows // max_windows))
    names, at_text, width = docs.columns, docs.columns.index("text"), len(docs.columns)
    docs = docs.toDF(*[f"c{i}" for i in range(width)])  # so that no name clashes with the added ones
    schema = T.StructType([*docs.schema.fields, *FOUND.fields])
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for part in range(n_slices):
        shared = spark.sparkContext.broadcast(_collect(windows.where(F.pmod("window", F.lit(n_slices)) == part)))

        def scan(batches: Iterable[pa.RecordBatch], shared=shared, part=part) -> Iterator[pa.RecordBatch]:
            for batch in (x for whole in batches for x in text_slices(whole, at_text)):
                words = hash_words(batch.column(at_text), PLAIN_WORDS)
                rows, starts, stops, found = find_windows(words, shared.value)
                spans = [[(x["start"], x["stop"]) for x in s] for s in batch.column(width + 1).to_pylist()] if part else [[] for _ in range(batch.num_rows)]
                items = batch.column(width + 2).to_pylist() if part else [[] for _ in range(batch.num_rows)]
                order = np.argsort(rows, kind="stable")
                cuts = np.flatnonzero(np.diff(rows[order])) + 1
                for own_hits in np.split(order, cuts) if len(order) else []:
                    row = rows[own_hits[0]]
                    spans[row] = _merged([*spans[row], *zip(starts[own_hits].tolist(), stops[own_hits].tolist(), strict=True)])
                    held = {i for w in np.unique(found[own_hits]) for i in shared.value.items[shared.value.first[w]:shared.value.first[w + 1]]}
                    items[row] = sorted((held | set(items[row])) - {None})
                columns = list(batch.columns[:width])
                if cut and part + 1 == n_slices and any(spans):
                    own = [slice(a, b) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                    columns[at_text] = pa.array([_without_spans(text, s, words.starts[w], words.ends[w]) if s else text
                                                 for text, s, w in zip(columns[at_text].to_pylist(), spans, own, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(words.first), pa.int64()), pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans], span_type),
                                                  pa.array(items, pa.list_(pa.string()))], [f"c{i}" for i in range(width + 3)])

        docs = docs.mapInArrow(scan, schema)
        if part + 1 < n_slices:
            docs.write.parquet(path := work_path(spark, "benchmark-scan"))
            docs = spark.read.schema(schema).parquet(path)
    return docs.toDF(*names, *FOUND.names)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    found = scan_documents(docs, benchmark, length)
    plain = [f"c{i}" for i in range(len(found.columns))]
    clean = found.toDF(*plain).where(F.size(plain[-2]) == 0)
    return clean.select(*plain[:-3]).toDF(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` with benchmark passages deleted from the text, first word to last; all rows stay."""
    found = scan_documents(docs, benchmark, length, cut=True)
    plain = [f"c{i}" for i in range(len(found.columns))]
    return found.toDF(*plain).select(*plain[:-3]).toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many words lie in benchmark passages of ten words, and a digest of the items they come from."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.col("text").cast("string"))
    found = scan_documents(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
