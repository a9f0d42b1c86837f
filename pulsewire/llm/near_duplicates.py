"""Near-duplicate documents by one-permutation min-hashing.

A document is the set of its word shingles. One pass hashes each set into bins
and keeps the smallest hash of every bin; empty bins borrow from others in an
order of their own (optimal densification). Groups of bins, the bands, put
similar sets into the same buckets. Within a bucket, every member is compared
with the most central one only, so pairs grow with members, not with their
square. Members that then still share a bucket with another component meet by
their rarest shingles, which misses no link among them. Links are confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.llm.components import connected_components, saved
from pulsewire.llm.frequencies import frequency_classes, slots
from pulsewire.llm.words import hash_words, mix, shingle_sets, text_slices

BANDS, BAND_BINS = 24, 6
BINS = BANDS * BAND_BINS
PART_MEMBERS = 256  # larger buckets are compared in parts of about this size
_BORROW = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)  # for each bin, the order in which it asks the others
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def bin_minima(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """rows x BINS: the smallest hash of each bin of each set; sets must not be empty."""
    keys = rows * BINS + ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((mix(hashes), keys))
    first = order[np.append(True, keys[order][1:] != keys[order][:-1])] if len(order) else order
    minima = np.full((n_rows, BINS), _EMPTY)
    minima.reshape(-1)[keys[first]] = mix(hashes[first])
    row, gap = np.nonzero(minima == _EMPTY)
    full = minima != _EMPTY
    for turn in range(BINS):
        if not len(row):
            break
        source = _BORROW[gap, turn]
        found = full[row, source]
        minima[row[found], gap[found]] = minima[row[found], source[found]]
        row, gap = row[~found], gap[~found]
    return minima


def set_hashes(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """One hash for each whole set."""
    out = np.zeros(n_rows, np.uint64)
    np.add.at(out, rows, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
    return out.view(np.int64)


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, node, bands, sketch) of ``docs`` (doc_id, text).

    ``node`` is a hash of the whole set, null if it is empty; equal sets have
    equal nodes. ``sketch`` has one byte of each bin's minimum.
    """
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, hashes = shingle_sets(hash_words(part["text"]), shingle_words)
                counts = np.bincount(rows, minlength=part.num_rows)
                some = np.flatnonzero(counts)
                minima = bin_minima(np.searchsorted(some, rows), hashes, len(some))
                node = set_hashes(rows, hashes, part.num_rows)
                bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(some), 0)
                for k in range(BAND_BINS):
                    bands = mix(bands + minima[:, k::BAND_BINS] * np.uint64(2 * k + 3))
                at_full = np.full(part.num_rows, -1)
                at_full[some] = np.arange(len(some))
                take = pa.array(at_full, mask=at_full < 0)
                lists = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * BANDS, bands.reshape(-1).view(np.int64))
                sketches = pa.array([x.tobytes() for x in (minima >> np.uint64(56)).astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts, pa.int64()), pa.array(node, mask=counts == 0),
                                                  lists.take(take), sketches.take(take)], ["doc_id", "n_shingles", "node", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, node long, bands array<long>, sketch binary")


def _shingle_bytes(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(node, value) of ``docs`` (node, text): the sorted shingle hashes as bytes.

    Texts of another node are left out; they come with ids that several texts share.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, hashes = shingle_sets(hash_words(part["text"]), shingle_words)
                ends = np.searchsorted(rows, np.arange(part.num_rows + 1)) * 8
                data, own = hashes.tobytes(), set_hashes(rows, hashes, part.num_rows) == part["node"].to_numpy()
                sets = pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([part["node"], sets], ["node", "value"]).filter(pa.array(own))

    return docs.select("node", F.col("text").cast("string")).mapInArrow(cut, "node long, value binary")


def _alike(members: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of members and centres of a bucket whose sketches agree on ``least`` bins and whose components differ.

    ``members`` are (bucket, part, band, central, node, component, sketch, bands). Every
    part of a bucket has all of the bucket's centres. ``central`` has a bit for each band
    in which a centre is one, and is 0 for others; a pair comes from the first of
    these bands that the two share, not from each.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest, centres = None, []
        for batch in batches:
            bucket, part, band, central, node, component = (batch[c].to_numpy() for c in ("bucket", "part", "band", "central", "node", "component"))
            sketch = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(-1, BINS)
            buckets = batch["bands"].flatten().to_numpy().reshape(-1, BANDS)
            edges = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(part) != 0)) + 1
            pairs = [np.zeros((2, 0), np.int64)]
            for start, stop in zip([0, *edges], [*edges, len(node)], strict=True):
                if latest != (latest := (bucket[start], part[start])):
                    centres = []
                first = start + np.count_nonzero(central[start:stop])
                centres += [(node[i], component[i], band[i], central[i] >> np.arange(BANDS) & 1 == 1, buckets[i], sketch[i]) for i in range(start, first)]
                for centre, own, here, central_in, bands, bins in centres if first < stop else ():
                    near = np.flatnonzero((np.count_nonzero(sketch[first:stop] == bins, axis=1) >= least) & (component[first:stop] != own))
                    if len(near):
                        meeting = (buckets[first:stop][near] == bands) & central_in
                        near = near[~meeting[:, here] | (meeting.argmax(axis=1) == here)]
                        found = node[first:stop][near]
                        pairs.append(np.stack([np.minimum(found, centre), np.maximum(found, centre)]))
            a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    dealt = members.repartition("bucket", "part").sortWithinPartitions("bucket", "part", F.desc("central"))
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole ``sets`` (node, value) have a Jaccard similarity of ``percent`` or more."""
    def similar(x: bytes, y: bytes) -> bool:
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return False
        both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
        shared = np.count_nonzero(both[1:] == both[:-1])
        return 100 * shared >= percent * (len(both) - shared)

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [similar(x.as_py(), y.as_py()) for x, y in zip(batch["x"], batch["y"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    with_b = pairs.join(sets.select(F.col("node").alias("b"), F.col("value").alias("y")), "b")
    return with_b.join(sets.select(F.col("node").alias("a"), F.col("value").alias("x")), "a").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def _sharing_rare(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (node, component, value) of different components, with all that have a similarity of ``percent`` or more.

    In any order of all shingles, two sets that similar share one of their first
    few, the larger set looking somewhat further than the smaller. With rare
    shingles first, texts that only have a template in common do not meet.
    """
    classes = frequency_classes(members, lambda batch: (np.frombuffer(x.as_py(), np.uint64) for x in batch["value"]))

    def rarest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in batch["value"]]
            sizes = np.array([len(x) for x in sets], np.int64)
            firsts = np.minimum(sizes, sizes - -(-percent * sizes // 100) + 1)
            found = [x[np.argsort(classes[slots(x)], kind="stable")[:n]] for x, n in zip(sets, firsts, strict=True)]
            row = np.repeat(np.arange(len(sets)), firsts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(firsts) - firsts, firsts)
            columns = [np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64), batch["node"].to_numpy()[row], batch["component"].to_numpy()[row], sizes[row], place]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["shingle", "node", "component", "size", "place"])

    names = ["node", "component", "size", "place"]
    rare = saved(members.mapInArrow(rarest, "shingle long, node long, component long, size long, place long"), "rare-shingles")
    large, small = (rare.toDF("shingle", *[f"{x}_{c}" for c in names]) for x in "ab")
    small = small.where(F.col("b_place") * (100 + percent) <= F.col("b_size") * (100 - percent))
    # At the first shingle that two sets share, both have at least as many left as they share.
    left = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    near = left * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent
    ordered = F.struct("a_size", "a_node") > F.struct("b_size", "b_node")
    met = large.join(small, "shingle").where((F.col("a_component") != F.col("b_component")) & near & ordered)
    return met.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()


def _components(nodes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Components (node, component) of those of the distinct sets ``nodes`` that have a link."""
    members = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(members.join(sizes, "bucket"), "buckets")
    # A set that others were derived from shares the most buckets with them.
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    members = members.join(weights, "node").select("bucket", "band", "size", "node", "weight", F.col("node").alias("component"))
    sketches = saved(nodes.join(weights, "node", "left_semi").select("node", "sketch", "bands"), "sketches")
    sets = saved(_shingle_bytes(texts.join(weights, "node", "left_semi"), shingle_words), "shingles")
    share = percent / 100
    least = BINS * (share - 4.5 * (share * (1 - share) / BINS) ** 0.5)
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("weight"), "node", "band"))
    n_parts = F.floor(F.col("size") / PART_MEMBERS).cast("int") + 1
    columns = ["bucket", "part", "band", "central", "node", "component"]

    central = members.withColumn("rank", rank).where("rank = 1")
    central_in = central.groupBy("node").agg(F.sum(F.pow(F.lit(2), "band")).cast("int").alias("central"))
    central = central.join(central_in, "node").withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    others = members.withColumns({"central": F.lit(0), "part": F.pmod(F.hash("node"), n_parts)})
    pairs = _alike(central.select(columns).unionByName(others.select(columns)).join(sketches, "node"), least)
    links = saved(_linked(saved(pairs, "alike"), sets, percent), "found")
    components = connected_components(links)

    # A bucket whose members are all in one component has nothing more to tell.
    members = members.drop("component").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rest = members.join(split, "bucket", "left_semi").select("node", "component").distinct()
    rest = saved(rest.join(sets, "node"), "open-members")
    found = saved(_linked(saved(_sharing_rare(rest, percent), "alike"), sets, percent), "found")
    return connected_components(links.unionByName(found)) if found.limit(1).count() else components


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) linked by a Jaccard similarity of ``percent`` or more.

    Words are what white space separates, A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; one without words, or null, is linked
    with nothing. Returns one row per row: doc_id, n_shingles, component_id
    (the smallest doc_id of the group) and kept (it is that document). Rows
    that share a doc_id are compared each by its own text.

    Two sets whose similarity is just ``percent`` share a bucket with a
    probability above 0.9999 at 85 and 0.999 at 80. Members of a bucket are compared with
    its most central member; every link that is left in a bucket is then found
    by rare shingles.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = saved(sketch_documents(docs, shingle_words), "set-sketches")
    some = rows.where("node is not null")
    nodes = some.groupBy("node").agg(F.min("doc_id").alias("least_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    nodes = saved(nodes, "distinct-sets")
    texts = docs.join(nodes.select(F.col("least_id").alias("doc_id"), "node"), "doc_id").select("node", "text")
    components = _components(nodes, texts, shingle_words, percent)
    groups = nodes.select("node", "least_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = groups.join(least, "component").select("node", "component_id")
    found = rows.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    found = found.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest doc_id.

    Rows that repeat another's doc_id and text go too; rows without a doc_id stay.
    """
    kept = near_duplicates(docs, shingle_words, percent).where("kept").select("doc_id").distinct()
    one = docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return one.unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3, percent=85)
