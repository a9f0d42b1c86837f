import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewire.llm import hard_negatives as h


def expected(rows, anchors, least_percent=80):
    out = []
    for anchor, label, vector in anchors:
        scored = [(-sum(x * y for x, y in zip(vector, v, strict=True)), i, other == label) for i, other, v in rows if i != anchor and len(v) == len(vector)]
        scored.sort()
        for s, positive, _ in [x for x in scored if x[2]][:5]:
            window = [x for x in scored if not x[2] and least_percent * -s <= 100 * -x[0] <= 100 * -s]
            out += [(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(window[:5], 1)]
    return sorted(out)


def answer(spark, rows, anchors):
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(3)
    asked = spark.createDataFrame(anchors, "vec_id long, label int, vector array<long>")
    return sorted(map(tuple, h.hard_negatives(frame, asked).collect()))


@pytest.mark.parametrize("spread", [2, 60, 100_000_000])
def test_equals_brute_force(spark, spread):
    r = random.Random(spread)
    centres = [[r.randint(-spread * 3, spread * 3) for _ in range(6)] for _ in range(8)]
    rows = [(i, r.choice([0, 0, 0, 1, 2]), [x + r.randint(-spread, spread) for x in r.choice(centres)]) for i in range(1500)]
    rows += [(i, 1, [0] * 6) for i in range(1500, 1520)] + [(2000 + i, i % 2, [5, 6]) for i in range(9)]
    anchors = rows[:1480:37] + rows[-25:]
    assert answer(spark, rows, anchors) == expected(rows, anchors)


def test_best_rows_are_kept_from_block_to_block(spark):
    r = random.Random(1)
    rows = [(i, i % 3, [r.randint(-9, 9) for _ in range(8)]) for i in range(800)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").coalesce(1)
    index = h.build_index(frame, 8 * 50)
    assert index.count() == 16
    everything = F.array(F.struct(F.lit(-1000).cast("long").alias("low"), F.lit(1000).cast("long").alias("high")))
    asked = h.query_blocks(frame.where("vec_id < 40").select("vec_id", F.col("label").cast("long"), "vector", everything.alias("windows")))
    got = sorted((x.query_id, x["rank"], x.vec_id, x.score) for x in h.search(index, asked, False, 3).collect())
    want = []
    for i, label, v in rows[:40]:
        best = sorted((-sum(map(int.__mul__, v, w)), j) for j, other, w in rows if other != label)[:3]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert got == want


def test_empty_and_short_vectors(spark):
    rows = [(1, 0, []), (2, 0, []), (3, 1, []), (4, 0, [7]), (5, 0, [3]), (6, 1, [2]), (7, 1, [3])]
    assert answer(spark, rows, rows) == expected(rows, rows)
    assert answer(spark, [], []) == [] and answer(spark, rows, []) == []


def test_cells_come_in_order_of_their_bounds():
    r = np.random.default_rng(3)
    a, b = r.normal(size=7), r.normal(size=5)
    found = list(h.cells_by_bound(a, b))
    assert sorted((i, j) for _, i, j in found) == [(i, j) for i in range(7) for j in range(5)]
    assert [x for x, _, _ in found] == sorted((float(x + y) for x in a for y in b), reverse=True)


def test_rows_of_a_block_are_ranked_in_few_steps():
    r = np.random.default_rng(5)
    vectors, low, high = r.integers(-99, 99, (4096, 6)), np.array([[-1 << 62]] * 3), np.array([[1 << 62]] * 3)
    block = {"ids": np.arange(4096), "labels": np.zeros(4096, np.int64), "vectors": vectors, "starts": np.arange(0, 4097, 64), "centres": np.zeros((8, 6)), "radii": np.full((2, 8), 1e6)}
    best, steps = h.Best(low, high, 5), []
    add = best.add
    best.add = lambda *x: steps.append(x) or add(*x)
    h.search_block(block, np.arange(3), np.zeros(3, np.int64), vectors[:3], best, True)
    assert len(steps) <= 3 * 5
    for i, scores in enumerate(vectors[:3] @ vectors.T):
        assert best.ids[i, 0].tolist() == sorted(set(range(4096)) - {i}, key=lambda j: (-scores[j], j))[:5]
