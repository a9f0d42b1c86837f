import math
import random
import re

import numpy as np
import pytest

from pulsewire.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(docs, items, k=10):
    counts = []
    for i, text in docs:
        own = {}
        for t in terms(text):
            own[t] = own.get(t, 0) + 1
        counts.append((i, own, sum(own.values())))
    n_docs, total = sum(1 for _, _, n in counts if n), sum(n for _, _, n in counts)
    df = {}
    for _, own, _ in counts:
        for t in own:
            df[t] = df.get(t, 0) + 1
    wanted = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms(text))
    out = []
    for item, asked in wanted.items():
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in asked if t in df}
        found = []
        for i, own, n in counts:
            m = 10 + 90 * n * n_docs // total if total else 0
            score = sum(w * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t, w in weights.items() if t in own)
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def answer(spark, docs, items, shard_bytes=16 << 20, **options):
    frame = spark.createDataFrame(docs, "doc_id long, text string, score int").coalesce(2)
    asked = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, ls.search(ls.build_index(frame, shard_bytes), asked, **options).collect()), key=str)


@pytest.mark.parametrize("shard_bytes, max_terms", [(1 << 24, 1 << 18), (1, 20)])
def test_equals_brute_force(spark, shard_bytes, max_terms):
    r = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    weights = [1 / (i + 1) for i in range(3000)]
    docs = [(i, " ".join(r.choices(words, weights, k=r.choice([1, 3, 30, 30, 200])))) for i in range(3000)]
    docs += [(9000, "w5 " * 70_000), (9001, None), (9002, ""), (9003, "\0W7\0é w7"), (9004, "--"), (9005, "w9"), (9006, "w9")]
    items = [(i, " ".join(r.choices(words, weights, k=r.choice([1, 4, 40])))) for i in range(40)]
    items += [(50, None), (51, "unheard"), (52, ""), (53, "w9"), (54, "W1 w1"), (54, "w2"), (None, "w3"), (55, "É w7")]
    r.shuffle(docs)
    rows = [(i, t, 1) for i, t in docs]
    assert answer(spark, rows, items, shard_bytes, max_terms=max_terms) == expected(docs, items)


def test_no_documents_or_no_items(spark):
    assert answer(spark, [], [(1, "a")]) == [] and answer(spark, [(1, "a", 0)], []) == []
    assert answer(spark, [(1, None, 0)], [(1, "a")]) == []


def test_blocks_keep_their_postings():
    r = np.random.default_rng(2)
    holders = np.array([1, 127, 128, 129, 1000])
    rows = np.concatenate([np.sort(r.choice(70_000 if n < 1000 else 1500, n, replace=False)) for n in holders])
    counts = np.where(r.random(len(rows)) < 0.001, 300_000, r.integers(1, 9, len(rows)))
    begin = np.cumsum(holders) - holders
    starts = np.concatenate([np.arange(b, b + n, ls.BLOCK) for b, n in zip(begin, holders, strict=True)])
    first, last, most, packed = ls._pack(rows, counts, starts)
    values = {"terms": np.arange(5), "holders": holders, "first": first, "last": last, "most": most, "bytes": packed, "doc_ids": rows, "lengths": rows}
    shard = ls.Shard({name: x.astype(ls._PACKED[name]).tobytes() for name, x in values.items()})
    for term in range(5):
        got = shard.postings(np.arange(shard.first_block[term], shard.first_block[term] + shard.n_blocks[term]))
        order = np.argsort(got[0])
        assert (got[0][order] == rows[begin[term]:begin[term] + holders[term]]).all()
        assert (got[1][order] == counts[begin[term]:begin[term] + holders[term]]).all()


def test_query_over_tables(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs, items = ([tuple(x) for x in spark.read.parquet(f"{root}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, ls.ranked_documents(spark, root).collect()), key=str) == expected(docs, items)
