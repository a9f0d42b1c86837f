import math
from collections import Counter

import pytest

from pulsewire.operators import terms
from pulsewire.schemas import STORE_SCHEMA


def _store(spark, texts):
    rows = [(f"{i:024x}", "u", "c", t, str(i), "Null", "n", "a", 1, 1, 1, t, 0.0, "Neutral")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def test_counts_and_folding(spark):
    store = _store(spark, ["The Storm and the storms", "Storm glass", "amp dont"])
    stops = ["the", "and"]
    counts = {r.term: r.n for r in terms.term_counts(store, stops).collect()}
    assert counts == {"storm": 2, "storms": 1, "glass": 1, "amp": 1, "dont": 1}
    folded = {r.term: r.n for r in terms.folded_terms(store, stops).collect()}
    assert folded == {"Storm": 3, "glass": 1, "amp": 1, "dont": 1}


def test_folding_keeps_ss_and_ties_to_smaller_spelling(spark):
    store = _store(spark, ["glass glas Bus bus buss", "Cat cat cats"])
    folded = {r.term: r.n for r in terms.folded_terms(store, []).collect()}
    assert folded == {"glas": 1, "glass": 1, "Bus": 2, "buss": 1, "Cat": 3}


# A made-up corpus in which 'carbon tax' is a strong collocation.
CORPUS = ["carbon tax now", "the carbon tax plan", "carbon tax and more", "new carbon tax", "tax cuts",
          "carbon capture", "plan the plan"] * 12


def _brute_force_pairs(texts, stops):
    import re

    counts, pairs = Counter(), Counter()
    for t in texts:
        toks = [re.sub(r"'[sS]$", "", x).lower() for x in re.findall(r"[\w][\w']*", t)]
        toks = [x for x in toks if not x.isdigit()]
        counts.update(x for x in toks if x not in stops)
        pairs.update((a, b) for a, b in zip(toks, toks[1:]) if a not in stops and b not in stops)
    total = sum(counts.values())

    def ll(k, m, x):
        return k * math.log(max(x, 1e-10)) + (m - k) * math.log(max(1 - x, 1e-10))

    scores = {}
    for (a, b), c12 in pairs.items():
        c1, c2 = counts[a], counts[b]
        if total <= c1 or total <= c2:
            s = 0.0
        else:
            p, p1, p2 = c2 / total, c12 / c1, (c2 - c12) / (total - c1)
            s = -2 * (ll(c12, c1, p) + ll(c2 - c12, total - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, total - c1, p2))
        scores[(a, b)] = (c12, s)
    return counts, scores


def test_collocations_and_top_terms_against_brute_force(spark):
    stops = ["the", "and"]
    store = _store(spark, CORPUS)
    counts, scores = _brute_force_pairs(CORPUS, set(stops))
    got = {(r.w1, r.w2): (r.n, r.score) for r in terms.collocations(store, stops, threshold=30).collect()}
    want = {k: v for k, v in scores.items() if v[1] > 30}
    assert set(got) == set(want) and ("carbon", "tax") in got
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], rel=1e-9)
    remaining = Counter(counts)
    for (a, b), (c12, _) in want.items():
        remaining[a] -= c12
        remaining[b] -= c12
    cand = {t: n for t, n in remaining.items() if n > 0}
    cand.update({f"{a} {b}": c12 for (a, b), (c12, _) in want.items()})
    expected = sorted(cand.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    top = terms.top_terms(store, stops, k=5).orderBy("rank").collect()
    assert [(r.term, r.n) for r in top] == expected
    assert top[0].weight == 1.0 and [r.rank for r in top] == [1, 2, 3, 4, 5]


def test_approximate_heavy_hitters_meet_their_bounds(spark, data_root):
    from pulsewire.sources.tables import read_table

    store = read_table(spark, f"{data_root}/sf0.01", "post_store").repartition(6)
    stops = terms.load_stop_words(read_table(spark, f"{data_root}/sf0.01", "stop_words"))
    exact = {r.term: r.n for r in terms.term_counts(store, stops).collect()}
    total = sum(exact.values())
    k = 50
    approx = {r.term: r.n for r in terms.top_terms_approx(store, stops, k=k).collect()}
    assert len(approx) <= k
    for term, n in approx.items():
        assert abs(exact[term] - n) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for term, n in exact.items():
        if n > kth + 0.002 * total:
            assert term in approx
