import math
import random
import re
from collections import Counter

import pytest

from pulsewire.llm import language_model as lm


def expected(texts, order):
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")) for t in texts]
    grams = lambda w: Counter(tuple(w[i:i + n]) for n in range(order + 1) for i in range(len(w) - n + (n > 0)))
    own = [grams(w) for w in words]
    total = sum(own, Counter())
    out = []
    for w, mine in zip(words, own, strict=True):
        count, score = lambda g, mine=mine: total[g] - mine[g], 0.0
        for i in range(len(w)):
            n = longest = min(i + 1, order)
            while n and not count(tuple(w[i - n + 1:i + 1])):
                n -= 1
            share = count(tuple(w[i - n + 1:i + 1])) / count(tuple(w[i - n + 1:i])) if n else 1 / max(count(()), 1)
            score += math.log10(0.4 ** (longest - n) * share)
        out.append((len(w), score))
    return out


@pytest.mark.parametrize("order,block_bytes", [(1, 1 << 20), (2, 500), (3, 2000)])
def test_scores_equal_brute_force(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(lm, "BLOCK_BYTES", block_bytes)
    r = random.Random(order)
    texts = [" ".join(r.choices("the The a of cat sat on mat été x1 rare".split() + [f"w{i}"], k=r.randint(0, 60))) for i in range(80)]
    texts += [None, "", " \n", "alone", texts[3], texts[3], "the " * 3000, "y" * 5000]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    got = {x.doc_id: x for x in lm.backoff_scores(frame, order).collect()}
    assert len(got) == len(texts)
    for i, (n, score) in enumerate(expected(texts, order)):
        assert got[i].n_words == n and got[i].log10_score == pytest.approx(score)
        assert got[i].mean_log10 == (pytest.approx(score / n) if n else None)


def test_few_rows(spark):
    schema = "doc_id long, text string"
    assert lm.backoff_scores(spark.createDataFrame([], schema)).count() == 0
    assert [tuple(x) for x in lm.backoff_scores(spark.createDataFrame([(None, None)], schema)).collect()] == [(None, 0, 0.0, None)]


def test_documents_are_scored_with_trigrams(spark, scratch):
    texts = ["a b c", "a b d", "x b c", "x b d", "a b c"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {x.doc_id: x.log10_score for x in lm.document_scores(spark, scratch).collect()}
    assert got == {i: pytest.approx(score) for i, (_, score) in enumerate(expected(texts, 3))}


def test_copies_are_well_predicted(spark, data_root):
    got = lm.document_scores(spark, f"{data_root}/sf0.01").collect()
    docs = {x.doc_id: x.text for x in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    times = Counter(docs.values())
    mean = lambda rows: sum(x.mean_log10 for x in rows) / len(rows)
    long = [x for x in got if x.n_words > 20]
    assert len(got) == len(docs)
    assert mean([x for x in long if times[docs[x.doc_id]] > 1]) > mean([x for x in long if times[docs[x.doc_id]] == 1]) + 0.5
