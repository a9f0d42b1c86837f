import datetime as dt
import math

import pytest

from pulsewire.operators import opinions
from pulsewire.schemas import STORE_SCHEMA


def store(spark, rows):
    return spark.createDataFrame([[{"_id": str(i), **r}.get(f.name) for f in STORE_SCHEMA.fields] for i, r in enumerate(rows)], STORE_SCHEMA)


def test_opinion_changes(spark):
    post = lambda user, day, polarity: {"user_id": user, "created_at": day, "polarity": polarity}
    rows = [post("a", "2026-03-02T00:00:00Z", 0.5), post("a", "2026-03-08T23:59:59Z", -0.5),  # neutral on the whole
            post("a", "2026-03-09T00:00:00Z", -0.05), post("b", "2026-03-03", 0.05), post("b", "2026-03-24", 0.9),
            post("c", "2026-03-09T01:00:00+02:00", math.nan), post(None, "2026-03-03", 1.0), post("d", "soon", 1.0), post("d", None, 1.0)]
    got = {tuple(r) for r in opinions.opinion_changes(store(spark, rows)).collect()}
    first, second, fourth = (dt.date(2026, 3, d) for d in (2, 9, 23))
    assert got == {(first, "Absent", "Neutral", 2), (first, "Absent", "Positive", 1), (second, "Neutral", "Negative", 1), (second, "Positive", "Absent", 1),
                   (second, "Neutral", "Absent", 1), (fourth, "Absent", "Positive", 1)}
    assert opinions.opinion_changes(store(spark, [])).count() == 0


def test_distinctive_terms(spark):
    rows = [{"sentiment": s, "processed_text": t} for s, t in
            [("Positive", "Sun sun wind"), ("Positive", "SUN the"), ("Negative", "coal wind"), ("Neutral", None), ("Neutral", ""), (None, "sun")]]
    got = {(r.sentiment, r.term): r for r in opinions.distinctive_terms(store(spark, rows), ["the"]).collect()}
    assert {k: (r.n, r.n_elsewhere) for k, r in got.items()} == {
        ("Positive", "sun"): (2, 1), ("Positive", "wind"): (1, 1), ("Negative", "coal"): (1, 0), ("Negative", "wind"): (1, 1)}
    want = math.log(2.5 * 3.5 / (0.5 * 1.5)) / math.sqrt(1 / 2.5 + 1 / 0.5 + 1 / 1.5 + 1 / 3.5)
    assert got["Positive", "sun"].score == pytest.approx(want)
    assert opinions.distinctive_terms(store(spark, []), []).count() == 0
