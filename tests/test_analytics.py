import random

import pytest

from pulsewire.operators import analytics
from pulsewire.schemas import STORE_SCHEMA


def _store(spark, rows):
    """rows: (sentiment, polarity[, user_follower]) made up for the test."""
    full = []
    for i, r in enumerate(rows):
        sentiment, polarity = r[0], r[1]
        followers = r[2] if len(r) > 2 else 10
        full.append((f"{i:024x}", "u", "2026-03-02T10:00:00.000Z", "t", str(i), "Null", "n", "a",
                     followers, 1, 2, "t", polarity, sentiment))
    return spark.createDataFrame(full, STORE_SCHEMA)


STATS = [("Positive", p) for p in (0.1, 0.2, 0.2, 0.3, 0.3, 0.95)] + \
        [("Negative", p) for p in (-0.8, -0.6, -0.4, -0.2)] + [("Neutral", 0.0)]


def test_box_linear(spark):
    box = {r.sentiment: r for r in analytics.polarity_box(_store(spark, STATS)).collect()}
    pos, neg, neu = box["Positive"], box["Negative"], box["Neutral"]
    assert (pos.n, pos.q1, pos.median, pos.q3) == (6, pytest.approx(0.2), pytest.approx(0.25), pytest.approx(0.3))
    assert (pos.lower_whisker, pos.upper_whisker) == (pytest.approx(0.1), pytest.approx(0.3))
    assert (neg.q1, neg.median, neg.q3) == (pytest.approx(-0.65), pytest.approx(-0.5), pytest.approx(-0.35))
    assert (neg.lower_whisker, neg.upper_whisker) == (pytest.approx(-0.8), pytest.approx(-0.2))
    assert (neu.n, neu.q1, neu.median, neu.q3, neu.lower_whisker, neu.upper_whisker) == (1, 0, 0, 0, 0, 0)


def test_box_hazen(spark):
    box = {r.sentiment: r for r in analytics.polarity_box(_store(spark, STATS), "hazen").collect()}
    neg = box["Negative"]
    assert (neg.q1, neg.median, neg.q3) == (pytest.approx(-0.7), pytest.approx(-0.5), pytest.approx(-0.3))


def test_outliers(spark):
    out = analytics.polarity_outliers(_store(spark, STATS)).collect()
    assert [(r.sentiment, r.polarity) for r in out] == [("Positive", 0.95)]


def test_describe(spark):
    rows = STATS + [("Neutral", None, None)]
    desc = {(r.sentiment, r.metric): r for r in analytics.describe_by_sentiment(_store(spark, rows)).collect()}
    assert len(desc) == 12
    pos = desc[("Positive", "polarity")]
    assert pos["count"] == 6 and pos.mean == pytest.approx(0.341667, abs=1e-6)
    assert pos.std == pytest.approx(0.307273, abs=1e-6)
    assert (pos.p25, pos.p50, pos.p75) == (pytest.approx(0.2), pytest.approx(0.25), pytest.approx(0.3))
    neu = desc[("Neutral", "polarity")]
    assert neu["count"] == 1 and neu.std is None
    approx = {(r.sentiment, r.metric): r for r in
              analytics.describe_by_sentiment_approx(_store(spark, rows)).collect()}
    assert approx[("Positive", "polarity")]["count"] == 6


def test_describe_empty_metric(spark):
    rows = [("Neutral", 0.0, None)]
    desc = {(r.sentiment, r.metric): r for r in analytics.describe_by_sentiment(_store(spark, rows)).collect()}
    empty = desc[("Neutral", "user_follower")]
    assert empty["count"] == 0 and empty.mean is None and empty.p50 is None


def test_counts_share_and_sizes(spark):
    rows = [("Positive", 0.5, 5), ("Positive", 0.5, 500), ("Negative", -0.5, None), (None, 0.0, 1),
            ("positive", 0.2, 2000)]
    store = _store(spark, rows)
    assert analytics.post_count(store).first().nb_tweet == 5
    counts = {r.sentiment: r.nb_sentiment for r in analytics.sentiment_counts(store).collect()}
    assert counts == {"Positive": 2, "Negative": 1, "positive": 1}
    share = {r.sentiment: r.percent for r in analytics.sentiment_share(store).collect()}
    assert sum(share.values()) == pytest.approx(100.0)
    cells = {(r.sentiment, r.account_size): r.nb_tweet for r in analytics.sentiment_by_account_size(store).collect()}
    assert cells == {("Positive", "small"): 1, ("Positive", "medium"): 1, ("Negative", "big"): 1,
                     ("positive", "big"): 1}


def test_empty_store(spark):
    empty = spark.createDataFrame([], STORE_SCHEMA)
    assert analytics.post_count(empty).first().nb_tweet == 0
    assert analytics.sentiment_counts(empty).count() == 0
    assert analytics.polarity_histogram(empty).count() == 0
    assert analytics.load_snapshot(empty).count() == 0


def test_histogram_sums_to_rows(spark):
    rows = [("Positive", p / 100.0) for p in range(-100, 101)] + [("Neutral", float("nan")), ("Neutral", None)]
    hist = analytics.polarity_histogram(_store(spark, rows)).collect()
    assert sum(r.nb_tweet for r in hist) == 201
    assert {r.bin for r in hist} == set(range(20))
    first = min(hist, key=lambda r: r.bin)
    assert (first.lo, first.hi) == (pytest.approx(-1.0), pytest.approx(-0.9))


def test_latest_and_newest(spark):
    store = _store(spark, [("Positive", 0.1)] * 50)
    latest = analytics.latest_posts(store).orderBy("rank").collect()
    assert [r.rank for r in latest] == list(range(1, 51))
    assert [r._id for r in latest] == sorted((r._id for r in latest), reverse=True)
    newest = analytics.newest_posts(store, 7).orderBy("rank").collect()
    assert [r._id for r in newest] == [r._id for r in latest[:7]]


def test_hourly_polarity_parses_both_formats(spark):
    full = [("a", "2026-03-02T10:15:00.000Z", 0.5, "Positive"), ("b", "2026-03-02 10:45:00", -0.5, "Negative"),
            ("c", "not a time", 0.1, "Neutral"), ("d", None, 0.1, "Neutral"),
            ("e", "2026-03-02T11:00:00.000+01:00", 0.0, "Neutral")]
    rows = [(i, "u", c, "t", i, "Null", "n", "a", 1, 1, 1, "t", p, lab) for i, c, p, lab in full]
    hourly = analytics.hourly_polarity(spark.createDataFrame(rows, STORE_SCHEMA)).collect()
    by_hour = {r.hour.strftime("%H"): r for r in hourly}
    assert set(by_hour) == {"10"}
    assert by_hour["10"].n == 3 and by_hour["10"].n_neutral == 1


def test_dedupe_is_idempotent(spark):
    base = ("u", "c", "t", "1", "Null", "n", "a", None, 1, 2, "t", 0.5, "Positive")
    rows = [("b", *base), ("a", *base), ("c", "u", "c", "t", "1", "Null", "n", "a", 5, 1, 2, "t", 0.5, "Positive")]
    store = spark.createDataFrame(rows, STORE_SCHEMA)
    once = analytics.dedupe_documents(store)
    assert sorted(r._id for r in once.collect()) == ["a", "c"]
    assert sorted(r._id for r in analytics.dedupe_documents(once).collect()) == ["a", "c"]


def test_exact_quantiles_across_many_partitions(spark):
    # Rule-built values: three groups of very different sizes, one of them
    # spread over many sorted partitions, checked against numpy.
    import numpy as np

    rows = [("a", float(i % 997) / 7.0) for i in range(20_000)] + [("b", float(i)) for i in range(5)] + [("c", 2.5)]
    frame = spark.createDataFrame(rows, "g string, x double").repartition(16)
    counts = analytics.value_counts(frame, ["g"], "x")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.g: r for r in analytics.exact_quantiles(counts, ["g"], "x", {"q1": 0.25, "q3": 0.75}).collect()}
        spread = counts.orderBy("g", "x").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert spread > 2
    for g in ("a", "b", "c"):
        xs = np.array([x for k, x in rows if k == g])
        assert got[g].n == len(xs)
        assert got[g].q1 == pytest.approx(np.percentile(xs, 25), abs=1e-9)
        assert got[g].q3 == pytest.approx(np.percentile(xs, 75), abs=1e-9)


def test_author_alias_is_the_latest_known(spark):
    # Made-up documents of one author: the newest has no alias, two share an _id.
    def doc(_id, alias, sentiment):
        return (_id, "u1", "2026-03-02T10:00:00.000Z", "t", "1", None, "n", alias, 5, 1, 2, "t", 0.1, sentiment)

    rows = [doc("0003", None, "Positive"), doc("0002", "old", "Negative"), doc("0002", "older", "Neutral"),
            doc("0001", "first", "Positive")]
    got = analytics.author_sentiment(spark.createDataFrame(rows, STORE_SCHEMA)).collect()
    assert len(got) == 1
    assert (got[0].user_alias, got[0].n_posts, got[0].n_positive) == ("older", 4, 2)
