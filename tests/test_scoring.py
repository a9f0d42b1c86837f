import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsewire.functions.scoring import Lexicon, account_size, add_polarity, sentiment_label
from pulsewire.operators.analytics import polarity_bins

# A small made-up lexicon for the tests; not fit for real analysis.
TEST_LEXICON = [
    ("good", "valence", 2.0), ("great", "valence", 3.0), ("love", "valence", 3.0), ("hope", "valence", 1.5),
    ("bad", "valence", -2.5), ("terrible", "valence", -3.0), ("awful", "valence", -2.0),
    ("fear", "valence", -2.0), ("crisis", "valence", -3.0), ("worthless", "valence", -2.0),
    ("very", "modifier", 0.293), ("slightly", "modifier", -0.293),
    ("not", "negator", None), ("never", "negator", None), ("isnt", "negator", None), ("dont", "negator", None),
]

SCORER_CASES = [
    ("is good", 0.4588), ("is bad", -0.5423), ("is very good", 0.5095), ("is not good", -0.3570),
    ("is GREAT", 0.6940), ("is terrible!!", -0.6792), ("is good but costs are awful", -0.4588),
    ("is on the agenda", 0.0), ("is slightly bad", -0.4951), ("brings hope and love", 0.7579),
    ("brings fear and crisis", -0.7906), ("isnt bad", 0.4310),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.from_table(spark.createDataFrame(TEST_LEXICON, "token string, kind string, weight double"))


def _score(spark, lexicon, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.polarity for r in add_polarity(df, "t", lexicon).orderBy("i").collect()]


def test_scorer_golden_cases(spark, lexicon):
    got = _score(spark, lexicon, [c[0] for c in SCORER_CASES])
    for (text, want), value in zip(SCORER_CASES, got):
        assert value == pytest.approx(want, abs=1e-6), text


def test_scorer_nulls_and_empties(spark, lexicon):
    assert _score(spark, lexicon, [None, "", "   ", "no hits here!"]) == [None, 0.0, 0.0, 0.0]


def test_scorer_all_caps_text_gets_no_caps_boost(spark, lexicon):
    assert _score(spark, lexicon, ["GOOD", "good"]) == _score(spark, lexicon, ["good", "good"])


def test_entries_without_weight_and_capitalised_entries(spark):
    # Made-up entries: a valence and a modifier with no weight, and a capitalised token.
    rows = [("good", "valence", 2.0), ("meh", "valence", None), ("absolutely", "modifier", None),
            ("Wonderful", "valence", 3.0)]
    lex = Lexicon.from_table(spark.createDataFrame(rows, "token string, kind string, weight double"))
    got = _score(spark, lex, ["absolutely good", "good", "meh", "so wonderful", "so great"])
    assert got[0] == got[1] == pytest.approx(0.4588, abs=1e-6)
    assert got[2] == 0.0 and got[4] == 0.0
    assert got[3] == pytest.approx(0.6124, abs=1e-6)


def test_large_lexicon_lookup_matches_dictionary(spark):
    # A rule-built lexicon of 5,000 invented tokens, valence from the index.
    rows = [(f"w{i:04d}x", "valence", float((i % 7) - 3) or 0.5) for i in range(5000)]
    lex = Lexicon.from_table(spark.createDataFrame(rows, "token string, kind string, weight double"))
    weights = {t: w for t, _, w in rows}
    probe = [f"w{i:04d}x" for i in range(0, 5000, 37)] + ["missing", "w9999x"]
    df = spark.createDataFrame([(p,) for p in probe], "t string")
    got = {r.t: r.w for r in df.select("t", lex.lookup(F.col("t")).getField("weight").alias("w")).collect()}
    assert got == {p: weights.get(p) for p in probe}


def test_a_lexicon_may_be_large(spark):
    table = spark.range(210_000).select(F.format_string("t%d", "id").alias("token"), F.lit("valence").alias("kind"), (F.col("id") % 4).cast("double").alias("weight"))
    low, high = _score(spark, Lexicon.from_table(table), ["t0 t209996", "t3 t209999"])
    assert low == 0 and high == pytest.approx(6 / (36 + 15) ** 0.5, abs=1e-4)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["good", "BAD", "not", "very", "but", "crisis", "hope!", "the", "GREAT!!", "x"]),
                min_size=0, max_size=30))
def test_polarity_stays_in_range(spark, lexicon, words):
    value = _score(spark, lexicon, [" ".join(words)])[0]
    assert -1.0 <= value <= 1.0


def test_label_boundaries(spark):
    values = [-1.0, -0.05, -0.0499, 0.0, 0.0499, 0.05, 1.0, float("nan"), None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, p double")
    got = [r.s for r in df.select("i", sentiment_label("p").alias("s")).orderBy("i").collect()]
    assert got == ["Negative", "Negative", "Neutral", "Neutral", "Neutral", "Positive", "Positive", "Positive", None]


def test_float_labels_use_the_32_bit_value(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,)], "p float")
    got = [r.s for r in df.select(sentiment_label("p").alias("s")).collect()]
    assert got == ["Positive", "Negative"]


def test_account_size_boundaries(spark):
    values = [-1, 0, 99, 100, 999, 1000, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, f int")
    got = [r.a for r in df.select("i", account_size("f").alias("a")).orderBy("i").collect()]
    assert got == ["small", "small", "small", "medium", "medium", "big", "big"]


def test_polarity_bins(spark):
    values = [-1.0, -0.9, 0.0, 0.7, 1.0, 0.09999, -0.95]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, p double")
    got = [r.b for r in df.select("i", polarity_bins(F.col("p")).alias("b")).orderBy("i").collect()]
    assert got == [0, 1, 10, 17, 19, 11, 0]
    assert not math.isnan(got[0])
