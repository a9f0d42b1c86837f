import pytest
from pyspark.sql import functions as F

from pulsewire.functions import text as tx

# Input and expected cleaned text; spaces matter.
CLEANER_CASES = [
    ("RT @eco_fan: Great news! https://t.co/x1 #COP27", " Great news!  "),
    ("See bit.ly/abc today", "See  today"),
    ("See bitXly/abc today", "See  today"),
    ("Use http today", "Use http today"),
    ("nice plan", "ce pla"),
    ("kill", ""),
    ("A plan.", "A plan"),
    ("A plan http://x", "A plan "),
    ("[link] Story", " Story"),
    ("Hi @a @ab @_ab @1ab", "Hi a  ab ab"),
    ("Mail bob@example.com", "Mail bobcom"),
    ("START @bob go", "STA go"),
    ("Don't stop :) well-made", "Dont stop  wellmade"),
    ("Oil &amp; gas?", "Oil amp gas"),
    ("A\\b! #", "A\\b! #"),
    ("Château • café", "Chteau  café"),
    ("CO2 up 1.5%", "CO up "),
    ("#2030goals #2030 #a1", " # #a"),
    ("#climate,great day", " day"),
    ("#écologie #café", "#écologie é"),
    ("Go http://x\u00a0home", "Go \u00a0home"),
    ("Don’t 🌍\nstop", "Don’t 🌍\nstop"),
    ("", ""),
    (None, "None"),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r.o for r in df.select("i", fn(F.col("t")).alias("o")).orderBy("i").collect()]


def test_cleaner_golden_cases(spark):
    got = _apply(spark, tx.clean_text, [c[0] for c in CLEANER_CASES])
    assert got == [c[1] for c in CLEANER_CASES]


def test_cleaner_is_not_idempotent(spark):
    once = _apply(spark, tx.clean_text, ["A plan."])
    twice = _apply(spark, tx.clean_text, once)
    assert once == ["A plan"] and twice == ["A pla"]


def test_marker_only_keeps_real_letters(spark):
    got = _apply(spark, lambda c: tx.clean_text(c, marker_only=True), ["kill", "nice plan", "[link] Story", None])
    assert got == ["kill", "nice plan", " Story", "None"]


@pytest.mark.parametrize("fn, cases", [
    (tx.strip_urls, [("a http://x b", "a  b"), ("Use http today", "Use http today"), ("HTTP://x", "HTTP://x"),
                     ("x https://t.co/a　y", "x 　y"), (None, None)]),
    (tx.strip_short_links, [("bit-ly/x y", " y"), ("bit\nly/x", "bit\nly/x"), ("bit.ly/", "bit.ly/")]),
    (tx.trim_link_marker, [("kill", ""), ("nice plan", "ce pla"), ("[link] a", " a"), ("Link", "L"),
                           (" kill ", " kill ")]),
    (tx.strip_retweets, [("RT @ab: x", ": x"), ("RT @a x", "RT @a x"), ("rt @abc", "rt @abc"),
                         ("RT @abc!", "!")]),
    (tx.strip_mentions, [("x1@example.org", "x1.org"), ("@a", "@a"), ("@abé", "é"), ("@ab-c_d9 z", " z")]),
    (tx.strip_punctuation, [("a!#\\b", "a!#\\b"), ("’…Â", "’…Â"), ("â•\"$%&'()*+,-./:;<=>?@[]^_`{|}~", "")]),
    (tx.strip_digits, [("a1b22", "ab"), ("٣ ３", "٣ ３")]),
    (tx.strip_hashtags, [("#a #2030 #écologie #COP31", "#a #2030 #écologie "), ("#ab-cd!", "!")]),
])
def test_each_step(spark, fn, cases):
    assert _apply(spark, fn, [c[0] for c in cases]) == [c[1] for c in cases]


def test_steps_never_lengthen(spark):
    texts = [c[0] for c in CLEANER_CASES if c[0] is not None]
    for fn in (tx.strip_urls, tx.strip_short_links, tx.trim_link_marker, tx.strip_retweets, tx.strip_mentions,
               tx.strip_punctuation, tx.strip_digits, tx.strip_hashtags):
        for before, after in zip(texts, _apply(spark, fn, texts)):
            assert len(after) <= len(before)


def test_term_tokens_example(spark):
    df = spark.createDataFrame([("Don't STOP the Storm's 2030 plan",), (None,), ("",)], "t string")
    got = [r.x for r in df.select(tx.drop_stop_words(tx.term_tokens(F.col("t")), ["the"]).alias("x")).collect()]
    assert got == [["Don't", "STOP", "Storm", "plan"], [], []]


def test_whole_word_matching(spark):
    pattern = tx.whole_word_pattern(["climate", "ActNow"])
    texts = ["CLIMATE!", "#ActNow", "#Climate", "climate-change", "climates", "ClimateCrisis2", "actnow", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(F.col("t").rlike(pattern).alias("m")).collect()]
    assert got == [True, True, True, True, False, False, True, None]


def test_word_set_membership_matches_python(spark):
    from pulsewire.functions.lookup import WordSet

    # Rule-built word list of 3,000 invented words.
    words = {f"stop{i:04d}" for i in range(0, 6000, 2)}
    ws = WordSet(words, spark)
    probe = [f"stop{i:04d}" for i in range(0, 6000, 7)] + ["", "STOP0000"]
    df = spark.createDataFrame([(p,) for p in probe], "t string")
    got = {r.t: r.m for r in df.select("t", ws.contains(F.col("t")).alias("m")).collect()}
    assert got == {p: p in words for p in probe}
