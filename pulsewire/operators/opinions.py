"""What moves opinion: accounts that change their minds, and the words that set the labels apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.functions.lookup import WordSet
from pulsewire.functions.parsing import utc_instant
from pulsewire.functions.text import drop_stop_words, term_tokens
from pulsewire.operators.terms import TOKENIZE_TERMS_SQL


def opinion_changes(store: DataFrame) -> DataFrame:
    """(week, stance_before, stance, n_accounts): how many accounts held which opinion in a week and in the one before.

    A week is named by its Monday (UTC). An account's stance is 'Negative',
    'Neutral' or 'Positive' by the mean polarity of its documents of the week,
    with the bounds of the stored labels, and 'Absent' if it has none; accounts
    absent in both weeks don't count. Weeks without any document are left out,
    as are documents without an author or a readable created_at. An account
    whose documents have no polarity is neutral.
    """
    day = F.floor(F.unix_seconds(utc_instant(F.col("created_at"))) / 86_400).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day - 4, F.lit(7)))  # day 4 of the epoch was a Monday
    polarity = F.coalesce(F.avg(F.when(~F.isnan("polarity"), F.col("polarity"))), F.lit(0.0))
    posted = store.select("user_id", monday.alias("week"), "polarity").where("user_id is not null and week is not null")
    stances = posted.groupBy("user_id", "week").agg(polarity.alias("mean")).select(
        "user_id", "week", F.when(F.col("mean") <= -0.05, "Negative").when(F.col("mean") < 0.05, "Neutral").otherwise("Positive").alias("stance"))
    weeks, following, absent = Window.partitionBy("user_id").orderBy("week"), F.date_add("week", 7), F.lit("Absent")
    before = F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag("stance").over(weeks))
    stays = F.coalesce(F.lead("week").over(weeks) == following, F.lit(False))
    change = lambda week, old, new: F.struct(week.alias("week"), old.alias("stance_before"), new.alias("stance"))
    here, gone = change(F.col("week"), F.coalesce(before, absent), F.col("stance")), change(following, F.col("stance"), absent)
    counts = stances.select(F.when(stays, F.array(here)).otherwise(F.array(here, gone)).alias("changes")).select(F.inline("changes"))
    counts = counts.groupBy("week", "stance_before", "stance").agg(F.count("*").alias("n_accounts"))
    some = F.max(F.col("stance") != absent).over(Window.partitionBy("week"))
    return counts.withColumn("some", some).where("some").drop("some")


def distinctive_terms(store: DataFrame, stop_words: WordSet | list[str], text: str = "processed_text") -> DataFrame:
    """(sentiment, term, n, n_elsewhere, score): how much more often a label's documents hold a term than all others.

    n and n_elsewhere count documents, each once for a term, whatever its case.
    The score is the log odds ratio, smoothed by half a document, over its
    standard error: beyond 2 or -2 it is hardly chance.
    """
    labels = store.groupBy("sentiment").agg(F.count("*").alias("inside")).where("sentiment is not null")
    n_documents = store.count()
    words = F.array_distinct(F.transform(drop_stop_words(term_tokens(F.col(text)), stop_words), F.lower))
    held = store.select("sentiment", F.explode(words).alias("term")).groupBy("term", "sentiment").agg(F.count("*").alias("n"))
    elsewhere = F.sum("n").over(Window.partitionBy("term")) - F.col("n")
    held = held.withColumn("n_elsewhere", elsewhere).join(labels, "sentiment")
    a, b = F.col("n") + 0.5, F.col("n_elsewhere") + 0.5
    c, d = F.col("inside") - F.col("n") + 0.5, F.lit(n_documents) - F.col("inside") - F.col("n_elsewhere") + 0.5
    score = F.log(a * d / (c * b)) / F.sqrt(1 / a + 1 / c + 1 / b + 1 / d)
    return held.select("sentiment", "term", "n", "n_elsewhere", score.alias("score"))


OPINION_CHANGES_SQL = """
WITH posted AS (
  SELECT user_id, date_trunc('week', TRY_CAST(created_at AS TIMESTAMPTZ))::DATE AS week, polarity FROM post_store WHERE user_id IS NOT NULL),
stances AS (
  SELECT user_id, week, CASE WHEN avg(polarity) <= -0.05 THEN 'Negative' WHEN avg(polarity) < 0.05 THEN 'Neutral' ELSE 'Positive' END AS stance
  FROM posted WHERE week IS NOT NULL GROUP BY ALL),
earlier AS (SELECT user_id, week + 7 AS week, stance FROM stances)
SELECT week, coalesce(e.stance, 'Absent') AS stance_before, coalesce(s.stance, 'Absent') AS stance, count(*) AS n_accounts
FROM stances s FULL JOIN earlier e USING (user_id, week)
WHERE week IN (SELECT week FROM stances) GROUP BY ALL
"""

DISTINCTIVE_TERMS_SQL = f"""
WITH held AS (
  SELECT DISTINCT _id, sentiment, lower(term) AS term FROM (SELECT _id, unnest(terms) AS term FROM ({TOKENIZE_TERMS_SQL})) JOIN post_store USING (_id)),
inside AS (SELECT sentiment, count(*) AS A, (SELECT count(*) FROM post_store) - count(*) AS B FROM post_store GROUP BY sentiment),
everywhere AS (SELECT term, count(*) AS n_all FROM held GROUP BY term),
counted AS (SELECT sentiment, term, count(*) AS a_n FROM held GROUP BY ALL)
SELECT sentiment, term, a_n AS n, n_all - a_n AS n_elsewhere,
       ln((a_n + 0.5::DOUBLE) * (B - (n_all - a_n) + 0.5) / ((A - a_n + 0.5::DOUBLE) * (n_all - a_n + 0.5)))
       / sqrt(1 / (a_n + 0.5::DOUBLE) + 1 / (A - a_n + 0.5::DOUBLE) + 1 / (n_all - a_n + 0.5::DOUBLE) + 1 / (B - (n_all - a_n) + 0.5::DOUBLE)) AS score
FROM counted JOIN everywhere USING (term) JOIN inside USING (sentiment)
"""
