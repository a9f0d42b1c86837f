"""Named queries over a folder of tables: one function per query, ``(spark, root)``.

``root`` is a folder holding the Parquet tables (envelopes, topic_messages,
post_store, profile_snapshots, lexicon, stop_words, track_rules). Each
function reads what it needs with declared schemas and returns a DataFrame.
Jobs that write tables put them in a fresh folder below the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.functions import text as tx
from pulsewire.functions.lookup import WordSet
from pulsewire.functions.scoring import Lexicon, add_polarity, polarity_sql, sentiment_sql
from pulsewire.operators import analytics, authors, messages, opinions, terms
from pulsewire.plans import jobs, scoring
from pulsewire.session import work_path
from pulsewire.schemas import POST_FIELDS, SCORE_FIELDS, STORE_COLUMNS
from pulsewire.sources.tables import read_table, read_table_stream
from pulsewire.streaming import jobs as streams
from pulsewire.streaming import profiles, tracker


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_store")


def _lexicon(spark: SparkSession, root: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, root, "lexicon"))


def _stop_words(spark: SparkSession, root: str) -> WordSet:
    return terms.load_stop_words(read_table(spark, root, "stop_words"))


def _decoded(spark: SparkSession, root: str, keep_value: bool = False) -> DataFrame:
    return messages.decode_messages(read_table(spark, root, "topic_messages"), keep_value)


# Dashboard analyses of the stored collection.

def post_count(spark: SparkSession, root: str) -> DataFrame:
    return analytics.post_count(_store(spark, root))


def sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sentiment_counts(_store(spark, root))


def sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sentiment_share(_store(spark, root))


def sentiment_by_account_size(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sentiment_by_account_size(_store(spark, root))


def account_size(spark: SparkSession, root: str) -> DataFrame:
    return analytics.account_sizes(_store(spark, root))


def polarity_histogram(spark: SparkSession, root: str) -> DataFrame:
    return analytics.polarity_histogram(_store(spark, root))


def polarity_box(spark: SparkSession, root: str) -> DataFrame:
    return analytics.polarity_box(_store(spark, root), "linear")


def polarity_box_hazen(spark: SparkSession, root: str) -> DataFrame:
    return analytics.polarity_box(_store(spark, root), "hazen")


def polarity_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.polarity_outliers(_store(spark, root), "linear")


def polarity_outliers_hazen(spark: SparkSession, root: str) -> DataFrame:
    return analytics.polarity_outliers(_store(spark, root), "hazen")


def describe_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return analytics.describe_by_sentiment(_store(spark, root))


def describe_by_sentiment_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.describe_by_sentiment_approx(_store(spark, root))


def latest_posts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.latest_posts(_store(spark, root))


def newest_posts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return analytics.newest_posts(_store(spark, root), k)


def polarity_timeline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.polarity_timeline(_store(spark, root))


def hourly_polarity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_polarity(_store(spark, root))


def author_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return analytics.author_sentiment(_store(spark, root))


def opinion_changes(spark: SparkSession, root: str) -> DataFrame:
    return opinions.opinion_changes(_store(spark, root))


def distinctive_terms(spark: SparkSession, root: str) -> DataFrame:
    return opinions.distinctive_terms(_store(spark, root), _stop_words(spark, root))


def discover_topics(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    from pulsewire.plans import topics

    return topics.discover_topics(_store(spark, root), _stop_words(spark, root), work_path(spark, "topics"), k)


def learn_sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    from pulsewire.plans.labelling import learn_labels

    base = work_path(spark, "label_model")
    return learn_labels(_store(spark, root), f"{base}/model", f"{base}/accuracy")


def load_dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return analytics.load_snapshot(_store(spark, root))


# Word frequencies.

def tokenize_terms(spark: SparkSession, root: str) -> DataFrame:
    return terms.tokenize_terms(_store(spark, root), _stop_words(spark, root))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return terms.term_counts(_store(spark, root), _stop_words(spark, root))


def folded_terms(spark: SparkSession, root: str) -> DataFrame:
    return terms.folded_terms(_store(spark, root), _stop_words(spark, root))


def collocations(spark: SparkSession, root: str, threshold: float = 30.0) -> DataFrame:
    return terms.collocations(_store(spark, root), _stop_words(spark, root), threshold)


def top_terms(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    return terms.top_terms(_store(spark, root), _stop_words(spark, root), k)


def top_terms_approx(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    return terms.top_terms_approx(_store(spark, root), _stop_words(spark, root), k)


# Scoring of stored posts.

def score_polarity(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root).select("_id", "processed_text")
    return add_polarity(store, "processed_text", _lexicon(spark, root)).select("_id", "polarity")


def rescore_store_posts(spark: SparkSession, root: str) -> DataFrame:
    return scoring.rescore(_store(spark, root), _lexicon(spark, root))


def scorer_agreement(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scorer_agreement(_store(spark, root), _lexicon(spark, root))


def fit_lexicon_weights(spark: SparkSession, root: str) -> DataFrame:
    from pulsewire.plans.fitting import fit_lexicon_weights as fit

    return fit(_store(spark, root), read_table(spark, root, "lexicon"))


# Messages of the post topic.

def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root)


def corrupt_message_counts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.write_validation_report(read_table(spark, root, "topic_messages"),
                                        work_path(spark, "validation_report"))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return messages.duplicate_deliveries(_decoded(spark, root, keep_value=True))


def build_users_table(spark: SparkSession, root: str) -> DataFrame:
    return messages.build_users_table(_decoded(spark, root))


def latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    return authors.latest_profiles(read_table(spark, root, "profile_snapshots").select(*authors.PROFILE_COLUMNS))


def attach_latest_authors(spark: SparkSession, root: str) -> DataFrame:
    snapshots = read_table(spark, root, "profile_snapshots")
    latest = authors.latest_profiles(snapshots.select("user_id", "fetched_at", *authors.PROFILE_TO_POST))
    return authors.attach_latest_authors(_decoded(spark, root), latest)


def attach_authors(spark: SparkSession, root: str) -> DataFrame:
    return authors.attach_authors(_decoded(spark, root), read_table(spark, root, "profile_snapshots"))


def _text_step(step: Callable) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, root: str) -> DataFrame:
        return _decoded(spark, root).select("partition", "offset", step(F.col("text")).alias("text"))

    run.__doc__ = step.__doc__
    return run


strip_urls = _text_step(tx.strip_urls)
strip_short_links = _text_step(tx.strip_short_links)
trim_link_marker = _text_step(tx.trim_link_marker)
strip_retweets = _text_step(tx.strip_retweets)
strip_mentions = _text_step(tx.strip_mentions)
strip_punctuation = _text_step(tx.strip_punctuation)
strip_digits = _text_step(tx.strip_digits)
strip_hashtags = _text_step(tx.strip_hashtags)


# SQL stating the result of the text steps over decoded messages (DuckDB).
STRIP_URLS_SQL = tx.text_step_sql(messages.DECODE_MESSAGES_SQL, "strip_urls")
STRIP_SHORT_LINKS_SQL = tx.text_step_sql(messages.DECODE_MESSAGES_SQL, "strip_short_links")
TRIM_LINK_MARKER_SQL = tx.text_step_sql(messages.DECODE_MESSAGES_SQL, "trim_link_marker")
STRIP_RETWEETS_SQL = tx.text_step_sql(messages.DECODE_MESSAGES_SQL, "strip_retweets")
STRIP_MENTIONS_SQL = tx.text_step_sql(messages.DECODE_MESSAGES_SQL, "strip_mentions")
STRIP_PUNCTUATION_SQL = tx.text_step_sql(messages.DECODE_MESSAGES_SQL, "strip_punctuation")
STRIP_DIGITS_SQL = tx.text_step_sql(messages.DECODE_MESSAGES_SQL, "strip_digits")
STRIP_HASHTAGS_SQL = tx.text_step_sql(messages.DECODE_MESSAGES_SQL, "strip_hashtags")
CLEAN_TEXT_SQL = tx.clean_text_sql(messages.DECODE_MESSAGES_SQL)
CLEAN_TEXT_MARKER_ONLY_SQL = tx.clean_text_sql(messages.DECODE_MESSAGES_SQL, marker_only=True)
DECODE_MESSAGES_SQL = messages.DECODE_MESSAGES_SQL.replace(", value FROM d", " FROM d")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).select("partition", "offset", tx.clean_text(F.col("text")).alias("processed_text"))


def clean_text_marker_only(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).select(
        "partition", "offset", tx.clean_text(F.col("text"), marker_only=True).alias("processed_text"))


def enrich_posts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.enrich_to_table(read_table(spark, root, "topic_messages"), _lexicon(spark, root),
                                work_path(spark, "scored_posts"))


def store_scored_documents(spark: SparkSession, root: str) -> DataFrame:
    return jobs.store_documents(read_table(spark, root, "topic_messages"), _lexicon(spark, root),
                                work_path(spark, "document_store"))


def score_with_custom_scorer(spark: SparkSession, root: str,
                             scorer: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    from pulsewire.plans.custom import score_with_scorer, word_list_scorer

    lexicon_table = read_table(spark, root, "lexicon")
    chosen = scorer or word_list_scorer(lexicon_table)
    decoded = _decoded(spark, root).select("partition", "offset", *POST_FIELDS)
    return score_with_scorer(decoded, chosen)


# Envelope ingest.


def quarantine_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return jobs.quarantine_to_table(read_table(spark, root, "envelopes"), work_path(spark, "quarantine"))


def compact_scored_files(spark: SparkSession, root: str, files: int = 1) -> DataFrame:
    return jobs.compact_table(_store(spark, root), work_path(spark, "compacted"), files)


def dedupe_store_documents(spark: SparkSession, root: str) -> DataFrame:
    return jobs.dedupe_to_table(_store(spark, root), work_path(spark, "deduped_store"))


# SQL stating the result of the scoring queries (DuckDB).
SCORE_POLARITY_SQL = (
    f"SELECT _id, polarity FROM ({polarity_sql('SELECT _id, processed_text FROM post_store', 'processed_text')})")
RESCORE_STORE_POSTS_SQL = f"SELECT _id, polarity, {sentiment_sql('polarity')} AS sentiment FROM ({SCORE_POLARITY_SQL})"
SCORER_AGREEMENT_SQL = f"""
SELECT stored_sentiment, {sentiment_sql('polarity')} AS our_sentiment, count(*) AS n
FROM ({polarity_sql('SELECT sentiment AS stored_sentiment, processed_text FROM post_store', 'processed_text')})
GROUP BY ALL
"""
_SCORED_COLUMNS_SQL = ", ".join(['partition', '"offset"', *POST_FIELDS, "processed_text", "polarity"])
ENRICH_POSTS_SQL = f"""
SELECT {_SCORED_COLUMNS_SQL}, {sentiment_sql('polarity')} AS sentiment
FROM ({polarity_sql(f"SELECT *, {tx.clean_text_expr_sql('text')} AS processed_text FROM ({DECODE_MESSAGES_SQL})",
                    'processed_text')})
"""
