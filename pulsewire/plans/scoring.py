"""The scoring pipeline: decode, clean, score and label posts.

The same ``DataFrame -> DataFrame`` functions serve the batch backfill, the
streaming job and the envelope backfill, so all three give equal results for
the same post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.scoring import Lexicon, add_polarity, sentiment_label
from pulsewire.functions.text import clean_text
from pulsewire.operators.messages import decode_messages
from pulsewire.schemas import POST_FIELDS


def score_posts(posts: DataFrame, lexicon: Lexicon, text: str = "text", marker_only: bool = False) -> DataFrame:
    """Add processed_text, polarity (32-bit float) and sentiment; drop no row."""
    cleaned = posts.withColumn("processed_text", clean_text(F.col(text), marker_only))
    scored = add_polarity(cleaned, "processed_text", lexicon, "polarity")
    return scored.withColumn("sentiment", sentiment_label("polarity"))


def enrich_messages(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Decode every message and score it: partition, offset, ten fields, three scores.

    Corrupt messages keep their row with null fields; their text reads as
    'None' for cleaning.
    """
    decoded = decode_messages(messages).select("partition", "offset", *POST_FIELDS)
    return score_posts(decoded, lexicon)


def document_id(partition: Column, offset: Column, timestamp: Column) -> Column:
    """A 24-hex-digit document id: message second, partition, offset.

    The id is a pure function of the message's identity, so a retried write
    produces the same id (and a store can upsert by it); ids sort by message
    time first, like insert-time ids.
    """
    return F.format_string("%08x%04x%012x", F.unix_seconds(timestamp), partition, offset)


def scored_documents(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Documents to store: the scored post, its message position and an id."""
    return as_documents(decode_messages(messages), lexicon)


def as_documents(decoded: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``scored_documents`` of messages that are decoded already."""
    scored = score_posts(decoded.select("partition", "offset", "timestamp", *POST_FIELDS), lexicon)
    return scored.select(
        "partition", "offset",
        document_id(F.col("partition"), F.col("offset"), F.col("timestamp")).alias("_id"),
        *POST_FIELDS, "processed_text", F.col("polarity").cast("double").alias("polarity"), "sentiment",
    )


def rescore(store: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each stored document re-scored from its processed_text: _id, polarity, sentiment."""
    scored = add_polarity(store.select("_id", "processed_text"), "processed_text", lexicon, "polarity")
    return scored.select("_id", "polarity", sentiment_label("polarity").alias("sentiment"))


def scorer_agreement(store: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Stored labels cross-tabulated against re-scored labels, nulls as values."""
    ours = add_polarity(store.select("sentiment", "processed_text"), "processed_text", lexicon, "__p")
    return ours.groupBy(F.col("sentiment").alias("stored_sentiment"),
                        sentiment_label("__p").alias("our_sentiment")).agg(F.count(F.lit(1)).alias("n"))
