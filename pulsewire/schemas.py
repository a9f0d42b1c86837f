"""Declared schemas of the data model: envelopes, messages, posts, scored posts."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a post, in message order.
POST_FIELDS = [
    "user_id", "created_at", "text", "tweet_id", "user_loc",
    "user_name", "user_alias", "user_follower", "user_following", "user_tweet_count",
]
COUNT_FIELDS = ["user_follower", "user_following", "user_tweet_count"]
USER_FIELDS = ["user_id", "user_loc", "user_name", "user_alias",
               "user_follower", "user_following", "user_tweet_count"]
SCORE_FIELDS = ["processed_text", "polarity", "sentiment"]

POST_SCHEMA = T.StructType(
    [T.StructField(name, T.IntegerType() if name in COUNT_FIELDS else T.StringType())
     for name in POST_FIELDS]
)

# A message as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Landed envelopes: one raw JSON payload per row.
ENVELOPE_ROW_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# The stored document collection (the scored table as exported).
STORE_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType())]
    + list(POST_SCHEMA.fields)
    + [
        T.StructField("processed_text", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("sentiment", T.StringType()),
    ]
)
# A document as the scoring job stores it, with its message's position.
DOCUMENT_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *STORE_SCHEMA.fields])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

PROFILE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("following_count", T.LongType()),
    T.StructField("tweet_count", T.LongType()),
    T.StructField("description", T.StringType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("clause_id", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("kind", T.StringType()),
])
