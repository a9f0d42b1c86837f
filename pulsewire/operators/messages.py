"""Post messages: decoding, encoding and topic health reports.

A message carries one post as UTF-8 JSON. Decoding never drops a message: a
value that is null or not a JSON object becomes a row of null fields flagged
``corrupt``, so every message can be accounted for downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.parsing import json_object
from pulsewire.functions.staging import computed_once
from pulsewire.schemas import COUNT_FIELDS, POST_FIELDS, POST_SCHEMA, USER_FIELDS


def decode_post(value: Column) -> Column:
    """struct of the ten post fields parsed from a binary or string JSON value.

    Missing keys give null; a count that is a JSON string or beyond 32 bits is
    null while the other fields keep their values; a number in a string field
    gives its JSON text. A value that is not a JSON object gives null fields.
    """
    as_text = value.cast("string")
    parsed = F.from_json(as_text, POST_SCHEMA)
    is_object = json_object(as_text)
    return F.struct(*[F.when(is_object, parsed.getField(f)).alias(f) for f in POST_FIELDS])


def is_corrupt(value: Column) -> Column:
    """True when a message value is null or not a JSON object."""
    return ~json_object(value.cast("string"))


def decode_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per message: partition, offset, timestamp, the ten fields, corrupt."""
    staged = computed_once(messages.select("partition", "offset", "timestamp", "value"), {
        "corrupt": is_corrupt(F.col("value")),
        "__post": F.from_json(F.col("value").cast("string"), POST_SCHEMA),
    })
    cols = [F.col("partition"), F.col("offset"), F.col("timestamp")]
    cols += [F.when(~F.col("corrupt"), F.col("__post").getField(f)).alias(f) for f in POST_FIELDS]
    cols.append(F.col("corrupt"))
    if keep_value:
        cols.append(F.col("value"))
    return staged.select(*cols)


def encode_post(*fields: str) -> Column:
    """UTF-8 JSON bytes of a post, null fields written as JSON null."""
    names = list(fields) or POST_FIELDS
    return F.encode(
        F.to_json(F.struct(*[F.col(f) for f in names]), {"ignoreNullFields": "false"}),
        "UTF-8",
    )


def encode_posts(posts: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """One keyless message value per post, keeping ``key`` for traceability."""
    return posts.select(F.col(key), encode_post().alias("value"))


def corrupt_message_counts(decoded: DataFrame) -> DataFrame:
    """Per topic partition: messages that are missing, undecodable or lack fields.

    Expects the output of ``decode_messages(..., keep_value=True)``.
    """
    ok = ~F.col("corrupt")
    any_count_null = F.lit(False)
    for c in COUNT_FIELDS:
        any_count_null = any_count_null | F.col(c).isNull()
    return decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null_value"),
        F.count_if(F.col("corrupt")).alias("n_corrupt"),
        F.count_if(ok & F.col("text").isNull()).alias("n_no_text"),
        F.count_if(ok & any_count_null).alias("n_no_count"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def duplicate_deliveries(decoded: DataFrame) -> DataFrame:
    """tweet ids delivered by two or more messages, with distinct value counts.

    Messages are first combined per (tweet_id, value), so a tweet id redelivered
    many times is pre-aggregated before the per-id shuffle.
    """
    per_value = (
        decoded.where(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_seen"),
             F.max("timestamp").alias("last_seen"))
    )
    return (
        per_value.groupBy("tweet_id")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_values"),
             F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
        .where(F.col("n") >= 2)
        .select("tweet_id", F.col("n").cast("bigint").alias("n"), "n_values", "first_seen", "last_seen")
    )


def build_users_table(decoded: DataFrame) -> DataFrame:
    """One row per author: profile fields of their latest message, and post count.

    The latest message has the greatest timestamp, then partition and offset.
    ``max_by`` aggregates partially on each executor, so a prolific author does
    not gather their messages into one task.
    """
    profile = F.struct(*[F.col(c) for c in USER_FIELDS[1:]])
    recency = F.struct("timestamp", "partition", "offset")
    agg = (
        decoded.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by(profile, recency).alias("p"), F.count(F.lit(1)).alias("n_posts"))
    )
    return agg.select("user_id", *[F.col("p").getField(c).alias(c) for c in USER_FIELDS[1:]], "n_posts")


# SQL stating each result (DuckDB, tables as views under their names).

_DUCK_COUNT = ("CASE WHEN ok AND json_type(v, '$.{f}') IN ('BIGINT', 'UBIGINT') "
               "AND TRY_CAST(json_extract_string(v, '$.{f}') AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
               "THEN CAST(json_extract_string(v, '$.{f}') AS INTEGER) END AS {f}")

DECODE_MESSAGES_SQL = (
    "WITH m AS (SELECT partition, \"offset\", timestamp, value, decode(value) AS v FROM topic_messages), "
    "j AS (SELECT partition, \"offset\", timestamp, value, CASE WHEN json_valid(v) THEN v END AS v FROM m), "
    "d AS (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS ok FROM j) "
    "SELECT partition, \"offset\", timestamp, "
    + ", ".join(f"CASE WHEN ok THEN json_extract_string(v, '$.{f}') END AS {f}"
                for f in POST_FIELDS if f not in COUNT_FIELDS)
    + ", " + ", ".join(_DUCK_COUNT.format(f=f) for f in COUNT_FIELDS)
    + ", NOT ok AS corrupt, value FROM d"
)

CORRUPT_MESSAGE_COUNTS_SQL = f"""
SELECT partition, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null_value,
       count(*) FILTER (WHERE corrupt) AS n_corrupt,
       count(*) FILTER (WHERE NOT corrupt AND text IS NULL) AS n_no_text,
       count(*) FILTER (WHERE NOT corrupt AND (user_follower IS NULL OR user_following IS NULL
                                               OR user_tweet_count IS NULL)) AS n_no_count,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM ({DECODE_MESSAGES_SQL}) GROUP BY partition
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT tweet_id, count(*) AS n, count(DISTINCT value) AS n_values, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen
FROM ({DECODE_MESSAGES_SQL}) WHERE tweet_id IS NOT NULL GROUP BY tweet_id HAVING count(*) >= 2
"""

BUILD_USERS_TABLE_SQL = f"""
WITH latest AS (
  SELECT user_id,
         arg_max({{'loc': user_loc, 'name': user_name, 'alias': user_alias, 'fol': user_follower,
                   'fing': user_following, 'tc': user_tweet_count}}, (timestamp, partition, "offset")) AS p,
         count(*) AS n_posts
  FROM ({DECODE_MESSAGES_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, p.loc AS user_loc, p.name AS user_name, p.alias AS user_alias, p.fol AS user_follower,
       p.fing AS user_following, p.tc AS user_tweet_count, n_posts
FROM latest
"""
