import pytest
from pyspark.sql import functions as F

from pulsewire.operators import messages
from pulsewire.schemas import MESSAGE_SCHEMA, POST_FIELDS


def _messages(spark, values):
    rows = [(None, v.encode("utf-8") if v is not None else None, "posts", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.current_timestamp())


def test_decode_cases(spark):
    values = [
        '{"user_id":"1","text":"a","user_follower":5}',
        '{"user_id":1,"text":"a","x":2}',
        '{"user_id":"1","user_follower":"5","text":"a"}',
        '{"user_id":"1","user_follower":3000000000,"text":"a"}',
        '{oops',
        "",
        None,
        "[1, 2]",
    ]
    rows = messages.decode_messages(_messages(spark, values)).orderBy("offset").collect()
    got = [(r.user_id, r.text, r.user_follower, r.corrupt) for r in rows]
    assert got == [
        ("1", "a", 5, False),
        ("1", "a", None, False),
        ("1", "a", None, False),
        ("1", "a", None, False),
        (None, None, None, True),
        (None, None, None, True),
        (None, None, None, True),
        (None, None, None, True),
    ]


def test_encode_decode_round_trip(spark):
    # Made-up posts with odd values: nulls, Unicode, edge white space, quotes.
    posts = [
        ("7", "2026-03-02T10:00:00.000Z", " Café 🌍\n\t\"quoted\" \\ ", "1", "Null", "Sam ", "sam7", 0, -1, 2147483647),
        (None, None, None, None, None, None, None, None, None, None),
        ("8", "2026-03-02 10:00:00", " nbsp line", "2", "Lyon", "Zoë", "z", 100, 5, 12),
    ]
    schema = ", ".join(f"{f} {'int' if f.startswith('user_f') or f == 'user_tweet_count' else 'string'}"
                       for f in POST_FIELDS)
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(posts)], "ingest_seq long, " + schema)
    encoded = messages.encode_posts(df)
    decoded = encoded.select("ingest_seq", messages.decode_post(F.col("value")).alias("p")).select(
        "ingest_seq", "p.*").orderBy("ingest_seq")
    assert [tuple(r)[1:] for r in decoded.collect()] == posts
    text = encoded.orderBy("ingest_seq").first().value.decode("utf-8")
    assert '"user_follower":0' in text.replace(" ", "")


def test_nulls_are_written_not_left_out(spark):
    schema = ", ".join(f"{f} string" for f in POST_FIELDS)
    df = spark.createDataFrame([(1, *([None] * 10))], "ingest_seq long, " + schema)
    text = messages.encode_posts(df).first().value.decode("utf-8")
    for f in POST_FIELDS:
        assert f'"{f}":null' in text


def test_corrupt_counts_and_duplicates(spark):
    values = ['{"tweet_id":"9","text":"a","user_follower":1,"user_following":1,"user_tweet_count":1}',
              '{"tweet_id":"9","text":"a","user_follower":1,"user_following":1,"user_tweet_count":1}',
              '{"tweet_id":"9","text":"b"}', None, "{bad", '{"tweet_id":"3"}']
    decoded = messages.decode_messages(_messages(spark, values), keep_value=True)
    report = messages.corrupt_message_counts(decoded).first()
    assert (report.n, report.n_null_value, report.n_corrupt, report.n_no_text, report.n_no_count) == (6, 1, 2, 1, 2)
    assert (report.first_offset, report.last_offset) == (0, 5)
    dup = messages.duplicate_deliveries(decoded).collect()
    assert [(r.tweet_id, r.n, r.n_values) for r in dup] == [("9", 3, 2)]
