"""The whole tracker as a chain of streams: envelopes, topic, document store, dashboard counts.

Every stream has a checkpoint of its own. What one writes, the next reads as a
stream, so each can stop and go on without losing or repeating a post. Topic
and quarantine are written by Spark's file sink, whose log tells the readers
which files count; a message broker can take the topic's place.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.functions.scoring import Lexicon
from pulsewire.operators import ingest
from pulsewire.operators.messages import encode_post
from pulsewire.plans.jobs import FolderDocumentWriter, arrow_fields
from pulsewire.plans.scoring import scored_documents
from pulsewire.schemas import DOCUMENT_SCHEMA, MESSAGE_SCHEMA
from pulsewire.sources.sinks import document_stream_writer, parquet_stream_writer, run_to_completion
from pulsewire.sources.tables import read_stream
from pulsewire.streaming.jobs import LIVE_VIEWS, live_view

# With a file open for each folder that a task writes to, its rows need no sort.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def topic_records(posts: DataFrame, topic: str = "posts", partitions: int = 6) -> DataFrame:
    """Posts as stored messages with the columns of a topic's consumer; ``ingest_seq`` gives partition and offset."""
    return posts.select(
        F.lit(None).cast("binary").alias("key"), encode_post().alias("value"), F.lit(topic).alias("topic"),
        F.pmod("ingest_seq", F.lit(partitions)).cast("int").alias("partition"), F.col("ingest_seq").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publish(envelopes: DataFrame, rules: ingest.TrackingRules, base: str) -> None:
    """Publish the tracked posts of the envelopes that have arrived, and put the invalid ones in quarantine with the reason.

    Envelopes are parsed once, by a stream that stores posts and invalid
    envelopes in folders of their own, so that each is read by one other stream.
    """
    spark = envelopes.sparkSession
    payload = F.when(F.col("reason").isNotNull(), F.col("payload"))  # a post is read from its own columns
    parsed = ingest.parse_envelopes(envelopes).withColumn("payload", payload).drop("source_file").withColumn("invalid", F.col("reason").isNotNull())
    writer = parquet_stream_writer(parsed, f"{base}/parsed", f"{base}/checkpoints/parse", available_now=True).partitionBy("invalid")
    open_files = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "2")
    try:
        run_to_completion(writer)
    finally:
        spark.conf.set(OPEN_FILES, open_files)
    parsed = read_stream(spark, f"{base}/parsed", parsed.schema)
    kept = ingest.filter_rules(ingest.valid_posts(parsed.where(~F.col("invalid"))), rules)
    run_to_completion(parquet_stream_writer(topic_records(kept), f"{base}/topic", f"{base}/checkpoints/publish", available_now=True))
    refused = ingest.rejected(parsed.where("invalid"))
    run_to_completion(parquet_stream_writer(refused, f"{base}/quarantine", f"{base}/checkpoints/quarantine", available_now=True))


def store(spark: SparkSession, lexicon: Lexicon, base: str, parts: int = 8) -> None:
    """Score the messages published since the last run and store one document for each."""
    docs = scored_documents(read_stream(spark, f"{base}/topic", MESSAGE_SCHEMA), lexicon)
    writer = functools.partial(FolderDocumentWriter, f"{base}/store", arrow_fields(docs.schema))
    run_to_completion(document_stream_writer(docs, writer, f"{base}/checkpoints/store", parts=parts).trigger(availableNow=True))


def count(spark: SparkSession, base: str) -> None:
    """Bring the counts per label and account size up to date with the store."""
    docs = read_stream(spark, f"{base}/store", DOCUMENT_SCHEMA)
    run_to_completion(live_view(docs, LIVE_VIEWS["account_size_counts"], f"{base}/counts", f"{base}/checkpoints/counts", available_now=True))


def read_store(spark: SparkSession, base: str) -> DataFrame:
    """The stored documents."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{base}/store").select(*DOCUMENT_SCHEMA.names)


def track_opinion(envelopes: DataFrame, rules: ingest.TrackingRules, lexicon: Lexicon, base: str) -> DataFrame:
    """Take the envelopes that have arrived since the last run through all steps, below ``base``; returns the stored documents.

    ``envelopes`` is a stream. Run it as often as the dashboard should change.
    """
    spark = envelopes.sparkSession
    publish(envelopes, rules, base)
    store(spark, lexicon, base)
    count(spark, base)
    return read_store(spark, base)
