"""Structured Streaming jobs: the scoring job, live views and the producer.

All jobs are stateless per row except the live views, whose keys are a few
labels and bins, so their state stays tiny without a watermark (a watermark
would drop late posts, which must count like any other). Every job takes a
checkpoint location; a restart resumes exactly where the last run committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulsewire.functions.scoring import Lexicon
from pulsewire.operators import analytics, ingest
from pulsewire.operators.messages import decode_messages
from pulsewire.operators.ranking import numbered
from pulsewire.plans.scoring import enrich_messages, score_posts
from pulsewire.schemas import ENVELOPE_ROW_SCHEMA
from pulsewire.session import saved
from pulsewire.sources.sinks import as_messages, parquet_stream_writer, remove_folder


def score_topic_stream(messages_stream: DataFrame, lexicon: Lexicon, sink_path: str, checkpoint: str,
                       trigger_seconds: int = 60, available_now: bool = False, files: int | None = None) -> DataStreamWriter:
    """Decode, clean, score and label every message; append to a Parquet table.

    Stateless: no deduplication and no watermark, late posts are kept. A topic
    with few partitions is read by more tasks with Kafka's ``minPartitions``.
    ``files`` bounds the output files of a micro-batch.
    """
    scored = enrich_messages(messages_stream, lexicon)
    return parquet_stream_writer(scored, sink_path, checkpoint, files=files, trigger_seconds=trigger_seconds,
                                 available_now=available_now, name=None)


KEPT_RESULTS = 10  # for readers that are still at an older one

LIVE_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "post_count": analytics.post_count,
    "sentiment_counts": analytics.sentiment_counts,
    "account_size_counts": analytics.sentiment_by_account_size,
    "polarity_histogram": analytics.polarity_histogram,
    "polarity_box": analytics.polarity_box_approx,
}


def live_view(store_stream: DataFrame, view: Callable[[DataFrame], DataFrame], sink_path: str,
              checkpoint: str, trigger_seconds: int = 1, available_now: bool = False) -> DataStreamWriter:
    """Keep an aggregate current over all history as documents arrive.

    The aggregate runs in complete mode. Every micro-batch writes the full
    current result to a folder of its own below ``sink_path``, so a reader of the
    latest one (``read_live_view``) never meets a half-replaced result. Of the
    results of this run, the last ``KEPT_RESULTS`` stay.
    """
    result, written = view(store_stream), []

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path := f"{sink_path}/batch={batch_id}")
        written.append(path)
        if len(written) > KEPT_RESULTS:
            remove_folder(written.pop(0))

    writer = result.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


def read_live_view(spark: SparkSession, sink_path: str) -> DataFrame:
    """The latest result that ``live_view`` has written."""
    results = spark.read.parquet(sink_path)
    return results.where(F.col("batch") == results.agg(F.max("batch")).first()[0]).drop("batch")


def ingest_stream(envelope_stream: DataFrame, rules: ingest.TrackingRules, topic_path: str,
                  quarantine_path: str, checkpoint: str, available_now: bool = False,
                  trigger_seconds: int = 60,
                  publish: Callable[[DataFrame, int], None] | None = None) -> DataStreamWriter:
    """The producer: validate, quarantine, apply tracking rules and publish posts.

    Each micro-batch is parsed once; the parse is written to the shared work
    folder and both outputs are read from there.
    Rejected envelopes go to ``quarantine_path``; kept posts are published as
    keyless JSON messages with the landing sequence and language tag in
    headers. Outputs are written under a folder per batch id in overwrite
    mode, so a replayed batch replaces rather than repeats its output. Pass
    ``publish`` to send the messages elsewhere (a Kafka topic, say).
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = saved(ingest.parse_envelopes(batch), "parsed_envelopes")
        ingest.rejected(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        kept = ingest.filter_rules(ingest.valid_posts(parsed), rules)
        records = as_messages(kept, headers=["ingest_seq", "lang"])
        if publish is not None:
            publish(records, batch_id)
        else:
            records.write.mode("overwrite").parquet(f"{topic_path}/batch={batch_id}")

    writer = envelope_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


def read_published_posts(messages_df: DataFrame) -> DataFrame:
    """Published records back as post rows: headers restored to columns."""
    from pulsewire.operators.messages import decode_post
    from pulsewire.schemas import POST_FIELDS

    def named(h: str):
        return lambda x: x.getField("key") == h

    header = {h: F.filter("headers", named(h)) for h in ("ingest_seq", "lang")}
    post = decode_post(F.col("value"))
    return messages_df.select(
        F.decode(F.get(header["ingest_seq"], 0).getField("value"), "UTF-8").cast("bigint").alias("ingest_seq"),
        *[post.getField(f).alias(f) for f in POST_FIELDS],
        F.decode(F.get(header["lang"], 0).getField("value"), "UTF-8").alias("lang"),
    )


def land_envelope_files(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = False, trigger_seconds: int = 60) -> DataStreamWriter:
    """Append a stream of ``read_envelope_lines`` to an envelopes table at ``table_path``, each file once.

    Every line gets an ``ingest_seq`` of its own, on from the highest one in the
    table. A micro-batch has a folder of its own, which a repeated one replaces.
    """
    last: list[int] = []

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not last:
            landed = read_landed_envelopes(batch.sparkSession, table_path) if batch_id else None
            last.append(landed.where(F.col("batch") < batch_id).agg(F.max("ingest_seq")).first()[0] or 0 if landed else 0)
        rows = numbered(batch, "ingest_seq").withColumn("ingest_seq", F.col("ingest_seq") + last[0])
        rows.select("ingest_seq", "received_at", "source_file", "payload").write.mode("overwrite").parquet(folder := f"{table_path}/batch={batch_id}")
        last[0] = batch.sparkSession.read.schema(ENVELOPE_ROW_SCHEMA).parquet(folder).agg(F.max("ingest_seq")).first()[0] or last[0]

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")


def read_landed_envelopes(spark: SparkSession, table_path: str) -> DataFrame:
    """The table that ``land_envelope_files`` writes, with the column batch."""
    return spark.read.schema(f"{ENVELOPE_ROW_SCHEMA.toDDL()}, batch bigint").parquet(table_path)


def store_posts_once(messages_stream: DataFrame, lexicon: Lexicon, table_path: str, checkpoint: str, repeat_seconds: int = 3600,
                     available_now: bool = False, trigger_seconds: int = 60) -> DataStreamWriter:
    """Score messages like ``score_topic_stream``, but store a post that the topic delivers again only once.

    Messages repeat each other if they have the same tweet_id and timestamps at
    most ``repeat_seconds`` apart. Of those in a micro-batch with the same
    tweet_id the earliest counts, and it is stored unless the table holds a
    repeat of it. So the table itself is the memory of past posts: nothing is
    kept besides, no message is too late, and only the stretch of time around
    the batch is read. Messages without a tweet_id are all stored.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = saved(decode_messages(batch).drop("corrupt"), "decoded_messages")
        first = F.min_by(F.struct(*decoded.columns), F.struct("timestamp", "partition", "offset"))
        posts = decoded.where("tweet_id is not null").groupBy("tweet_id").agg(first.alias("first")).select("first.*")
        if batch_id:
            start, stop = decoded.agg(F.min("timestamp") - F.make_dt_interval(secs=F.lit(repeat_seconds)), F.max("timestamp") + F.make_dt_interval(secs=F.lit(repeat_seconds))).first()
            stored = batch.sparkSession.read.schema("tweet_id string, timestamp timestamp, batch bigint").parquet(table_path)
            stored = stored.where((F.col("batch") < batch_id) & F.col("timestamp").between(start, stop)).select(F.col("tweet_id").alias("known"), F.col("timestamp").alias("since"))
            apart = F.abs(F.unix_micros("timestamp") - F.unix_micros("since"))
            posts = posts.join(stored, (F.col("tweet_id") == F.col("known")) & (apart <= repeat_seconds * 1_000_000), "left_anti")
        posts = posts.unionByName(decoded.where("tweet_id is null"))
        score_posts(posts, lexicon).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = messages_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
