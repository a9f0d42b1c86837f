"""Posts with their authors' profiles as of posting time, while posts and profiles both keep arriving, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulsewire.functions.parsing import utc_instant
from pulsewire.operators.authors import PROFILE_TO_POST, attach_authors
from pulsewire.operators.messages import decode_messages

_POST = ["partition", "offset", "user_id", "tweet_id", "created_at"]
_PROFILE = ["user_id", "fetched_at", *PROFILE_TO_POST]


def live_attach_authors(messages: DataFrame, snapshots: DataFrame, base: str, available_now: bool = False, trigger_seconds: int = 60) -> DataStreamWriter:
    """Give every message of the stream ``messages`` its author's profile from the stream ``snapshots``, below ``base``.

    A post is given out at once, with the latest profile known that isn't newer
    than the post. When a profile arrives late, the author's posts since then
    are given out again; ``read_attached_authors`` shows the last version of
    each. Both streams share one checkpoint, and a micro-batch has folders of its
    own, which a repeated one replaces.
    """
    posts = decode_messages(messages).select(*_POST, F.lit(True).alias("is_post"))
    arriving = posts.unionByName(snapshots.select(*_PROFILE, F.lit(False).alias("is_post")), allowMissingColumns=True)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{base}/arrived/batch={batch_id}")
        arrived = spark.read.schema(f"{batch.schema.toDDL()}, batch bigint").parquet(f"{base}/arrived").where(F.col("batch") <= batch_id)
        new = F.col("batch") == batch_id
        since = arrived.where(new & ~F.col("is_post")).groupBy(F.col("user_id").alias("author")).agg(F.min("fetched_at").alias("since"))
        earlier = arrived.where(~new & F.col("is_post")).join(since, (F.col("user_id") == F.col("author")) & (utc_instant(F.col("created_at")) >= F.col("since")), "left_semi")
        changed = arrived.where(new & F.col("is_post")).unionByName(earlier).select(*_POST)
        profiles = arrived.where(~F.col("is_post")).join(changed.select("user_id").distinct(), "user_id", "left_semi").select(*_PROFILE)
        attach_authors(changed, profiles).write.mode("overwrite").parquet(f"{base}/attached/batch={batch_id}")

    writer = arriving.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{base}/checkpoint")
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")


def read_attached_authors(spark: SparkSession, base: str) -> DataFrame:
    """The last version of each post that ``live_attach_authors`` has given out."""
    versions = spark.read.parquet(f"{base}/attached")
    fields = [c for c in versions.columns if c not in ("partition", "offset", "batch")]
    latest = versions.groupBy("partition", "offset").agg(F.max_by(F.struct(*fields), "batch").alias("post"))
    return latest.select("partition", "offset", "post.*")
