"""Readers for the tables and streams the jobs consume, always with declared schemas.

Every table is Parquet. A table path may be a folder or a single file; a
stream reads the files of a folder, optionally narrowed by a file-name glob,
so a single landed file can be replayed as a stream.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.schemas import (
    ENVELOPE_ROW_SCHEMA, LEXICON_SCHEMA, MESSAGE_SCHEMA, PROFILE_SCHEMA, RULES_SCHEMA, STORE_SCHEMA,
)

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "envelopes": ENVELOPE_ROW_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "post_store": STORE_SCHEMA,
    "profile_snapshots": PROFILE_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "track_rules": RULES_SCHEMA,
}


def table_location(root: str, name: str) -> str:
    """Where table ``name`` lives below ``root``."""
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(root, name))


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """Stream the Parquet files of ``path`` as they land, at most ``files_per_batch`` at a time."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch)).parquet(path)


def read_table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream one table of ``root``, whether it is a single file or a folder whose files keep landing."""
    # A pattern matches a file as well as a folder; a plain path to a file can't be streamed.
    return read_stream(spark, f"{table_location(root, name)[:-1]}[t]", SCHEMAS[name])


def read_envelope_lines(spark: SparkSession, folder: str, streaming: bool = False, files_per_batch: int = 1000) -> DataFrame:
    """Lines of the JSON-lines files anywhere below ``folder``: received_at, source_file, payload.

    A line ends at a line feed only and is kept as it is, blank or not.
    ``received_at`` is when the file was last written, ``source_file`` its path
    below ``folder``. A stream also takes files that were written up to a year
    before the latest ones.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", str(files_per_batch)).option("maxFileAge", "365d") if streaming else spark.read
    lines = reader.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.lit(folder.rstrip("/") + "/")
    return lines.select(F.col("_metadata.file_modification_time").alias("received_at"),
                        F.substr(path, F.position(below, path) + F.length(below)).alias("source_file"), F.col("value").alias("payload"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               streaming: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Spark Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_documents_json(spark: SparkSession, path: str) -> DataFrame:
    """A document-store export as JSON lines, read with the store's schema."""
    return spark.read.schema(STORE_SCHEMA).json(path)
