"""Batch jobs that read tables, transform them and write tables.

Each job takes its input DataFrames and explicit output paths, writes its
results, and returns the written table read back, so a caller sees exactly
what was stored.
"""

from __future__ import annotations

import functools
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.functions.scoring import Lexicon
from pulsewire.operators import analytics, ingest, messages
from pulsewire.plans.scoring import as_documents, enrich_messages, score_posts, scored_documents
from pulsewire.session import saved
from pulsewire.sources.sinks import write_compacted, write_documents


def enrich_to_table(messages_df: DataFrame, lexicon: Lexicon, out_path: str) -> DataFrame:
    """Batch backfill: score every message of the topic and write a Parquet table."""
    spark = messages_df.sparkSession
    enrich_messages(messages_df, lexicon).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def write_validation_report(messages_df: DataFrame, out_path: str) -> DataFrame:
    """Per-partition health of the topic, written beside the scored table."""
    spark = messages_df.sparkSession
    report = messages.corrupt_message_counts(messages.decode_messages(messages_df, keep_value=True))
    report.coalesce(1).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def quarantine_to_table(envelopes: DataFrame, out_path: str) -> DataFrame:
    """Write every envelope that cannot become a post, with its reason."""
    spark = envelopes.sparkSession
    ingest.quarantine_envelopes(envelopes).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def score_envelopes(envelopes: DataFrame, rules: ingest.TrackingRules, lexicon: Lexicon,
                    out_path: str, quarantine_path: str) -> DataFrame:
    """Backfill from landed envelopes: quarantine the invalid, score the tracked.

    Envelopes are parsed once; the parse is written to the shared work folder
    and both outputs are read from there.
    """
    parsed = saved(ingest.parse_envelopes(envelopes), "parsed_envelopes")
    ingest.rejected(parsed).write.mode("overwrite").parquet(quarantine_path)
    kept = ingest.filter_rules(ingest.valid_posts(parsed), rules).drop("kw_match", "lang_match")
    score_posts(kept, lexicon).write.mode("overwrite").parquet(out_path)
    return envelopes.sparkSession.read.parquet(out_path)


def dedupe_to_table(store: DataFrame, out_path: str) -> DataFrame:
    """Write the store with documents that differ only in _id collapsed into one."""
    spark = store.sparkSession
    analytics.dedupe_documents(store).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def compact_table(store: DataFrame, out_path: str, files: int = 1) -> DataFrame:
    """Rewrite a table into at most ``files`` files, every row unchanged."""
    spark = store.sparkSession
    write_compacted(store, out_path, files)
    return spark.read.parquet(out_path)


_ARROW_TYPES = {
    T.StringType: "string", T.IntegerType: "int32", T.LongType: "int64", T.DoubleType: "float64",
    T.FloatType: "float32", T.BooleanType: "bool", T.BinaryType: "binary",
}


class FolderDocumentWriter:
    """A document store kept as Parquet files in a shared folder, local or in a store such as HDFS or S3.

    Each part of a batch is one file, written under a temporary name and then
    renamed, so a repeated part replaces its earlier file.
    """

    def __init__(self, root: str, fields: list[tuple[str, str]]):
        self.root = root
        self.fields = fields

    def __call__(self, batch_id: int, part: int, bulks: Iterator[list[dict]]) -> None:
        import pyarrow as pa
        import pyarrow.fs as fs
        import pyarrow.parquet as pq

        store, root = fs.FileSystem.from_uri(self.root)
        schema = pa.schema([(name, getattr(pa, kind)()) for name, kind in self.fields])
        folder, name = f"{root}/batch={batch_id}", f"part-{part:05d}.parquet"
        store.create_dir(folder)
        # Readers skip names starting with '_', so a half-written file is never read.
        staging = f"{folder}/_{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(staging) as out, pq.ParquetWriter(out, schema) as writer:
            for documents in bulks:
                writer.write_table(pa.Table.from_pylist(documents, schema=schema))
        store.move(staging, f"{folder}/{name}")


def arrow_fields(schema: T.StructType) -> list[tuple[str, str]]:
    """(name, pyarrow type factory name) for a flat Spark schema."""
    return [(f.name, _ARROW_TYPES[type(f.dataType)]) for f in schema.fields]


def store_documents(messages_df: DataFrame, lexicon: Lexicon, store_root: str, batch_id: int = 0, parts: int = 64) -> DataFrame:
    """Score the topic and bulk-insert one document per message into the store.

    Writes go through ``FolderDocumentWriter``; any writer with the same
    signature (a database client, say) can be used through ``write_documents``.
    ``parts`` tasks write at once; give more for a large backfill.
    """
    spark: SparkSession = messages_df.sparkSession
    docs = scored_documents(messages_df, lexicon)
    factory = functools.partial(FolderDocumentWriter, store_root, arrow_fields(docs.schema))
    write_documents(docs, factory, batch_id, parts=parts)
    return spark.read.schema(docs.schema).parquet(store_root).select(*docs.columns)


def backfill_missed_posts(messages_df: DataFrame, lexicon: Lexicon, store_root: str, parts: int = 64) -> DataFrame:
    """Add to the store at ``store_root`` the posts of the topic that it lacks, and return these documents.

    A post is missed if no document has its tweet_id. It is taken from its
    earliest message, so one that was delivered twice is added once. Messages
    without a tweet_id can't be matched and are left out. A run that was
    interrupted can simply be repeated: what it has stored is no longer missed.
    """
    spark = messages_df.sparkSession
    decoded = messages.decode_messages(messages_df).drop("corrupt").where("tweet_id is not null")
    stored = spark.read.schema("tweet_id string").parquet(store_root).select("tweet_id")
    first = F.min_by(F.struct(*decoded.columns), F.struct("timestamp", "partition", "offset"))
    missed = decoded.join(stored, "tweet_id", "left_anti").groupBy("tweet_id").agg(first.alias("first")).select("first.*")
    # What is missed changes while it is being stored, so it is fixed first.
    docs = saved(as_documents(missed, lexicon), "missed_posts")
    write_documents(docs, functools.partial(FolderDocumentWriter, store_root, arrow_fields(docs.schema)), time.time_ns(), parts=parts)
    return docs
