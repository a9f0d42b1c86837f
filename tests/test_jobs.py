import functools
import glob
import os

from pulsewire.functions.scoring import Lexicon
from pulsewire.plans import jobs
from pulsewire.plans.scoring import scored_documents
from pulsewire.sources.tables import read_table


def test_compaction_limits_files_and_keeps_rows(spark, data_root, scratch):
    store = read_table(spark, f"{data_root}/sf0.01", "post_store").repartition(5)
    out = os.path.join(scratch, "compacted")
    result = jobs.compact_table(store, out, files=2)
    assert len(glob.glob(os.path.join(out, "*.parquet"))) <= 2
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, store.collect()))


def test_backfill_adds_what_the_store_lacks_once(spark, data_root, scratch):
    messages = read_table(spark, f"{data_root}/sf0.001", "topic_messages")
    lexicon = Lexicon.from_table(read_table(spark, f"{data_root}/sf0.001", "lexicon"))
    jobs.store_documents(messages.where("offset % 3 = 0"), lexicon, store := f"{scratch}/store", parts=2)
    everything = scored_documents(messages, lexicon).where("tweet_id is not null").orderBy("_id").collect()
    have = {r.tweet_id for r in everything if r.offset % 3 == 0}
    sent = {(r.partition, r.offset): r.timestamp for r in messages.select("partition", "offset", "timestamp").collect()}
    want = {}
    for r in sorted(everything, key=lambda r: (sent[r.partition, r.offset], r.partition, r.offset)):
        if r.tweet_id not in have:
            want.setdefault(r.tweet_id, r)
    added = jobs.backfill_missed_posts(messages, lexicon, store, parts=3)
    assert sorted(map(str, added.collect())) == sorted(map(str, want.values())) and want
    stored = spark.read.schema(added.schema).parquet(store).select(*added.columns)
    assert {r.tweet_id for r in stored.collect() if r.tweet_id} == {r.tweet_id for r in everything}
    before = stored.count()
    assert jobs.backfill_missed_posts(messages, lexicon, store).count() == 0
    assert spark.read.schema(added.schema).parquet(store).count() == before
