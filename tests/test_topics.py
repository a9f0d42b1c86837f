import math
from collections import Counter, defaultdict

from pyspark.ml import PipelineModel

from pulsewire.operators.terms import load_stop_words, tokenize_terms
from pulsewire.plans.topics import discover_topics
from pulsewire.schemas import STORE_SCHEMA
from pulsewire.sources.tables import read_table


def shared_information(terms, topics):
    """How much a document's topic tells of its common terms, in nats."""
    common = {w for w, n in Counter(w for t in terms.values() for w in t).items() if n >= len(terms) / 100}
    pairs = Counter((topics[i], w) for i, t in terms.items() for w in t if w in common)
    by_topic, by_term, total = Counter(), Counter(), sum(pairs.values())
    for (t, w), n in pairs.items():
        by_topic[t] += n
        by_term[w] += n
    return sum(n / total * math.log(n * total / (by_topic[t] * by_term[w])) for (t, w), n in pairs.items())


def test_topics_of_stored_posts(spark, data_root, scratch):
    store, stop = (read_table(spark, f"{data_root}/sf0.01", name) for name in ("post_store", "stop_words"))
    stop = load_stop_words(stop)
    topics = {r["_id"]: r.topic for r in discover_topics(store, stop, f"{scratch}/topics").collect()}
    terms = {r["_id"]: frozenset(t.lower() for t in r.terms) for r in tokenize_terms(store, stop).collect()}
    assert topics.keys() == terms.keys() and set(topics.values()) <= {None, *range(10)}
    same = defaultdict(set)
    for i, t in terms.items():
        same[t].add(topics[i])
        assert (topics[i] is None) == (not t)
    assert all(len(x) == 1 for x in same.values())
    assert shared_information(terms, topics) >= 0.3
    assert PipelineModel.load(f"{scratch}/topics/model").stages
    assert spark.read.parquet(f"{scratch}/topics/words").where("n < 1 or lift <= 0").count() == 0


def test_few_documents(spark, scratch):
    make = lambda texts: spark.createDataFrame([[{"_id": str(i), "processed_text": t}.get(f.name) for f in STORE_SCHEMA.fields] for i, t in enumerate(texts)], STORE_SCHEMA)
    assert discover_topics(make([]), [], f"{scratch}/none").count() == 0
    assert [r.topic for r in discover_topics(make([None, "", "12"]), [], f"{scratch}/empty").collect()] == [None] * 3
    got = {r["_id"]: r.topic for r in discover_topics(make(["sun wind", "Wind sun sun", "coal", None]), [], f"{scratch}/few", k=2).collect()}
    assert got["0"] == got["1"] != got["2"] and got["3"] is None
