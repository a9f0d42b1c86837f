"""Plan shape and partitioning properties of the main operators."""
from pyspark.sql import functions as F

from pulsewire.functions.scoring import Lexicon
from pulsewire.operators import analytics, terms
from pulsewire.plans.scoring import enrich_messages
from pulsewire.sources.tables import read_documents_json, read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python(spark, data_root):
    root = f"{data_root}/sf0.01"
    lexicon = Lexicon.from_table(read_table(spark, root, "lexicon"))
    plan = _plan(enrich_messages(read_table(spark, root, "topic_messages"), lexicon))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_store_scans_prune_columns_and_push_filters(spark, data_root):
    store = read_table(spark, f"{data_root}/sf0.01", "post_store")
    plan = _plan(analytics.sentiment_by_account_size(store))
    assert "ReadSchema: struct<user_follower:int,sentiment:string>" in plan
    assert "PushedFilters: [IsNotNull(sentiment)]" in plan


def test_counts_add_up(spark, data_root):
    store = read_table(spark, f"{data_root}/sf0.01", "post_store")
    total = analytics.post_count(store).first().nb_tweet
    labelled = store.where(F.col("sentiment").isNotNull()).count()
    assert sum(r.nb_sentiment for r in analytics.sentiment_counts(store).collect()) == labelled
    assert sum(r.nb_tweet for r in analytics.sentiment_by_account_size(store).collect()) == labelled
    usable = store.where(F.col("polarity").isNotNull() & ~F.isnan("polarity")).count()
    assert sum(r.nb_tweet for r in analytics.polarity_histogram(store).collect()) == usable
    assert labelled <= total


def test_results_do_not_depend_on_partitioning(spark, data_root):
    root = f"{data_root}/sf0.01"
    store = read_table(spark, root, "post_store")
    stops = terms.load_stop_words(read_table(spark, root, "stop_words"))
    for op in (analytics.polarity_box, analytics.describe_by_sentiment,
               lambda s: terms.folded_terms(s, stops), analytics.latest_posts):
        one = sorted((_rounded(r) for r in op(store.coalesce(1)).collect()), key=str)
        many = sorted((_rounded(r) for r in op(store.repartition(11)).collect()), key=str)
        assert one == many


def _rounded(row):
    """Floats to 9 places: summation order may change the last digits."""
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def test_label_order_and_listing(spark, data_root):
    store = read_table(spark, f"{data_root}/sf0.01", "post_store")
    ordered = [r.sentiment for r in analytics.order_by_sentiment(analytics.sentiment_counts(store)).collect()]
    assert ordered == ["Negative", "Neutral", "Positive"]
    assert analytics.filter_sentiment(store, "Neutral").where(F.col("sentiment") != "Neutral").count() == 0
    assert analytics.post_listing(store).columns == ["user_name", "text", "polarity", "sentiment", "created_at"]


def test_document_export_round_trip(spark, data_root, scratch):
    store = read_table(spark, f"{data_root}/sf0.01", "post_store")
    store.write.json(f"{scratch}/export")
    back = read_documents_json(spark, f"{scratch}/export")
    assert back.count() == store.count()
    assert back.schema == store.schema
