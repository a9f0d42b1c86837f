import pandas as pd
from pyspark.sql import functions as F

from pulsewire.functions.scoring import Lexicon, add_polarity
from pulsewire.plans.custom import score_with_scorer, word_list_scorer
from pulsewire.plans.fitting import fit_lexicon_weights, valence_documents
from pulsewire.sources.tables import read_table


def _mean_abs_error(store, lexicon):
    scored = add_polarity(store, "processed_text", lexicon, "ours")
    return scored.select(F.avg(F.abs(F.col("ours") - F.col("polarity")))).first()[0]


def test_fitted_weights_do_better_on_held_out_posts(spark, data_root):
    root = f"{data_root}/sf0.01"
    store = read_table(spark, root, "post_store").where(F.col("polarity").isNotNull())
    lexicon_table = read_table(spark, root, "lexicon")
    held_out = F.pmod(F.xxhash64("_id"), F.lit(5)) == 0
    train, test = store.where(~held_out), store.where(held_out)
    fitted = fit_lexicon_weights(train, lexicon_table, iterations=6)
    new_weights = lexicon_table.join(fitted.select("token", "fitted_weight"), "token", "left").select(
        "token", "kind", F.coalesce("fitted_weight", "weight").alias("weight"))
    before = _mean_abs_error(test, Lexicon.from_table(lexicon_table))
    after = _mean_abs_error(test, Lexicon.from_table(new_weights))
    assert after < before


def test_capitals_and_modifiers_belong_to_the_fitted_scorer(spark):
    # Made-up posts, scored with a weight of 3 for a word that the lexicon gives 1.
    kinds = "token string, kind string, weight double"
    modifier = ("very", "modifier", 0.293)
    texts = ["a Wonderful day", "so WONDERFUL it is", "very wonderful", "not wonderful!"] * 20
    posts = spark.createDataFrame([(t,) for t in texts], "processed_text string")
    store = add_polarity(posts, "processed_text", Lexicon.from_table(spark.createDataFrame([("wonderful", "valence", 3.0), modifier], kinds)))
    fitted = fit_lexicon_weights(store, spark.createDataFrame([("Wonderful", "valence", 1.0), modifier], kinds), iterations=30, ridge=0.001).collect()
    assert [(r.token, r.weight, r.n_docs) for r in fitted] == [("Wonderful", 1.0, 80)]
    assert abs(fitted[0].fitted_weight - 3) < 0.05


def test_each_text_is_split_into_words_once(spark):
    lexicon = Lexicon.from_table(spark.createDataFrame([("good", "valence", 2.0)], "token string, kind string, weight double"))
    docs = valence_documents(spark.createDataFrame([(0.5, "a good day"), (0.0, "a day"), (None, "good")], "polarity double, processed_text string"), lexicon)
    assert docs._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [(r.processed_text, [x.token for x in r.hits]) for r in docs.collect()] == [("a good day", ["good"])]


def test_custom_scorer_matches_direct_application(spark, data_root):
    root = f"{data_root}/sf0.01"
    scorer = word_list_scorer(read_table(spark, root, "lexicon"))
    posts = spark.createDataFrame(
        [(1, "Good news and hope"), (2, None), (3, "terrible and bad!"), (4, "")], "id int, text string")
    got = score_with_scorer(posts, scorer).orderBy("id").collect()
    direct = scorer(pd.Series([r.processed_text for r in got]))
    for row, value in zip(got, direct):
        assert row.polarity == float(pd.Series([value]).astype("float32")[0])
    assert got[1].processed_text == "None"
