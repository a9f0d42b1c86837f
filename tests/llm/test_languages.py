import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pulsewire.llm import languages as lang


def test_held_out_accuracy(spark, data_root):
    got = lang.predicted_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = got.join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert got.count() == truth.count() and len(rows) > 200
    wrong = [r for r in rows if r.lang_pred != r.lang]
    assert len(wrong) < 0.01 * len(rows), wrong
    assert all(0 <= r.score <= 1 for r in rows)


def test_shares_of_mixed_texts(spark):
    text = {"aa": "mona lumo tane kilu sano ", "bb": "zwrk grft xvut qyst wxrz ", "cc": "öäü ßöä üüß äöß öüä "}
    r = np.random.default_rng(2)
    make = lambda k, n: " ".join(r.choice(text[k].split(), n))
    docs = spark.createDataFrame([(make(k, 60), k, 1.5) for k in text for _ in range(20)] + [(None, "aa", 0.0), ("x", None, 0.0)], "text string, lang string, score double")
    model = lang.fit_languages(docs)
    assert model.languages == ["aa", "bb", "cc"]
    asked = [make("aa", 30), make("aa", 60) + " " + make("bb", 60), make("cc", 30).upper(), None, "", "12 !?", make("bb", 1), make("aa", 300_000)]
    rows = {x[0]: x for x in lang.identify_languages(spark.createDataFrame([(i, t, 7.0) for i, t in enumerate(asked)], "i int, text string, score double"), model).collect()}
    assert [rows[i].lang_pred for i in (0, 2, 3, 4, 5, 6, 7)] == ["aa", "cc", "und", "und", "und", "bb", "aa"]
    assert rows[0].shares == {"aa": 1.0} and rows[3].shares == {} and rows[0][2] == 7.0
    assert set(rows[1].shares) == {"aa", "bb"} and abs(rows[1].shares["aa"] - 0.5) < 0.1


def test_unknown_languages_are_explained_badly(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = lang.fit_languages(docs)
    known = lang.identify_languages(docs.where("lang is not null"), model)
    assert known.where("explained <= 0 and lang_pred <> 'und'").count() == 0
    # Made-up sentences in languages that the table doesn't have.
    others = ["Suomen kieli kuuluu uralilaisiin kieliin ja sitä puhuvat lähinnä suomalaiset. ", "Русский язык один из восточнославянских языков. ",
              "日本語は主に日本で話されている言語である。", "Język polski należy do grupy języków zachodniosłowiańskich. "]
    found = lang.identify_languages(spark.createDataFrame([(t * 3,) for t in others], "text string"), model)
    assert found.where("explained < 0").count() == len(others)


def test_counts_ignore_case_and_chunks():
    a, b = lang.gram_counts(pa.array(["Été  ONE, two", "été one two"]))
    assert (a == b).all()


def test_nothing_to_learn_or_predict(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = lang.fit_languages(none)
    assert lang.identify_languages(none, model).count() == 0
    assert lang.identify_languages(spark.createDataFrame([("abc",)], "text string"), model).first().lang_pred == "und"
