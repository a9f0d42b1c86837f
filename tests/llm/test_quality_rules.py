import math
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from pulsewire.llm import quality_rules as q


def test_rules_are_the_paths_of_the_trees():
    nodes = [(0, 0, 1, 2, 0, 5.0), (0, 1, -1, -1, -1, None), (0, 2, 3, 4, 0, 3.0), (0, 3, -1, -1, -1, None), (0, 4, -1, -1, -1, None), (1, 0, -1, -1, -1, None)]
    assert {str(r) for r in q.tree_rules(nodes)} == {"n_words <= 5", "n_words > 5", "n_words <= 3 and n_words > 5"}


def test_statistics_of_odd_texts(spark):
    rows = [(0, None), (1, ""), (2, " \n "), (3, "Ab ab\nAb ab\n## 12 É"), (4, "x" * 200_000), (5, "!!")]
    got = {r.k: r for r in q.with_statistics(spark.createDataFrame(rows, "k int, text string"), "text").collect()}
    assert all(getattr(got[k], name) == 0 for k in (0, 1, 2) for name in q.STATISTICS)
    r = got[3]
    assert (r.n_words, r.word_length, r.letter_share, r.upper_share, r.digit_share) == (7, 13 / 7, 9 / 13, 3 / 9, 2 / 13)
    assert (r.symbol_share, r.symbol_run_share, r.distinct_words, r.distinct_lines, r.line_words) == (2 / 13, 1 / 7, 4 / 7, 2 / 3, 7 / 3)
    assert got[4].word_length == 200_000 and got[5].symbol_share == 1


def test_statistics_count_every_kind_of_character(spark):
    # Made up for the test: capitals of several scripts, letters without case, marks, other digits, rare white space and repeated symbols.
    texts = ["ÀΣ Ǆǅ ʰ 漢字 क्षि", "á ٣४ ½ Ⅷ", "a b\x0bc\x0cd\r\ne", "a--b !! ?!x ##\t##", "..,;:'’- «a»", "İİ ß", "😀😀 a😀"]
    kinds = lambda x: [unicodedata.category(c) for c in x if c not in " \t\n\x0b\x0c\r"]
    found = q.with_statistics(spark.createDataFrame([(x,) for x in texts * 2], "text string"), "text").collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        printed, words = kinds(r.text), len(re.findall(r"[^ \t\n\x0b\x0c\r]+", r.text))
        letters, capitals = sum(k[0] == "L" for k in printed), printed.count("Lu")
        symbols = "".join(" " if c in " \t\n\x0b\x0c\r" or unicodedata.category(c)[0] in "LMN" else c for c in r.text)
        assert (r.word_length, r.letter_share, r.upper_share) == (len(printed) / words, letters / len(printed), capitals / letters if letters else 0)
        assert r.digit_share == printed.count("Nd") / len(printed)
        assert r.symbol_share == len(re.sub("[ .,;:'’-]", "", symbols)) / len(printed) and r.symbol_run_share == len(re.findall("[^ ]{2,}", symbols)) / words


def test_whole_texts_are_searched_few_times(spark):
    plan = q.with_statistics(spark.createDataFrame([("a",)], "text string"), "text")._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"(?:regexp_replace|regexp_count|split|lower|replace)\(~text#", plan)) == 4


def test_score_is_the_weighted_sum_of_rules(spark):
    ensemble = q.RuleEnsemble([(q.Rule((("n_words", True, 1.0),)), 2.0), (q.Rule((("n_words", False, 2.0), ("upper_share", True, 0.5))), -1.0)], 0.5)
    rows = [(None, 7), ("a", 8), ("A B", 9), ("a b c", 9)]
    frame = spark.createDataFrame(rows, "text string, n_words int").withColumn("score", F.lit("x"))
    found = [tuple(x) for x in q.score_texts(frame, ensemble).collect()]
    assert [x[:3] for x in found] == [(*r, "x") for r in rows]
    assert [x[3] for x in found] == pytest.approx([1 / (1 + math.exp(-x)) for x in (0.5, 0.5, 1.5, 2.5)])


def test_missing_labels(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(9)], "doc_id long, text string")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, label int")
    assert q.fit_rules(docs, labels([])) == ([], 0.0)
    assert q.fit_rules(docs, labels([(1, None), (99, 0)])) == ([], 0.0)
    assert q.fit_rules(docs, labels([(i, 1) for i in range(9)])) == ([], math.log(10))
    assert q.score_texts(docs.limit(0), q.RuleEnsemble([], 0.0)).count() == 0


def test_held_out_accuracy(spark, data_root):
    root = f"{data_root}/sf0.1"
    found = q.document_quality(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert found.count() == docs.count() and found.where("score is null or score < 0 or score > 1").count() == 0
    known = found.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out")
    right = known.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"))
    assert all(r.right > 0.95 for r in right.collect())
