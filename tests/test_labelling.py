import pytest

from pulsewire.plans import labelling
from pulsewire.sources.tables import read_table


def test_held_out_accuracy_beats_the_commonest_label(spark, data_root, scratch):
    store = read_table(spark, f"{data_root}/sf0.01", "post_store")
    found = labelling.learn_labels(store, f"{scratch}/model", f"{scratch}/accuracy")
    assert found.count() == store.where(labelling.held_out(store["processed_text"])).count()
    report = spark.read.parquet(f"{scratch}/accuracy").first()
    assert report.accuracy > report.commonest_share + 0.2
    by_text = found.join(store.select("_id", "processed_text"), "_id").select("processed_text", "predicted").distinct()
    assert by_text.count() == by_text.select("processed_text").distinct().count()


def documents(spark, rows):
    return spark.createDataFrame(rows, "_id string, sentiment string, processed_text string, predicted int, words int").drop("predicted", "words")


@pytest.mark.parametrize("labels", [["Neutral"], ["Positive", "Negative"]])
def test_few_labels_and_odd_texts(spark, scratch, labels):
    rows = [(str(i), labels[i % len(labels)], f"word{i % len(labels)} text{i}", 0, 0) for i in range(60)]
    rows += [("n", None, "word0", 0, 0), ("e", labels[0], "", 0, 0), ("m", labels[0], None, 0, 0)]
    found = labelling.learn_labels(documents(spark, rows), f"{scratch}/model", f"{scratch}/accuracy").collect()
    assert found and all(x.predicted in labels for x in found)
    assert all(x.predicted == labels[int(x._id) % len(labels)] for x in found if x._id.isdigit())


def test_nothing_to_learn_from(spark, scratch):
    assert labelling.learn_labels(documents(spark, [("1", None, "a", 0, 0)]), f"{scratch}/m", f"{scratch}/a").collect() == []
