import datetime
import itertools
import re

from pyspark.sql import functions as F

from pulsewire.llm import pseudonyms as p

# Made-up values for the tests, each with the form that its pseudonym must have.
VALUES = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "4111111111111111": r"\d{16}", "378282246310005": r"\d{15}",
    "jane.doe_7@mail.example.com": r"[a-z]{4}\.[a-z]{3}_\d@mail\.example\.com", "233.254.104.120": r"\d+(\.\d+){3}",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}", "(617) 555-0199": r"\(\d{3}\) \d{3}-\d{4}", "078-05-1120": r"\d{3}-\d\d-\d{4}",
    "2021-02-28": r"\d{4}-\d\d-\d\d", "31.12.1999": r"\d\d\.\d\d\.\d{4}", "12/31/1999": r"\d\d/\d\d/\d{4}",
    'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"': r'token = "[0-9a-f]{40}"', "api_key: Zm9vYmFyYmF6cXV4": r"api_key: [A-Za-z0-9]{16}",
}
LEFT_ALONE = ["4111111111111112", "0000000000000000", "1234567890123", "2021-02-29", "99/99/2020", "1.2.3.4.5", "300.1.1.1", "version 10.20.30", "666-12-1234", "@home", "a@b", "token of thanks", "", " \n", None, "é" * 70_000, "a" * 70_000, "1" * 70_000]


def luhn(number):
    digits = [int(x) for x in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def changed(spark, texts, key="k"):
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "found int, text string, doc_id int").repartition(3)
    out = p.pseudonymise(frame, key)
    assert out.columns == frame.columns
    return [r.text for r in out.orderBy("doc_id").collect()]


def test_values_keep_their_format_and_stay_linked(spark):
    texts = [f"{v}, see ({v})!" for v in VALUES] + [f"tail é\n{v}" for v in VALUES]
    got = changed(spark, texts)
    for i, (value, form) in enumerate(VALUES.items()):
        new = got[i + len(VALUES)].removeprefix("tail é\n")
        assert re.fullmatch(form, new) and new != value
        assert got[i] == f"{new}, see ({new})!"
    cards = [g.removeprefix("tail é\n") for g in got[len(VALUES):len(VALUES) + 3]]
    assert all(luhn(c) % 10 == 0 for c in cards) and cards[0].replace(" ", "") == cards[1]
    assert max(map(int, got[4].split(",")[0].split("."))) < 256
    assert datetime.date.fromisoformat(got[8].split(",")[0]).year >= 1800
    other = changed(spark, texts, "other key")
    assert all(a != b for a, b in zip(got, other, strict=True))


def test_whole_secrets_and_long_addresses_change(spark):
    # Made-up secrets.
    values = ["k3y" + "Ab1" * 140, "eyJhbGci.eyJzdWIi.SflKxwRJ-x_0", "hunter2", "p@ss/w0rd!", "555-123-4567", "a" * 90 + "@mail.org", "correcthorsebattery"]
    texts = [f"password = {values[0]}", f"token: {values[1]}", f"password = {values[2]}", f"passwd='{values[3]}'", f"call {values[4]}.", values[5], f"secret={values[6]}"]
    got = changed(spark, texts)
    for text, new, value in zip(texts, got, values, strict=True):
        at = text.index(value)
        assert new[:at] == text[:at] and len(new) == len(text)
        old, new = (re.sub(r"@mail.org|[^A-Za-z0-9]", "", x[at:]) for x in (text, new))
        same = sum(a == b for a, b in zip(old, new, strict=True))
        assert same <= max(2, len(old) // 5), value
    same = changed(spark, ["secret=" + "a" * 160])[0].removeprefix("secret=")
    assert len({same[i:i + 32] for i in range(0, 160, 32)}) == 5


def test_other_text_is_left_alone(spark):
    assert changed(spark, LEFT_ALONE) == LEFT_ALONE


def test_permutation_is_one_to_one(spark):
    for sizes in [(5, 7), (3, 2, 6), (11,)]:
        rows = [(list(x),) for x in itertools.product(*map(range, sizes))]
        frame = spark.createDataFrame(rows, "x array<int>")
        new = frame.select(p.permute(F.col("x"), F.array(*map(F.lit, sizes)), "k", "t").alias("y")).collect()
        assert sorted(r.y for r in new) == sorted(x for x, in rows)


def test_no_python_in_the_plan(spark, data_root):
    out = p.pseudonymised_documents(spark, f"{data_root}/sf0.001")
    assert not re.search("Python|Arrow|Pandas", out._jdf.queryExecution().executedPlan().toString())
    before = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert out.schema == before.schema and out.count() == before.count()
    mail = out.join(before.select("doc_id", F.col("text").alias("old")), "doc_id").where(r"old rlike '[0-9]@mail'")
    assert mail.count() and not mail.where(F.expr(r"contains(text, regexp_extract(old, '[a-z]+[.][0-9]+@mail', 0))")).count()
