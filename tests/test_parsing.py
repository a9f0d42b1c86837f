import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsewire.functions.parsing import json_object, utc_hour, utc_instant

# Whether the text is one JSON object, and whether it has an object under "data".
TEXTS = {
    '{"a":1}': (True, False), ' {"a":1, "a":2} ': (True, False), '{"data":{}}': (True, True), '{"data":{"id":"9"},"b":[{}]}': (True, True),
    '{"data":"{\\"id\\":1}"}': (True, False), '{"data":null}': (True, False), '{"data":[{}]}': (True, False),
    "{'a':'9'}": (False, False), '{"a":1} xyz': (False, False), '{"a":1}{"a":2}': (False, False), '{"a":1},{"a":2}': (False, False),
    '{"a":"x\ny"}': (False, False), '{"a":1': (False, False), "[1]": (False, False), '"a"': (False, False), "null": (False, False), "": (False, False), None: (False, False),
}


def test_only_whole_json_objects_count(spark):
    table = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    assert {r[0]: (r[1], r[2]) for r in table.select("t", json_object(F.col("t")), json_object(F.col("t"), "data")).collect()} == TEXTS


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_instants_do_not_depend_on_the_session(spark, zone):
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()
    expected = {"2026-03-02T10:15:30.250Z": 10.2584, "2026-03-02 10:15:00": 10.25, "2026-03-02": 0, "2026-03-02T10:15": 10.25, "2026-03-02T10:15:00+05:30": 4.75,
                "10:15": None, "2026": None, "2026-02-30": None, "soon": None, "": None, None: None}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        at = utc_instant(F.col("t"))
        rows = spark.createDataFrame([(t,) for t in expected], "t string").select("t", F.unix_millis(at), F.unix_seconds(utc_hour(at))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for text, millis, hour in rows:
        if expected[text] is None:
            assert millis is None and hour is None, text
        else:
            assert (millis / 1000 - day) / 3600 == pytest.approx(expected[text], abs=1e-4), text
            assert (hour - day) / 3600 == int(expected[text])
