import base64
import hashlib
import zipfile

import pytest
from pyarrow import fs

from pulsewire.llm import web_archives as w


def expected(rows, least=0):
    out, payloads = [], [(i, (h or "").encode()) for i, _, h in rows]
    for i, payload in payloads:
        first = min(j for j, p in payloads if p == payload)
        revisit = first != i and len(payload) >= least
        out.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out)


@pytest.mark.parametrize("least,package_bytes", [(0, 1 << 30), (5, 300)])
def test_round_trip(spark, tmp_path, least, package_bytes):
    pages = [(1, "http://a/é b\r\nX: y", "<p>one</p>"), (2, None, None), (3, "http://a/2", ""), (4, "u", "WARC/1.1\r\n\r\n\r\n"), (9, "u", "<p>one</p>"),
             (5, "u", "<p>one</p>"), (7, "long", "é" * 300_000), (7, "long", "é" * 300_000), (8, "u", "abc"), (6, "u", "abc")]
    frame = spark.createDataFrame([(*p, i) for i, p in enumerate(pages)], "page_id long, url string, html string, digest int").repartition(3)
    packages = w.write_packages(frame, f"file://{tmp_path}/out", least, package_bytes)
    records = w.read_records(w.record_ranges(packages)).collect()
    got = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records)
    assert got == expected(pages, least)
    stored = {r.page_id: bytes(r.payload) for r in records if r.record_type == "response"}
    assert all(stored[i] == (h or "").encode() for i, _, h in pages if i in stored)
    assert {r.url for r in records if r.page_id == 1} == {"http://a/é%20b%0D%0AX:%20y"}


@pytest.mark.parametrize("limit", [None, 100])
def test_directories_of_other_writers(tmp_path, monkeypatch, limit):
    if limit:  # as if larger sizes and offsets needed ZIP64
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    data = {"a": b"x" * 500, "é/ü": b"", "c": b"PK\x05\x06" * 50}
    with zipfile.ZipFile(tmp_path / "z", "w") as z:
        z.comment = b"any comment"
        for name, body in data.items():
            z.writestr(name, body)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "z")) as file:
        got = {}
        for name, method, at, size in w.zip_members(file):
            file.seek(at)
            got[name] = file.read(size)
    assert got == data and method == 0
    (tmp_path / "cut").write_bytes((tmp_path / "z").read_bytes()[:400])
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "cut")) as file, pytest.raises(ValueError):
        w.zip_members(file)


def test_query_over_tables(spark, data_root):
    pages = [tuple(x) for x in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, w.archived_pages(spark, f"{data_root}/sf0.01").collect())) == expected(pages)


def test_no_pages(spark, tmp_path):
    packages = w.write_packages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert w.read_records(w.record_ranges(packages)).count() == 0
