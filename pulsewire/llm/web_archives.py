"""Write pages as WARC records in ZIP packages, and read such packages by range.

A package is a ZIP file whose members are stored, not deflated: a
``archive/*.warc.gz`` member of separately gzipped records, and an
``indexes/*.cdxj`` member with each record's place. A reader therefore needs
only the ZIP directories, the index and the ranges of the records it wants;
nothing is extracted. Files are reached through pyarrow's file systems, so
their folder may be on any store that all executors share.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.session import saved, work_path

READ_BYTES = 16 << 20
CAPTURED = "2026-01-01T00:00:00Z"
RECORDS = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def _record(page_id: int | None, url: str | None, payload: bytes | None, first_id: int | None, digest: str, size: int) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's full length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (payload or b"")
    head = {"WARC-Type": "response" if first_id is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": CAPTURED,
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", url)
    if first_id is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{first_id}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """One gzipped WARC record as a row of RECORDS; digest and length of a stored payload are taken anew."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
        return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), "revisit", None, size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), page("WARC-Refers-To")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], payload, len(payload), digest, None


def write_packages(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, package_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as packages below ``folder``; returns their paths and record counts.

    The payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of at least ``least_revisit_bytes`` bytes, the one with the
    smallest page_id is stored and the others refer to it; so rows that repeat
    that page_id are stored too. Each task writes files under new names, and
    only those of tasks that succeeded are in the list, itself a table in
    ``folder``.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    firsts = (rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(firsts, "digest", "left").withColumn("first_id", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")))
    rows = rows.select("page_id", "url", "digest", "first_id", F.octet_length("html").alias("size"), F.when(F.col("first_id").isNull(), F.col("html")).alias("html"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (x for b in batches for at in range(0, b.num_rows, 500) for x in b.slice(at, 500).to_pylist())
        row = next(records, None)
        store, base = fs.FileSystem.from_uri(folder)
        while row is not None:
            name, index, at = uuid.uuid4().hex, [], 0
            with store.open_output_stream(f"{base}/{name}.wacz") as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
                with package.open(f"archive/{name}.warc.gz", "w", force_zip64=True) as out:
                    while row is not None and at < package_bytes:
                        digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                        payload = None if row["html"] is None else row["html"].encode()
                        data = gzip.compress(_record(row["page_id"], row["url"], payload, row["first_id"], digest, row["size"]), 1, mtime=0)
                        out.write(data)
                        index.append((row["url"] or "", json.dumps({"offset": at, "length": len(data), "digest": digest, "filename": f"{name}.warc.gz"})))
                        at += len(data)
                        row = next(records, None)
                lines = "".join(f"{re.sub(r'[\x00-\x20\x7f]', '+', url)} 20260101000000 {place}\n" for url, place in sorted(index))
                package.writestr(f"indexes/{name}.cdxj", lines)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}.wacz"], "n_records": [len(index)]})

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    rows.mapInArrow(write, "path string, n_records long").write.parquet(f"{folder}/written.parquet")
    return spark.read.schema("path string, n_records long").parquet(f"{folder}/written.parquet")


def zip_members(file: pa.NativeFile) -> list[tuple[str, int, int, int]]:
    """(name, method, first byte of the data, stored bytes) of a ZIP file's members, from its directories."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record with the longest comment
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file, or cut off")
    length, start = struct.unpack_from("<II", tail, end + 12)
    entries = struct.unpack_from("<H", tail, end + 10)[0]
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":  # ZIP64: larger fields in a record of its own
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        entries, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, []
    for _ in range(entries):
        method, = struct.unpack_from("<H", directory, at + 10)
        stored, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        field, fields_end = at + 46 + n_name, at + 46 + n_name + n_extra
        while field + 4 <= fields_end:
            kind, n = struct.unpack_from("<HH", directory, field)
            if kind == 1:  # the values that don't fit, in this order: full size, stored size, header offset
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, field + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                header = next(wide) if header == 0xFFFFFFFF else header
            field += 4 + n
        file.seek(header + 26)
        members.append((name, method, header + 30 + sum(struct.unpack("<HH", file.read(4))), stored))
        at = fields_end + n_comment
    return members


def record_ranges(packages: DataFrame) -> DataFrame:
    """Where each record of the packages (path) lies: path, offset in the ZIP file, length."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for b in batches for x in b["path"].to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = {n: (method, at, size) for n, method, at, size in zip_members(file)}
                for index, (method, at, size) in members.items():
                    if not (index.startswith("indexes/") and index.endswith(".cdxj")):
                        continue
                    file.seek(at)
                    places = [json.loads(line.split(" ", 2)[2]) for line in file.read(size).decode().splitlines()]
                    starts = []
                    for x in places:
                        method, start, _ = members[f"archive/{x['filename']}"]
                        if method != zipfile.ZIP_STORED:
                            raise ValueError(f"{path}: {x['filename']} is compressed, so its records have no ranges")
                        starts.append(start + int(x["offset"]))
                    yield pa.RecordBatch.from_arrays([pa.array([path] * len(places), pa.string()), pa.array(starts, pa.int64()), pa.array([int(x["length"]) for x in places], pa.int64())], ["path", "offset", "length"])

    return packages.select("path").mapInArrow(read, "path string, offset long, length long")


def read_records(ranges: DataFrame, with_payload: bool = True) -> DataFrame:
    """Range-read the records named by ``ranges`` (path, offset, length); see RECORDS for the columns."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for x in batch.slice(at, 500).to_pylist():
                    if x["path"] != path:
                        if file:
                            file.close()
                        store, name = fs.FileSystem.from_uri(path := x["path"])
                        file = store.open_input_file(name)
                    file.seek(x["offset"])
                    row = parse_record(file.read(x["length"]))
                    rows.append(row if with_payload else (*row[:3], None, *row[4:]))
                types = (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [f"c{i}" for i in range(7)])
        if file:
            file.close()

    # Tasks get about READ_BYTES each, and neighbours in a file are read one after the other.
    ranges = saved(ranges, "record-ranges")
    n_tasks = 1 + (ranges.agg(F.sum("length")).first()[0] or 0) // READ_BYTES
    near = ranges.repartition(n_tasks, "path", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("path", "offset")
    return near.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list every record as read back from the packages."""
    packages = write_packages(spark.read.parquet(f"{root}/pages.parquet"), work_path(spark, "packages"))
    records = read_records(record_ranges(packages), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
