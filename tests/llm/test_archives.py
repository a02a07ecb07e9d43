"""WARC archives written and read back."""

import gzip
import hashlib

from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan

from tidemark.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"
LONG = "<p>" + "é" * 600 + "</p>"
ROWS = [(1, "http://a.example/", LONG, "x"), (2, "http://b.example/", LONG, None), (3, None, None, None), (4, "http://c.example/\r\nX: y", "\r\n\r\nWARC/1.1\r\n", ""),
        (5, "u", "short", ""), (6, "u", "short", ""), (7, "u", "x" * 3_000_000, ""), (2, "http://b.example/", LONG, None), (None, "u", "no id", "")]


def test_round_trip(spark, scratch_dir):
    path = f"{scratch_dir}/archives"
    warc.write_pages(spark.createDataFrame(ROWS, SCHEMA), path)
    got = sorted(warc.read_warc(spark, path).collect(), key=lambda r: r.record_id)
    assert len(got) == len(ROWS)
    want = {f"<urn:page:{'' if i is None else i}>": (html or "").encode() for i, _, html, _ in ROWS}
    for r in got:
        payload = want[r.record_id]
        assert r.payload_bytes == len(payload) and r.payload_digest == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        if r.record_id == "<urn:page:1>":
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("revisit", "<urn:page:2>", b"")
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_filters_reach_the_reader(spark, scratch_dir):
    path = f"{scratch_dir}/archives"
    warc.write_pages(spark.createDataFrame(ROWS, SCHEMA), path)
    found = warc.read_warc(spark, path, "record_id string, record_type string").where("record_type = 'revisit'")
    assert [r.record_id for r in found.collect()] == ["<urn:page:1>"]
    reader = warc.WarcReader(path, None)
    kept = [GreaterThan(("payload_bytes",), 5), EqualTo(("payload_bytes",), 5)]
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), *kept])) == kept
    assert reader.wanted == {"record_type": {"revisit"}}


def test_content_types_are_those_of_the_payload(spark, scratch_dir):
    path = f"{scratch_dir}/archives"
    warc.write_pages(spark.createDataFrame(ROWS, SCHEMA), path)
    every = warc.read_warc(spark, path, "record_id string, content_type string")
    kinds = {r.content_type for r in every.collect()} - {None}
    assert kinds and all(every.where(F.col("content_type") == k).count() == sum(r.content_type == k for r in every.collect()) for k in kinds)
    assert every.where("content_type = 'application/http; msgtype=response'").count() == 0


def test_reads_plain_and_member_wise_compressed_files(spark, scratch_dir):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Type: text/plain\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with open(f"{scratch_dir}/a.warc", "wb") as f:
        f.write(record % 1 + record % 2)
    with open(f"{scratch_dir}/b.warc.gz", "wb") as f:
        f.write(gzip.compress(record % 3) + gzip.compress(record % 4))
    got = warc.read_warc(spark, scratch_dir).collect()
    assert sorted((r.record_id, bytes(r.payload), r.content_type) for r in got) == [(f"<urn:x:{i}>", b"hello", "text/plain") for i in (1, 2, 3, 4)]


def test_no_pages(spark, scratch_dir):
    warc.write_pages(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert warc.read_warc(spark, f"{scratch_dir}/none").count() == 0
