"""WARC archives: a Spark data source that reads them, and a writer of crawled pages.

``write_pages`` keeps each payload once: pages with an equal payload of at least
``min_revisit_bytes`` bytes refer to one response. Records are written with Spark's
text writer, so its commit protocol covers lost executors and any file system.

``read_warc`` reads archives back, gzipped or not, with the ``warc`` data source.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

SCHEMA = """record_id string, record_type string, target_uri string, record_date string, payload_digest string,
            refers_to string, content_type string, payload_bytes long, payload binary"""
#: The WARC header that each column holds.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "record_date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
           "content_type": "content-type"}
#: Bytes of files that one task reads, and of payloads that one batch holds.
TASK_BYTES, BATCH_BYTES = 64 << 20, 16 << 20


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                min_revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to a new folder of ``.gz`` archives.

    Of rows with equal payloads of ``min_revisit_bytes`` or more, the one with the
    largest id is the response and the others revisit it, without a payload of their
    own; the revisits keep the length of the full payload in their HTTP header. A null
    payload is written as an empty one. Rows without an id are responses under an
    empty id. Repeated ids are written as they come. Line breaks in a URL become spaces.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.regexp_replace(F.col(url_col), r"[\r\n]+", " ").alias("url"), payload.alias("payload")) \
        .select("*", F.sha1(F.col("payload").cast("binary")).alias("digest"), F.octet_length("payload").alias("bytes"))
    first = rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.col("original").isNotNull() & (F.col("id") != F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("original"))),
                                 F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    # each record ends in two line breaks, which the text writer adds
    rows.join(first, "digest", "left").select(record.alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def line(name: str, value: Column) -> Column:
    """One header line; null where the value is."""
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def read_warc(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """The records under ``path``, with the columns of ``schema`` (any of ``SCHEMA``'s).

    Filters on the header columns are applied to the parsed header, before the payload
    is touched; without ``payload`` in ``schema`` no payload is decoded. Columns whose
    header is absent are null. ``payload_bytes`` is the length of the full payload, also
    for revisits. This turns on the session's filter pushdown for Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(schema).load(path)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path on it. ``s3a`` and ``s3n`` are Hadoop's names for S3."""
    path = re.sub(r"^s3[an]:", "s3:", path)
    return fs.FileSystem.from_uri(path) if re.match(r"\w[\w+.-]+:", path) else (fs.LocalFileSystem(), path)


class Files(InputPartition):
    def __init__(self, paths: list[str]) -> None:
        self.paths = paths


class WarcSource(DataSource):
    """Data source ``warc``: the folder or file is its path."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema) -> None:
        self.path, self.schema, self.wanted = path, schema, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take what tests a header column for one or several values; Spark does the rest."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files packed to about ``TASK_BYTES`` a task; empty and hidden ones are left out."""
        store, path = opened(self.path)
        found = store.get_file_info(path)
        if found.type == fs.FileType.Directory:
            found = store.get_file_info(fs.FileSelector(path, recursive=True))
        else:
            found = [found]
        groups, size = [[]], 0
        for f in sorted((f for f in found if f.is_file and f.size and f.base_name[0] not in "._"), key=lambda f: f.path):
            if groups[-1] and size + f.size > TASK_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(f.path)
            size += f.size
        return [Files(g) for g in groups]

    def read(self, part: Files) -> Iterator[pa.RecordBatch]:
        store, _ = opened(self.path)
        names = self.schema.names
        arrow = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
        rows, held = [], 0
        for path in part.paths:
            with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
                for row in records(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw), self.wanted, "payload" in names):
                    rows.append(row)
                    held += 200 + len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)


def header(stream) -> dict[str, str]:
    """The header fields up to the next empty line, names in lower case."""
    out = {}
    while text := stream.readline().rstrip(b"\r\n"):
        name, _, value = text.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def skip(stream, n: int) -> None:
    while n > 0 and (got := len(stream.read(min(n, 1 << 20)))):
        n -= got


def records(stream, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[dict]:
    """The records whose header columns have the ``wanted`` values."""
    while text := stream.readline():
        if not text.startswith(b"WARC/"):
            continue  # the empty lines between records
        fields = header(stream)
        left = int(fields.get("content-length", 0))
        row = {c: fields.get(h) for c, h in HEADERS.items()}
        if all(row[c] in v for c, v in wanted.items() if c != "content_type"):
            full = None
            if "application/http" in (row["content_type"] or ""):
                counted = Counted(stream)
                inner = header(counted)
                left -= counted.read_bytes
                full = inner.get("content-length") if row["record_type"] == "revisit" else None
                row["content_type"] = inner.get("content-type")
            # the payload's own type is known only now
            if row["content_type"] in wanted.get("content_type", {row["content_type"]}):
                row["payload_bytes"] = int(full) if full else left
                if with_payload:
                    row["payload"] = stream.read(left)
                    left = 0
                yield row
        skip(stream, left)


class Counted:
    """Lines of a stream, with the number of bytes that they took."""

    def __init__(self, stream) -> None:
        self.stream, self.read_bytes = stream, 0

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.read_bytes += len(line)
        return line
