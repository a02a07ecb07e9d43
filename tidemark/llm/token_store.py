"""Token ids on disk: ORC files in document order.

ORC stores the ids run-length encoded in stripes; compressing those again costs more than it saves. Its row indexes and the Bloom filters
on the document id let a reader skip stripes, and the stripes are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import join_small
from tidemark.llm.token_cache import encoder

SCHEMA = "doc_id long, n_tokens int, token_ids array<int>"
#: As written: ``place`` counts the ids before the row in its task, so that rows with one id keep their order.
WRITTEN = f"{SCHEMA}, place long"
#: Rows whose ids are handed to Spark in one Arrow batch.
ROWS = 256


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1) -> None:
    """Encode each row of ``docs`` and write it to a new folder, in ascending order of its id.

    ``end_id`` ends each document. Null and empty texts have this id alone. Null ids come first,
    rows with one id stand together in no set order. Other columns are not read. The texts are
    sorted before they are encoded, as they take less room than their ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, place = encoder(tokenizer_path), 0
        for batch in batches:
            done = 0
            for ids in own.encode_array(batch.column(1)):
                ends = ids.offsets.to_numpy()
                values = pa.array(np.insert(ids.values.to_numpy(), ends[1:], end_id))
                ends = ends + np.arange(len(ends), dtype=np.int32)
                part = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(ids)), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends), values), pa.array(place + ends[:-1].astype(np.int64))],
                    names=["doc_id", "n_tokens", "token_ids", "place"])
                done, place = done + len(ids), place + len(values)
                for i in range(0, len(ids), ROWS):
                    yield part.slice(i, ROWS)

    docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, WRITTEN) \
        .write.option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01") \
        .option("compression", "none").orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) of the documents under ``path``."""
    return spark.read.schema(SCHEMA).orc(path)


def summarize(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document under ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is of the ids as little-endian
    32-bit integers. Each file holds a range of document ids and each row its place, so positions need the
    files' totals only.
    """
    def crcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(4)
            at = ids.offsets.to_numpy()
            octets = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
            crc = pa.array([zlib.crc32(octets[4 * a:4 * b]) for a, b in zip(at, at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], crc], names=["file", "doc_id", "n_tokens", "place", "ids_crc32"])

    file = F.col("_metadata.file_name").alias("file")
    written = spark.read.schema(WRITTEN).orc(path)
    rows = written.select(file, "doc_id", F.col("n_tokens").cast("long"), "place", "token_ids") \
        .mapInArrow(crcs, "file string, doc_id long, n_tokens long, place long, ids_crc32 long")
    files = written.select(file, "doc_id", "n_tokens", "place").groupBy("file") \
        .agg(F.min("doc_id").alias("lowest"), F.sum("n_tokens").alias("total"), F.min("place").alias("first"))
    order = Window.orderBy(F.col("lowest").asc_nulls_first(), "file")
    files = files.select("file", (F.sum("total").over(order) - F.col("total") - F.col("first")).alias("before"))
    return join_small(rows, files, ["file"]).select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
