"""Tables that incremental jobs keep between runs and micro-batches.

Every write here can be repeated without doubling rows:

* ``put_batch`` stores a batch of raw rows under ``batch=<id>`` with dynamic
  partition overwrite, so a retried batch replaces its own earlier attempt.
* ``append_new`` appends only rows whose key is not stored yet; the anti-join
  is confined to the dates the batch touches, so it reads only the stored
  partitions of those dates.
* ``upsert_scores`` writes the next version of a keyed result table, keeping the stamp of rows
  whose values did not change.
"""

from __future__ import annotations

from collections.abc import Sequence as Seq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import sinks

BATCH = "batch"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if sinks.table_exists(spark, path) else None


def put_batch(df: DataFrame, path: str, batch_id) -> None:
    """Store ``df`` as batch ``batch_id`` of the table at ``path``, replacing an earlier try."""
    sinks.overwrite_partitions(df.withColumn(BATCH, F.lit(str(batch_id))), path, [BATCH])


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All stored batches of raw rows (an empty frame before the first batch)."""
    stored = read_or_none(spark, path)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.drop(BATCH)


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: Seq[str],
               partition_by: str) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path``; return them.

    ``df`` must hold each key once. The stored side is read only for the
    partitions (``partition_by`` values) present in ``df``.
    """
    stored = read_or_none(spark, path)
    if stored is None:
        new = df
    else:
        # Listed values prune the stored folders; the calendar bounds their number.
        touched = [r[0] for r in df.select(partition_by).distinct().collect()]
        candidates = stored.where(F.col(partition_by).isin(touched))
        new = df.join(candidates.select(*keys), list(keys), "left_anti")
    # Materialised first: once appended, the rows would no longer be new.
    new = sinks.stable(new)
    # One task writes a partition's file, or several where it is large.
    new.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
    return new


def upsert_scores(spark: SparkSession, fresh: DataFrame, path: str, key: str,
                  values: Seq[str], stamp_col: str, stamp: Column) -> None:
    """Replace the keyed table at ``path`` by ``fresh``.

    A row whose ``values`` equal the stored ones keeps its stamp; changed and
    new rows get ``stamp``; keys no longer in ``fresh`` are removed.
    """
    stored = sinks.current_table(spark, path)
    if stored is None:
        out = fresh.withColumn(stamp_col, stamp)
    else:
        old = stored.select(key, *[F.col(v).alias(f"_old_{v}") for v in values],
                            F.col(stamp_col).alias("_old_stamp"))
        same = None
        for v in values:
            eq = F.col(v).eqNullSafe(F.col(f"_old_{v}"))
            same = eq if same is None else same & eq
        out = (fresh.join(old, key, "left")
                    .withColumn(stamp_col, F.when(same & F.col("_old_stamp").isNotNull(),
                                                  F.col("_old_stamp")).otherwise(stamp))
                    .drop(*[f"_old_{v}" for v in values], "_old_stamp"))
    sinks.replace_table(out, path)
