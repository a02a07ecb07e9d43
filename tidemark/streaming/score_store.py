"""A health score kept current from stored counts, so new rows cost no more than the products they touch.

Under a state folder lie

* ``detail``: the detail rows that count, by batch and by bucket of their entity's hash;
* ``counts``: for each bucket and date the counts behind uptrend, breadth and activity;
* ``totals``: the latest load of each date's total;
* ``scores``: the score table.

A batch is stored first. Then the counts of the buckets that it touches are computed anew from
their stored rows, as a late row changes what follows it in its entity's sequence. The score follows from
the counts of all buckets, a few rows a day. Each step can be repeated without doubling anything.
"""

from __future__ import annotations

from collections.abc import Sequence as Seq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import indicators as I
from tidemark.operators import series as R
from tidemark.plans import health
from tidemark.sources import sinks
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import stores

#: Buckets that entities are dealt to. A stored table keeps the number it was begun with.
BUCKETS = 64
BUCKET = "bucket"


def _panel(preset: health.HealthPreset) -> I.Panel:
    return preset.panel(series_keys=(BUCKET,))


def put_detail(rows: DataFrame, state: str, preset: health.HealthPreset, batch: str | Column) -> None:
    """Store the rows that count, under their ``batch``; a repeated batch replaces its earlier try."""
    used = I.used_rows(rows, preset.panel())
    bucket = F.pmod(F.xxhash64(preset.entity), F.lit(BUCKETS)).cast("int")
    out = used.select(preset.entity, preset.date, preset.value, *preset.tiebreak, (F.lit(batch) if isinstance(batch, str) else batch).alias(stores.BATCH), bucket.alias(BUCKET))
    sinks.overwrite_partitions(out.hint("rebalance", stores.BATCH, BUCKET), f"{state}/detail", [stores.BATCH, BUCKET])


def stored_detail(spark: SparkSession, state: str, preset: health.HealthPreset, batches: Seq[str] | None = None) -> DataFrame:
    """The stored detail rows, of all batches or those named. Filters on batch and bucket leave out whole folders."""
    kinds = {f.name: f for f in SCHEMAS[preset.detail].fields}
    schema = T.StructType([*(kinds[c] for c in (preset.entity, preset.date, preset.value, *preset.tiebreak)),
                           T.StructField(stores.BATCH, T.StringType()), T.StructField(BUCKET, T.IntegerType())])
    if not sinks.table_exists(spark, f"{state}/detail"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{state}/detail")
    return rows if batches is None else rows.where(F.col(stores.BATCH).isin(list(batches)))


def recount(detail: DataFrame, touched: Seq[int], state: str, preset: health.HealthPreset, windows: I.Windows = I.DEFAULT_WINDOWS) -> None:
    """Replace the daily counts of the ``touched`` buckets by those of their rows in ``detail``."""
    if touched:
        rows = I.entity_rows(detail.where(F.col(BUCKET).isin(list(touched))), _panel(preset), baseline=windows.baseline, mean=False)
        sinks.overwrite_partitions(I.daily_panel_counts(rows, _panel(preset)).hint("rebalance", BUCKET), f"{state}/counts", [BUCKET])


def merge_totals(rows: DataFrame, state: str, preset: health.HealthPreset) -> None:
    """Keep the latest load of each date's total."""
    columns = [preset.summary_date, preset.total, preset.loaded_at]
    stored = sinks.current_table(rows.sparkSession, f"{state}/totals")
    both = rows.select(columns) if stored is None else stored.select(columns).unionByName(rows.select(columns))
    sinks.replace_table(R.latest_per_key(both, [preset.summary_date], preset.loaded_at, [preset.total]), f"{state}/totals")


def update_scores(spark: SparkSession, state: str, preset: health.HealthPreset, since, stamp: Column) -> None:
    """Revise the score table from the stored counts and totals; rows that don't change keep their stamp."""
    counts = stores.read_or_none(spark, f"{state}/counts")
    if counts is None:
        none = stored_detail(spark, state, preset)
        counts = I.daily_panel_counts(I.entity_rows(none, _panel(preset), baseline=1, mean=False), _panel(preset))
    names = [c for c in counts.columns if c not in (BUCKET, preset.date)]
    daily = counts.groupBy(preset.date).agg(*[F.sum(c).alias(c) for c in names])
    totals = health.current_totals(sinks.current_table(spark, f"{state}/totals"), preset, since)
    fresh = health.components_from_counts(daily, totals, preset).select(preset.summary_date, F.col("score").alias(preset.score), preset.total, "rsi")
    stores.upsert_scores(spark, fresh, f"{state}/scores", preset.summary_date, [preset.score, preset.total, "rsi"], preset.created, stamp)


def scores_table(spark: SparkSession, state: str, preset: health.HealthPreset = health.SUPERMARKET) -> DataFrame:
    return sinks.current_table(spark, f"{state}/scores").select(*preset.columns).orderBy(preset.summary_date)
