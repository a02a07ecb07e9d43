"""Streaming jobs that keep result tables current as rows arrive.

Each job reads a folder of Parquet files as a stream (files land in load
order), and handles every micro-batch in ``foreachBatch`` with ordinary batch
DataFrames. Progress lives in the query's checkpoint folder; every store write
can be repeated (see ``stores``), so a restart after a stop neither loses nor
doubles rows. Late rows are never dropped: each batch revises the stored
results that depend on them.

* ``start_detail_totals`` keeps daily revenue, distinct lines and distinct
  products; only the dates touched by a batch are recomputed, from the stored
  distinct lines of those dates.
* ``start_product_load`` validates sale lines, stores each valid line once
  (partitioned by month) and quarantines invalid rows.
* ``start_team_form`` keeps team form; a batch recomputes only the teams in
  the hash buckets its matches touch.
* ``start_health_score`` keeps the daily health score of a domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans import form, health, loads, quality
from tidemark.sources import sinks
from tidemark.sources.tables import SCHEMAS, read_stream
from tidemark.streaming import score_store, stores

TEAM_BUCKETS = 32


def _start(df: DataFrame, handle, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _month(c: str):
    return F.date_format(F.col(c), "yyyy-MM")


# Daily detail totals ------------------------------------------------------

def detail_totals_table(spark: SparkSession, target: str) -> DataFrame:
    totals = spark.read.parquet(f"{target}/totals")
    return totals.select("saledate", "lines", "revenue", "products").orderBy("saledate")


def start_detail_totals(spark: SparkSession, source: str, target: str,
                        available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Daily revenue and counts of the sale lines arriving under ``source``."""
    lines_path, totals_path = f"{target}/lines", f"{target}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = quality.countable_lines(batch).withColumn("month", _month("saledate"))
        stores.append_new(spark, fresh, lines_path, ["line_id"], "month")
        # All months of the batch, not of its new lines only: a batch that was stopped after
        # storing its lines has none left on its second try, but its totals are still to come.
        months = [r[0] for r in fresh.select("month").distinct().collect()]
        if not months:
            return
        redo = spark.read.parquet(lines_path).where(F.col("month").isin(months))
        totals = quality.detail_totals_of(redo).withColumn("month", _month("saledate"))
        sinks.overwrite_partitions(totals.hint("rebalance", "month"), totals_path, ["month"])

    stream = read_stream(spark, source, "product_sales", files_per_batch)
    return _start(stream, handle, f"{target}/_checkpoint", available_now)


# Validated product load ---------------------------------------------------

def start_product_load(spark: SparkSession, source: str, target: str,
                       available_now: bool = True,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Valid sale lines once each under ``target/valid``; invalid rows under ``target/quarantine``."""
    rules = loads.PRODUCT_SALES
    valid_path, bad_path = f"{target}/valid", f"{target}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = loads.valid_rows(batch, rules).withColumn("month", _month("saledate"))
        stores.append_new(spark, valid, valid_path, ["line_id"], "month")
        stores.put_batch(loads.quarantine_rows(batch, rules), bad_path, batch_id)

    stream = read_stream(spark, source, "product_sales", files_per_batch)
    return _start(stream, handle, f"{target}/_checkpoint", available_now)


def product_load_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    rules = loads.PRODUCT_SALES
    valid = spark.read.parquet(f"{target}/valid").select(*rules.columns)
    schema = T.StructType([*SCHEMAS["product_sales"].fields, T.StructField("reason", T.StringType())])
    bad = stores.read_batches(spark, f"{target}/quarantine", schema)
    quarantine = (bad.groupBy("line_id")
                     .agg(F.max("reason").alias("reason"), F.count(F.lit(1)).alias("copies"))
                     .orderBy("line_id"))
    return {"valid": valid, "quarantine": quarantine}


# Team form ----------------------------------------------------------------

def _bucket(c):
    return F.pmod(F.xxhash64(c), F.lit(TEAM_BUCKETS)).cast("int")


def start_team_form(spark: SparkSession, source: str, teams: DataFrame, target: str,
                    since=form.DEFAULT_SINCE, available_now: bool = True,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Team form from match results arriving under ``source``; ``teams`` is a static table."""
    matches_path, form_path = f"{target}/matches", f"{target}/form"
    schema = SCHEMAS["football_matches"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        stores.put_batch(batch, matches_path, batch_id)
        touched = (form.match_sides_of(batch, since)
                   .select(_bucket("team").alias("bucket")).distinct())
        if touched.isEmpty():
            return
        matches = stores.read_batches(spark, matches_path, schema)
        sides = (form.match_sides_of(matches, since).withColumn("bucket", _bucket("team"))
                 .join(F.broadcast(touched), "bucket", "left_semi"))
        rows = form.with_team_names(form.form_rows(sides), teams)
        out = (rows.withColumn("createddatetime", F.current_timestamp())
                   .select(*form.FORM_COLUMNS, "match_id", "side", _bucket("team").alias("bucket")))
        sinks.overwrite_partitions(sinks.stable(out), form_path, ["bucket"])

    stream = read_stream(spark, source, "football_matches", files_per_batch)
    return _start(stream, handle, f"{target}/_checkpoint", available_now)


def team_form_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/form").select(*form.FORM_COLUMNS).orderBy("match_date")


# Health score -------------------------------------------------------------

def start_health_score(spark: SparkSession, detail_source: str, summary_source: str,
                       target: str, preset: health.HealthPreset = health.SUPERMARKET,
                       since=health.DEFAULT_SINCE, available_now: bool = True,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """The domain's score from detail and daily-total rows arriving as two streams.

    Both streams are read as one (a tagged union of their rows). A micro-batch reads the stored
    detail of those buckets of entities only that its own rows touch; see ``score_store``.
    """
    dcols = [f.name for f in SCHEMAS[preset.detail].fields]
    scols = [f.name for f in SCHEMAS[preset.summary].fields]

    details = read_stream(spark, detail_source, preset.detail, files_per_batch).select(
        F.struct(*dcols).alias("detail"), F.lit(None).cast(SCHEMAS[preset.summary]).alias("summary"))
    totals = read_stream(spark, summary_source, preset.summary, files_per_batch).select(
        F.lit(None).cast(SCHEMAS[preset.detail]).alias("detail"), F.struct(*scols).alias("summary"))
    stream = details.unionByName(totals)

    def handle(batch: DataFrame, batch_id: int) -> None:
        score_store.put_detail(batch.where("detail is not null").select("detail.*"), target, preset, str(batch_id))
        detail = score_store.stored_detail(spark, target, preset)
        touched = [r[0] for r in detail.where(F.col(stores.BATCH) == str(batch_id)).select(score_store.BUCKET).distinct().collect()]
        score_store.recount(detail, touched, target, preset)
        score_store.merge_totals(batch.where("summary is not null").select("summary.*"), target, preset)
        score_store.update_scores(spark, target, preset, since, F.current_timestamp())

    return _start(stream, handle, f"{target}/_checkpoint", available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query started with ``available_now`` has processed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
