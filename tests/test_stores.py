"""Stored tables: reruns replace, merges keep the latest, refreshes converge."""

import datetime as dt
import os

from pyspark.sql import functions as F

import oracle
from tidemark.plans import health, loads, quality, refresh
from tidemark.sources import sinks
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import jobs, score_store, stores


def test_load_rerun_replaces(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "odd")
    target = os.path.join(scratch_dir, "product_load")
    for _ in range(2):
        paths = loads.write_load(spark, root, loads.PRODUCT_SALES, target)
    valid = spark.read.parquet(paths["valid"])
    assert valid.count() == loads.load_product_sales(spark, root).count()
    assert valid.select("line_id").distinct().count() == valid.count()
    bad = spark.read.parquet(paths["quarantine"])
    assert bad.count() == loads.quarantine_rows(
        spark.read.parquet(f"{root}/product_sales.parquet"), loads.PRODUCT_SALES).count()


def test_team_upsert_keeps_latest_and_is_idempotent(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "odd")
    target = os.path.join(scratch_dir, "teams")
    for _ in range(2):
        path = loads.upsert_teams(spark, root, target)
    got = spark.read.parquet(path).toPandas()
    want = loads.load_football_teams(spark, root).toPandas()
    assert not oracle.mismatches(got, want, list(want.columns))


def test_daily_totals_upsert_is_idempotent(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "odd")
    target = os.path.join(scratch_dir, "totals")
    for _ in range(2):
        path = quality.upsert_daily_totals(spark, root, target)
    got = spark.read.parquet(path).toPandas()
    want = quality.latest_daily_totals(spark, root).toPandas()
    assert not oracle.mismatches(got, want, list(want.columns))


SCORED = ["saledate", "supermarket_health_score", "marketvalue", "rsi"]


def test_refresh_in_steps_with_a_restart_equals_one_run(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    state = os.path.join(scratch_dir, "refresh")
    for i, upto in enumerate([dt.datetime(2016, 1, 1), dt.datetime(2020, 6, 1), dt.datetime(2020, 6, 1), None]):
        if i == 2:
            # A run that stopped before it recorded how far it came: the record is that of the run before.
            sinks.replace_table(spark.read.parquet(f"{state}/progress/version-0000000000"), f"{state}/progress")
        out = refresh.refresh_health_score(spark, root, state, upto=upto)
    got = out.toPandas()
    want = health.supermarket_health(spark, root).toPandas()
    assert got["supermarket_health_score"].notna().sum() > 100
    assert not oracle.mismatches(got, want, SCORED)


def test_refresh_between_two_files_of_one_load(spark, data_root, scratch_dir):
    """All rows bear one load time and arrive in two files, some of them twice."""
    root, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "refresh")
    at = F.lit("2026-07-01 05:00:00").cast("timestamp")
    sales, totals = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").withColumn("ingested_at", at) for t in ("product_sales", "market_summary"))
    first = sales.where("line_id % 2 = 0")
    for part, days in ((first, "saledate < '2022-01-01'"), (sales.where("line_id % 2 = 1").unionByName(first.where("line_id % 10 = 0")), "saledate >= '2022-01-01'")):
        part.write.mode("append").parquet(f"{root}/product_sales.parquet")
        totals.where(days).dropDuplicates(["saledate"]).write.mode("append").parquet(f"{root}/market_summary.parquet")
        got = refresh.refresh_health_score(spark, root, state).toPandas()
    want = health.supermarket_health(spark, root).toPandas()
    assert want["supermarket_health_score"].notna().sum() > 100 and not oracle.mismatches(got, want, SCORED)


def test_refresh_keeps_rows_of_a_feed_that_lags(spark, data_root, scratch_dir):
    root, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "refresh")
    sales, totals = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("product_sales", "market_summary"))
    totals.write.parquet(f"{root}/market_summary.parquet")
    for late in ("ingested_at < '2019-01-01'", "ingested_at >= '2019-01-01'"):
        sales.where(late).write.mode("append").parquet(f"{root}/product_sales.parquet")
        got = refresh.refresh_health_score(spark, root, state).toPandas()
    assert not oracle.mismatches(got, health.supermarket_health(spark, root).toPandas(), SCORED)


def test_a_small_load_recounts_only_the_buckets_it_touches(spark, data_root, scratch_dir):
    root, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "refresh")
    sales, totals = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("product_sales", "market_summary"))
    totals.write.parquet(f"{root}/market_summary.parquet")
    sales.write.parquet(f"{root}/product_sales.parquet")
    refresh.refresh_health_score(spark, root, state)

    def counted():
        return {r.bucket: r.file for r in spark.read.parquet(f"{state}/counts").groupBy("bucket").agg(F.max("_metadata.file_path").alias("file")).collect()}

    before = counted()
    product = sales.where("productid is not null").first().productid
    late = sales.where(F.col("productid") == product).limit(1).withColumn("ingested_at", F.lit("2030-01-01").cast("timestamp"))
    late.write.mode("append").parquet(f"{root}/product_sales.parquet")
    got = refresh.refresh_health_score(spark, root, state).toPandas()
    after = counted()
    assert len(before) > 20 and 1 <= sum(before[b] != after[b] for b in before) <= 3
    assert not oracle.mismatches(got, health.supermarket_health(spark, root).toPandas(), SCORED)


def test_stored_tables_are_found_on_other_file_systems(spark, data_root, scratch_dir):
    # the session's own mount table gives the scratch folder a path that only Spark can open
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.stored.link./t", f"file://{scratch_dir}")
    target = "viewfs://stored/t/teams"
    assert not sinks.table_exists(spark, target) and sinks.current_table(spark, target) is None
    first = spark.createDataFrame([(1, "Old", None, None, dt.datetime(2020, 1, 1)), (2, "Two", None, None, dt.datetime(2020, 1, 1))], SCHEMAS["football_teams"])
    second = spark.createDataFrame([(1, "New", None, None, dt.datetime(2021, 1, 1))], SCHEMAS["football_teams"])
    for name, rows in (("a", first), ("b", second), ("b", None)):
        if rows is not None:
            rows.write.parquet(f"{scratch_dir}/{name}/football_teams.parquet")
        current = loads.upsert_teams(spark, f"{scratch_dir}/{name}", target)
        history = loads.merge_history(spark, f"{scratch_dir}/{name}", "viewfs://stored/t/history")
    assert {r.team_id: r.team_name for r in spark.read.parquet(current).collect()} == {1: "New", 2: "Two"}
    assert sorted((r.team_id, r.team_name, r.valid_to, r.is_current) for r in history.collect()) == [
        (1, "New", None, True), (1, "Old", dt.datetime(2021, 1, 1), False), (2, "Two", None, True)]


def test_totals_of_a_batch_that_was_stopped_after_storing_its_lines(spark, data_root, scratch_dir):
    rows = spark.read.parquet(f"{data_root}/sf0.001/product_sales.parquet")
    rows.write.parquet(f"{scratch_dir}/source")
    lines = quality.countable_lines(rows).withColumn("month", F.date_format("saledate", "yyyy-MM"))
    stores.append_new(spark, lines, f"{scratch_dir}/out/lines", ["line_id"], "month")
    jobs.run_to_end(jobs.start_detail_totals(spark, f"{scratch_dir}/source", f"{scratch_dir}/out"))
    got = jobs.detail_totals_table(spark, f"{scratch_dir}/out").toPandas()
    want = quality.daily_detail_totals(spark, f"{data_root}/sf0.001").toPandas()
    assert not oracle.mismatches(got, want, list(want.columns))


def test_load_times_keep_their_microseconds(spark, scratch_dir):
    day = dt.date(2020, 1, 1)
    loaded = [dt.datetime(2020, 1, 2, 0, 0, 0, 123001), dt.datetime(2020, 1, 2, 0, 0, 0, 123002)]
    spark.createDataFrame([(day, 1.0, loaded[0]), (day, 2.0, loaded[1])], SCHEMAS["market_summary"]).write.parquet(f"{scratch_dir}/summary")
    spark.createDataFrame([], SCHEMAS["product_sales"]).write.parquet(f"{scratch_dir}/detail")
    jobs.run_to_end(jobs.start_health_score(spark, f"{scratch_dir}/detail", f"{scratch_dir}/summary", f"{scratch_dir}/out"))
    assert [r.ingested_at for r in sinks.current_table(spark, f"{scratch_dir}/out/totals").collect()] == loaded[1:]
    assert [r.marketvalue for r in score_store.scores_table(spark, f"{scratch_dir}/out").collect()] == [2.0]
