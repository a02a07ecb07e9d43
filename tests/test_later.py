"""Backtests, stored score tables, names on match day and sketches of active entities."""

import datetime as dt
import os

from pyspark.sql import functions as F

import oracle
from tidemark.operators import indicators as I
from tidemark.plans import activity, form, health, loads, outlook, quality
from tidemark.sources.tables import SCHEMAS


def test_backtest_equals_a_loop_over_days(spark):
    rows = []
    for d, domain in enumerate(("a", "b")):
        for i in range(60):
            ranks = [None if i % 11 == c else float(i % 100) for c in range(5)]
            total = None if i == 40 + d else 0.0 if i < 4 else float(100 + i * (-1) ** i)
            rows.append((domain, dt.date(2024, 1, 1) + dt.timedelta(days=i * 2), float(min(100, i * 7 % 110)), total, *ranks))
    names = [f"rank_{c}" for c in I.SCORE_COMPONENTS]
    df = spark.createDataFrame(rows, "domain string, day date, health_score double, total double, " + ", ".join(f"{n} double" for n in names))
    got = outlook.backtest(df, rows=4).collect()
    want = {}
    for domain in ("a", "b"):
        own = [r for r in rows if r[0] == domain]
        for i, r in enumerate(own):
            past, after = ([x[3] for x in own[max(0, a):b]] for a, b in ((i - 3, i + 1), (i + 1, i + 5)))
            if len(past) == len(after) == 4 and None not in past + after + list(r[4:]) and sum(past):
                want.setdefault((domain, min(90, int(r[2] // 10) * 10)), []).append(sum(after) / sum(past) - 1)
    assert len(got) == len(want) > 5
    for r in got:
        changes = want[r.domain, r.band]
        assert r.days == len(changes) and abs(r.mean_change - sum(changes) / len(changes)) < 1e-9
        assert abs(r.share_up - sum(c > 0 for c in changes) / len(changes)) < 1e-12


def test_score_table_keeps_other_domains_and_replaces_its_own(spark, data_root, scratch_dir):
    root, target = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "scores")
    first = health.write_health_scores(spark, root, target, load_time=dt.datetime(2026, 7, 1), domains=("restaurant",)).toPandas()
    for day in (2, 3):
        out = health.write_health_scores(spark, root, target, load_time=dt.datetime(2026, 7, day), domains=("supermarket",))
    stamps = {(r.domain, r.created_at.day) for r in out.select("domain", "created_at").distinct().collect()}
    assert stamps == {("restaurant", 1), ("supermarket", 3)}
    assert out.select("domain", "day").distinct().count() == out.count()
    assert not oracle.mismatches(out.where("domain = 'restaurant'").toPandas(), first, list(first.columns))
    want = health.supermarket_health(spark, root).select(F.col("saledate").alias("day"), F.col("supermarket_health_score").alias("health_score"), F.col("marketvalue").alias("total"), "rsi").toPandas()
    assert not oracle.mismatches(out.where("domain = 'supermarket'").toPandas(), want, list(want.columns))


def test_names_before_the_first_and_between_registrations(spark, scratch_dir):
    reg = lambda team, name, country, at: (team, name, country, None, at)
    teams = [reg(1, "First", "X", dt.datetime(2020, 5, 1, 23, 59)), reg(1, "Second", None, dt.datetime(2021, 5, 1, 9)), reg(1, "Third", "Z", dt.datetime(2021, 5, 1, 10)), reg(2, "Only", "Y", dt.datetime(2030, 1, 1))]
    days = [dt.date(2019, 1, 1), dt.date(2020, 5, 1), dt.date(2021, 4, 30), dt.date(2021, 5, 1), dt.date(2025, 1, 1)]
    matches = [(i, "c", "s", d, 1, [2, None, 99, 2, 2][i], 1, 0, "played", dt.datetime(2026, 1, 1)) for i, d in enumerate(days)]
    spark.createDataFrame(teams, SCHEMAS["football_teams"]).write.parquet(f"{scratch_dir}/football_teams.parquet")
    spark.createDataFrame(matches + matches[:1], SCHEMAS["football_matches"]).write.parquet(f"{scratch_dir}/football_matches.parquet")
    got = sorted((r.match_id, r.home_name, r.home_country, r.away_name) for r in form.match_results_as_named(spark, scratch_dir).collect())
    assert got == [(0, "First", "X", "Only"), (1, "First", "X", None), (2, "First", "X", None), (3, "Third", "Z", "Only"), (4, "Third", "Z", "Only")]


def test_repeated_rows_count_as_versions_and_restatements_once(spark, scratch_dir):
    at = dt.datetime(2020, 1, 1)
    spark.createDataFrame([(1, "A", None, None, at)] * 2 + [(1, "B", None, None, dt.datetime(2021, 1, 1)), (2, "C", None, None, at)], SCHEMAS["football_teams"]).write.parquet(f"{scratch_dir}/football_teams.parquet")
    spark.createDataFrame([(at.date(), 5.0, at)] * 3, SCHEMAS["market_summary"]).write.parquet(f"{scratch_dir}/market_summary.parquet")
    for _ in range(2):
        teams = spark.read.parquet(loads.upsert_teams(spark, scratch_dir, f"{scratch_dir}/teams")).collect()
        totals = spark.read.parquet(quality.upsert_daily_totals(spark, scratch_dir, f"{scratch_dir}/totals")).collect()
        assert {(r.team_id, r.team_name, r.versions) for r in teams} == {(1, "B", 3), (2, "C", 1)}
        assert [(r.marketvalue, r.restated) for r in totals] == [(5.0, 2)]


def test_active_entities_in_steps_stay_near_the_true_numbers(spark, data_root, scratch_dir):
    root, target = os.path.join(data_root, "sf0.01"), os.path.join(scratch_dir, "active")
    newest = spark.read.parquet(f"{root}/product_sales.parquet").agg(F.max("ingested_at")).first()[0]
    for upto in (dt.datetime(2018, 3, 1), newest, newest):
        summaries = activity.update_summaries(spark, root, target, domains=("supermarket", "hospital"), upto=upto)
    got = {(r.domain, r.day): r for r in activity.active_over(summaries).collect()}
    for domain in ("supermarket", "hospital"):
        p = health.PRESETS[domain]
        days = {}
        for entity, day in I.used_rows(spark.read.parquet(f"{root}/{p.detail}.parquet").where(F.col(p.detail_loaded_at) <= newest), p.panel()).select(p.entity, p.date).collect():
            days.setdefault(day, []).append(entity)
        order = sorted(days)
        assert order == sorted(day for d, day in got if d == domain)
        for i, day in enumerate(order):
            r = got[domain, day]
            if i < 49:
                assert r.row_count is None and r.active is None
                continue
            window = [e for d in order[i - 49:i + 1] for e in days[d]]
            assert r.row_count == len(window) and abs(r.active - len(set(window))) <= 0.05 * len(set(window)) + 1
