"""Small worked cases, checked by hand, and properties of the operators."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import oracle
from tidemark.functions import expressions as E
from tidemark.operators import indicators as I
from tidemark.operators import sequence as S
from tidemark.operators import series as R
from tidemark.plans import detail, form, health

D = dt.date


def _series(spark, values):
    rows = [(D(2020, 1, 1) + dt.timedelta(days=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("x", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def _col(df, name):
    return [r[name] for r in df.orderBy("d").select(name).collect()]


def _approx(got, want, tol=1e-4):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and abs(g - w) <= tol, (got, want)


def test_series_windows_on_one_series(spark):
    df = _series(spark, [10, 20, 20, 5, None, 7, 8, 9])
    w = R.series_window([], "d")
    out = (df.withColumn("mean2", R.rolling_mean("x", w, 2))
             .withColumn("std2", R.rolling_std("x", w, 2))
             .withColumn("diff", R.series_diff("x", w))
             .transform(lambda d: R.with_pct_change(d, "x", w, "pct"))
             .transform(lambda d: R.with_rolling_pct_ranks(d, {"rank3": "x"}, [], "d", 3)))
    _approx(_col(out, "mean2"), [None, 15, 20, 12.5, None, None, 7.5, 8.5])
    _approx(_col(out, "std2"), [None, 7.0711, 0, 10.6066, None, None, 0.7071, 0.7071])
    _approx(_col(out, "diff"), [None, 10, 0, -15, None, None, 1, 1])
    _approx(_col(out, "pct"), [None, 1, 0, -0.75, 0, 0.4, 0.1429, 0.125])
    _approx(_col(out, "rank3"), [None, None, 0.8333, 0.3333, None, None, None, 1])


def test_rsi_with_period_two(spark):
    df = _series(spark, [10, 12, 11, 11, 14])
    out = I.series_indicators(df, "d", "x", (), I.Windows(rsi_com=1.0, rsi_min_periods=2))
    _approx(_col(out, "avg_gain"), [None, 1.3333, 0.5714, 0.2667, 1.6774])
    _approx(_col(out, "avg_loss"), [None, 0, 0.5714, 0.2667, 0.1290])
    _approx(_col(out, "rsi"), [None, 100, 50, 50, 92.8571])


def test_rsi_of_constant_and_falling_series(spark):
    flat = I.series_indicators(_series(spark, [5.0] * 20), "d", "x")
    assert all(v is None for v in _col(flat, "rsi"))
    falling = I.series_indicators(_series(spark, [100.0 - i for i in range(20)]), "d", "x")
    assert _col(falling, "rsi")[13:] == [0.0] * 7


def test_ewm_matches_the_full_weighted_sum(spark):
    values = [float((i * 37) % 11) for i in range(700)]
    df = _series(spark, values)
    out = R.with_ewm_mean(df, "x", [], "d", 13.0, 14, "e")
    got = _col(out, "e")
    r = 13.0 / 14.0
    for t in (13, 14, 200, 699):
        num = sum(values[t - k] * r ** k for k in range(t + 1))
        den = sum(r ** k for k in range(t + 1))
        assert got[t] == pytest.approx(num / den, rel=1e-12)
    assert got[12] is None


def _panel(spark):
    # Entity a: 10, 20, 30, 25 on days 1-4; b: 5, 5, 4, 0 (the 0 is not used);
    # c: 7 then 9 on day 4.
    rows = [("a", 1, 10.0, 1), ("a", 2, 20.0, 2), ("a", 3, 30.0, 3), ("a", 4, 25.0, 4),
            ("b", 1, 5.0, 5), ("b", 2, 5.0, 6), ("b", 3, 4.0, 7), ("b", 4, 0.0, 8),
            ("c", 4, 7.0, 9), ("c", 4, 9.0, 10)]
    schema = "e string, d date, v double, id long"
    return spark.createDataFrame([(e, D(2020, 1, d), v, i) for e, d, v, i in rows], schema)


def test_panel_indicators_with_short_windows(spark):
    panel = I.Panel(entity="e", date="d", value="v", tiebreak=("id",))
    used = I.used_rows(_panel(spark), panel)
    windows = I.Windows(baseline=2, activity=2, breadth=2)
    out = {r["d"].day: r for r in I.daily_panel_indicators(used, panel, windows).collect()}
    assert [out[d]["row_count"] for d in (1, 2, 3, 4)] == [2, 2, 2, 3]
    assert [out[d]["uptrend"] for d in (1, 2, 3, 4)] == [None, None, 1, 0]
    assert [out[d]["ratio_uptrend"] for d in (1, 2, 3, 4)] == [None, None, 0.5, 0.0]
    assert [out[d]["activity_index"] for d in (1, 2, 3, 4)] == [None, 2.0, 2.0, 2.5]
    assert [out[d]["net"] for d in (1, 2, 3, 4)] == [None, 1, 0, 0]
    assert [out[d]["breadth_index"] for d in (1, 2, 3, 4)] == [None, None, 0.5, 0.0]


def test_team_form_with_window_two(spark):
    matches = spark.createDataFrame(
        [(1, D(2019, 12, 25), 1, 2, 9, 0), (2, D(2020, 1, 1), 1, 2, 2, 0),
         (3, D(2020, 1, 8), 2, 1, 1, 1), (4, D(2020, 1, 15), 1, 3, 0, 3)],
        "match_id long, match_date date, home_team long, away_team long, home_goals int, "
        "away_goals int")
    teams = spark.createDataFrame([(1, "One", "X"), (2, "Two", "Y")],
                                  "team_id long, team_name string, country string")
    sides = form.match_sides_of(matches, D(2020, 1, 1))
    rows = form.form_rows(sides, window=2)
    out = {(r["match_date"].day, r["team"]): r for r in form.with_team_names(rows, teams).collect()}
    assert len(out) == 6
    assert out[(15, 1)]["avg_goals_5"] == 1.5
    assert [out[k]["cum_goal_diff"] for k in [(1, 1), (1, 2), (8, 1), (8, 2), (15, 1), (15, 3)]] \
        == [2, -2, 2, -2, -1, 3]
    assert out[(15, 3)]["team_name"] is None and out[(15, 1)]["team_name"] == "One"


def test_rolling_ranks_equal_a_count_of_smaller_and_equal_values(spark):
    values = [3.0, 1.0, 1.0, None, 2.0, 5.0, 5.0, float("inf"), 0.0, 5.0, 2.0, 2.0]
    rows = [(k, D(2020, 1, i + 1), v, None if v is None else -v) for k in ("a", "b", None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, d date, x double, y double")
    out = R.with_rolling_pct_ranks(df, {"rank_x": "x", "rank_y": "y"}, ["k"], "d", 4).collect()
    assert len(out) == len(rows)
    for r in out:
        at = r["d"].day
        for c, sign in (("x", 1), ("y", -1)):
            last = values[max(0, at - 4):at]
            if len(last) < 4 or None in last:
                assert r[f"rank_{c}"] is None
                continue
            me = sign * last[-1]
            less, equal = sum(sign * v < me for v in last), sum(sign * v == me for v in last)
            assert r[f"rank_{c}"] == (less + (equal + 1) / 2) / 4


@pytest.mark.parametrize("x,want", [(0.125, 12.0), (0.135, 14.0), (0.545, 55.0), (0.575, 57.0)])
def test_round_to_percent_halves_to_even(spark, x, want):
    got = spark.range(1).select(E.round_to_percent(F.lit(x)).alias("r")).first()["r"]
    assert got == want


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(12.0, 13.0, None), (None, None, None), (10.0, 30.0, 50.0)],
                               "a double, b double, c double")
    got = [r["m"] for r in df.select(E.round_half_even(E.row_mean("a", "b", "c")).alias("m"))
           .collect()]
    assert got == [12.0, None, 30.0]


TINY = S.Layout(block_rows=60, cell_ids=500)


@pytest.mark.parametrize("fn", [detail.entity_baseline, detail.entity_change, detail.entity_running_total, detail.high_low_distance])
@pytest.mark.parametrize("layout", [TINY, S.Layout(block_rows=1000, cell_ids=1 << 40)])
def test_split_hot_products_give_the_same_rows(spark, data_root, fn, layout):
    root = os.path.join(data_root, "odd")
    plain = fn(spark, root).toPandas()
    split = fn(spark, root, layout=layout).toPandas()
    assert not oracle.mismatches(split, plain, list(plain.columns))


def test_split_hot_teams_give_the_same_form(spark, data_root):
    root = os.path.join(data_root, "odd")
    at = dt.datetime(2026, 1, 1)
    plain = form.team_form(spark, root, load_time=at).toPandas()
    split = form.team_form(spark, root, load_time=at, layout=S.Layout(block_rows=7, cell_ids=3)).toPandas()
    assert not oracle.mismatches(split, plain, list(plain.columns))


def test_split_hot_products_give_the_same_score(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    at = dt.datetime(2026, 1, 1)
    plain = health.health_score(spark, root, health.SUPERMARKET, load_time=at).toPandas()
    split = health.health_score(spark, root, health.SUPERMARKET, load_time=at,
                                layout=TINY).toPandas()
    assert plain["supermarket_health_score"].notna().sum() > 100
    assert not oracle.mismatches(split, plain, list(plain.columns))


def test_scores_and_rsi_lie_between_0_and_100(spark, data_root):
    out = health.supermarket_health(spark, os.path.join(data_root, "sf0.01"))
    bounds = out.select(F.min("supermarket_health_score"), F.max("supermarket_health_score"),
                        F.min("rsi"), F.max("rsi"), F.count("supermarket_health_score"),
                        F.count("rsi")).first()
    assert 0 <= bounds[0] <= bounds[1] <= 100 and 0 <= bounds[2] <= bounds[3] <= 100
    assert bounds[4] > 1000 and bounds[5] > 1000


def test_long_sequences_are_cut_where_ids_cluster_on_one_day(spark):
    """One product on one day, with ids in a dense cluster far from a few others, and repeated rows."""
    ids = [*range(0, 3), *range(10**12, 10**12 + 900), *range(10**12 + 5, 10**12 + 9)]
    rows = [("p", dt.date(2024, 1, 1), i, float(i % 37 + 1)) for i in ids] + [("q", dt.date(2024, 1, 2), 1, 5.0)]
    df = spark.createDataFrame(rows, "k string, d date, i long, v double").repartition(5)
    seq = S.Sequence(keys=("k",), order=("d", "i", "v"), split_by="i", layout=S.Layout(block_rows=100, cell_ids=64))
    out = S.sequence_windows(df, seq, 30, lambda w: {"m": S.full_prior(F.sum, "v", w, 30)}, {"t": F.col("v"), "u": F.when(F.col("v") > 36, F.col("v"))})
    got = sorted((r.k, r[S.POSITION], r.i, r.m, r.t, r.u) for r in out.collect())
    own = sorted(r[2:] for r in rows if r[0] == "p")
    want = []
    for n, (i, v) in enumerate(own):
        high = [x for _, x in own[:n + 1] if x > 36]
        want.append(("p", n, i, sum(x for _, x in own[n - 30:n]) if n >= 30 else None, sum(x for _, x in own[:n + 1]), sum(high) if high else None))
    assert got == [*want, ("q", 0, 1, None, 5.0, None)]
