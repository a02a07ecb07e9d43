"""The calendar-day variant of the score against a brute-force count in pandas."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tidemark.operators import indicators as I
from tidemark.plans import calendar, health


def _brute_uptrend(pdf, days):
    pdf = pdf.copy()
    out = {}
    first = pdf.groupby("productid")["saledate"].transform("min")
    for d, day_rows in pdf.groupby("saledate"):
        up = rows = 0
        for _, r in day_rows.iterrows():
            if (d - first[r.name]).days < days:
                continue
            hist = pdf[(pdf.productid == r.productid) & (pdf.saledate < d)
                       & (pdf.saledate >= d - dt.timedelta(days=days))]
            if len(hist) == 0:
                continue
            rows += 1
            up += int(round(r.revenue * 1e6) * len(hist) > sum(round(v * 1e6) for v in hist.revenue))
        out[d] = (rows, up if rows else None)
    return out


def test_calendar_uptrend_matches_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    preset = health.SUPERMARKET
    panel = preset.panel()
    raw = spark.read.parquet(f"{root}/product_sales.parquet")
    used = I.used_rows(raw.select("productid", "saledate", "revenue", "line_id"), panel)
    got = {r["saledate"]: (r["rows_with_baseline"], r["uptrend"])
           for r in calendar.calendar_uptrend(used, panel, 20).collect()}
    want = _brute_uptrend(used.toPandas(), 20)
    assert got.keys() == want.keys()
    assert sum(1 for v in got.values() if v[0]) > 50
    for d in want:
        assert got[d] == want[d], d


def test_calendar_score_is_filled_and_bounded(spark, data_root):
    out = calendar.health_score_calendar_windows(spark, os.path.join(data_root, "sf0.01"))
    s = out.select(F.count("supermarket_health_score").alias("n"),
                   F.min("supermarket_health_score").alias("lo"),
                   F.max("supermarket_health_score").alias("hi"), F.count("*").alias("rows")).first()
    assert s["n"] > 0.5 * s["rows"] and 0 <= s["lo"] <= s["hi"] <= 100
    assert not math.isnan(s["hi"])
