"""Approximate daily profiles against exact counts and ranks computed in DuckDB."""

import math
import os

import oracle
from tidemark.plans import quality


def test_distinct_products_within_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r["saledate"]: r["distinct_products"]
           for r in quality.approx_daily_distinct_products(spark, root).collect()}
    exact = oracle.run_sql(root, """
        SELECT saledate, count(DISTINCT productid) AS n FROM product_sales
        WHERE saledate IS NOT NULL AND productid IS NOT NULL GROUP BY saledate""")
    assert len(got) == len(exact)
    close = 0
    for d, n in zip(exact["saledate"], exact["n"]):
        est = got[d.date() if hasattr(d, "date") else d]
        assert abs(est - n) <= 0.15 * n + 1
        close += abs(est - n) <= 0.05 * n + 1
    assert close >= 0.95 * len(exact)


def test_revenue_quantiles_are_near_their_ranks(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = quality.approx_daily_revenue_quantiles(spark, root).toPandas()
    lines = oracle.run_sql(root, """
        SELECT saledate, revenue FROM product_sales
        WHERE saledate IS NOT NULL AND revenue > 0 AND NOT isnan(revenue)""")
    by_day = {(d.date() if hasattr(d, "date") else d): sorted(g["revenue"])
              for d, g in lines.groupby("saledate")}
    assert len(got) == len(by_day)
    for _, r in got.iterrows():
        values = by_day[r["saledate"]]
        n = len(values)
        assert r["lines"] == n
        for q, col in ((0.5, "p50_revenue"), (0.9, "p90_revenue")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1
