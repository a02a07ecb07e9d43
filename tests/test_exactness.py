"""Comparisons and sums of amounts of any size and precision."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import expressions as E
from tidemark.plans import detail, quality
from tidemark.sources.tables import SCHEMAS


def sales(values, product="p"):
    at = dt.datetime(2024, 6, 1)
    return [(i, 1, "s", product, dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, float(v), at) for i, v in enumerate(values)]


def test_amounts_are_compared_with_their_baseline_at_full_precision(spark, scratch_dir):
    cases = {"small": ([1.0] * 20 + [1.0000003], True), "large": ([6e11] * 20 + [6.1e11], True), "tie": ([0.1] * 21, False)}
    rows = [(100 * k + r[0], *r[1:]) for k, (name, (values, _)) in enumerate(cases.items()) for r in sales(values, name)]
    spark.createDataFrame(rows, SCHEMAS["product_sales"]).write.parquet(f"{scratch_dir}/product_sales.parquet")
    got = detail.entity_baseline(spark, scratch_dir).where("above is not null").collect()
    assert {r.productid: r.above for r in got} == {name: above for name, (_, above) in cases.items()}


def test_parts_of_a_cent_add_up(spark):
    rows = [(i, 1, "s", "p", dt.date(2020, 1, 1), 1.0, 0.004, dt.datetime(2020, 1, 2)) for i in range(5)]
    lines = quality.countable_lines(spark.createDataFrame(rows, SCHEMAS["product_sales"]))
    assert str(quality.detail_totals_of(lines).first().revenue) == "0.02"


def test_labels_lose_white_space_of_every_kind(spark):
    rows = spark.createDataFrame([("\t Ward ",), ("ward\n",), (" ",)], "label string")
    assert [r[0] for r in rows.select(E.fold_label(F.col("label"))).collect()] == ["ward", "ward", None]
