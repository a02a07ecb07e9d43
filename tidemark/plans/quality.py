"""Profiles and reconciliations of the supermarket feeds.

These queries size and check the inputs of the health score: how late lines
arrive, which products dominate, which lines were delivered twice, whether
the loaded daily totals agree with the sale lines. All are aggregates that
combine map-side before they shuffle; totals that a ratio needs come from a
scalar subquery, never from a collect on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import expressions as E
from tidemark.operators import series as R
from tidemark.sources import sinks
from tidemark.sources.tables import read_table

CENTS = "decimal(18,2)"


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many days after the sale date lines were loaded, with the cumulative share.

    Each line id counts once. The result has one row per delay value, a table
    bounded by the span of dates, so its running share is one small window.
    """
    lines = (read_table(spark, root, "product_sales")
             .where(F.col("saledate").isNotNull())
             .select("line_id", "saledate", "ingested_at")
             .dropDuplicates(["line_id"]))
    delays = (lines.select(F.datediff(E.utc_date("ingested_at"), F.col("saledate"))
                            .cast("int").alias("delay_days"))
                   .groupBy("delay_days").agg(F.count(F.lit(1)).alias("lines")))
    upto = Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    return (delays.select("delay_days", "lines",
                          (F.sum("lines").over(upto) / F.sum("lines").over(total))
                          .alias("cumulative_share"))
                  .orderBy("delay_days"))


def hot_entities(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all sale lines (copies included)."""
    raw = read_table(spark, root, "product_sales").select("productid")
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = (raw.where(F.col("productid").isNotNull())
                 .groupBy("productid").agg(F.count(F.lit(1)).alias("lines")))
    return (counts.select("productid", "lines", (F.col("lines") / total).alias("share"))
                  .where(F.col("share") >= F.lit(min_share))
                  .orderBy(F.col("lines").desc(), "productid"))


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date, lines delivered more than once and the extra rows they added."""
    per_line = (read_table(spark, root, "product_sales")
                .where(F.col("saledate").isNotNull())
                .groupBy("saledate", "line_id").agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1))
    return (per_line.groupBy("saledate")
                    .agg(F.count(F.lit(1)).alias("repeated_lines"),
                         F.sum(F.col("_rows") - 1).cast("long").alias("extra_rows"))
                    .orderBy("saledate"))


def entity_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per product and month, its share of used sale lines and revenue, to tell which products are hot.

    Lines are counted per product and month first; the shares are taken from those counts.
    """
    value = E.nan_to_null("revenue")
    used = read_table(spark, root, "product_sales").where(
        F.col("productid").isNotNull() & F.col("saledate").isNotNull() & (value > 0))
    own = used.groupBy("productid", F.trunc("saledate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("revenue").cast(E.EXACT)).cast("double").alias("revenue"))
    every = own.groupBy("month").agg(F.sum("lines").alias("_lines"), F.sum("revenue").alias("_revenue"))
    # One row per calendar month.
    every = every.withColumn("_to_date", F.sum("_lines").over(Window.orderBy("month")))
    to_date = F.sum("lines").over(Window.partitionBy("productid").orderBy("month"))
    return (own.withColumn("lines_to_date", to_date).join(F.broadcast(every), "month")
               .select("productid", "month", "lines", "revenue", (F.col("lines") / F.col("_lines")).alias("line_share"),
                       (F.col("revenue") / F.col("_revenue")).alias("revenue_share"), "lines_to_date",
                       (F.col("lines_to_date") / F.col("_to_date")).alias("share_to_date")))


def countable_lines(df: DataFrame) -> DataFrame:
    """Sale lines with a date and a revenue (zero and negative count), each line once."""
    return (df.where(F.col("saledate").isNotNull() & F.col("revenue").isNotNull()
                     & ~F.isnan("revenue"))
              .select("line_id", "saledate", "productid", "revenue")
              .dropDuplicates(["line_id"]))


def detail_totals_of(lines: DataFrame) -> DataFrame:
    """Per date: distinct lines, the exact sum of revenue in cents, distinct products."""
    return lines.groupBy("saledate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("revenue").cast(E.EXACT)).cast(CENTS).alias("revenue"),
        F.countDistinct("productid").alias("products"))


def daily_detail_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date, revenue and line count from the detail, each line counted once."""
    lines = countable_lines(read_table(spark, root, "product_sales"))
    return detail_totals_of(lines).orderBy("saledate")


def latest_totals_of(summary: DataFrame, copies: str | None = None) -> DataFrame:
    """One row per date from the latest load, even when its value is NULL."""
    latest = R.latest_per_key(summary, ["saledate"], "ingested_at", ["marketvalue"],
                              count_as="_loads", copies=copies)
    return latest.select("saledate", "marketvalue", "ingested_at",
                         (F.col("_loads") - 1).alias("restated"))


def latest_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """The current daily market totals, a restated total replacing the earlier one."""
    target = sinks.run_folder(spark, "daily-totals")
    return spark.read.parquet(upsert_daily_totals(spark, root, target)).orderBy("saledate")


def upsert_daily_totals(spark: SparkSession, root: str, target: str) -> str:
    """Merge the loads under ``root`` into the stored loads at ``target``.

    The different loads, each with its number of rows, are the table of record (``target/loads``); the current
    table (``target/current``) is rebuilt from them, so a later load replaces an
    earlier one and a rerun on the same input changes nothing. Returns the folder of
    the current table.
    """
    loads_path, current_path = f"{target}/loads", f"{target}/current"
    cols = ["saledate", "marketvalue", "ingested_at"]
    new = read_table(spark, root, "market_summary").select(*cols)
    loads = sinks.replace_table(R.merged_copies(new, sinks.current_table(spark, loads_path)), loads_path)
    return sinks.replace_table(latest_totals_of(spark.read.parquet(loads), "copies"), current_path)


def summary_detail_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the loaded market total beside the revenue summed from sale lines."""
    summary = latest_totals_of(read_table(spark, root, "market_summary")).select(
        "saledate", F.col("marketvalue").alias("summary_total"))
    detail = detail_totals_of(countable_lines(read_table(spark, root, "product_sales"))).select(
        "saledate", F.col("revenue").cast("double").alias("detail_total"))
    return (summary.join(detail, "saledate", "full_outer")
                   .select("saledate", "summary_total", "detail_total",
                           (F.col("summary_total") - F.col("detail_total")).alias("difference"))
                   .orderBy("saledate"))


def approx_daily_distinct_products(spark: SparkSession, root: str,
                                   relative_error: float = 0.01) -> DataFrame:
    """Per sale date, a HyperLogLog estimate of the distinct products sold.

    The sketch is merged map-side, so a date's products never gather in one
    task, and copies of a line do not change the estimate.
    """
    rows = (read_table(spark, root, "product_sales")
            .where(F.col("saledate").isNotNull() & F.col("productid").isNotNull()))
    return (rows.groupBy("saledate")
                .agg(F.approx_count_distinct("productid", relative_error).cast("long")
                     .alias("distinct_products"))
                .orderBy("saledate"))


def approx_daily_revenue_quantiles(spark: SparkSession, root: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Per sale date, approximate median and 90th percentile of positive line revenue.

    Quantile sketches merge map-side; rank error is at most ``n / accuracy``.
    """
    rows = (read_table(spark, root, "product_sales")
            .withColumn("revenue", E.nan_to_null("revenue"))
            .where(F.col("saledate").isNotNull() & (F.col("revenue") > 0)))
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return (rows.groupBy("saledate")
                .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
                .select("saledate", "lines", F.col("_q")[0].alias("p50_revenue"),
                        F.col("_q")[1].alias("p90_revenue"))
                .orderBy("saledate"))


# The same queries stated in plain SQL (DuckDB dialect) over the raw tables,
# used to check the Spark plans on small data. Approximate queries have none.

LATE_ARRIVAL_PROFILE_SQL = """
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, saledate, ingested_at FROM product_sales
    WHERE saledate IS NOT NULL
),
delays AS (
    SELECT (timezone('UTC', ingested_at)::DATE - saledate)::INT AS delay_days, count(*) AS lines
    FROM lines GROUP BY 1
)
SELECT delay_days, lines,
       sum(lines) OVER (ORDER BY delay_days ROWS UNBOUNDED PRECEDING) / sum(lines) OVER () AS cumulative_share
FROM delays ORDER BY delay_days"""

HOT_ENTITIES_SQL = """
SELECT productid, count(*) AS lines, count(*) / (SELECT count(*) FROM product_sales) AS share
FROM product_sales WHERE productid IS NOT NULL GROUP BY productid
HAVING count(*) / (SELECT count(*) FROM product_sales) >= 0.01
ORDER BY lines DESC, productid"""

REPEATED_DELIVERIES_SQL = """
WITH per_line AS (
    SELECT saledate, line_id, count(*) AS n FROM product_sales WHERE saledate IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
SELECT saledate, count(*) AS repeated_lines, sum(n - 1)::BIGINT AS extra_rows
FROM per_line GROUP BY saledate ORDER BY saledate"""

_COUNTABLE_LINES_SQL = """
lines AS (
    SELECT DISTINCT ON (line_id) line_id, saledate, productid, revenue FROM product_sales
    WHERE saledate IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
),
detail AS (
    SELECT saledate, count(*) AS lines, sum(revenue::DECIMAL(28,10))::DECIMAL(18,2) AS revenue,
           count(DISTINCT productid) AS products
    FROM lines GROUP BY saledate
)"""

DAILY_DETAIL_TOTALS_SQL = "WITH" + _COUNTABLE_LINES_SQL + """
SELECT * FROM detail ORDER BY saledate"""

LATEST_DAILY_TOTALS_SQL = """
SELECT saledate, arg_max_null(marketvalue, ingested_at) AS marketvalue,
       max(ingested_at) AS ingested_at, count(*) - 1 AS restated
FROM market_summary GROUP BY saledate ORDER BY saledate"""

SUMMARY_DETAIL_RECONCILIATION_SQL = "WITH" + _COUNTABLE_LINES_SQL + """,
summary AS (
    SELECT saledate, arg_max_null(marketvalue, ingested_at) AS summary_total
    FROM market_summary GROUP BY saledate
)
SELECT coalesce(s.saledate, d.saledate) AS saledate, s.summary_total,
       d.revenue::DOUBLE AS detail_total, s.summary_total - d.revenue::DOUBLE AS difference
FROM summary s FULL OUTER JOIN detail d ON s.saledate = d.saledate ORDER BY saledate"""

ENTITY_VOLUME_PROFILE_SQL = """
WITH own AS (
    SELECT productid, date_trunc('month', saledate)::DATE AS month, count(*) AS lines, sum(revenue) AS revenue
    FROM product_sales WHERE productid IS NOT NULL AND saledate IS NOT NULL AND revenue > 0 AND NOT isnan(revenue)
    GROUP BY ALL),
every AS (SELECT month, sum(lines) AS n, sum(revenue) AS r, sum(sum(lines)) OVER (ORDER BY month) AS upto FROM own GROUP BY month),
run AS (SELECT *, sum(lines) OVER (PARTITION BY productid ORDER BY month) AS lines_to_date FROM own)
SELECT productid, month, lines, revenue, lines / n AS line_share, revenue / r AS revenue_share, lines_to_date,
       lines_to_date / upto AS share_to_date
FROM run JOIN every USING (month)"""
