"""Indicators of the supermarket detail lines, one query each.

Each query reads ``product_sales`` and works on its *used rows*: product and
date present, revenue above 0 (NaN is missing), repeated deliveries kept.
A product's rows are ordered by sale date, then line id, then revenue.
Per-product windows run on skew-safe sequences (``operators.sequence``), so
one very popular product never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import expressions as E
from tidemark.operators import indicators as I
from tidemark.operators import sequence as S
from tidemark.operators import series as R
from tidemark.operators.sequence import DEFAULT_LAYOUT, Layout
from tidemark.sources.tables import read_table

PRODUCT_PANEL = I.Panel(entity="productid", date="saledate", value="revenue", tiebreak=("line_id",))
_ROW_COLUMNS = ["line_id", "productid", "saledate", "revenue"]


def _panel(layout: Layout, series_keys: tuple[str, ...] = ()) -> I.Panel:
    return I.Panel(entity="productid", date="saledate", value="revenue", tiebreak=("line_id",),
                   series_keys=series_keys, layout=layout)


def product_rows(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The used product sale rows, with only the columns the indicators read."""
    raw = read_table(spark, root, "product_sales").select(*extra, *_ROW_COLUMNS)
    return I.used_rows(raw, PRODUCT_PANEL)


def _daily(spark: SparkSession, root: str, layout: Layout, baseline: int | None = 20) -> DataFrame:
    panel = _panel(layout)
    rows = I.entity_rows(product_rows(spark, root), panel, baseline=baseline,
                         change=baseline is None, mean=False)
    return I.daily_panel_counts(rows, panel)


def uptrend_count(spark: SparkSession, root: str, baseline: int = 20,
                  layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per date, rows with a baseline and how many lie strictly above it."""
    return (_daily(spark, root, layout, baseline)
            .where(F.col("rows_with_baseline") > 0)
            .select("saledate", "rows_with_baseline", "uptrend").orderBy("saledate"))


def uptrend_ratio(spark: SparkSession, root: str, baseline: int = 20,
                  layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per date, the share of the day's used rows above their product's baseline."""
    return (_daily(spark, root, layout, baseline)
            .select("saledate", "row_count", "uptrend",
                    E.safe_ratio("uptrend", "row_count").alias("ratio_uptrend"))
            .orderBy("saledate"))


def activity_index(spark: SparkSession, root: str, window: int = 50) -> DataFrame:
    """Per date, the used row count and its mean over the last ``window`` dates with rows."""
    daily = product_rows(spark, root).groupBy("saledate").agg(F.count(F.lit(1)).alias("row_count"))
    w = R.series_window([], "saledate")
    return (daily.select("saledate", "row_count",
                         R.rolling_mean("row_count", w, window).alias("activity_index"))
                 .orderBy("saledate"))


def direction_counts(spark: SparkSession, root: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per date, rows that rose, fell or stayed level against the product's previous row."""
    return (_daily(spark, root, layout, baseline=None)
            .where(F.col("changes") > 0)
            .select("saledate", "increased", "decreased", "stable",
                    (F.col("increased") - F.col("decreased")).alias("net"))
            .orderBy("saledate"))


def breadth_index(spark: SparkSession, root: str, window: int = 25,
                  layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rises minus falls per date, smoothed over the last ``window`` dates with changes."""
    w = R.series_window([], "saledate")
    return (direction_counts(spark, root, layout)
            .select("saledate", "net", R.rolling_mean("net", w, window).alias("breadth_index"))
            .orderBy("saledate"))


def breadth_index_by_store(spark: SparkSession, root: str, window: int = 25,
                           layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Breadth computed separately inside each store, over the store's own change dates."""
    panel = _panel(layout, ("store_code",))
    used = product_rows(spark, root, ("store_code",)).where(F.col("store_code").isNotNull())
    daily = (I.daily_panel_counts(I.entity_rows(used, panel), panel)
             .where(F.col("changes") > 0)
             .withColumn("net", F.col("increased") - F.col("decreased")))
    w = R.series_window(["store_code"], "saledate")
    return (daily.select("store_code", "saledate", "increased", "decreased", "net",
                         R.rolling_mean("net", w, window).alias("breadth_index"))
                 .orderBy("store_code", "saledate"))


def high_low_distance(spark: SparkSession, root: str, window: int = 250,
                      layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per used row, distance of revenue from the product's previous ``window``-row high and low."""
    rows = I.entity_rows(product_rows(spark, root), _panel(layout), extreme=window, change=False)
    return rows.select(*_ROW_COLUMNS, "prior_max", "prior_min",
                       E.relative_deviation("revenue", "prior_max").alias("high"),
                       E.relative_deviation("revenue", "prior_min").alias("low"))


def new_highs_lows(spark: SparkSession, root: str, window: int = 250,
                   layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per date, rows that set a new ``window``-row revenue high or low for their product."""
    rows = I.entity_rows(product_rows(spark, root), _panel(layout), extreme=window, change=False)
    ranked = rows.where(F.col("prior_max").isNotNull() & F.col("prior_min").isNotNull())
    return (ranked.groupBy("saledate")
                  .agg(F.count(F.lit(1)).alias("rows_ranked"),
                       F.count_if(F.col("revenue") > F.col("prior_max")).alias("new_highs"),
                       F.count_if(F.col("revenue") < F.col("prior_min")).alias("new_lows"))
                  .orderBy("saledate"))


def entity_baseline(spark: SparkSession, root: str, baseline: int = 20,
                    layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per used row, the mean revenue of the product's previous rows and whether it is above."""
    rows = I.entity_rows(product_rows(spark, root), _panel(layout), baseline=baseline, change=False)
    return rows.select(*_ROW_COLUMNS, "prior_mean", "above")


def entity_change(spark: SparkSession, root: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per used row, change from the product's previous row and its direction."""
    rows = I.entity_rows(product_rows(spark, root), _panel(layout))
    return rows.select(*_ROW_COLUMNS, "change", "direction")


def entity_running_total(spark: SparkSession, root: str,
                         layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per used row, the product's running revenue and line count, one row at a time."""
    used = product_rows(spark, root)
    seq = _panel(layout).sequence(used)
    rows = S.sequence_windows(used, seq, 0, running={"running_revenue": F.col("revenue")})
    return rows.select(*_ROW_COLUMNS, "running_revenue",
                       (F.col(S.POSITION) + 1).cast("long").alias("running_lines"))


def department_activity_index(spark: SparkSession, root: str, window: int = 50) -> DataFrame:
    """Per hospital department and date, treatment count and its mean over the department's dates.

    Department labels are compared without case or outer spaces.
    """
    raw = read_table(spark, root, "patient_treatment").select(
        "patientid", "treatmentdate", "treatmentcost", "department")
    panel = I.Panel(entity="patientid", date="treatmentdate", value="treatmentcost")
    used = (I.used_rows(raw, panel)
            .withColumn("department", E.fold_label("department"))
            .where(F.col("department").isNotNull()))
    daily = used.groupBy("department", "treatmentdate").agg(F.count(F.lit(1)).alias("row_count"))
    w = R.series_window(["department"], "treatmentdate")
    return (daily.select("department", "treatmentdate", "row_count",
                         R.rolling_mean("row_count", w, window).alias("activity_index"))
                 .orderBy("department", "treatmentdate"))


# The same queries stated in plain SQL (DuckDB dialect) over the raw tables,
# used to check the Spark plans on small data.

_USED_PRODUCT_ROWS_SQL = """
used AS (
    SELECT line_id, productid, saledate, revenue, store_code FROM product_sales
    WHERE productid IS NOT NULL AND saledate IS NOT NULL AND revenue > 0 AND NOT isnan(revenue)
),
per_row AS (
    SELECT *,
           CASE WHEN count(*) OVER prev20 = 20 THEN avg(revenue) OVER prev20 END AS prior_mean,
           CASE WHEN count(*) OVER prev20 = 20
                THEN revenue::DECIMAL(38,10) * 20 > sum(revenue::DECIMAL(38,10)) OVER prev20 END AS above,
           CASE WHEN count(*) OVER prev250 = 250 THEN max(revenue) OVER prev250 END AS prior_max,
           CASE WHEN count(*) OVER prev250 = 250 THEN min(revenue) OVER prev250 END AS prior_min,
           revenue - lag(revenue) OVER ord AS change,
           sum(revenue) OVER (ord ROWS UNBOUNDED PRECEDING) AS running_revenue,
           count(*) OVER (ord ROWS UNBOUNDED PRECEDING) AS running_lines
    FROM used
    WINDOW ord AS (PARTITION BY productid ORDER BY saledate, line_id, revenue),
           prev20 AS (ord ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
           prev250 AS (ord ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
)"""

UPTREND_COUNT_SQL = "WITH" + _USED_PRODUCT_ROWS_SQL + """
SELECT saledate, count(prior_mean) AS rows_with_baseline, count(*) FILTER (WHERE above) AS uptrend
FROM per_row GROUP BY saledate HAVING count(prior_mean) > 0 ORDER BY saledate"""

UPTREND_RATIO_SQL = "WITH" + _USED_PRODUCT_ROWS_SQL + """
SELECT saledate, count(*) AS row_count,
       CASE WHEN count(prior_mean) > 0 THEN count(*) FILTER (WHERE above) END AS uptrend,
       CASE WHEN count(prior_mean) > 0 THEN (count(*) FILTER (WHERE above)) / count(*) END AS ratio_uptrend
FROM per_row GROUP BY saledate ORDER BY saledate"""

ACTIVITY_INDEX_SQL = "WITH" + _USED_PRODUCT_ROWS_SQL + """,
daily AS (SELECT saledate, count(*) AS row_count FROM used GROUP BY saledate)
SELECT saledate, row_count,
       CASE WHEN count(*) OVER w = 50 THEN avg(row_count) OVER w END AS activity_index
FROM daily WINDOW w AS (ORDER BY saledate ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
ORDER BY saledate"""

DIRECTION_COUNTS_SQL = "WITH" + _USED_PRODUCT_ROWS_SQL + """
SELECT saledate, count(*) FILTER (WHERE change > 0) AS increased,
       count(*) FILTER (WHERE change < 0) AS decreased, count(*) FILTER (WHERE change = 0) AS stable,
       count(*) FILTER (WHERE change > 0) - count(*) FILTER (WHERE change < 0) AS net
FROM per_row GROUP BY saledate HAVING count(change) > 0 ORDER BY saledate"""

BREADTH_INDEX_SQL = "WITH" + _USED_PRODUCT_ROWS_SQL + """,
daily AS (
    SELECT saledate, count(*) FILTER (WHERE change > 0) - count(*) FILTER (WHERE change < 0) AS net
    FROM per_row GROUP BY saledate HAVING count(change) > 0
)
SELECT saledate, net, CASE WHEN count(*) OVER w = 25 THEN avg(net) OVER w END AS breadth_index
FROM daily WINDOW w AS (ORDER BY saledate ROWS BETWEEN 24 PRECEDING AND CURRENT ROW)
ORDER BY saledate"""

BREADTH_INDEX_BY_STORE_SQL = """
WITH used AS (
    SELECT line_id, productid, saledate, revenue, store_code FROM product_sales
    WHERE productid IS NOT NULL AND saledate IS NOT NULL AND revenue > 0 AND NOT isnan(revenue)
      AND store_code IS NOT NULL
),
per_row AS (
    SELECT *, revenue - lag(revenue) OVER (PARTITION BY store_code, productid
                                           ORDER BY saledate, line_id, revenue) AS change
    FROM used
),
daily AS (
    SELECT store_code, saledate, count(*) FILTER (WHERE change > 0) AS increased,
           count(*) FILTER (WHERE change < 0) AS decreased
    FROM per_row GROUP BY store_code, saledate HAVING count(change) > 0
)
SELECT store_code, saledate, increased, decreased, increased - decreased AS net,
       CASE WHEN count(*) OVER w = 25 THEN avg(increased - decreased) OVER w END AS breadth_index
FROM daily
WINDOW w AS (PARTITION BY store_code ORDER BY saledate ROWS BETWEEN 24 PRECEDING AND CURRENT ROW)
ORDER BY store_code, saledate"""

HIGH_LOW_DISTANCE_SQL = "WITH" + _USED_PRODUCT_ROWS_SQL + """
SELECT line_id, productid, saledate, revenue, prior_max, prior_min,
       revenue / prior_max - 1 AS high, revenue / prior_min - 1 AS low
FROM per_row"""

NEW_HIGHS_LOWS_SQL = "WITH" + _USED_PRODUCT_ROWS_SQL + """
SELECT saledate, count(*) AS rows_ranked, count(*) FILTER (WHERE revenue > prior_max) AS new_highs,
       count(*) FILTER (WHERE revenue < prior_min) AS new_lows
FROM per_row WHERE prior_max IS NOT NULL AND prior_min IS NOT NULL
GROUP BY saledate ORDER BY saledate"""

ENTITY_BASELINE_SQL = "WITH" + _USED_PRODUCT_ROWS_SQL + """
SELECT line_id, productid, saledate, revenue, prior_mean, above FROM per_row"""

ENTITY_CHANGE_SQL = "WITH" + _USED_PRODUCT_ROWS_SQL + """
SELECT line_id, productid, saledate, revenue, change,
       CASE WHEN change > 0 THEN 1 WHEN change < 0 THEN -1 WHEN change = 0 THEN 0 END AS direction
FROM per_row"""

ENTITY_RUNNING_TOTAL_SQL = "WITH" + _USED_PRODUCT_ROWS_SQL + """
SELECT line_id, productid, saledate, revenue, running_revenue, running_lines FROM per_row"""

DEPARTMENT_ACTIVITY_INDEX_SQL = """
WITH used AS (
    SELECT nullif(lower(trim(department)), '') AS department, treatmentdate FROM patient_treatment
    WHERE patientid IS NOT NULL AND treatmentdate IS NOT NULL AND treatmentcost > 0
      AND NOT isnan(treatmentcost)
),
daily AS (
    SELECT department, treatmentdate, count(*) AS row_count FROM used
    WHERE department IS NOT NULL GROUP BY ALL
)
SELECT department, treatmentdate, row_count,
       CASE WHEN count(*) OVER w = 50 THEN avg(row_count) OVER w END AS activity_index
FROM daily
WINDOW w AS (PARTITION BY department ORDER BY treatmentdate ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
ORDER BY department, treatmentdate"""
