"""Queries over the daily market totals (``market_summary``).

The series is the latest load of each date, from ``since`` on, in date order.
Steps are rows: missing days are not filled. The series holds one row per
calendar day, so every window here runs on a table bounded by the calendar.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import round_to_percent
from tidemark.operators import indicators as I
from tidemark.operators import series as R
from tidemark.plans.health import DEFAULT_SINCE, SUPERMARKET, current_totals
from tidemark.sources.tables import read_table


def _series_order():
    return R.series_window([], "saledate")


def market_series(spark: SparkSession, root: str, since: date | None = DEFAULT_SINCE) -> DataFrame:
    """One row per date: the latest loaded market value, from ``since`` on."""
    return current_totals(read_table(spark, root, "market_summary"), SUPERMARKET, since)


def momentum(spark: SparkSession, root: str, since=DEFAULT_SINCE, window: int = 125) -> DataFrame:
    """The total against its mean over the last ``window`` rows, minus 1."""
    s = market_series(spark, root, since)
    mean = R.rolling_mean("marketvalue", _series_order(), window)
    return (s.select("saledate", "marketvalue",
                     (F.try_divide(F.col("marketvalue"), mean) - 1.0).alias("momentum"))
             .orderBy("saledate"))


def relative_volatility(spark: SparkSession, root: str, since=DEFAULT_SINCE, std_window: int = 50,
                        smooth_window: int = 125) -> DataFrame:
    """Volatility of daily returns against its own smoothed mean, minus 1."""
    s = R.with_pct_change(market_series(spark, root, since), "marketvalue", _series_order(), "ret")
    s = s.withColumn("std50", R.rolling_std("ret", _series_order(), std_window))
    vol = F.try_divide(F.col("std50"), R.rolling_mean("std50", _series_order(), smooth_window)) - 1.0
    return s.select("saledate", "ret", "std50", vol.alias("volatility")).orderBy("saledate")


def rsi(spark: SparkSession, root: str, since=DEFAULT_SINCE, com: float = 13.0,
        min_periods: int = 14) -> DataFrame:
    """Relative strength index from weighted mean gains and losses of the daily change."""
    s = market_series(spark, root, since)
    windows = I.Windows(rsi_com=com, rsi_min_periods=min_periods)
    out = I.series_indicators(s, "saledate", "marketvalue", (), windows)
    return out.select("saledate", "marketvalue", "change", "gain", "loss", "avg_gain", "avg_loss",
                      "rsi").orderBy("saledate")


def ewm_mean(spark: SparkSession, root: str, since=DEFAULT_SINCE, com: float = 13.0,
             min_periods: int = 14) -> DataFrame:
    """Adjusted exponentially weighted mean of all totals so far; NULL totals are left out."""
    s = market_series(spark, root, since).where(F.col("marketvalue").isNotNull())
    out = R.with_ewm_mean(s, "marketvalue", [], "saledate", com, min_periods, "ewm")
    return out.select("saledate", "marketvalue", "ewm").orderBy("saledate")


def rolling_pct_rank(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                     window: int = 500) -> DataFrame:
    """Percentile of the total among the last ``window`` rows, and in whole percent."""
    s = market_series(spark, root, since)
    out = R.with_rolling_pct_ranks(s, {"pct_rank": "marketvalue"}, [], "saledate", window)
    return (out.select("saledate", "marketvalue", "pct_rank", round_to_percent("pct_rank").alias("pct_rounded"))
               .orderBy("saledate"))


def rolling_mean_std(spark: SparkSession, root: str, since=DEFAULT_SINCE, mean_window: int = 125,
                     std_window: int = 50) -> DataFrame:
    """Mean over the last ``mean_window`` rows and sample deviation over ``std_window``."""
    s = market_series(spark, root, since)
    return (s.select("saledate", "marketvalue",
                     R.rolling_mean("marketvalue", _series_order(), mean_window).alias("mean125"),
                     R.rolling_std("marketvalue", _series_order(), std_window).alias("std50"))
             .orderBy("saledate"))


def series_change(spark: SparkSession, root: str, since=DEFAULT_SINCE) -> DataFrame:
    """Change and relative change from the previous daily row."""
    s = market_series(spark, root, since).withColumn("diff", R.series_diff("marketvalue", _series_order()))
    s = R.with_pct_change(s, "marketvalue", _series_order(), "pct_change")
    return s.select("saledate", "marketvalue", "diff", "pct_change").orderBy("saledate")


def restated_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Dates loaded more than once, with the first and the latest loaded totals."""
    raw = read_table(spark, root, "market_summary")
    at = F.struct(F.col("ingested_at").alias("at"), F.col("marketvalue").alias("v"))
    per = (raw.groupBy("saledate")
              .agg(F.count(F.lit(1)).alias("loads"), F.min(at).alias("_first"), F.max(at).alias("_last"))
              .where(F.col("loads") > 1))
    return (per.select("saledate", "loads", F.col("_first.v").alias("first_total"),
                       F.col("_last.v").alias("latest_total"))
               .withColumn("change", F.col("latest_total") - F.col("first_total"))
               .orderBy("saledate"))


def summary_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days missing between the first and the last day of the market totals.

    Each present date looks at the next present date; only the gaps between
    them are expanded into days, so the work is bounded by the calendar.
    """
    days = read_table(spark, root, "market_summary").select("saledate").where(
        F.col("saledate").isNotNull()).distinct()
    nxt = days.withColumn("_next", F.lead("saledate").over(_series_order()))
    gaps = (nxt.where(F.datediff("_next", "saledate") > 1)
               .select(F.explode(F.sequence(F.date_add("saledate", 1), F.date_sub("_next", 1)))
                        .alias("missing_date"),
                       (F.datediff("_next", "saledate") - 1).cast("int").alias("gap_length")))
    return gaps.orderBy("missing_date")


# The same queries stated in plain SQL (DuckDB dialect) over the raw tables,
# used to check the Spark plans on small data.

_MARKET_SERIES_SQL = """
series AS (
    SELECT saledate, marketvalue, row_number() OVER (ORDER BY saledate) AS t
    FROM (SELECT saledate, marketvalue FROM market_summary
          QUALIFY row_number() OVER (PARTITION BY saledate ORDER BY ingested_at DESC) = 1)
    WHERE saledate >= DATE '2015-01-01'
)"""

MOMENTUM_SQL = "WITH" + _MARKET_SERIES_SQL + """
SELECT saledate, marketvalue,
       CASE WHEN count(marketvalue) OVER w = 125
            THEN marketvalue / nullif(avg(marketvalue) OVER w, 0) - 1 END AS momentum
FROM series WINDOW w AS (ORDER BY t ROWS BETWEEN 124 PRECEDING AND CURRENT ROW) ORDER BY saledate"""

_RETURNS_SQL = _MARKET_SERIES_SQL + """,
carried AS (
    SELECT *, last_value(marketvalue IGNORE NULLS) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS c
    FROM series
),
returns AS (
    SELECT *, c / nullif(lag(c) OVER (ORDER BY t), 0) - 1 AS ret,
           marketvalue - lag(marketvalue) OVER (ORDER BY t) AS diff
    FROM carried
)"""

RELATIVE_VOLATILITY_SQL = "WITH" + _RETURNS_SQL + """,
spread AS (
    SELECT *, CASE WHEN count(ret) OVER w = 50 THEN stddev_samp(ret) OVER w END AS std50
    FROM returns WINDOW w AS (ORDER BY t ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT saledate, ret, std50,
       CASE WHEN count(std50) OVER w = 125 THEN std50 / nullif(avg(std50) OVER w, 0) - 1 END AS volatility
FROM spread WINDOW w AS (ORDER BY t ROWS BETWEEN 124 PRECEDING AND CURRENT ROW) ORDER BY saledate"""

SERIES_CHANGE_SQL = "WITH" + _RETURNS_SQL + """
SELECT saledate, marketvalue, diff, ret AS pct_change FROM returns ORDER BY saledate"""

ROLLING_MEAN_STD_SQL = "WITH" + _MARKET_SERIES_SQL + """
SELECT saledate, marketvalue,
       CASE WHEN count(marketvalue) OVER w125 = 125 THEN avg(marketvalue) OVER w125 END AS mean125,
       CASE WHEN count(marketvalue) OVER w50 = 50 THEN stddev_samp(marketvalue) OVER w50 END AS std50
FROM series
WINDOW w125 AS (ORDER BY t ROWS BETWEEN 124 PRECEDING AND CURRENT ROW),
       w50 AS (ORDER BY t ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
ORDER BY saledate"""

ROLLING_PCT_RANK_SQL = "WITH" + _MARKET_SERIES_SQL + """,
ranked AS (
    SELECT a.t,
           CASE WHEN count(b.marketvalue) = 500
                THEN (count(*) FILTER (WHERE b.marketvalue < a.marketvalue)
                      + (count(*) FILTER (WHERE b.marketvalue = a.marketvalue) + 1) / 2.0) / 500 END AS p
    FROM series a JOIN series b ON b.t BETWEEN a.t - 499 AND a.t
    GROUP BY a.t
)
SELECT saledate, marketvalue, p::DOUBLE AS pct_rank, round_even(p::DOUBLE * 100.0, 0) AS pct_rounded
FROM series JOIN ranked USING (t) ORDER BY saledate"""

RSI_SQL = "WITH" + _RETURNS_SQL + """,
moves AS (
    SELECT t, saledate, marketvalue, diff AS change,
           CASE WHEN diff > 0 THEN diff ELSE 0 END AS gain,
           CASE WHEN diff < 0 THEN -diff ELSE 0 END AS loss
    FROM returns
),
weighted AS (
    SELECT a.t,
           sum(b.gain * pow(13.0 / 14.0, a.t - b.t)) / sum(pow(13.0 / 14.0, a.t - b.t)) AS g,
           sum(b.loss * pow(13.0 / 14.0, a.t - b.t)) / sum(pow(13.0 / 14.0, a.t - b.t)) AS l
    FROM moves a JOIN moves b ON b.t <= a.t GROUP BY a.t
)
SELECT saledate, marketvalue, change, gain::DOUBLE AS gain, loss::DOUBLE AS loss,
       CASE WHEN t >= 14 THEN g END AS avg_gain, CASE WHEN t >= 14 THEN l END AS avg_loss,
       CASE WHEN t < 14 THEN NULL WHEN l = 0 THEN CASE WHEN g > 0 THEN 100.0 END
            ELSE 100 - 100 / (1 + g / l) END AS rsi
FROM moves JOIN weighted USING (t) ORDER BY saledate"""

EWM_MEAN_SQL = "WITH" + _MARKET_SERIES_SQL + """,
known AS (
    SELECT saledate, marketvalue, row_number() OVER (ORDER BY saledate) AS k
    FROM series WHERE marketvalue IS NOT NULL
),
weighted AS (
    SELECT a.k, sum(b.marketvalue * pow(13.0 / 14.0, a.k - b.k)) / sum(pow(13.0 / 14.0, a.k - b.k)) AS e
    FROM known a JOIN known b ON b.k <= a.k GROUP BY a.k
)
SELECT saledate, marketvalue, CASE WHEN k >= 14 THEN e END AS ewm
FROM known JOIN weighted USING (k) ORDER BY saledate"""

RESTATED_DAILY_TOTALS_SQL = """
SELECT saledate, count(*) AS loads, arg_min_null(marketvalue, ingested_at) AS first_total,
       arg_max_null(marketvalue, ingested_at) AS latest_total,
       arg_max_null(marketvalue, ingested_at) - arg_min_null(marketvalue, ingested_at) AS change
FROM market_summary GROUP BY saledate HAVING count(*) > 1 ORDER BY saledate"""

SUMMARY_GAP_DAYS_SQL = """
WITH present AS (SELECT DISTINCT saledate FROM market_summary WHERE saledate IS NOT NULL),
gaps AS (
    SELECT saledate AS a, lead(saledate) OVER (ORDER BY saledate) AS b FROM present
)
SELECT d::DATE AS missing_date, (b - a - 1)::INT AS gap_length
FROM gaps, generate_series(a + 1, b - 1, INTERVAL 1 DAY) g(d)
WHERE b - a > 1 ORDER BY missing_date"""
