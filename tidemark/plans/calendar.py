"""The health score with windows read as calendar days instead of rows.

Some descriptions of the score speak of "the last 20 days" and "52 weeks"
where the score counts rows. This variant reads every window as a span of
calendar days, so gaps and busy days weigh as the calendar says:

* baseline: mean value of the entity's rows on the 20 days before the row's
  day (same-day rows excluded), once the entity has 20 days of history;
* uptrend ratio: share of the day's rows above that baseline;
* activity: rows per calendar day over the last 50 days (a day without rows
  counts as 0), once 50 days have passed since the first row;
* breadth: rises minus falls against each entity's previous row, averaged
  over the change dates of the last 25 days;
* momentum and volatility: means and deviations over the last 125 and 50
  days of the daily totals present;
* ranks: percentile among the values of the last 500 days, once the series
  spans 500 days.

RSI stays the row-based weighted mean of the total's daily moves.

The baseline never windows the detail rows themselves: rows are first summed
per (entity, day), an aggregate that combines map-side, and the 20-day frame
runs over those daily sums (at most one row per entity and day, so even the
busiest entity holds only one row per day). The daily baselines are then
joined back to the rows on (entity, day); adaptive execution splits a skewed
join partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import expressions as E
from tidemark.operators import indicators as I
from tidemark.operators import series as R
from tidemark.plans.health import DEFAULT_SINCE, SUPERMARKET, HealthPreset, current_totals
from tidemark.sources.tables import read_table

DAY = "_day"


def _span(keys, n_days: int, upto: int = 0):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(DAY).rangeBetween(-(n_days - 1) + upto, upto)


def _started(keys, n_days: int) -> Column:
    """True once the series has existed for ``n_days`` days."""
    first = F.min(DAY).over(Window.partitionBy(*keys) if keys else Window.partitionBy())
    return F.col(DAY) - first >= n_days - 1


def _full_mean(x: str, keys, n_days: int) -> Column:
    frame = _span(keys, n_days)
    return F.when(_started(keys, n_days) & (F.count(x).over(frame) == F.count(F.lit(1)).over(frame)),
                  F.avg(x).over(frame))


def calendar_uptrend(used: DataFrame, panel: I.Panel, days: int) -> DataFrame:
    """Per date: row_count, rows with a baseline, uptrend and ratio_uptrend."""
    keys = [panel.entity]
    money = F.col(panel.value)
    day = F.unix_date(F.col(panel.date))
    per_day = (used.groupBy(panel.entity, panel.date)
                   .agg(F.sum(money).alias("_sum"), F.count(F.lit(1)).alias("_n"))
                   .withColumn(DAY, day))
    before = Window.partitionBy(*keys).orderBy(DAY).rangeBetween(-days, -1)
    first = F.min(DAY).over(Window.partitionBy(*keys))
    base = per_day.select(
        panel.entity, panel.date,
        F.when(F.col(DAY) - first >= days, F.sum("_sum").over(before)).alias("_bsum"),
        F.when(F.col(DAY) - first >= days, F.sum("_n").over(before)).alias("_bn"))
    rows = used.join(base, [panel.entity, panel.date], "left")
    has = F.col("_bn") > 0
    above = F.when(has, E.above_baseline(money, F.col("_bsum") / F.col("_bn")))
    return (rows.groupBy(panel.date)
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count(above).alias("rows_with_baseline"),
                     F.sum(above.cast("long")).alias("uptrend"))
                .withColumn("ratio_uptrend", E.safe_ratio("uptrend", "row_count")))


def calendar_panel(used: DataFrame, panel: I.Panel, baseline_days: int = 20,
                   activity_days: int = 50, breadth_days: int = 25) -> DataFrame:
    """Per date with rows: ratio_uptrend, breadth_index and activity_index in calendar days."""
    daily = calendar_uptrend(used, panel, baseline_days).withColumn(DAY, F.unix_date(panel.date))
    moves = I.daily_panel_counts(I.entity_rows(used, panel, change=True), panel).select(
        panel.date, "changes", (F.col("increased") - F.col("decreased")).alias("net"))
    daily = daily.join(moves, panel.date, "left")
    frame = _span([], activity_days)
    activity = F.when(_started([], activity_days),
                      F.sum("row_count").over(frame) / F.lit(float(activity_days)))
    has_change = F.col("changes") > 0
    change_days = Window.partitionBy("_has_change").orderBy(DAY).rangeBetween(
        -(breadth_days - 1), 0)
    breadth = F.when(has_change & _started([], breadth_days), F.avg("net").over(change_days))
    return (daily.withColumn("_has_change", has_change)
                 .select(panel.date, "ratio_uptrend", activity.alias("activity_index"),
                         breadth.alias("breadth_index")))


def calendar_series(totals: DataFrame, date: str, total: str, trend_days: int = 125,
                    std_days: int = 50, smooth_days: int = 125) -> DataFrame:
    """Momentum and relative volatility of a daily total over calendar spans, plus RSI."""
    w = R.series_window([], date)
    s = (totals.withColumn(DAY, F.unix_date(date))
               .withColumn("momentum", E.relative_deviation(total, _full_mean(total, [], trend_days)))
               .transform(lambda d: R.with_pct_change(d, total, w, "ret")))
    frame = _span([], std_days)
    s = s.withColumn("std", F.when(_started([], std_days)
                                   & (F.count("ret").over(frame) == F.count(F.lit(1)).over(frame)),
                                   F.stddev_samp("ret").over(frame)))
    s = s.withColumn("volatility", E.relative_deviation("std", _full_mean("std", [], smooth_days)))
    rsi = I.series_indicators(totals, date, total).select(date, "rsi")
    return s.join(rsi, date, "left")


def calendar_ranks(df: DataFrame, columns, n_days: int = 500) -> DataFrame:
    """Each column's percentile among the values of the last ``n_days`` days, in whole percent.

    A range self-join on day buckets of ``n_days``: each day meets the days of
    its own and the previous bucket, so no row meets more than two spans.
    """
    me = df.select(DAY, F.floor(F.col(DAY) / n_days).alias("_b"),
                   *[F.col(c).alias(f"_me_{c}") for c in columns])
    other = df.select(F.col(DAY).alias("_o_day"),
                      F.explode(F.array(F.floor(F.col(DAY) / n_days),
                                        F.floor(F.col(DAY) / n_days) + 1)).alias("_b"),
                      *[F.col(c).alias(f"_o_{c}") for c in columns])
    pairs = me.join(other, "_b").where((F.col("_o_day") <= F.col(DAY))
                                       & (F.col("_o_day") > F.col(DAY) - n_days))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        mine, theirs = F.col(f"_me_{c}"), F.col(f"_o_{c}")
        aggs += [F.count(theirs).alias(f"_n_{c}"),
                 F.sum(F.when(theirs < mine, 2).when(theirs == mine, 1).otherwise(0)).alias(f"_s_{c}")]
    counted = pairs.groupBy(DAY).agg(*aggs)
    ranks = counted.select(DAY, *[
        F.when(F.col(f"_n_{c}") == F.col("_rows"),
               F.rint((F.col(f"_s_{c}") + 1).cast("double") / (2.0 * F.col("_rows")) * 100.0))
         .alias(f"rank_{c}") for c in columns])
    started = _started([], n_days)
    out = df.join(ranks, DAY, "left")
    return out.select("*", *[F.when(started, F.col(f"rank_{c}")).alias(f"_r_{c}") for c in columns]) \
              .drop(*[f"rank_{c}" for c in columns]) \
              .withColumnsRenamed({f"_r_{c}": f"rank_{c}" for c in columns})


def health_score_calendar_windows(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                                  load_time: datetime | None = None,
                                  preset: HealthPreset = SUPERMARKET) -> DataFrame:
    """The domain's daily score with every window read as calendar days."""
    panel = preset.panel()
    detail = read_table(spark, root, preset.detail)
    used = I.used_rows(detail.select(preset.entity, preset.date, preset.value, *preset.tiebreak),
                       panel)
    daily = calendar_panel(used, panel).withColumnRenamed(preset.date, preset.summary_date)
    totals = current_totals(read_table(spark, root, preset.summary), preset, since)
    series = calendar_series(totals, preset.summary_date, preset.total)
    joined = series.join(F.broadcast(daily), preset.summary_date, "left")
    ranked = calendar_ranks(joined, I.SCORE_COMPONENTS)
    score = E.round_half_even(E.row_mean(*[f"rank_{c}" for c in I.SCORE_COMPONENTS]))
    return (ranked.select(preset.summary_date, score.alias(preset.score), preset.total, "rsi",
                          *I.SCORE_COMPONENTS, E.load_timestamp(load_time).alias(preset.created))
                  .orderBy(preset.summary_date))
