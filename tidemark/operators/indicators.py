"""Health indicators over a detail panel and a daily total series.

A *panel* is detail rows ``(entity, date, value)`` of many entities; a
*series* is one total per date. Panel indicators are computed per row with
per-entity sequences (see ``sequence``), then reduced to one row per date with
a single aggregate that combines map-side. Series indicators are windows over
the daily rows, whose number is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence as Seq
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import expressions as E
from tidemark.operators import sequence as S
from tidemark.operators import series as R


@dataclass(frozen=True)
class Windows:
    """Window lengths in rows, with the defaults of the health score."""

    baseline: int = 20
    extreme: int = 250
    activity: int = 50
    breadth: int = 25
    trend: int = 125
    std: int = 50
    smooth: int = 125
    rsi_com: float = 13.0
    rsi_min_periods: int = 14
    rank: int = 500


DEFAULT_WINDOWS = Windows()

@dataclass(frozen=True)
class Panel:
    """Roles of the columns of a detail table.

    Rows of one entity are ordered by ``date``, then ``tiebreak``, then
    ``value``. ``series_keys`` split the data into independent series (for
    example one per store); the entity is then local to its series.
    """

    entity: str
    date: str
    value: str
    tiebreak: tuple[str, ...] = ()
    series_keys: tuple[str, ...] = ()
    layout: S.Layout = field(default=S.DEFAULT_LAYOUT)

    @property
    def keys(self) -> tuple[str, ...]:
        return (*self.series_keys, self.entity)

    def sequence(self, df: DataFrame) -> S.Sequence:
        split = None
        if self.tiebreak and isinstance(df.schema[self.tiebreak[0]].dataType, T.NumericType):
            split = self.tiebreak[0]
        return S.Sequence(keys=self.keys, order=(self.date, *self.tiebreak, self.value),
                          split_by=split, layout=self.layout)


def used_rows(df: DataFrame, panel: Panel) -> DataFrame:
    """Rows that feed the indicators: entity and date present, value > 0 (NaN is missing)."""
    value = E.nan_to_null(panel.value)
    return (df.withColumn(panel.value, value)
              .where(F.col(panel.entity).isNotNull() & F.col(panel.date).isNotNull()
                     & (F.col(panel.value) > 0)))


def entity_rows(used: DataFrame, panel: Panel, baseline: int | None = None,
                extreme: int | None = None, change: bool = True, mean: bool = True) -> DataFrame:
    """Per-row entity windows over the used rows.

    Adds ``prior_mean`` (unless ``mean`` is False) and ``above`` (previous ``baseline`` rows),
    ``prior_max`` and ``prior_min`` (previous ``extreme`` rows), and ``change``
    and ``direction`` (from the previous row), as requested.
    """
    seq = panel.sequence(used)
    v = F.col(panel.value)
    halo = max(baseline or 0, extreme or 0, 1 if change else 0)

    def build(w):
        cols = {}
        if baseline:
            cols["prior_mean"] = S.full_prior(F.avg, v, w, baseline)
        if extreme:
            cols["prior_max"] = S.full_prior(F.max, v, w, extreme)
            cols["prior_min"] = S.full_prior(F.min, v, w, extreme)
        if change:
            cols["change"] = v - F.lag(v).over(w)
        return cols

    rows = S.sequence_windows(used, seq, halo, build)
    if baseline:
        rows = rows.withColumn("above", E.above_baseline(v, "prior_mean"))
        rows = rows if mean else rows.drop("prior_mean")
    if change:
        rows = rows.withColumn("direction", E.direction_flag("change"))
    return rows


def daily_panel_counts(rows: DataFrame, panel: Panel) -> DataFrame:
    """One row per (series, date) with the counts behind uptrend, activity and breadth."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if "above" in rows.columns:
        aggs += [F.count("above").alias("rows_with_baseline"),
                 F.sum(F.col("above").cast("long")).alias("uptrend")]
    if "change" in rows.columns:
        ch = F.col("change")
        aggs += [F.count(ch).alias("changes"), F.count_if(ch > 0).alias("increased"),
                 F.count_if(ch < 0).alias("decreased"), F.count_if(ch == 0).alias("stable")]
    return rows.groupBy(*panel.series_keys, panel.date).agg(*aggs)


def daily_panel_indicators(used: DataFrame, panel: Panel,
                           windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Per date: row_count, uptrend, ratio_uptrend, increased..net, breadth_index, activity_index.

    The three indicators share one entity window pass and one aggregate.
    Activity rolls over all dates with rows; breadth over dates with at least
    one change row only.
    """
    rows = entity_rows(used, panel, baseline=windows.baseline, mean=False)
    daily = daily_panel_counts(rows, panel)
    return with_daily_indicators(daily, panel.series_keys, panel.date, windows)


def with_daily_indicators(daily: DataFrame, series_keys: Seq[str], date: str,
                          windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    keys = list(series_keys)
    has_change = F.col("changes") > 0
    w_all = R.series_window(keys, date)
    w_change = R.series_window([*keys, "_has_change"], date)
    return (daily
            .withColumn("ratio_uptrend", E.safe_ratio("uptrend", "row_count"))
            .withColumn("net", F.when(has_change, F.col("increased") - F.col("decreased")))
            .withColumn("_has_change", has_change)
            .withColumn("activity_index", R.rolling_mean("row_count", w_all, windows.activity))
            .withColumn("breadth_index",
                        F.when(has_change, R.rolling_mean("net", w_change, windows.breadth)))
            .drop("_has_change"))


def series_indicators(series: DataFrame, date: str, total: str, keys: Seq[str] = (),
                      windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Momentum, relative volatility and RSI of a daily total.

    Adds ``momentum``, ``ret``, ``std50``, ``volatility``, ``change``, ``gain``,
    ``loss``, ``avg_gain``, ``avg_loss`` and ``rsi``.
    """
    keys = list(keys)
    w = R.series_window(keys, date)
    out = (series
           .withColumn("momentum", E.relative_deviation(total, R.rolling_mean(total, w, windows.trend)))
           .transform(lambda d: R.with_pct_change(d, total, w, "ret"))
           .withColumn("std50", R.rolling_std("ret", w, windows.std))
           .withColumn("volatility",
                       E.relative_deviation("std50", R.rolling_mean("std50", w, windows.smooth)))
           .withColumn("change", R.series_diff(total, w))
           .withColumn("gain", E.gain_part("change"))
           .withColumn("loss", E.loss_part("change")))
    out = R.with_ewm_means(out, {"avg_gain": "gain", "avg_loss": "loss"}, keys, date,
                           windows.rsi_com, windows.rsi_min_periods)
    return out.withColumn("rsi", R.rsi_from("avg_gain", "avg_loss"))


SCORE_COMPONENTS = ("momentum", "volatility", "ratio_uptrend", "breadth_index", "activity_index")


def with_composite_score(df: DataFrame, date: str, keys: Seq[str] = (),
                         components: Seq[str] = SCORE_COMPONENTS, n: int = 500,
                         out: str = "score") -> DataFrame:
    """Ranks each component in whole percent over the last ``n`` rows, then averages.

    Adds ``rank_<component>`` for each component and ``out``, the mean of the
    ranks present rounded to an integer (halves to even), NULL if none is.
    """
    ranks = {f"rank_{c}": c for c in components}
    df = R.with_rolling_pct_ranks(df, ranks, keys, date, n).withColumns({r: E.round_to_percent(r) for r in ranks})
    mean = E.row_mean(*ranks)
    return df.withColumn(out, E.round_half_even(mean))


def restrict_dates(df: DataFrame, date: str, since) -> DataFrame:
    """Rows with ``date >= since``; no cut when ``since`` is None."""
    if since is None:
        return df
    return df.where(F.col(date) >= F.lit(since).cast("date"))
