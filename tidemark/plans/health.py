"""The daily 0-100 health score of a business, from detail rows and daily totals.

One parameterised plan serves four domains (``PRESETS``). For each date of
the daily totals it combines five components:

* momentum: the total against its 125-row mean;
* volatility: the 50-row volatility of daily returns against its 125-row mean;
* ratio_uptrend: share of the day's detail rows above their entity's 20-row baseline;
* breadth_index: 25-date mean of rows rising minus rows falling;
* activity_index: 50-date mean of the daily number of detail rows.

Each component is turned into a rolling 500-row percentile in whole percent
and the score is the mean of the percentiles present. RSI of the total is
reported beside it. Detail components use the whole detail history; series
windows roll over daily rows from ``since`` on.
"""

from __future__ import annotations

from collections.abc import Sequence as Seq
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import expressions as E
from tidemark.operators import indicators as I
from tidemark.operators import series as R
from tidemark.operators.sequence import DEFAULT_LAYOUT, Layout
from tidemark.sources import sinks
from tidemark.sources.tables import read_table

DEFAULT_SINCE = date(2015, 1, 1)


@dataclass(frozen=True)
class HealthPreset:
    """Table and column names of one domain."""

    domain: str
    detail: str
    entity: str
    date: str
    value: str
    tiebreak: tuple[str, ...]
    summary: str
    summary_date: str
    total: str
    loaded_at: str
    score: str
    created: str
    detail_loaded_at: str = "ingested_at"

    def panel(self, layout: Layout = DEFAULT_LAYOUT, series_keys: tuple[str, ...] = ()) -> I.Panel:
        return I.Panel(entity=self.entity, date=self.date, value=self.value,
                       tiebreak=self.tiebreak, series_keys=series_keys, layout=layout)

    @property
    def columns(self) -> list[str]:
        return [self.summary_date, self.score, self.total, "rsi", self.created]


HOSPITAL = HealthPreset(
    domain="hospital", detail="patient_treatment", entity="patientid", date="treatmentdate",
    value="treatmentcost", tiebreak=("treatment_id",), summary="hospital_summary",
    summary_date="treatmentdate", total="totalcost", loaded_at="ingested_at",
    score="hospital_health_score", created="createddatetime")
HOSPITAL_FACT = HealthPreset(
    domain="hospital_fact", detail="treatment_fact", entity="patient_id", date="treatment_date",
    value="treatment_cost", tiebreak=("treatment_key",), summary="hospital_daily_fact",
    summary_date="treatment_date", total="total_cost", loaded_at="loaded_at",
    score="hospital_health_score", created="created_datetime", detail_loaded_at="created_at")
RESTAURANT = HealthPreset(
    domain="restaurant", detail="dish_sales", entity="dishid", date="saledate", value="revenue",
    tiebreak=("sale_line_id",), summary="restaurant_summary", summary_date="saledate",
    total="totalrevenue", loaded_at="ingested_at", score="restaurant_health_score",
    created="createddatetime")
SUPERMARKET = HealthPreset(
    domain="supermarket", detail="product_sales", entity="productid", date="saledate",
    value="revenue", tiebreak=("line_id",), summary="market_summary", summary_date="saledate",
    total="marketvalue", loaded_at="ingested_at", score="supermarket_health_score",
    created="createddatetime")

PRESETS = {p.domain: p for p in (HOSPITAL, HOSPITAL_FACT, RESTAURANT, SUPERMARKET)}


def current_totals(summary: DataFrame, preset: HealthPreset, since=DEFAULT_SINCE) -> DataFrame:
    """The daily totals: the latest load of each date, from ``since`` on."""
    latest = R.latest_per_key(summary, [preset.summary_date], preset.loaded_at, [preset.total])
    return I.restrict_dates(latest.select(preset.summary_date, preset.total),
                            preset.summary_date, since)


def score_components(detail: DataFrame, totals: DataFrame, preset: HealthPreset,
                     windows: I.Windows = I.DEFAULT_WINDOWS, layout: Layout = DEFAULT_LAYOUT,
                     series_keys: tuple[str, ...] = ()) -> DataFrame:
    """Every daily total row with the raw components, their ranks, RSI and ``score``.

    ``totals`` holds one row per (series, date); ``detail`` is the raw detail.
    """
    panel = preset.panel(layout, series_keys)
    used = I.used_rows(detail.select(*series_keys, preset.entity, preset.date, preset.value,
                                     *preset.tiebreak), panel)
    counts = I.daily_panel_counts(I.entity_rows(used, panel, baseline=windows.baseline, mean=False), panel)
    return components_from_counts(counts, totals, preset, windows, series_keys)


def components_from_counts(counts: DataFrame, totals: DataFrame, preset: HealthPreset,
                           windows: I.Windows = I.DEFAULT_WINDOWS,
                           series_keys: tuple[str, ...] = ()) -> DataFrame:
    """The same from the detail's daily counts, as ``indicators.daily_panel_counts`` gives them."""
    daily = (I.with_daily_indicators(counts, series_keys, preset.date, windows)
             .select(*series_keys, F.col(preset.date).alias(preset.summary_date),
                     "ratio_uptrend", "breadth_index", "activity_index"))
    if not series_keys:
        # One row per calendar date with detail rows: bounded by the calendar.
        daily = F.broadcast(daily)
    series = I.series_indicators(totals, preset.summary_date, preset.total, series_keys, windows)
    joined = series.join(daily, [*series_keys, preset.summary_date], "left")
    return I.with_composite_score(joined, preset.summary_date, series_keys,
                                  I.SCORE_COMPONENTS, windows.rank, out="score")


def health_score_from(detail: DataFrame, summary: DataFrame, preset: HealthPreset,
                      since=DEFAULT_SINCE, load_time: datetime | None = None,
                      windows: I.Windows = I.DEFAULT_WINDOWS,
                      layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The domain's score table from already loaded detail and summary frames."""
    totals = current_totals(summary, preset, since)
    comp = score_components(detail, totals, preset, windows, layout)
    return (comp.select(preset.summary_date, F.col("score").alias(preset.score), preset.total,
                        "rsi", E.load_timestamp(load_time).alias(preset.created))
                .orderBy(preset.summary_date))


def health_score(spark: SparkSession, root: str, preset: HealthPreset, since=DEFAULT_SINCE,
                 load_time: datetime | None = None, windows: I.Windows = I.DEFAULT_WINDOWS,
                 layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Read the domain's detail and daily totals under ``root`` and score every date."""
    return health_score_from(read_table(spark, root, preset.detail),
                             read_table(spark, root, preset.summary),
                             preset, since, load_time, windows, layout)


def hospital_health(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                    load_time: datetime | None = None) -> DataFrame:
    """Hospital score from staged treatment costs and staged daily cost totals."""
    return health_score(spark, root, HOSPITAL, since, load_time)


def hospital_metrics(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                     load_time: datetime | None = None) -> DataFrame:
    """Hospital score from the fact tables of treatments and daily cost totals."""
    return health_score(spark, root, HOSPITAL_FACT, since, load_time)


def restaurant_health(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                      load_time: datetime | None = None) -> DataFrame:
    """Restaurant score from dish sale lines and daily revenue totals."""
    return health_score(spark, root, RESTAURANT, since, load_time)


def supermarket_health(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                       load_time: datetime | None = None) -> DataFrame:
    """Supermarket score from product sale lines and daily market value totals."""
    return health_score(spark, root, SUPERMARKET, since, load_time)


def health_score_components(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                            preset: HealthPreset = SUPERMARKET) -> DataFrame:
    """Per day the five raw components, their ranks, RSI and the score, for inspection."""
    totals = current_totals(read_table(spark, root, preset.summary), preset, since)
    comp = score_components(read_table(spark, root, preset.detail), totals, preset)
    return (comp.select(preset.summary_date, preset.total, *I.SCORE_COMPONENTS, "rsi",
                        *[f"rank_{c}" for c in I.SCORE_COMPONENTS],
                        F.col("score").alias(preset.score))
                .orderBy(preset.summary_date))


def score_change_attribution(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                             preset: HealthPreset = SUPERMARKET) -> DataFrame:
    """How much the score moved each day, and how much each ranked component moved."""
    comp = health_score_components(spark, root, since, preset)
    w = R.series_window([], preset.summary_date)

    def d(c):
        return F.col(c) - F.lag(c).over(w)

    first = F.row_number().over(w) == 1
    return (comp.select(preset.summary_date, d(preset.score).alias("score_change"),
                        *[d(f"rank_{c}").alias(f"d_{c}") for c in I.SCORE_COMPONENTS],
                        first.alias("_first"))
                .where(~F.col("_first")).drop("_first")
                .orderBy(preset.summary_date))


def loaded_by(df: DataFrame, loaded_at: str, cutoff) -> DataFrame:
    """Rows loaded at or before ``cutoff`` (an instant or a timestamp Column)."""
    bound = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp")
    return df.where(F.col(loaded_at) <= bound)


def days_before_last_load(df: DataFrame, loaded_at: str, days: int) -> Column:
    """``days`` before the latest load instant of ``df``, as a scalar subquery."""
    return df.select(F.max(loaded_at) - F.make_interval(days=F.lit(days))).scalar()


DEFAULT_LOOKBACK_DAYS = 30


def health_score_point_in_time(spark: SparkSession, root: str, cutoff=None, since=DEFAULT_SINCE,
                               load_time: datetime | None = None,
                               preset: HealthPreset = SUPERMARKET,
                               lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The score as it would have been computed at ``cutoff``, from rows loaded by then.

    Without a ``cutoff``, the instant ``lookback_days`` before the latest
    daily-total load is used.
    """
    detail = read_table(spark, root, preset.detail)
    summary = read_table(spark, root, preset.summary)
    if cutoff is None:
        cutoff = days_before_last_load(summary, preset.loaded_at, lookback_days)
    detail = loaded_by(detail, preset.detail_loaded_at, cutoff)
    summary = loaded_by(summary, preset.loaded_at, cutoff)
    return health_score_from(detail, summary, preset, since, load_time)


def score_revisions(spark: SparkSession, root: str, cutoff_a=None, cutoff_b=None,
                    since=DEFAULT_SINCE, preset: HealthPreset = SUPERMARKET,
                    tolerance: float = 1e-9,
                    lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Dates whose score or RSI differs between two load cutoffs.

    Without cutoffs, the score as of ``lookback_days`` before the latest load
    is compared with the score over everything loaded.
    """
    key = preset.summary_date
    if cutoff_b is None:
        cutoff_b = datetime(9999, 12, 31)
    a = health_score_point_in_time(spark, root, cutoff_a, since, preset=preset,
                                   lookback_days=lookback_days).select(
        key, F.col(preset.score).alias("score_a"), F.col("rsi").alias("rsi_a"))
    b = health_score_point_in_time(spark, root, cutoff_b, since, preset=preset).select(
        key, F.col(preset.score).alias("score_b"), F.col("rsi").alias("rsi_b"))

    def differ(x, y):
        x, y = F.col(x), F.col(y)
        close = F.abs(x - y) <= F.lit(tolerance) * F.greatest(F.abs(x), F.abs(y))
        return F.when(x.isNull() & y.isNull(), False).when(x.isNull() | y.isNull(), True) \
                .otherwise(~close)

    return (a.join(b, key, "full_outer")
             .where(differ("score_a", "score_b") | differ("rsi_a", "rsi_b"))
             .select(key, "score_a", "score_b", "rsi_a", "rsi_b")
             .orderBy(key))


def domain_scores(spark: SparkSession, root: str, since=DEFAULT_SINCE, load_time: datetime | None = None,
                  domains: Seq[str] = tuple(PRESETS)) -> DataFrame:
    """The scores of several domains, keyed by (domain, day), with their ranked components and one load time."""
    stamp = E.load_timestamp(load_time)
    parts = []
    for name in domains:
        p = PRESETS[name]
        totals = current_totals(read_table(spark, root, p.summary), p, since)
        comp = score_components(read_table(spark, root, p.detail), totals, p)
        parts.append(comp.select(F.lit(name).alias("domain"), F.col(p.summary_date).alias("day"),
                                 F.col("score").alias("health_score"),
                                 F.col(p.total).cast("double").alias("total"), "rsi",
                                 *[f"rank_{c}" for c in I.SCORE_COMPONENTS]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("created_at", stamp)


def write_health_scores(spark: SparkSession, root: str, target: str, since=DEFAULT_SINCE, load_time: datetime | None = None,
                        domains: Seq[str] = tuple(PRESETS)) -> DataFrame:
    """Score ``domains`` and store them in the table at ``target``, which is returned.

    The table is keyed by domain and day. A run replaces the rows of its own domains and keeps the others'.
    """
    fresh = domain_scores(spark, root, since, load_time, domains).select("domain", "day", "health_score", "total", "rsi", "created_at")
    stored = sinks.current_table(spark, target)
    if stored is not None:
        fresh = fresh.unionByName(stored.where(~F.col("domain").isin(list(domains))).select(fresh.columns))
    sinks.replace_table(fresh, target)
    return sinks.current_table(spark, target)


def health_scores_all_domains(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                              load_time: datetime | None = None, target: str | None = None) -> DataFrame:
    """Score all domains in one run and read the stored table; without a ``target`` it lies in a new folder."""
    target = target or sinks.run_folder(spark, "health-scores")
    return write_health_scores(spark, root, target, since, load_time).orderBy("domain", "day")


def scores_within(detail: DataFrame, key: str, preset: HealthPreset, since=DEFAULT_SINCE,
                  load_time: datetime | None = None, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The daily score of every value of ``key`` at once, as if each were scored alone.

    A value's daily total is the exact (decimal) sum of its used rows. All are scored in
    one plan: windows are partitioned by ``key``. Rows without it are left out.
    """
    preset = replace(preset, summary_date=preset.date, total="total")
    detail = detail.where(F.col(key).isNotNull())
    used = I.used_rows(detail.select(key, preset.entity, preset.date, preset.value, *preset.tiebreak),
                       preset.panel(layout, (key,)))
    totals = (used.groupBy(key, preset.date)
                  .agg(F.sum(F.col(preset.value).cast(E.EXACT)).cast("double").alias("total")))
    comp = score_components(detail, I.restrict_dates(totals, preset.date, since), preset,
                            layout=layout, series_keys=(key,))
    return (comp.select(key, preset.date, F.col("score").alias("health_score"), "total", "rsi",
                        E.load_timestamp(load_time).alias("created_at"))
                .orderBy(key, preset.date))


def store_health_score(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                       load_time: datetime | None = None,
                       layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Health score per store and date, each store's totals built from its own sale lines."""
    return scores_within(read_table(spark, root, "product_sales"), "store_code", SUPERMARKET,
                         since, load_time, layout)


def department_health_score(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                            load_time: datetime | None = None,
                            layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Health score per hospital department and date; case and outer spaces of its name don't count."""
    detail = read_table(spark, root, "patient_treatment").withColumn(
        "department", E.fold_label("department"))
    return scores_within(detail, "department", HOSPITAL, since, load_time, layout)


_SQL_DIR = __import__("pathlib").Path(__file__).parent


def health_score_sql(preset: HealthPreset = SUPERMARKET, since=DEFAULT_SINCE,
                     windows: I.Windows = I.DEFAULT_WINDOWS) -> str:
    """The score stated in plain SQL (DuckDB dialect) for the domain's tables."""
    text = (_SQL_DIR / "health_score.sql").read_text()
    r = windows.rsi_com / (1.0 + windows.rsi_com)
    return text.format(
        entity=preset.entity, date=preset.date, value=preset.value, tiebreak=preset.tiebreak[0],
        detail=preset.detail, summary=preset.summary, summary_date=preset.summary_date,
        total=preset.total, loaded_at=preset.loaded_at, score=preset.score, since=since.isoformat(),
        baseline=windows.baseline, activity=windows.activity, activity_m1=windows.activity - 1,
        breadth=windows.breadth, breadth_m1=windows.breadth - 1, rank=windows.rank,
        rank_m1=windows.rank - 1, ratio=repr(r))
