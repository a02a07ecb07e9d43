"""Windows over daily series: one row per series and date.

A daily series holds one row per calendar day, so its size is bounded by the
calendar (about 365 rows a year), not by the data volume. Windows here are
partitioned by the series keys only; with no keys the single series is
evaluated in one task, which stays small at any data scale.

Every rolling result follows the "full window" rule: NULL until the window
holds its full number of non-NULL rows. Steps are rows, so calendar gaps are
not filled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence as Seq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T


def series_window(keys: Seq[str], order: Seq[str] | str) -> WindowSpec:
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)


def last_rows(w: WindowSpec, n: int) -> WindowSpec:
    """The ``n`` rows ending at the current one."""
    return w.rowsBetween(-(n - 1), 0)


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def full_last(agg, x: str | Column, w: WindowSpec, n: int) -> Column:
    """``agg`` over the last ``n`` rows, NULL unless all ``n`` exist and are non-NULL."""
    x = _c(x)
    frame = last_rows(w, n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def rolling_mean(x: str | Column, w: WindowSpec, n: int) -> Column:
    return full_last(F.avg, x, w, n)


def rolling_std(x: str | Column, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation (divisor n - 1) of the last ``n`` rows."""
    return full_last(F.stddev_samp, x, w, n)


def series_diff(x: str | Column, w: WindowSpec) -> Column:
    """Change from the previous row; NULL on the first row or next to a NULL."""
    return _c(x) - F.lag(_c(x)).over(w)


def carry_forward(x: str | Column, w: WindowSpec) -> Column:
    """The last non-NULL value so far; leading NULLs stay NULL."""
    return F.last(_c(x), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def with_pct_change(df: DataFrame, x: str, w: WindowSpec, out: str) -> DataFrame:
    """Relative change from the previous row after carrying values over NULLs.

    NULL on the first row, where either side is NULL, or where the previous
    carried value is 0.
    """
    carried = f"_carried_{out}"
    return (df.withColumn(carried, carry_forward(x, w))
              .withColumn(out, F.try_divide(F.col(carried), F.lag(carried).over(w)) - F.lit(1.0))
              .drop(carried))


def _block_size(ratio: float) -> int:
    # Keep ratio ** -block within about e**30 so per-block sums stay precise.
    return max(1, min(256, int(30.0 / -math.log(ratio))))


def with_ewm_mean(df: DataFrame, x: str, keys: Seq[str], order: Seq[str] | str,
                  com: float, min_periods: int, out: str) -> DataFrame:
    """Adjusted exponentially weighted mean of ``x``; see ``with_ewm_means``."""
    return with_ewm_means(df, {out: x}, keys, order, com, min_periods)


def with_ewm_means(df: DataFrame, columns: dict[str, str], keys: Seq[str],
                   order: Seq[str] | str, com: float, min_periods: int) -> DataFrame:
    """Adjusted exponentially weighted means over all earlier rows, no truncation.

    For each ``out: x`` in ``columns``: ``y(t) = sum_k r**k x(t-k) / sum_k r**k``
    with ``r = com / (1 + com)``, NULL for ``t < min_periods``. ``x`` must not
    be NULL.

    The recurrence ``N(t) = r N(t-1) + x(t)`` is evaluated in blocks of rows:
    a running sum of ``x * r**-k`` inside each block, plus the block's carry,
    the weighted sum of all earlier blocks, from a short table with one row per
    block. All columns share one numbering, one block window and one join.
    """
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    r = com / (1.0 + com)
    size = _block_size(r)
    w = series_window(keys, order)
    t, blk, k = "_ewm_t", "_ewm_block", "_ewm_k"
    numbered = (df.withColumn(t, F.row_number().over(w))
                  .withColumn(blk, F.floor((F.col(t) - 1) / size))
                  .withColumn(k, (F.col(t) - 1) % size))
    inside = Window.partitionBy(*keys, blk).orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    scale_down, scale_up = F.pow(F.lit(r), F.col(k)), F.pow(F.lit(r), -F.col(k))
    numbered = numbered.select(
        "*", *[(scale_down * F.sum(F.col(x) * scale_up).over(inside)).alias(f"_ewm_local_{o}")
               for o, x in columns.items()])

    ends = numbered.groupBy(*keys, blk).agg(
        *[F.max_by(f"_ewm_local_{o}", t).alias(f"_ewm_end_{o}") for o in columns])
    before = series_window(keys, blk).rowsBetween(Window.unboundedPreceding, -1)
    b = F.col(blk)
    history = F.collect_list(F.struct(F.col(blk).alias("b"),
                                      *[F.col(f"_ewm_end_{o}").alias(o) for o in columns])).over(before)
    carries = ends.select(*keys, blk, history.alias("_ewm_hist"))

    def carry(o):
        return F.aggregate(F.col("_ewm_hist"), F.lit(0.0),
                           lambda acc, s: acc + s[o] * F.pow(F.lit(r), F.lit(float(size)) * (b - 1 - s["b"])))

    carries = carries.select(*keys, blk, *[carry(o).alias(f"_ewm_carry_{o}") for o in columns])
    weight = (F.lit(1.0) - F.pow(F.lit(r), F.col(t))) / F.lit(1.0 - r)
    grow = F.pow(F.lit(r), F.col(k) + 1)
    res = numbered.join(carries, [*keys, blk], "left")
    res = res.select("*", *[
        F.when(F.col(t) >= min_periods,
               (F.col(f"_ewm_local_{o}") + grow * F.col(f"_ewm_carry_{o}")) / weight).alias(o)
        for o in columns])
    return res.drop(t, blk, k, *[f"_ewm_{p}_{o}" for o in columns for p in ("local", "carry")])


def with_rolling_pct_ranks(df: DataFrame, columns: dict[str, str], keys: Seq[str], order: str,
                           n: int) -> DataFrame:
    """Percentile of the current value among the last ``n`` rows, ties averaged.

    For each ``out: x`` in ``columns``: ``(less + (equal + 1) / 2) / n``, where
    ``equal`` counts the current row, so the result lies in [1/n, 1]. NULL
    unless all ``n`` rows exist and are non-NULL.

    Spark's windows have no rank within a sliding frame, and comparing each row
    with the ``n`` before it costs ``n`` steps a row. pandas keeps the frame
    sorted, so each series goes to it as one Arrow table.
    """
    def rank(series: pa.Table) -> pa.Table:
        series = series.sort_by(order)
        for out, x in columns.items():
            place = series[x].to_pandas().rank(method="dense")
            share = place.rolling(n).rank(pct=True)
            series = series.append_column(out, pa.array(share, pa.float64(), from_pandas=True))
        return series

    schema = T.StructType([*df.schema.fields, *[T.StructField(out, T.DoubleType()) for out in columns]])
    return df.groupBy(*keys).applyInArrow(rank, schema)


def rsi_from(avg_gain: str | Column, avg_loss: str | Column) -> Column:
    """``100 - 100 / (1 + G / L)``; 100 when L = 0 < G; NULL when both are 0."""
    g, l = _c(avg_gain), _c(avg_loss)
    return (F.when(g.isNull() | l.isNull(), F.lit(None))
             .when(l == 0, F.when(g > 0, F.lit(100.0)))
             .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l)))


def merged_copies(new: DataFrame, stored: DataFrame | None, copies: str = "copies") -> DataFrame:
    """Each different row of ``new`` and ``stored`` once, with its number of ``copies``.

    ``stored`` is an earlier result of this function. The larger number counts, as new rows may be
    delivered again together with the old ones.
    """
    counted = new.groupBy(*new.columns).agg(F.count(F.lit(1)).alias(copies))
    if stored is None:
        return counted
    return counted.unionByName(stored.select(counted.columns)).groupBy(*new.columns).agg(F.max(copies).alias(copies))


def latest_per_key(df: DataFrame, keys: Seq[str], loaded_at: str,
                   carry: Seq[str], count_as: str | None = None, copies: str | None = None) -> DataFrame:
    """One row per key: the values of the row with the latest ``loaded_at``.

    ``count_as`` names a column for the key's number of rows; a row counts as many as its ``copies`` say.

    A single aggregate with map-side combine, so repeated keys never gather in
    one task before they are reduced.
    """
    latest = F.max(F.struct(F.col(loaded_at).alias("_at"), *[F.col(c) for c in carry])).alias("_latest")
    aggs = [latest] + ([(F.sum(copies) if copies else F.count(F.lit(1))).alias(count_as)] if count_as else [])
    res = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_latest")[c].alias(c) for c in carry]]
    if loaded_at not in carry:
        cols.append(F.col("_latest")["_at"].alias(loaded_at))
    if count_as:
        cols.append(count_as)
    return res.select(*cols)
