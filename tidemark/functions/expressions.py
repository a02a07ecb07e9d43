"""Scalar column functions shared by the indicators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Divisions never raise: a zero or missing divisor gives NULL,
which the rolling windows then treat as a missing value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
TIE = 1e-12
# Money is summed as decimals, so a total does not depend on the order of its rows.
EXACT = "decimal(28,10)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN is a missing value, never a number that passes ``> 0``."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def above_baseline(value: str | Column, baseline: str | Column) -> Column:
    """Strictly above the baseline; NULL where there is no baseline.

    A value within ``TIE`` of its baseline, as a fraction, equals it: the mean of equal
    numbers may differ from them in the last bits.
    """
    return col(value) - col(baseline) > F.abs(col(baseline)) * F.lit(TIE)


def direction_flag(change: str | Column) -> Column:
    """1 for a rise, -1 for a fall, 0 for no change, NULL for no change value."""
    d = col(change)
    return F.when(d > 0, 1).when(d < 0, -1).when(d == 0, 0).cast("int")


def gain_part(change: str | Column) -> Column:
    """Positive part of a change; a missing change counts as 0."""
    d = col(change)
    return F.when(d > 0, d).otherwise(F.lit(0.0)).cast("double")


def loss_part(change: str | Column) -> Column:
    """Size of the negative part of a change; a missing change counts as 0."""
    d = col(change)
    return F.when(d < 0, -d).otherwise(F.lit(0.0)).cast("double")


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double, NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def relative_deviation(a: str | Column, base: str | Column) -> Column:
    """``a / base - 1``: distance from a base as a fraction."""
    return safe_ratio(a, base) - F.lit(1.0)


def round_half_even(x: str | Column) -> Column:
    """Nearest integer, exact halves to even, as a double."""
    return F.rint(col(x))


def round_to_percent(fraction: str | Column) -> Column:
    """A fraction in [0, 1] as whole percent: 0.125 gives 12, 0.135 gives 14."""
    return F.rint(col(fraction) * F.lit(100.0))


def row_mean(*cols: str | Column) -> Column:
    """Mean across columns, skipping NULLs; NULL only when all are NULL."""
    total = sum((F.coalesce(col(c).cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return F.try_divide(total, present.cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def strip(s: str | Column) -> Column:
    """A text without white space of any kind at either end."""
    return F.regexp_replace(col(s), r"(?U)^\s+|\s+$", "")


def fold_label(s: str | Column) -> Column:
    """A label compared without case or outer spaces; empty labels become NULL."""
    folded = F.lower(strip(s))
    return F.when(folded == "", F.lit(None)).otherwise(folded)


def load_timestamp(as_of: datetime | None = None) -> Column:
    """One clock reading stamped on every row of a run (fixed when ``as_of`` is given)."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")
