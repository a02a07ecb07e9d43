"""How many different patients, dishes or products were active lately, from stored sketches.

For each domain and date one summary is stored: its number of rows and a sketch of its entities.
Sketches of several dates merge into that of their union, so a window over dates never reads
detail rows again, and late rows are merged into their own date's summary.

A run takes the rows loaded since the last one, the newest instant that it saw included, as a load
may arrive in several files. Rows of a run's newest instant are therefore summed up apart, and taken anew
by the next run.
"""

from __future__ import annotations

from collections.abc import Sequence as Seq
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import indicators as I
from tidemark.plans.health import PRESETS
from tidemark.sources import sinks
from tidemark.sources.tables import read_table

#: A sketch has 2^PRECISION registers: a standard error of 0.8% in at most 8 KB.
PRECISION = 14
SUMMARY = "domain string, day date, settled boolean, mark timestamp, row_count long, sketch binary"


def summarise(rows: DataFrame) -> DataFrame:
    """Merge summaries of the same domain, date and state."""
    return rows.groupBy("domain", "day", "settled").agg(F.max("mark").alias("mark"), F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch"))


def update_summaries(spark: SparkSession, root: str, target: str, domains: Seq[str] = tuple(PRESETS), upto: datetime | None = None) -> DataFrame:
    """Bring the rows loaded since the last run into the summaries stored at ``target``; returns them."""
    stored = sinks.current_table(spark, target)
    stored = spark.createDataFrame([], SUMMARY) if stored is None else stored
    marks = {r.domain: r.mark for r in stored.groupBy("domain").agg(F.max("mark").alias("mark")).collect()}
    # What is settled stays; summaries of each domain's newest instant are made anew.
    parts = [stored.where("settled")]
    for name in domains:
        p = PRESETS[name]
        rows, loaded = read_table(spark, root, p.detail), F.col(p.detail_loaded_at)
        if name in marks:
            rows = rows.where(loaded >= F.lit(marks[name]))
        if upto is not None:
            rows = rows.where(loaded <= F.lit(upto))
        newest = rows.agg(F.max(loaded)).first()[0]
        if newest is None:  # nothing was loaded, not even what the last run saw last
            parts.append(stored.where(~F.col("settled") & (F.col("domain") == name)))
            continue
        used = I.used_rows(rows.where(loaded <= F.lit(newest)), p.panel())
        parts.append(used.groupBy(F.lit(name).alias("domain"), F.col(p.date).alias("day"), (loaded < F.lit(newest)).alias("settled"))
                     .agg(F.max(F.lit(newest)).alias("mark"), F.count(F.lit(1)).alias("row_count"), F.hll_sketch_agg(F.col(p.entity), PRECISION).alias("sketch")))
    parts.append(stored.where(~F.col("settled") & ~F.col("domain").isin(list(domains))))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    sinks.replace_table(summarise(every), target)
    return sinks.current_table(spark, target)


def active_over(summaries: DataFrame, dates: int = I.DEFAULT_WINDOWS.activity) -> DataFrame:
    """(domain, day, row_count, active) over the last ``dates`` dates with rows, NULL until there are as many.

    Windows of 1, 2, 4, ... dates are merged from two of half their length, and ``dates`` from those that add
    up to it, so a date costs a few merges and not ``dates`` of them.
    """
    daily = summaries.groupBy("domain", "day").agg(F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("over_1"))
    w = Window.partitionBy("domain").orderBy("day")
    length = 1
    while 2 * length <= dates:
        daily = daily.withColumn(f"over_{2 * length}", _merged(F.col(f"over_{length}"), F.lag(f"over_{length}", length).over(w)))
        length *= 2
    whole, reached = F.col(f"over_{length}"), length
    while length > 1:
        length //= 2
        if dates & length:
            whole = _merged(whole, F.lag(f"over_{length}", reached).over(w))
            reached += length
    full = F.row_number().over(w) >= dates
    return daily.select("domain", "day", F.when(full, F.sum("row_count").over(w.rowsBetween(1 - dates, 0))).alias("row_count"),
                        F.when(full, F.hll_sketch_estimate(whole)).alias("active"))


def _merged(a, b):
    return F.when(b.isNull(), a).otherwise(F.hll_union(a, b))


def active_entities(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per domain and date, the rows and the different entities of the last 50 dates."""
    target = target or sinks.run_folder(spark, "active-entities")
    return active_over(update_summaries(spark, root, target)).orderBy("domain", "day")
