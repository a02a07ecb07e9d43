"""What came after the scores: a backtest of the health score against later daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import indicators as I
from tidemark.plans import health

BAND = 10


def backtest(scores: DataFrame, rows: int = I.DEFAULT_WINDOWS.trend) -> DataFrame:
    """(domain, band, days, mean_change, share_up) from scored days with their ranked components.

    A day's change compares the mean total of the ``rows`` days after it with that of the ``rows`` days
    ending at it. Days without all five components, or without full windows, are left out, as are
    those with a past mean of 0. A score's band is its lower ten; 100 belongs to 90.
    """
    w = Window.partitionBy("domain").orderBy("day")

    def mean(start: int, end: int):
        frame = w.rowsBetween(start, end)
        return F.when(F.count("total").over(frame) == rows, F.avg("total").over(frame))

    complete = F.lit(True)
    for c in I.SCORE_COMPONENTS:
        complete = complete & F.col(f"rank_{c}").isNotNull()
    changes = scores.select("domain", "health_score", complete.alias("complete"),
                            (F.try_divide(mean(1, rows), mean(1 - rows, 0)) - 1).alias("change"))
    band = F.least(F.floor(F.col("health_score") / BAND) * BAND, F.lit(100 - BAND)).cast("int")
    return (changes.where(F.col("complete") & F.col("change").isNotNull())
                   .groupBy("domain", band.alias("band"))
                   .agg(F.count(F.lit(1)).alias("days"), F.avg("change").alias("mean_change"),
                        F.avg((F.col("change") > 0).cast("double")).alias("share_up"))
                   .orderBy("domain", "band"))


def health_score_backtest(spark: SparkSession, root: str, since=health.DEFAULT_SINCE) -> DataFrame:
    """Per domain and score band, how the daily totals moved afterwards."""
    return backtest(health.domain_scores(spark, root, since))
