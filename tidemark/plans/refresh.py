"""Scheduled incremental refresh of a stored health score table.

Each run takes the detail and daily-total rows loaded since the previous run, stores them
(see ``tidemark.streaming.score_store``), revises the score table and only then records how
far it came. Each table has its own mark, as one feed may lag behind the other.

A load may arrive in several files with a run between them. So a run starts at the newest
instant that the last one saw, that instant included, and keeps rows of its own newest
instant apart: the next run reads them again and takes them instead.

A run stopped part way leaves the record as it was. What it stored is named nowhere and never read.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import health
from tidemark.sources import sinks
from tidemark.sources.tables import read_table
from tidemark.streaming import score_store, stores

PROGRESS = "detail_mark timestamp, summary_mark timestamp, settled array<string>, newest string"


def progress(spark: SparkSession, state: str) -> Row:
    """How far the runs came: the newest load instants taken, and the stored batches that count.

    ``settled`` batches stay; ``newest`` holds the rows of the last run's newest instant.
    """
    stored = sinks.current_table(spark, f"{state}/progress")
    return Row(detail_mark=None, summary_mark=None, settled=[], newest=None) if stored is None else stored.first()


def _loaded(rows: DataFrame, loaded_at: str, mark: datetime | None, upto: datetime | None) -> tuple[DataFrame, datetime | None]:
    """The rows loaded from ``mark`` on, and their newest instant; rows loaded from now on are left to the next run."""
    if mark is not None:
        rows = rows.where(F.col(loaded_at) >= F.lit(mark))
    if upto is not None:
        rows = rows.where(F.col(loaded_at) <= F.lit(upto))
    newest = rows.agg(F.max(loaded_at)).first()[0]
    return rows.where(F.col(loaded_at) <= F.lit(newest)), newest


def refresh_health_score(spark: SparkSession, root: str, state: str,
                         preset: health.HealthPreset = health.SUPERMARKET,
                         since=health.DEFAULT_SINCE, upto: datetime | None = None,
                         run_time: datetime | None = None) -> DataFrame:
    """One refresh run; returns the stored score table.

    ``upto`` caps the load instants taken in this run (default: the latest load of
    each table present when the run starts).
    """
    past = progress(spark, state)
    settled, newest, run = list(past.settled), past.newest, uuid.uuid4().hex
    rows, detail_mark = _loaded(read_table(spark, root, preset.detail), preset.detail_loaded_at, past.detail_mark, upto)
    if detail_mark is not None:
        last = F.col(preset.detail_loaded_at) == F.lit(detail_mark)
        score_store.put_detail(rows, state, preset, F.when(last, f"{run}-newest").otherwise(run))
        settled, newest = [*settled, run], f"{run}-newest"
        detail = score_store.stored_detail(spark, state, preset, [*settled, newest])
        touched = detail.where(F.col(stores.BATCH).isin(run, newest)).select(score_store.BUCKET).distinct().collect()
        score_store.recount(detail, [r[0] for r in touched], state, preset)
    totals, summary_mark = _loaded(read_table(spark, root, preset.summary), preset.loaded_at, past.summary_mark, upto)
    score_store.merge_totals(totals, state, preset)
    stamp = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    score_store.update_scores(spark, state, preset, since, stamp)
    sinks.replace_table(spark.createDataFrame([(detail_mark or past.detail_mark, summary_mark or past.summary_mark, settled, newest)], PROGRESS), f"{state}/progress")
    return score_store.scores_table(spark, state, preset)


def health_score_refresh(spark: SparkSession, root: str, state: str | None = None,
                         since=health.DEFAULT_SINCE) -> DataFrame:
    """Refresh the stored supermarket score under ``state`` (a new folder in the
    shared checkpoint folder when none is given) with every row loaded so far."""
    state = state or sinks.run_folder(spark, "health-score-refresh")
    return refresh_health_score(spark, root, state, health.SUPERMARKET, since)
