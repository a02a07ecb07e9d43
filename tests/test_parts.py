"""Scores of each department and form within each season against separate runs."""

import oracle
from pyspark.sql import functions as F

from tidemark.functions import expressions as E
from tidemark.operators import indicators as I
from tidemark.plans import form, health


def test_a_department_is_scored_as_if_alone(spark, data_root):
    root = f"{data_root}/sf0.001"
    every = health.department_health_score(spark, root).toPandas()
    name = every["department"].value_counts().index[0]
    detail = spark.read.parquet(f"{root}/patient_treatment.parquet").where(E.fold_label("department") == name)
    totals = I.used_rows(detail, health.HOSPITAL.panel()).groupBy("treatmentdate").agg(
        F.sum(F.col("treatmentcost").cast(E.EXACT)).cast("double").alias("totalcost"), F.max("ingested_at").alias("ingested_at"))
    alone = health.health_score_from(detail, totals, health.HOSPITAL, health.DEFAULT_SINCE, None).toPandas()
    alone = alone.rename(columns={"hospital_health_score": "health_score", "totalcost": "total"})
    got = every[every["department"] == name]
    assert len(got) > 100
    assert not oracle.mismatches(got, alone, ["treatmentdate", "health_score", "total", "rsi"])


def test_form_restarts_each_season(spark, data_root):
    rows = form.team_form_by_season(spark, f"{data_root}/sf0.001").toPandas()
    assert len(rows) == form.match_sides(spark, f"{data_root}/sf0.001").count()
    checked = 0
    for _, team in rows[rows["team"].notna()].groupby("team"):
        scored = team.dropna(subset=["cum_goal_diff"]).sort_values(["match_date", "match_id"], kind="stable")
        if scored.duplicated("match_id").any() or scored.empty:
            continue
        assert scored.groupby("season")["season_cum_goal_diff"].last().sum() == scored["cum_goal_diff"].iloc[-1]
        for _, season in team.sort_values(["match_date", "match_id"]).groupby("season"):
            assert season["season_avg_goals_5"].iloc[:5].isna().all()
            if len(season) > 5 and not season["match_id"].duplicated().any() and season["goals"].iloc[:5].notna().all():
                assert abs(season["season_avg_goals_5"].iloc[5] - season["goals"].iloc[:5].mean()) < 1e-9
                checked += 1
    assert checked > 5
