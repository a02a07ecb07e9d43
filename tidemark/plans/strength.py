"""What past matches say about teams and coming matches.

``team_strength`` rates the teams of each season by their goal margins, adjusted for
opponents and for playing at home. ``match_outcome_forecast`` learns from past seasons how
recent form goes with home wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import fitting
from tidemark.operators import sequence as S
from tidemark.operators.sequence import DEFAULT_LAYOUT, Layout
from tidemark.plans import form
from tidemark.sources.sinks import stable
from tidemark.sources.tables import read_table

HOME = "home"
FEATURES = ("home_form", "away_form", "diff_gap")


def scored_matches(matches: DataFrame) -> DataFrame:
    """Each match once, those with both goals and two different teams."""
    used = matches.where("home_goals is not null and away_goals is not null and home_team <> away_team")
    return used.select("match_id", "season", "home_team", "away_team", "home_goals", "away_goals").dropDuplicates(["match_id"])


def ratings(matches: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """(season, team, matches, rating, home_edge) by penalised least squares, each season for itself.

    A match's margin is explained by home_edge + home rating - away rating. The squared errors and
    squared ratings add up to the least sum. Matches count once for each pair of teams that
    met, with their number and summed margin, so the equations grow with the pairs.
    """
    pairs = matches.groupBy("season", "home_team", "away_team").agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col("home_goals") - F.col("away_goals")).cast("double").alias("margin"))

    # The home edge is an unknown like the ratings.
    sides = [(F.col("home_team").cast("string"), 1.0), (F.col("away_team").cast("string"), -1.0), (F.lit(HOME), 1.0)]
    entries = F.array(*(F.struct(a.alias("node"), b.alias("other"), (F.col("n") * s * t).alias("value")) for a, s in sides for b, t in sides))
    rights = F.array(*(F.struct(a.alias("node"), (F.col("margin") * s).alias("value"), "n") for a, s in sides))
    pairs = pairs.withColumnRenamed("season", "system")
    matrix = pairs.select("system", F.inline(entries))
    rights = stable(pairs.select("system", F.inline(rights)).groupBy("system", "node")
                    .agg(F.sum("value").alias("value"), F.sum("n").cast("long").alias("matches")))
    penalty = rights.where(f"node <> '{HOME}'").select("system", "node", F.col("node").alias("other"), F.lit(1.0).alias("value"))
    found = fitting.solve_systems(matrix.unionByName(penalty), rights.select("system", "node", "value"), tolerance)
    edges = found.where(f"node = '{HOME}'").select("system", F.col("x").alias("home_edge"))
    return (found.where(f"node <> '{HOME}'").join(rights.drop("value"), ["system", "node"]).join(edges, "system")
                 .select(F.col("system").alias("season"), F.col("node").cast("long").alias("team"), "matches",
                         F.col("x").alias("rating"), "home_edge"))


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    """Every team's strength in each season it played."""
    return ratings(scored_matches(read_table(spark, root, "football_matches")))


def match_features(matches: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Adds what was known before each match: both teams' recent goals and the gap of their goal differences.

    ``matches`` holds each match once. Matches in which either team has played fewer than five before,
    or lacks a result among the last five, are left out.
    """
    sides = form.match_sides_of(matches, None).where("team is not null").withColumn("goal_diff", (F.col("goals") - F.col("conceded")).cast("long"))
    seq = S.Sequence(keys=("team",), order=("match_date", "match_id"), split_by="match_id", layout=layout)
    rows = S.sequence_windows(sides, seq, form.FORM_WINDOW,
                              lambda w: {"form": S.full_prior(F.avg, "goals", w, form.FORM_WINDOW)}, running={"total": F.col("goal_diff")})
    before = F.coalesce("total", F.lit(0)) - F.coalesce("goal_diff", F.lit(0))
    of = lambda side, c: F.max(F.when(F.col("side") == side, c))
    known = rows.groupBy("match_id").agg(of("home", F.col("form")).alias("home_form"), of("away", F.col("form")).alias("away_form"),
                                         (of("home", before) - of("away", before)).alias("diff_gap"))
    return matches.join(known.where("home_form is not null and away_form is not null"), "match_id")


def match_outcome_forecast(spark: SparkSession, root: str, since=form.DEFAULT_SINCE) -> DataFrame:
    """The chance of a home win for every match of the latest season, learnt from the seasons before."""
    matches = read_table(spark, root, "football_matches").where(F.col("match_date") >= F.lit(since).cast("date")).dropDuplicates(["match_id"])
    rows = stable(match_features(matches).select("match_id", "match_date", "season", "home_team", "away_team", *FEATURES,
                                                 (F.col("home_goals") > F.col("away_goals")).alias("home_win")))
    latest = matches.agg(F.max("season")).first()[0]
    model = fitting.fit_logistic(rows.where((F.col("season") != latest) & F.col("home_win").isNotNull()), FEATURES, "home_win")
    coming = rows.where(F.col("season") == latest if model else F.lit(False))
    chance = model.probability() if model else F.lit(None).cast("double")
    return coming.select("match_id", "match_date", "home_team", "away_team", *FEATURES, chance.alias("home_win_probability"))
