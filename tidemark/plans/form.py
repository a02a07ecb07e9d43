"""Team form from match results.

Each match gives one row per side, with the goals scored and conceded from
that side's view. Per team, rows are ordered by match date, then match id:
``avg_goals_5`` is the mean goals of the team's previous five rows and
``cum_goal_diff`` the running goal difference including the current row.
Both run on skew-safe sequences, so a team with very many matches never
gathers in one task. Matches before ``since`` feed nothing.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import expressions as E
from tidemark.operators import sequence as S
from tidemark.operators.sequence import DEFAULT_LAYOUT, Layout
from tidemark.sources.tables import read_table

DEFAULT_SINCE = date(2020, 1, 1)
FORM_WINDOW = 5
FORM_COLUMNS = ["match_date", "team", "team_name", "country", "goals", "conceded", "avg_goals_5",
                "cum_goal_diff", "createddatetime"]


def match_sides_of(matches: DataFrame, since=DEFAULT_SINCE, carry: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match, home and away, from one scan of the matches (``carry`` kept)."""
    if since is not None:
        matches = matches.where(F.col("match_date") >= F.lit(since).cast("date"))
    home = F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team"),
                    F.col("home_goals").alias("goals"), F.col("away_goals").alias("conceded"))
    away = F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team"),
                    F.col("away_goals").alias("goals"), F.col("home_goals").alias("conceded"))
    return matches.select("match_id", "match_date", *carry, F.inline(F.array(home, away)))


def form_rows(sides: DataFrame, window: int = FORM_WINDOW,
              layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Adds ``goal_diff``, ``avg_goals_5``, ``cum_goal_diff`` and the team position ``_seq_pos``.

    Rows without a team keep NULL results.
    """
    sides = sides.withColumn("goal_diff", (F.col("goals") - F.col("conceded")).cast("int"))
    known = sides.where(F.col("team").isNotNull())
    seq = S.Sequence(keys=("team",), order=("match_date", "match_id"), split_by="match_id",
                     layout=layout)
    goals = F.col("goals")
    rows = S.sequence_windows(known, seq, window, lambda w: {
        "avg_goals_5": S.full_prior(F.avg, goals, w, window)},
        running={"_cum": F.col("goal_diff").cast("long")})
    rows = rows.withColumn("cum_goal_diff",
                           F.when(F.col("goal_diff").isNotNull(), F.col("_cum"))).drop("_cum")
    unknown = (sides.where(F.col("team").isNull())
                    .withColumn(S.POSITION, F.lit(None).cast("long"))
                    .withColumn("avg_goals_5", F.lit(None).cast("double"))
                    .withColumn("cum_goal_diff", F.lit(None).cast("long")))
    return rows.unionByName(unknown)


def with_team_names(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Left join on team id: unknown teams stay once; repeated team ids repeat the row.

    The join strategy is left to Spark: the team dimension is broadcast when
    its measured size is under the broadcast threshold, else both sides are
    shuffled on the team id (with skew splitting by adaptive execution).
    """
    dim = teams.select(F.col("team_id"), "team_name", "country")
    return rows.join(dim, rows["team"] == dim["team_id"], "left").drop("team_id")


def team_form_of(matches: DataFrame, teams: DataFrame, since=DEFAULT_SINCE,
                 load_time: datetime | None = None, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    rows = form_rows(match_sides_of(matches, since), layout=layout)
    return (with_team_names(rows, teams)
            .withColumn("createddatetime", E.load_timestamp(load_time))
            .select(*FORM_COLUMNS).orderBy("match_date"))


def team_form(spark: SparkSession, root: str, since=DEFAULT_SINCE,
              load_time: datetime | None = None, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per team and match: recent scoring form and running goal difference, with name and country."""
    return team_form_of(read_table(spark, root, "football_matches"),
                        read_table(spark, root, "football_teams"), since, load_time, layout)


def team_form_by_season(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                        layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Recent form and running goal difference that restart each season, beside those that never do."""
    matches = read_table(spark, root, "football_matches")
    rows = form_rows(match_sides_of(matches, since, carry=("season",)), layout=layout)
    # Rows without a team are kept apart by match, so they never gather in one task.
    apart = F.when(F.col("team").isNull(), F.col("match_id"))
    season = Window.partitionBy("team", "season", apart).orderBy(S.POSITION)
    before = season.rowsBetween(-FORM_WINDOW, -1)
    so_far = season.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("team").isNotNull()
    return rows.select(
        "match_id", "match_date", "season", "side", "team", "goals", "conceded", "avg_goals_5", "cum_goal_diff",
        F.when(known & (F.count("goals").over(before) == FORM_WINDOW), F.avg("goals").over(before)).alias("season_avg_goals_5"),
        F.when(known & F.col("goal_diff").isNotNull(), F.sum("goal_diff").over(so_far)).alias("season_cum_goal_diff"))


def match_sides(spark: SparkSession, root: str, since=DEFAULT_SINCE) -> DataFrame:
    """One row per side of each match from ``since`` on."""
    sides = match_sides_of(read_table(spark, root, "football_matches"), since)
    return sides.select("match_id", "match_date", "side", "team", "goals", "conceded")


def recent_goals(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                 layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per side row, the team's mean goals over its previous five rows."""
    rows = form_rows(match_sides_of(read_table(spark, root, "football_matches"), since),
                     layout=layout)
    return rows.select("match_id", "match_date", "team", "goals", "avg_goals_5")


def cumulative_goal_diff(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                         layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per side row, the team's running goal difference since ``since``."""
    rows = form_rows(match_sides_of(read_table(spark, root, "football_matches"), since),
                     layout=layout)
    return rows.select("match_id", "match_date", "team", "goal_diff", "cum_goal_diff")


def team_latest_form(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                     layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per team its current form, read from its last row in match order.

    One aggregate with map-side combine: the last row is the maximum position.
    """
    rows = form_rows(match_sides_of(read_table(spark, root, "football_matches"), since),
                     layout=layout).where(F.col("team").isNotNull())
    last = F.max(F.struct(F.col(S.POSITION).alias("p"), F.col("match_date").alias("d"),
                          F.col("avg_goals_5").alias("a"), F.col("cum_goal_diff").alias("c")))
    return (rows.groupBy("team").agg(last.alias("_last"), F.count(F.lit(1)).alias("matches"))
                .select("team", F.col("_last.d").alias("last_match_date"), "matches",
                        F.col("_last.a").alias("avg_goals_5"), F.col("_last.c").alias("cum_goal_diff"))
                .orderBy("team"))


def top_form_teams(spark: SparkSession, root: str, since=DEFAULT_SINCE, top: int = 10,
                   layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The ``top`` teams in best scoring form now, by latest five-match goals mean."""
    latest = team_latest_form(spark, root, since, layout).where(F.col("avg_goals_5").isNotNull())
    order = [F.col("avg_goals_5").desc(), F.col("cum_goal_diff").desc_nulls_last(),
             F.col("team").asc()]
    best = latest.orderBy(*order).limit(top)
    return (best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                        "team", "avg_goals_5", "cum_goal_diff")
                .orderBy("position"))


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: played matches, goals for and against, goal difference.

    A match counts once however often it was delivered; it is played when
    both scores are known.
    """
    matches = (read_table(spark, root, "football_matches")
               .where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
               .dropDuplicates(["match_id"]))
    sides = match_sides_of(matches, since=None, carry=("season",)).where(F.col("team").isNotNull())
    return (sides.groupBy("team", "season")
                 .agg(F.count(F.lit(1)).alias("played"),
                      F.sum("goals").cast("long").alias("goals_for"),
                      F.sum("conceded").cast("long").alias("goals_against"))
                 .withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
                 .orderBy("team", "season"))


def unknown_team_references(spark: SparkSession, root: str) -> DataFrame:
    """Match sides whose team id is missing from the team dimension (each once)."""
    sides = match_sides_of(read_table(spark, root, "football_matches"), since=None)
    teams = read_table(spark, root, "football_teams").select("team_id")
    return (sides.where(F.col("team").isNotNull())
                 .join(teams, sides["team"] == teams["team_id"], "left_anti")
                 .select("match_id", "side", "team").distinct()
                 .orderBy("match_id", "side"))


def duplicate_team_ids(spark: SparkSession, root: str) -> DataFrame:
    """Team ids registered more than once, and whether their names differ beyond case and spaces."""
    teams = read_table(spark, root, "football_teams")
    folded = F.lower(E.strip("team_name"))
    return (teams.groupBy("team_id")
                 .agg(F.count(F.lit(1)).alias("row_count"),
                      F.countDistinct("team_name").alias("name_variants"),
                      F.countDistinct(folded).alias("_folded"))
                 .where(F.col("row_count") > 1)
                 .select("team_id", "row_count", "name_variants",
                         (F.col("_folded") <= 1).alias("same_name_folded"))
                 .orderBy("team_id"))


def team_form_current_names(spark: SparkSession, root: str, since=DEFAULT_SINCE,
                            load_time: datetime | None = None,
                            layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Team form with names from the current team dimension, one row per side row.

    The dimension holds one row per team id (the latest registration), so the
    join can no longer multiply rows.
    """
    from tidemark.plans.loads import current_teams

    teams = current_teams(read_table(spark, root, "football_teams"))
    return team_form_of(read_table(spark, root, "football_matches"), teams, since, load_time,
                        layout)


def registration_spans(teams: DataFrame) -> DataFrame:
    """(team_id, team_name, country, from_day, to_day): when each registration was a team's latest.

    Days are UTC and ``to_day`` is not included. The first registration also stands for all days before
    it, so it has no ``from_day``; the last has no ``to_day``.
    """
    w = Window.partitionBy("team_id").orderBy("updated_at", "team_name", "country")
    day = E.utc_date("updated_at")
    return (teams.select("team_id", "team_name", "country", F.when(F.row_number().over(w) > 1, day).alias("from_day"),
                         F.lead(day).over(w).alias("to_day"))
                 .where("from_day is null or to_day is null or from_day < to_day"))


def match_results_as_named(spark: SparkSession, root: str) -> DataFrame:
    """Every match once, with both teams' names and countries as registered on match day."""
    matches = read_table(spark, root, "football_matches").dropDuplicates(["match_id"])
    spans = registration_spans(read_table(spark, root, "football_teams"))
    for side in ("home", "away"):
        named = spans.select(F.col("team_id").alias(f"{side}_team"), F.col("team_name").alias(f"{side}_name"),
                             F.col("country").alias(f"{side}_country"), "from_day", "to_day").alias("span")
        day = F.col("match_date")
        then = (F.col("span.from_day").isNull() | (day >= F.col("span.from_day"))) & (F.col("span.to_day").isNull() | (day < F.col("span.to_day")))
        own = F.col(f"match.{side}_team") == F.col(f"span.{side}_team")
        matches = matches.alias("match").join(named, own & then, "left").select("match.*", f"{side}_name", f"{side}_country")
    return matches.select("match_id", "competition", "season", "match_date", "home_team", "home_name", "home_country",
                          "away_team", "away_name", "away_country", "home_goals", "away_goals", "status")


# The same queries stated in plain SQL (DuckDB dialect) over the raw tables,
# used to check the Spark plans on small data.

_SIDE_ROWS_SQL = """
sides AS (
    SELECT match_id, match_date, 'home' AS side, home_team AS team, home_goals AS goals,
           away_goals AS conceded FROM football_matches WHERE match_date >= DATE '2020-01-01'
    UNION ALL
    SELECT match_id, match_date, 'away', away_team, away_goals, home_goals
    FROM football_matches WHERE match_date >= DATE '2020-01-01'
),
form AS (
    SELECT *, (goals - conceded)::INT AS goal_diff,
           CASE WHEN team IS NOT NULL AND count(goals) OVER prev5 = 5 THEN avg(goals) OVER prev5 END
               AS avg_goals_5,
           CASE WHEN team IS NOT NULL AND goals - conceded IS NOT NULL
                THEN sum(goals - conceded) OVER (ord ROWS UNBOUNDED PRECEDING) END::BIGINT
               AS cum_goal_diff
    FROM sides
    WINDOW ord AS (PARTITION BY team ORDER BY match_date, match_id),
           prev5 AS (ord ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)"""

MATCH_SIDES_SQL = "WITH" + _SIDE_ROWS_SQL + """
SELECT match_id, match_date, side, team, goals, conceded FROM sides"""

RECENT_GOALS_SQL = "WITH" + _SIDE_ROWS_SQL + """
SELECT match_id, match_date, team, goals, avg_goals_5 FROM form"""

CUMULATIVE_GOAL_DIFF_SQL = "WITH" + _SIDE_ROWS_SQL + """
SELECT match_id, match_date, team, goal_diff, cum_goal_diff FROM form"""

TEAM_FORM_SQL = "WITH" + _SIDE_ROWS_SQL + """
SELECT f.match_date, f.team, t.team_name, t.country, f.goals, f.conceded, f.avg_goals_5,
       f.cum_goal_diff
FROM form f LEFT JOIN football_teams t ON t.team_id = f.team ORDER BY f.match_date"""

TEAM_FORM_CURRENT_NAMES_SQL = "WITH" + _SIDE_ROWS_SQL + """,
current AS (
    SELECT team_id, team_name, country FROM football_teams
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY updated_at DESC, team_name) = 1
)
SELECT f.match_date, f.team, t.team_name, t.country, f.goals, f.conceded, f.avg_goals_5,
       f.cum_goal_diff
FROM form f LEFT JOIN current t ON t.team_id = f.team ORDER BY f.match_date"""

TEAM_LATEST_FORM_SQL = "WITH" + _SIDE_ROWS_SQL + """,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC) AS back,
           count(*) OVER (PARTITION BY team) AS matches
    FROM form WHERE team IS NOT NULL
)
SELECT team, match_date AS last_match_date, matches, avg_goals_5, cum_goal_diff
FROM numbered WHERE back = 1 ORDER BY team"""

TOP_FORM_TEAMS_SQL = "WITH" + _SIDE_ROWS_SQL + """,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC) AS back
    FROM form WHERE team IS NOT NULL
)
SELECT row_number() OVER (ORDER BY avg_goals_5 DESC, cum_goal_diff DESC NULLS LAST, team)::INT
           AS position, team, avg_goals_5, cum_goal_diff
FROM numbered WHERE back = 1 AND avg_goals_5 IS NOT NULL
ORDER BY position LIMIT 10"""

TEAM_SEASON_SUMMARY_SQL = """
WITH matches AS (
    SELECT DISTINCT ON (match_id) * FROM football_matches
    WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
),
sides AS (
    SELECT home_team AS team, season, home_goals AS gf, away_goals AS ga FROM matches
    UNION ALL SELECT away_team, season, away_goals, home_goals FROM matches
)
SELECT team, season, count(*) AS played, sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against,
       (sum(gf) - sum(ga))::BIGINT AS goal_diff
FROM sides WHERE team IS NOT NULL GROUP BY team, season ORDER BY team, season"""

UNKNOWN_TEAM_REFERENCES_SQL = """
WITH sides AS (
    SELECT match_id, 'home' AS side, home_team AS team FROM football_matches
    UNION ALL SELECT match_id, 'away', away_team FROM football_matches
)
SELECT DISTINCT match_id, side, team FROM sides
WHERE team IS NOT NULL AND team NOT IN (SELECT team_id FROM football_teams)
ORDER BY match_id, side"""

DUPLICATE_TEAM_IDS_SQL = """
SELECT team_id, count(*) AS row_count, count(DISTINCT team_name) AS name_variants,
       count(DISTINCT lower(trim(team_name))) <= 1 AS same_name_folded
FROM football_teams GROUP BY team_id HAVING count(*) > 1 ORDER BY team_id"""

MATCH_RESULTS_AS_NAMED_SQL = """
WITH regs AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY updated_at, team_name, country NULLS FIRST) AS n
  FROM football_teams),
matches AS (SELECT DISTINCT ON (match_id) * FROM football_matches),
picked AS (
  SELECT m.match_id, s.side, coalesce(max(r.n) FILTER (timezone('UTC', r.updated_at)::DATE <= m.match_date), 1) AS n
  FROM matches m, (VALUES ('home'), ('away')) s(side), regs r
  WHERE r.team_id = CASE s.side WHEN 'home' THEN m.home_team ELSE m.away_team END
  GROUP BY m.match_id, s.side)
SELECT m.match_id, competition, season, match_date, home_team, h.team_name AS home_name, h.country AS home_country,
       away_team, a.team_name AS away_name, a.country AS away_country, home_goals, away_goals, status
FROM matches m
LEFT JOIN picked ph ON ph.match_id = m.match_id AND ph.side = 'home'
LEFT JOIN regs h ON h.team_id = m.home_team AND h.n = ph.n
LEFT JOIN picked pa ON pa.match_id = m.match_id AND pa.side = 'away'
LEFT JOIN regs a ON a.team_id = m.away_team AND a.n = pa.n"""
