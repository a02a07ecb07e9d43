"""Validated loads of the raw tables, with invalid rows set aside.

Each raw table arrives with dirt: rows delivered twice, missing keys and
dates, dates after the row was even loaded, missing amounts. A load keeps the
valid rows, one per line id (double deliveries are exact copies), and puts
every invalid row in a quarantine table with the first rule it breaks.

Validation is a projection, so it runs inside the scan's compiled stage.
Collapsing copies is one aggregate keyed by the line id with map-side
combine; a line id has only a handful of copies, so no key is hot.

``write_load`` stores both outputs: valid rows partitioned by month,
quarantined rows beside them. A rerun overwrites, it never appends twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import expressions as E
from tidemark.operators import series as R
from tidemark.sources import sinks
from tidemark.sources.tables import SCHEMAS, read_table

EARLIEST_DATE = "1990-01-01"


@dataclass(frozen=True)
class LoadRules:
    """How one raw table is validated and keyed."""

    table: str
    key: str | None
    date: str
    rules: tuple[tuple[str, Callable[[], Column]], ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in SCHEMAS[self.table].fields]


def _missing(c: str) -> Column:
    return F.col(c).isNull()


def _missing_number(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def _after_load(date: str, loaded_at: str) -> Column:
    return F.col(date) > E.utc_date(loaded_at)


def _before_earliest(date: str) -> Column:
    return F.col(date) < F.lit(EARLIEST_DATE).cast("date")


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


PATIENT_TREATMENT = LoadRules(
    table="patient_treatment", key="treatment_id", date="treatmentdate",
    rules=(("missing_patient", lambda: _missing("patientid")),
           ("missing_date", lambda: _missing("treatmentdate")),
           ("early_date", lambda: _before_earliest("treatmentdate")),
           ("future_date", lambda: _after_load("treatmentdate", "ingested_at")),
           ("missing_cost", lambda: _missing_number("treatmentcost"))))

TREATMENT_FACT = LoadRules(
    table="treatment_fact", key=None, date="treatment_date",
    rules=(("missing_patient", lambda: _missing("patient_id")),
           ("missing_date", lambda: _missing("treatment_date")),
           ("early_date", lambda: _before_earliest("treatment_date")),
           ("future_date", lambda: _after_load("treatment_date", "created_at")),
           ("missing_cost", lambda: _missing_number("treatment_cost"))))

DISH_SALES = LoadRules(
    table="dish_sales", key="sale_line_id", date="saledate",
    rules=(("missing_dish", lambda: _missing("dishid")),
           ("missing_date", lambda: _missing("saledate")),
           ("future_date", lambda: _after_load("saledate", "ingested_at")),
           ("missing_revenue", lambda: _missing_number("revenue"))))

PRODUCT_SALES = LoadRules(
    table="product_sales", key="line_id", date="saledate",
    rules=(("missing_product", lambda: _blank("productid")),
           ("missing_date", lambda: _missing("saledate")),
           ("future_date", lambda: _after_load("saledate", "ingested_at")),
           ("missing_revenue", lambda: _missing_number("revenue"))))

FOOTBALL_MATCHES = LoadRules(
    table="football_matches", key="match_id", date="match_date",
    rules=(("missing_team", lambda: _missing("home_team") | _missing("away_team")),
           ("same_team", lambda: F.col("home_team") == F.col("away_team")),
           ("partial_score", lambda: _missing("home_goals") != _missing("away_goals"))))

RULES = {r.table: r for r in (PATIENT_TREATMENT, TREATMENT_FACT, DISH_SALES, PRODUCT_SALES,
                              FOOTBALL_MATCHES)}


def with_reason(df: DataFrame, rules: LoadRules) -> DataFrame:
    """Adds ``reason``: the first rule the row breaks, NULL for a valid row.

    A rule whose inputs are NULL does not fire; an earlier rule covers that.
    """
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules.rules):
        reason = F.when(F.coalesce(broken(), F.lit(False)), F.lit(name)).otherwise(reason)
    return df.withColumn("reason", reason)


def valid_rows(df: DataFrame, rules: LoadRules) -> DataFrame:
    """Valid rows, each line id once (copies are identical, so any copy will do)."""
    valid = with_reason(df, rules).where(F.col("reason").isNull()).drop("reason")
    if rules.key is not None:
        valid = valid.dropDuplicates([rules.key])
    return valid.select(*rules.columns)


def quarantine_rows(df: DataFrame, rules: LoadRules) -> DataFrame:
    """Invalid rows as delivered, each with its reason."""
    return with_reason(df, rules).where(F.col("reason").isNotNull())


def quarantine_summary(df: DataFrame, rules: LoadRules) -> DataFrame:
    """One row per line id with an invalid row: its reason and how often it was delivered."""
    flagged = with_reason(df.select(*rules.columns), rules)
    return (flagged.groupBy(rules.key)
                   .agg(F.max("reason").alias("reason"), F.count(F.lit(1)).alias("copies"))
                   .where(F.col("reason").isNotNull())
                   .orderBy(rules.key))


def write_load(spark: SparkSession, root: str, rules: LoadRules, target: str) -> dict[str, str]:
    """Store valid rows and quarantined rows under ``target``; returns the folders of both tables.

    Both tables are replaced as a whole, so a rerun gives the same tables, and a stop part way leaves
    the earlier ones. Valid rows are partitioned by month and sorted by date: a folder for each
    day would hold files too small to read well, and within a month the files' own statistics skip other days.
    """
    raw = read_table(spark, root, rules.table)
    # one task a month (or several, if it is large) writes that month's file
    month = F.date_format(rules.date, "yyyy-MM")
    valid = valid_rows(raw, rules).withColumn("month", month).hint("rebalance", "month").sortWithinPartitions("month", rules.date)
    return {"valid": sinks.replace_table(valid, f"{target}/valid", ["month"]),
            "quarantine": sinks.replace_table(quarantine_rows(raw, rules), f"{target}/quarantine")}


def loaded(spark: SparkSession, root: str, rules: LoadRules) -> DataFrame:
    """Run the load into a new folder of the shared storage and read the valid rows back."""
    paths = write_load(spark, root, rules, sinks.run_folder(spark, f"load-{rules.table}"))
    return spark.read.parquet(paths["valid"]).select(*rules.columns)


def load_patient_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Valid staged treatments, each treatment line once."""
    return loaded(spark, root, PATIENT_TREATMENT)


def load_treatment_fact(spark: SparkSession, root: str) -> DataFrame:
    """Valid fact treatments (the line key never repeats)."""
    return loaded(spark, root, TREATMENT_FACT)


def load_dish_sales(spark: SparkSession, root: str) -> DataFrame:
    """Valid restaurant sale lines, each line once."""
    return loaded(spark, root, DISH_SALES)


def load_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Valid supermarket sale lines, each line once; product codes keep their spaces."""
    return loaded(spark, root, PRODUCT_SALES)


def load_football_matches(spark: SparkSession, root: str) -> DataFrame:
    """Valid match results, each match once, all dates."""
    return loaded(spark, root, FOOTBALL_MATCHES)


def quarantine_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines that fail validation, with the first failing reason and their copies."""
    return quarantine_summary(read_table(spark, root, "product_sales"), PRODUCT_SALES)


# Team dimension ------------------------------------------------------------

TEAM_COLUMNS = ["team_id", "team_name", "country", "founded_year", "updated_at"]


def current_teams(teams: DataFrame, copies: str | None = None) -> DataFrame:
    """One row per team id: the latest registration; on equal times the first name wins.

    ``versions`` counts the team's rows, each as many times as its ``copies`` say.

    One aggregate: the minimum of (negated time, name, row) picks the winner.
    """
    pick = F.min(F.struct(
        (-F.unix_micros("updated_at")).alias("_t"), F.col("team_name").alias("_n"),
        *[F.col(c) for c in TEAM_COLUMNS if c != "team_id"])).alias("_row")
    return (teams.groupBy("team_id").agg(pick, (F.sum(copies) if copies else F.count(F.lit(1))).alias("versions"))
                 .select("team_id", *[F.col(f"_row.{c}").alias(c) for c in TEAM_COLUMNS[1:]],
                         "versions"))


def load_football_teams(spark: SparkSession, root: str) -> DataFrame:
    """The current team dimension, one row per team id."""
    target = sinks.run_folder(spark, "football-teams")
    return spark.read.parquet(upsert_teams(spark, root, target)).orderBy("team_id")


def upsert_teams(spark: SparkSession, root: str, target: str) -> str:
    """Merge the registrations under ``root`` into the stored registrations at ``target``.

    Every registration is kept with the number of rows it came in (``target/registrations``); the
    current dimension (``target/current``) is rebuilt from them, so a later registration replaces an
    earlier one. Of the stored and the new number the larger counts, so a rerun changes nothing. Returns
    the folder of the current dimension.
    """
    regs_path, current_path = f"{target}/registrations", f"{target}/current"
    new = read_table(spark, root, "football_teams").select(*TEAM_COLUMNS)
    registrations = sinks.replace_table(R.merged_copies(new, sinks.current_table(spark, regs_path)), regs_path)
    return sinks.replace_table(current_teams(spark.read.parquet(registrations), "copies"), current_path)


def registration_history(teams: DataFrame) -> DataFrame:
    """Validity intervals of each team's distinct registrations."""
    w = F.lead("updated_at").over(Window.partitionBy("team_id").orderBy("updated_at", "team_name"))
    distinct = teams.select(*TEAM_COLUMNS).distinct()
    return (distinct.select("team_id", "team_name", "country", "founded_year",
                            F.col("updated_at").alias("valid_from"), w.alias("valid_to"))
                    .withColumn("is_current", F.col("valid_to").isNull()))


def merge_history(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Merge the registrations under ``root`` into the stored history at ``target``.

    A later registration closes the interval before it; a rerun changes nothing.
    """
    new = read_table(spark, root, "football_teams").select(*TEAM_COLUMNS)
    stored = sinks.current_table(spark, target)
    if stored is not None:
        new = new.unionByName(stored.withColumnRenamed("valid_from", "updated_at").select(*TEAM_COLUMNS))
    return spark.read.parquet(sinks.replace_table(registration_history(new), target))


def team_dimension_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each team's registrations as validity intervals, the newest one current."""
    target = target or sinks.run_folder(spark, "team-history")
    return merge_history(spark, root, target).orderBy("team_id", "valid_from")


# The same queries stated in plain SQL (DuckDB dialect) over the raw tables,
# used to check the Spark plans on small data.

_PRODUCT_REASON_SQL = """
CASE WHEN productid IS NULL OR trim(productid) = '' THEN 'missing_product'
     WHEN saledate IS NULL THEN 'missing_date'
     WHEN saledate > timezone('UTC', ingested_at)::DATE THEN 'future_date'
     WHEN revenue IS NULL OR isnan(revenue) THEN 'missing_revenue' END"""

LOAD_PRODUCT_SALES_SQL = f"""
SELECT DISTINCT ON (line_id) line_id, basket_id, store_code, productid, saledate, quantity, revenue,
       ingested_at
FROM product_sales WHERE ({_PRODUCT_REASON_SQL}) IS NULL"""

QUARANTINE_PRODUCT_SALES_SQL = f"""
SELECT line_id, max({_PRODUCT_REASON_SQL}) AS reason, count(*) AS copies
FROM product_sales GROUP BY line_id HAVING max({_PRODUCT_REASON_SQL}) IS NOT NULL ORDER BY line_id"""

LOAD_PATIENT_TREATMENT_SQL = """
SELECT DISTINCT ON (treatment_id) * FROM patient_treatment
WHERE patientid IS NOT NULL AND treatmentdate IS NOT NULL AND treatmentdate >= DATE '1990-01-01'
  AND treatmentdate <= timezone('UTC', ingested_at)::DATE
  AND treatmentcost IS NOT NULL AND NOT isnan(treatmentcost)"""

LOAD_TREATMENT_FACT_SQL = """
SELECT * FROM treatment_fact
WHERE patient_id IS NOT NULL AND treatment_date IS NOT NULL AND treatment_date >= DATE '1990-01-01'
  AND treatment_date <= timezone('UTC', created_at)::DATE
  AND treatment_cost IS NOT NULL AND NOT isnan(treatment_cost)"""

LOAD_DISH_SALES_SQL = """
SELECT DISTINCT ON (sale_line_id) * FROM dish_sales
WHERE dishid IS NOT NULL AND saledate IS NOT NULL AND saledate <= timezone('UTC', ingested_at)::DATE
  AND revenue IS NOT NULL AND NOT isnan(revenue)"""

LOAD_FOOTBALL_MATCHES_SQL = """
SELECT DISTINCT ON (match_id) * FROM football_matches
WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_team <> away_team
  AND (home_goals IS NULL) = (away_goals IS NULL)"""

LOAD_FOOTBALL_TEAMS_SQL = """
SELECT team_id, arg_min(team_name, (-epoch_us(updated_at), team_name)) AS team_name,
       arg_min(country, (-epoch_us(updated_at), team_name)) AS country,
       arg_min(founded_year, (-epoch_us(updated_at), team_name)) AS founded_year,
       max(updated_at) AS updated_at, count(*) AS versions
FROM football_teams GROUP BY team_id ORDER BY team_id"""

TEAM_DIMENSION_HISTORY_SQL = """
WITH regs AS (SELECT DISTINCT * FROM football_teams)
SELECT team_id, team_name, country, founded_year, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY team_id ORDER BY updated_at, team_name) AS valid_to,
       lead(updated_at) OVER (PARTITION BY team_id ORDER BY updated_at, team_name) IS NULL AS is_current
FROM regs ORDER BY team_id, valid_from"""
