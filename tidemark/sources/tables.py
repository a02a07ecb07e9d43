"""Reading the raw tables by name with their declared column types.

Every table lives as ``<root>/<name>.parquet``. Reading with a declared schema
keeps the job independent of whatever types a writer happened to infer, and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DT, _TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patient_treatment": _schema(
        ("treatment_id", _L), ("patientid", _L), ("treatmentdate", _DT), ("treatmentcost", _D),
        ("department", _S), ("clinical_note", _S), ("ingested_at", _TS)),
    "treatment_fact": _schema(
        ("treatment_key", _L), ("patient_id", _L), ("treatment_date", _DT), ("treatment_cost", _D),
        ("ward_code", _S), ("created_at", _TS)),
    "dish_sales": _schema(
        ("sale_line_id", _L), ("order_id", _L), ("dishid", _L), ("dish_name", _S), ("saledate", _DT),
        ("quantity", _I), ("revenue", _D), ("ingested_at", _TS)),
    "product_sales": _schema(
        ("line_id", _L), ("basket_id", _L), ("store_code", _S), ("productid", _S), ("saledate", _DT),
        ("quantity", _D), ("revenue", _D), ("ingested_at", _TS)),
    "hospital_summary": _schema(("treatmentdate", _DT), ("totalcost", _D), ("ingested_at", _TS)),
    "restaurant_summary": _schema(("saledate", _DT), ("totalrevenue", _D), ("ingested_at", _TS)),
    "market_summary": _schema(("saledate", _DT), ("marketvalue", _D), ("ingested_at", _TS)),
    "hospital_daily_fact": _schema(("treatment_date", _DT), ("total_cost", _D), ("loaded_at", _TS)),
    "football_teams": _schema(
        ("team_id", _L), ("team_name", _S), ("country", _S), ("founded_year", _I), ("updated_at", _TS)),
    "football_matches": _schema(
        ("match_id", _L), ("competition", _S), ("season", _S), ("match_date", _DT), ("home_team", _L),
        ("away_team", _L), ("home_goals", _I), ("away_goals", _I), ("status", _S), ("ingested_at", _TS)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a folder of Parquet files holding rows of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
