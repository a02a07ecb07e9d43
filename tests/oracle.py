"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import decimal
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("patient_treatment", "treatment_fact", "dish_sales", "product_sales", "hospital_summary",
          "restaurant_summary", "market_summary", "hospital_daily_fact", "football_teams",
          "football_matches")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Dates and timestamps as pandas timestamps, so both sides print and compare alike."""
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and s.dropna().map(lambda v: hasattr(v, "year")).all() and s.notna().any():
            out[c] = pd.to_datetime(s)
        elif str(s.dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else s
    return out


def mismatches(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, columns: list[str],
               rel: float = 1e-9, abs_: float = 1e-9, limit: int = 10) -> list[str]:
    """Row-by-row differences after sorting both sides on all columns."""
    out = []
    if len(spark_pdf) != len(sql_pdf):
        out.append(f"row counts differ: spark {len(spark_pdf)} vs sql {len(sql_pdf)}")
        return out
    spark_pdf, sql_pdf = normalise(spark_pdf), normalise(sql_pdf)

    def cell(v):
        v = _norm(v)
        if isinstance(v, float):
            return f"{v:.8g}"
        return str(v)

    def key(df):
        return df[columns].map(cell).agg("|".join, axis=1)

    a = spark_pdf[columns].assign(_k=key(spark_pdf)).sort_values("_k").reset_index(drop=True)
    b = sql_pdf[columns].assign(_k=key(sql_pdf)).sort_values("_k").reset_index(drop=True)
    for i in range(len(a)):
        for c in columns:
            if not _close(a.at[i, c], b.at[i, c], rel, abs_):
                out.append(f"row {i} col {c}: spark {a.at[i, c]!r} sql {b.at[i, c]!r}")
                if len(out) >= limit:
                    return out
    return out


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
