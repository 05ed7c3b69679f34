"""Helpers comparing a Spark DataFrame with a DuckDB query as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("assessment_results_by_standard", "assessments", "roster", "schools", "person_names",
          "alias_pool")


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, duck_df: pd.DataFrame, cols: list[str] | None = None) -> None:
    cols = cols or list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(duck_df, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
