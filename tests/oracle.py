"""Run expected-result SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("course_reviews", "course_listing", "learner_ratings", "learner_names", "course_meta", "learner_requests")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (1, round(value, 6))
    if isinstance(value, (datetime.date, pd.Timestamp)):
        return (1, pd.Timestamp(value).isoformat())
    if hasattr(value, "item"):
        return _norm(value.item())
    return (1, value)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(None if (v is pd.NaT or (not isinstance(v, str) and pd.isna(v))) else v) for v in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = rows_of(got, got.columns), rows_of(expected, expected.columns)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x[1], float) or isinstance(y[1], float):
                assert x[0] == y[0] and abs(float(x[1]) - float(y[1])) <= tol * max(1.0, abs(float(y[1]))), (ra, rb)
            else:
                assert x == y, (ra, rb)
