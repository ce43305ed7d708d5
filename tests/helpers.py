"""Row comparison shared by the tests: order-insensitive, doubles to 6 decimals."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("train_transaction", "test_transaction", "train_identity", "test_identity", "run_scores")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return str(v.to_datetime64().astype("datetime64[us]"))
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    out = [tuple(_cell(v) for v in r) for r in df.values.tolist()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 2.1e-6) -> None:
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, b = rows(actual, cols), rows(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x == y:
                continue
            numeric = isinstance(x, (int, float)) and isinstance(y, (int, float))
            assert numeric and abs(x - y) <= tol * max(1.0, abs(y)), (ra, rb)
