"""Compares a Spark result with the same query in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("companies", "financials", "market_data")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    records = df[columns].astype(object).where(df[columns].notna(), None).values.tolist()
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-9):
    """Same column names and, as a multiset, the same rows (doubles within ``tol``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    columns = list(got.columns)
    order = (key or []) + [c for c in columns if c not in (key or [])]
    left = sorted(_rows(got, order), key=_sort_key)
    right = sorted(_rows(expected, order), key=_sort_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for name, x, y in zip(order, a, b):
            assert _close(x, y, tol), f"row {i} column {name}: {x!r} != {y!r}\n{a}\n{b}"
