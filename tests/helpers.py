"""Comparison helpers: run reference SQL in DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ["event_messages", "users", "user_signups", "metric_samples"]


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_result(root: str | Path, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(root) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return Result(list(rel.columns), rel.fetchall())


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def spark_rows(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def assert_same_rows(spark_df, expected: Result, tol: float = 1e-9, ignore: tuple[str, ...] = ()) -> None:
    got = spark_rows(spark_df)
    assert got.columns == expected.columns, (got.columns, expected.columns)
    keep = [i for i, c in enumerate(got.columns) if c not in ignore]
    a = sorted((tuple(_norm(r[i]) for i in keep) for r in got.rows), key=_sort_key)
    b = sorted((tuple(_norm(r[i]) for i in keep) for r in expected.rows), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, tol) for x, y in zip(ra, rb)), f"{ra} != {rb}"
