"""Helpers comparing a Spark result with DuckDB SQL over the same parquet extracts."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "order_current", "order_archive", "stock_movements", "store_units", "store_goals",
    "app_users", "user_grants", "finance_ledger",
]


def duck(base_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (Decimal, int)):
        return (2, format(Decimal(v).normalize(), "f") if Decimal(v) != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        # Rounded only to sort; values are compared with a relative tolerance.
        return (6, round(v, 6), v)
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda row: tuple(c[:2] for c in row))


def _same(a, b) -> bool:
    if a[0] == 6 and b[0] == 6:
        return math.isclose(a[2], b[2], rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, con, sql: str):
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"\n spark: {g}\n duckdb: {w}"
