"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "food_products",
    "users",
    "regimes",
    "allergies",
    "countries",
    "stored_menus",
    "stored_menu_days",
    "stored_products",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns_must_match: bool = True):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if columns_must_match:
        want_cols = [d[0] for d in con.execute(sql).description]
        assert df.columns == want_cols, (df.columns, want_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
