"""Compare a Spark job's rows with a DuckDB reference query over the same feed folder."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

FEEDS = ("activities", "settlement", "sales_report", "warehouse_stock", "home_stock", "product_costs", "drop_files")


def duck(root: str):
    con = duckdb.connect()
    import os
    for t in FEEDS:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places=6):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (float, Decimal)):
        return round(float(v), places)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=repr), names


def assert_same(df, con, sql):
    cols = df.columns
    got = rows_of(df, cols)
    want, names = sql_rows(con, sql, cols)
    assert names == cols, (names, cols)
    assert len(got) == len(want)
    if got != want:
        extra = [r for r in got if r not in set(want)][:3]
        missing = [r for r in want if r not in set(got)][:3]
        raise AssertionError(f"rows differ; only spark: {extra}; only reference: {missing}")
