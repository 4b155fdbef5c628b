"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["periods", "quota_minimums", "reason_products", "positions", "stage_lines", "txns",
          "assignments", "credits", "payouts", "territory_quotas", "plan_documents", "quote_lines", "quota_runs", "attribute_order", "item_links",
          "item_acceptances", "documents"]


def duck(base: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same(spark_df, base: str, sql: str, cols=None):
    dcols, drows = duck(base, sql)
    cols = cols or dcols
    assert [c for c in spark_df.columns] == list(dcols), (spark_df.columns, dcols)
    srows = sorted(rows_of(spark_df, cols), key=_key)
    drows = sorted([tuple(_norm(v) for v in r) for r in drows], key=_key)
    if srows != drows:
        s_only = [r for r in srows if r not in drows][:5]
        d_only = [r for r in drows if r not in srows][:5]
        raise AssertionError(f"mismatch: spark={len(srows)} duck={len(drows)}\n"
                             f"spark only: {s_only}\nduck only: {d_only}")
    return len(srows)
