"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["customers", "products", "shop_orders", "order_items", "discounts", "refunds"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def _sort_key(row):
    row = [float(v) if isinstance(v, decimal.Decimal) else v for v in row]
    return _coarse_key(row) + [(1, v) if isinstance(v, float) else (0, 0.0) for v in row]


def _coarse_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 1)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff_rows(a, b, tol=0.011, rel=1e-9):
    """Return a description of the first difference, or None when equal.

    Decimals must be equal to the last digit; doubles may differ by ``tol``, as rounded
    ones do when their sums were added in another order."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    a = sorted(a, key=_sort_key)
    b = sorted(b, key=_sort_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, decimal.Decimal) and isinstance(v, decimal.Decimal):
                if u != v:
                    return f"{x} vs {y}"
            elif isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"{x} vs {y}"
                elif abs(float(u) - float(v)) > max(tol, rel * abs(float(v))):
                    return f"{x} vs {y}"
            elif u != v:
                return f"{x} vs {y}"
    return None
