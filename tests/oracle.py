"""Compare Spark results with check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

WAREHOUSE_TABLES = (
    "fact_sales",
    "dim_product",
    "dim_customer",
    "dim_region",
    "order_extract",
    "customer_updates",
)


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in WAREHOUSE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        lst = v.tolist()
        if isinstance(lst, list):
            return tuple(_norm(x) for x in lst)
        return _norm(lst)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False):
    cols = list(actual.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
