"""Helpers for comparing a Spark report with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "transactions", "chargebacks", "fraud_alerts", "card_transactions", "card_history", "invoice_lines", "web_sessions",
    "shop_orders", "buyers", "order_items", "order_reviews", "ab_assignments", "subscribers",
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def same_values(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return str(a)[:19] == str(b)[:19] if type(a) is not type(b) else a == b
    return a == b


def assert_same_rows(spark_df, duck: pd.DataFrame, rel: float = 1e-9) -> None:
    """Assert equal column names and equal multisets of rows (floats within ``rel``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck.columns), (list(got.columns), list(duck.columns))
    a = sorted(rows_of(got), key=lambda r: [str(x) for x in r])
    b = sorted(rows_of(duck), key=lambda r: [str(x) for x in r])
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert all(same_values(x, y, rel) for x, y in zip(ra, rb)), f"row differs:\n spark  {ra}\n duckdb {rb}"
