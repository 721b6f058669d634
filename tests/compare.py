"""Compare a Spark DataFrame with the result of cross-check SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

# Raw tables registered as DuckDB views, by storage name.
VIEW_TABLES = (
    "website_sessions",
    "website_pageviews",
    "web_orders",
    "order_items",
    "order_item_refunds",
    "products",
    "raw_file_lines",
    "ad_spend",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in VIEW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, float):
        return (2, v)
    if isinstance(v, dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, dt.datetime(v.year, v.month, v.day).isoformat())
    return (4, str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, max_report: int = 5) -> int:
    """Assert equal column names and equal rows as multisets; returns the row count."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    a = sorted(tuple(_norm(v) for v in r) for r in actual)
    e = sorted(tuple(_norm(v) for v in r) for r in expected)
    assert len(a) == len(e), f"{len(a)} rows from Spark, {len(e)} from SQL"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
    return len(a)
