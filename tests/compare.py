"""Helpers to compare a Spark result with the same question asked in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["order_messages", "book_snapshots", "daily_bars", "news_payloads", "lexicon", "filing_docs",
          "workbook_rows", "portfolio_assets", "asset_covariance", "portfolio_samples", "labelled_points"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(left, right, digits: int = 6, limit: int = 5) -> str:
    a, b = normalise(left, digits), normalise(right, digits)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    msg = [f"rows {len(a)} vs {len(b)}"]
    msg += [f"  only left: {r}" for r in list(sa - sb)[:limit]]
    msg += [f"  only right: {r}" for r in list(sb - sa)[:limit]]
    return "\n".join(msg)
