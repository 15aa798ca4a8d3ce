"""Stored Parquet tables, one folder (or file) per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlab.session import join_path

_LEVELS = ", ".join(f"{side}_{field}_{i} bigint" for i in range(1, 11)
                    for side in ("ask", "bid") for field in ("price", "size"))

#: Columns of the market tables.  Others are read with the schema in their files.
SCHEMAS = {
    "order_messages": "symbol string, session_date date, seq bigint, time_s double, event_type int, order_id bigint, "
                      "size bigint, price bigint, direction int, recv_ts timestamp",
    "book_snapshots": "symbol string, session_date date, seq bigint, " + _LEVELS,
    "daily_bars": "symbol string, date date, close double, adj_close double, volume bigint",
    "news_payloads": "payload_id bigint, query string, start_datetime string, end_datetime string, "
                     "fetched_at timestamp, status int, body string",
    "lexicon": "token string, valence double",
    "filing_docs": "path string, content string",
    "workbook_rows": "workbook string, sheet string, date date, value double",
    "portfolio_assets": "problem_id bigint, i int, mu double",
    "asset_covariance": "problem_id bigint, i int, j int, cov double",
    "portfolio_samples": "sample_id bigint, problem_id bigint, spins array<int>",
    "labelled_points": "row_id bigint, x0 double, x1 double, x2 double, x3 double, label int",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(join_path(tables_dir, f"{name}.parquet"))
