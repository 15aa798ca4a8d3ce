"""Readers for raw market files, each with a declared schema.

* Order-feed message files and ten-level book files are headerless CSV, one
  file per (symbol, session), named ``<SYMBOL>_<yyyy-MM-dd>_message.csv`` and
  ``<SYMBOL>_<yyyy-MM-dd>_orderbook.csv``.  The position of a row in its file is
  the only key that pairs a message with its book state, so it is captured at
  the scan as ``seq``: rows are numbered by (split start, read order), using
  per-split counts as offsets, so a huge file is numbered by many tasks.
* Daily bar files are CSV with a header.
* Quarterly submissions are whole text files in a folder tree.
* Workbooks (.xlsx) are decoded in parallel, one file per task, from the zip
  and XML parts of the format; only numbers, strings and serial dates are read.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MESSAGE_FIELDS = "time_s double, event_type int, order_id bigint, size bigint, price bigint, direction int"
BAR_FIELDS = "symbol string, date date, close double, adj_close double, volume bigint"
WORKBOOK_ROW = "workbook string, sheet string, date date, value double"
FILE_NAME = r"([A-Z]+)_(\d{4}-\d{2}-\d{2})_[^/]*$"


def book_fields(levels: int = 10) -> str:
    """Generated schema of a headerless book file: ask price, ask size, bid price, bid size per level."""
    cols = [f"{side}_{field}_{i} bigint" for i in range(1, levels + 1)
            for side, field in (("ask", "price"), ("ask", "size"), ("bid", "price"), ("bid", "size"))]
    return ", ".join(cols)


def with_file_positions(raw: DataFrame) -> DataFrame:
    """Add ``symbol``, ``session_date`` (from the file name) and ``seq`` (row position in the file).

    ``raw`` must carry ``__file`` and ``__block`` (file path and split start,
    taken from ``_metadata``) and ``__order`` (``monotonically_increasing_id``
    taken right at the scan, increasing in read order within a split).
    """
    per_split = raw.groupBy("__file", "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("__file", "__block",
                               F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__file", "__block").orderBy("__order")
    name = F.regexp_extract("__file", FILE_NAME, 1)
    day = F.regexp_extract("__file", FILE_NAME, 2)
    return (raw.join(offsets, ["__file", "__block"], "inner")
            .withColumn("seq", (F.col("__offset") + F.row_number().over(inside) - 1).cast("long"))
            .withColumn("symbol", name)
            .withColumn("session_date", F.try_to_date(day, "yyyy-MM-dd"))
            .drop("__file", "__block", "__order", "__offset"))


def _positioned_csv(spark: SparkSession, path: str, schema: str, glob: str) -> DataFrame:
    raw = (spark.read.schema(schema).option("header", "false").option("pathGlobFilter", glob)
           .option("recursiveFileLookup", "true").csv(path))
    raw = raw.select("*", F.col("_metadata.file_path").alias("__file"),
                     F.col("_metadata.file_block_start").alias("__block"),
                     F.monotonically_increasing_id().alias("__order"))
    return with_file_positions(raw)


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless order-feed files under ``path`` with ``symbol, session_date, seq`` added."""
    df = _positioned_csv(spark, path, MESSAGE_FIELDS, "*_message*.csv")
    return df.select("symbol", "session_date", "seq", *[f.split()[0] for f in MESSAGE_FIELDS.split(", ")])


def read_snapshot_files(spark: SparkSession, path: str, levels: int = 10) -> DataFrame:
    """Headerless book files under ``path`` (generated 4 x ``levels`` column schema) with positions."""
    fields = book_fields(levels)
    df = _positioned_csv(spark, path, fields, "*_orderbook*.csv")
    return df.select("symbol", "session_date", "seq", *[f.split()[0] for f in fields.split(", ")])


def read_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Daily bar CSV files with a header, read with the declared bar schema."""
    return (spark.read.schema(BAR_FIELDS).option("header", "true").option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true").csv(path))


def read_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Whole submission files under ``root`` as ``path, content`` (undecodable bytes become U+FFFD)."""
    return (spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))


# ---------------------------------------------------------------- workbooks

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day 0 of spreadsheet serial dates (the 1900 date system as stored by common tools).
_SERIAL_EPOCH_ORDINAL = 693594


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _cell_value(cell, shared: list[str]):
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is/{_MAIN}t")
        return node.text if node is not None else None
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "str":
        return v.text
    try:
        return float(v.text)
    except ValueError:
        return None


def decode_workbook(name: str, data: bytes) -> list[tuple]:
    """Rows ``(workbook, sheet, date, value)`` of every sheet with a date and a value column.

    The first row of a sheet is its header; the first column holds serial dates
    (or ISO date text) and the second the value.  Cells that are not numbers give
    null values; NaN is never produced.
    """
    import datetime as dt
    import io
    import zipfile
    from xml.etree import ElementTree

    out: list[tuple] = []
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall(f"{_MAIN}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_MAIN}t")))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{_PKG_REL}Relationship")}
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.iter(f"{_MAIN}sheet"):
            target = targets[sheet.get(f"{_REL}id")].lstrip("/")
            part = target if target.startswith("xl/") else "xl/" + target
            rows = ElementTree.fromstring(z.read(part)).iter(f"{_MAIN}row")
            for i, row in enumerate(rows):
                if i == 0:
                    continue
                cells = {_column_index(c.get("r", "A")): _cell_value(c, shared) for c in row.findall(f"{_MAIN}c")}
                raw_date, raw_value = cells.get(0), cells.get(1)
                date = None
                if isinstance(raw_date, float):
                    date = dt.date.fromordinal(_SERIAL_EPOCH_ORDINAL + int(raw_date))
                elif isinstance(raw_date, str):
                    try:
                        date = dt.date.fromisoformat(raw_date.strip()[:10])
                    except ValueError:
                        date = None
                value = raw_value if isinstance(raw_value, float) else None
                out.append((name, sheet.get("name"), date, value))
    return out


def _decode_batches(batches):
    import pandas as pd

    for pdf in batches:
        rows: list[tuple] = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows.extend(decode_workbook(path.rsplit("/", 1)[-1], bytes(content)))
        yield pd.DataFrame(rows, columns=["workbook", "sheet", "date", "value"])


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every ``.xlsx`` under ``path`` into long cells ``workbook, sheet, date, value``.

    Files are spread over tasks (one partition per file), so many workbooks
    decode in parallel; each file is decoded by one task.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    n = max(1, files.count())
    return files.repartition(n, "path").mapInPandas(_decode_batches, WORKBOOK_ROW)


# Executors may not have this package installed in local runs; ship the decoder by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
