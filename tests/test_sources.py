"""Raw-file readers: round trips through files written here."""

import datetime as dt
import os
import tempfile
import zipfile

from marketlab.plans import filings
from marketlab.sources import files


def test_message_positions_survive_many_splits(spark):
    root = tempfile.mkdtemp(prefix="msgs-")
    # Made-up feed: the order id carries the line number, so positions can be checked.
    for name, n in (("ABCD_2031-01-02_message.csv", 3000), ("WXYZ_2031-01-03_message.csv", 17)):
        with open(os.path.join(root, name), "w") as f:
            for i in range(n):
                f.write(f"{34200 + i * 0.5},{1 + i % 7},{i},{100 + i % 3},{10000 + i},{1 if i % 2 else -1}\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        df = files.read_message_files(spark, root)
        rows = df.select("symbol", "session_date", "seq", "order_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 3017
    assert all(r["seq"] == r["order_id"] for r in rows)
    assert {(r["symbol"], r["session_date"]) for r in rows} == {("ABCD", dt.date(2031, 1, 2)),
                                                                ("WXYZ", dt.date(2031, 1, 3))}


def test_snapshot_schema_is_generated(spark):
    root = tempfile.mkdtemp(prefix="book-")
    with open(os.path.join(root, "ABCD_2031-01-02_orderbook_10.csv"), "w") as f:
        for i in range(5):
            f.write(",".join(str(i * 100 + k) for k in range(40)) + "\n")
    df = files.read_snapshot_files(spark, root)
    assert len(df.columns) == 43 and df.columns[3:7] == ["ask_price_1", "ask_size_1", "bid_price_1", "bid_size_1"]
    rows = sorted(df.select("seq", "bid_size_10").collect())
    assert [r["bid_size_10"] for r in rows] == [i * 100 + 39 for i in range(5)]


def test_submission_files_with_bad_bytes(spark):
    root = tempfile.mkdtemp(prefix="subs-")
    folder = os.path.join(root, "AAAA", "10-Q", "0001")
    os.makedirs(folder)
    # Made-up submission with an undecodable byte inside the date line.
    with open(os.path.join(folder, "full-submission.txt"), "wb") as f:
        f.write(b"FILED AS OF DATE:\t2030\xff0105\nFORM TYPE:\t10-Q\n")
    kept = filings.kept_filings(files.read_submissions(spark, root)).collect()
    assert [(r["symbol"], r["accession_no"], r["filing_date"]) for r in kept] == [
        ("AAAA", "0001", dt.date(2030, 1, 5))]


def _xlsx(path: str, sheets: dict) -> None:
    """Write a minimal workbook: one sheet per entry, rows of (date serial or text, value)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="ws"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for i, rows in enumerate(sheets.values()):
            body = '<row r="1"><c r="A1" t="inlineStr"><is><t>Date</t></is></c></row>'
            for k, (d, v) in enumerate(rows, start=2):
                dcell = (f'<c r="A{k}"><v>{d}</v></c>' if isinstance(d, (int, float))
                         else f'<c r="A{k}" t="inlineStr"><is><t>{d}</t></is></c>')
                vcell = f'<c r="B{k}"><v>{v}</v></c>' if v is not None else ""
                body += f'<row r="{k}">{dcell}{vcell}</row>'
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")


def test_workbook_round_trip(spark):
    root = tempfile.mkdtemp(prefix="books-")
    _xlsx(os.path.join(root, "a.xlsx"), {"ONI": [(45658, 0.5), ("2025-02-01", -0.25)], "PRICES": [(45658, None)]})
    _xlsx(os.path.join(root, "b.xlsx"), {"CONSUMPTION": [(45689, 12.0)]})
    rows = sorted(tuple(r) for r in files.read_workbook_files(spark, root).collect())
    assert rows == [("a.xlsx", "ONI", dt.date(2025, 1, 1), 0.5), ("a.xlsx", "ONI", dt.date(2025, 2, 1), -0.25),
                    ("a.xlsx", "PRICES", dt.date(2025, 1, 1), None),
                    ("b.xlsx", "CONSUMPTION", dt.date(2025, 2, 1), 12.0)]
