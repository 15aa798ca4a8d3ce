"""Exact copies against a plain Python grouping of made-up rows."""

import hashlib
import re

from marketlab.llm.exact_dedup import drop_exact_copies, exact_copies

# Made-up texts: copies that differ in white space only, nulls, an empty text and a non-ASCII space.
ROWS = ([(i, "a b\tc" if i % 2 else "ab  c", "x") for i in range(40)]
        + [(100, None, "x"), (101, "", None), (102, " \n\r\x0b\x0c", "y"), (103, "ab c", "y"), (104, "q" * 50000, "z"),
           (105, "q" * 50000 + " ", "z"), (106, "é", None), (107, "alone", None)])
SCHEMA = "doc_id long, text string, digest string"


def expected(rows):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, i in g}


def test_groups_match_brute_force_on_either_path(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for frequent in (1, 1024):
        got = {r[0]: tuple(r[1:]) for r in exact_copies(docs, frequent=frequent).collect()}
        assert got == expected(ROWS)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, v in expected(ROWS).items() if v[2]}


def test_rows_are_dropped_by_id_and_text(spark):
    # Made-up rows: one repeated with id and text, and ids shared by different texts.
    rows = [(1, "same", "x"), (1, "same", "x"), (1, "sa me", "x"), (2, "same", "x"), (2, "only here", "x"), (3, None, "x"), (3, None, "x"), (None, "same", "x")]
    kept = drop_exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, "sa me"), (2, "only here"), (3, "")]


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
