"""Text jobs on rows built here: submission parsing, news payloads and headline sentiment."""

import datetime as dt
import math
import re

import pytest

from marketlab.functions import sentiment as rules
from marketlab.plans import filings, news

DOC_SCHEMA = "path string, content string"


def _doc(header: str, body: str = "") -> str:
    return f"<SEC-HEADER>\n{header}\n</SEC-HEADER>\n<DOCUMENT>\n{body}\n</DOCUMENT>"


def test_submission_parsing_rules(spark):
    # Made-up submission files covering header case, missing fields and EPS variants.
    eps_ok = '<us-gaap:EarningsPerShareDiluted contextRef="c-1" id="f-1">-1.25</us-gaap:EarningsPerShareDiluted>'
    eps_no_id = '<us-gaap:EarningsPerShareDiluted contextRef="c-1">9.99</us-gaap:EarningsPerShareDiluted>'
    eps_int = '<us-gaap:EarningsPerShareDiluted id="f-2">3</us-gaap:EarningsPerShareDiluted>'
    eps_upper = "<US-GAAP:EARNINGSPERSHAREDILUTED ID='F-3'>2.50</US-GAAP:EARNINGSPERSHAREDILUTED>"
    rows = [
        ("s/AAAA/10-Q/0001/full-submission.txt",
         _doc("FILED AS OF DATE:\t\t20300115\nFORM TYPE:\t\t10-Q", eps_no_id + eps_ok)),
        ("s/AAAA/10-Q/0002/full-submission.txt",
         _doc("filed as of date: 20300415\nform type: 10-q/a", eps_int + eps_upper)),
        ("s/AAAA/10-Q/0003/full-submission.txt", _doc("FORM TYPE:\t10-Q", eps_ok)),
        ("s/AAAA/10-Q/0004/full-submission.txt", _doc("FILED AS OF DATE:\t2030081\nFORM TYPE:\t10-Q")),
        ("s/AAAA/10-Q/0005/full-submission.txt", _doc("FILED AS OF DATE:\t20301301\nFORM TYPE:\t10-Q")),
        ("s/AAAA/10-Q/0006/full-submission.txt", _doc("FILED AS OF DATE:\t20300601\nFORM TYPE:\t10-K")),
        ("s/AAAA/10-Q/0007/full-submission.txt", _doc("FILED AS OF DATE:\t2030�0701\nFORM TYPE:\t10-Q", eps_int)),
        ("s/AAAA/10-Q/0008/primary-doc.xml", _doc("FILED AS OF DATE:\t20300101\nFORM TYPE:\t10-Q")),
        ("s/BBBB/8-K/0009/full-submission.txt", _doc("FILED AS OF DATE:\t20300101\nFORM TYPE:\t10-Q")),
    ]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    kept = {r["accession_no"]: r for r in filings.kept_filings(docs).collect()}
    assert set(kept) == {"0001", "0002", "0007"}
    assert kept["0001"]["eps"] == -1.25 and kept["0001"]["filing_date"] == dt.date(2030, 1, 15)
    assert kept["0002"]["eps"] == 2.5 and kept["0002"]["form_type"] == "10-Q"
    assert kept["0007"]["eps"] is None and kept["0007"]["filing_date"] == dt.date(2030, 7, 1)
    bad = {r["accession_no"]: r["reason"] for r in filings.split_filings(docs)[1].collect()}
    assert bad == {"0003": "no_date", "0004": "no_date", "0005": "no_date", "0006": "no_form"}


def test_pre_event_move_keeps_empty_windows(spark):
    kept = spark.createDataFrame([("AAAA", "x1", dt.date(2030, 1, 20), 1.0), ("ZZZZ", "x2", dt.date(2030, 1, 20), None)],
                                 "symbol string, accession_no string, filing_date date, eps double")
    bar_rows = [("AAAA", dt.date(2030, 1, d), 10.0, p, 100) for d, p in [(4, 1.0), (5, 2.0), (19, 3.0), (20, 9.0)]]
    raw = spark.createDataFrame(bar_rows, "symbol string, date date, close double, adj_close double, volume bigint")
    out = {r["accession_no"]: r for r in filings.pre_event_move_frame(kept, raw).collect()}
    # The window is 2030-01-05 .. 2030-01-19: bars of the 5th and the 19th.
    assert out["x1"]["days_in_window"] == 2 and out["x1"]["net_move_pct"] == 50.0
    assert out["x1"]["direction"] == "up"
    assert out["x2"]["days_in_window"] == 0 and out["x2"]["direction"] is None


PAYLOAD_SCHEMA = ("payload_id bigint, query string, start_datetime string, end_datetime string, "
                  "fetched_at timestamp, status int, body string")


def test_payload_parsing(spark):
    # Made-up stored responses: good, truncated, HTML error, object without articles.
    good = ('{"articles": [{"title": "Caf\\u00e9 rally \\ud83d\\ude80", "seendate": "20300102T235959Z"},'
            ' {"title": "no date"}, {"seendate": "20300103T000000Z"}, {"title": "  x ", "seendate": "bad"}]}')
    ts = dt.datetime(2030, 1, 4)
    rows = [(1, "market", "", "", ts, 200, good), (1, "market", "", "", ts, 200, good),
            (2, "market", "", "", ts, 200, good[:40]), (3, "market", "", "", ts, 503, "<html>busy</html>"),
            (4, "market", "", "", ts, 200, '{"status": "none"}')]
    heads, bad = news.split_payloads(spark.createDataFrame(rows, PAYLOAD_SCHEMA))
    got = sorted((r["payload_id"], r["article_index"], r["date"], r["headline"]) for r in heads.collect())
    assert got == [(1, 0, dt.date(2030, 1, 2), "Café rally 🚀"), (1, 2, dt.date(2030, 1, 3), "")]
    assert sorted((r["payload_id"], r["reason"]) for r in bad.collect()) == [(2, "unparseable"), (3, "status")]


LEXICON = {"good": 1.9, "bad": -2.5, "crash": -3.3, "rally": 2.1, "very": -0.4}


def _score(text: str) -> float:
    """Direct statement of the headline rules, one token at a time."""
    toks = [re.sub(r"^[\W_]+|[\W_]+$", "", t) for t in re.split(r"\s+", text)]
    toks = [t for t in toks if len(t) >= 2]
    caps = [t.isupper() for t in toks]
    mixed = 0 < sum(caps) < len(toks)
    low = [t.lower() for t in toks]
    but = low.index("but") if "but" in low else -1
    total = 0.0
    for i, t in enumerate(toks):
        if low[i] in rules.DEGREE_UP or low[i] in rules.DEGREE_DOWN or low[i] not in LEXICON:
            continue
        v = LEXICON[low[i]]
        if mixed and caps[i]:
            v += rules.CAPS_STEP if v > 0 else -rules.CAPS_STEP
        base = v
        for k, weight in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - k < 0:
                continue
            p = low[i - k]
            step = rules.DEGREE_STEP if p in rules.DEGREE_UP else -rules.DEGREE_STEP if p in rules.DEGREE_DOWN else None
            if step is None:
                continue
            step = -step if base < 0 else step
            if mixed and caps[i - k]:
                step += rules.CAPS_STEP if base > 0 else -rules.CAPS_STEP
            v += weight * step
        for k in (1, 2, 3):
            if i - k >= 0 and (low[i - k] in rules.NEGATIONS or low[i - k].endswith("n't")):
                v *= rules.NEGATION_FACTOR
        if but >= 0:
            v *= rules.BEFORE_BUT if i < but else rules.AFTER_BUT if i > but else 1.0
        total += v
    excl = min(text.count("!"), 4) * rules.EXCLAMATION_STEP
    total = total + excl if total > 0 else total - excl if total < 0 else total
    return round(total / math.sqrt(total * total + 15), 4)


HEADLINES = ["good", "very good!!", "not very good", "Bad but RALLY!", "NO CRASH today", "", "   ",
             "Crash, crash... crash", "slightly bad but hardly good", "didn't rally", "VERY GOOD news",
             "never really good nor bad!!!!!"]


def test_sentiment_matches_direct_rules(spark):
    lex = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    heads = spark.createDataFrame([(1, i, "q", dt.date(2030, 1, 1), h) for i, h in enumerate(HEADLINES)],
                                  "payload_id bigint, article_index int, query string, date date, headline string")
    got = {r["article_index"]: r["sentiment"] for r in news.score_headlines(heads, lex).collect()}
    assert len(got) == len(HEADLINES)
    for i, h in enumerate(HEADLINES):
        assert got[i] == pytest.approx(_score(h), abs=1e-4), h
    assert got[5] == 0.0 and -1 <= min(got.values()) and max(got.values()) <= 1
