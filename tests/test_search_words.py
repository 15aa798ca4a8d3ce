"""Headline words and panic selling on hand-worked, made-up rows."""

import datetime as dt

from marketlab.plans.news import words_on_panic_days

HEADS, FLAGS = "date date, headline string", "date date, panic_day int"


def test_words_by_hand(spark):
    day = lambda d: dt.date(2030, 1, d)
    heads = spark.createDataFrame([(day(1), "Été été: sell-off"), (day(1), "sell"), (day(2), "SELL 24"), (day(3), "..."), (day(9), "sell")], HEADS)
    flags = spark.createDataFrame([(day(1), 1), (day(1), 1), (day(2), 1), (day(2), 0), (day(3), 0), (day(4), 1)], FLAGS)
    got = {r.word: (r.n_headlines, r.n_days, r.panic_share, r.lift) for r in words_on_panic_days(heads, flags).collect()}
    assert got == {"été": (1, 1, 1.0, 2.0), "sell": (3, 2, 0.75, 1.5), "off": (1, 1, 1.0, 2.0)}
    calm = words_on_panic_days(heads, flags.where("panic_day = 0")).collect()
    assert {(r.word, r.panic_share, r.lift) for r in calm} == {("sell", 0.0, None)}
    assert words_on_panic_days(heads.where("false"), flags).isEmpty()
