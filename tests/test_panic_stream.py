"""Panic-day flags kept current while bars land, on small made-up bars."""

import datetime as dt
import os

from marketlab.plans.bars import panic_days_frame
from marketlab.sources.tables import SCHEMAS
from marketlab.streaming import incremental


def test_late_and_restated_bars_store_only_flags_that_change(spark, out_dir, monkeypatch):
    source, tables, progress = (os.path.join(out_dir, name) for name in ("source", "tables", "progress"))
    day = lambda i: dt.date(2030, 12, 1) + dt.timedelta(days=i)
    bars = [(symbol, day(i), 100.0 - i % 7, 99.0, 1000 + 300 * (i % 3)) for symbol in ("AAAA", "BBBB") for i in range(60) if i != 40]
    # Bars may lack their symbol or date.
    bars += [(None, day(1), 5.0, 5.0, 10), ("AAAA", None, 5.0, 5.0, 10)]
    late = [("AAAA", day(40), 50.0, 50.0, 9000), ("AAAA", day(10), 1.0, 1.0, 1), ("AAAA", day(40), 50.0, 50.0, 9000)]

    def arrived(rows):
        spark.createDataFrame(rows, SCHEMAS["daily_bars"]).coalesce(1).write.mode("append").parquet(source)
        return incremental.maintain_panic_days(spark, source, tables, progress)

    flags = lambda rows: sorted(map(tuple, rows.select(*incremental.PANIC_COLUMNS).where("symbol is not null").collect()))
    assert flags(arrived(bars)) == flags(panic_days_frame(spark.createDataFrame(bars, SCHEMAS["daily_bars"])))

    stored, cut = [], incremental.cut_lineage
    monkeypatch.setattr(incremental, "cut_lineage", lambda rows: (kept := cut(rows), stored.append(kept.count()))[0])
    got = flags(arrived(late))
    assert got == flags(panic_days_frame(spark.createDataFrame(bars + late, SCHEMAS["daily_bars"])))
    assert ("AAAA", day(10)) not in {row[:2] for row in got}
    # The late day and the one after it, the restated day and the one after it.
    assert max(stored) == 4
