"""Stored intermediates go when the job that made them ends."""

import os

from marketlab.plans import series
from marketlab.session import checkpoint_dir, cut_lineage, temporary_cuts


def _cuts(spark) -> set[str]:
    folder = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "cuts")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_what_is_kept_outlives_a_block(spark):
    before = _cuts(spark)
    with temporary_cuts() as keep_outside:
        with temporary_cuts() as keep:
            cut_lineage(spark.range(3))
            kept = keep(spark.range(5))
        assert len(_cuts(spark) - before) == 1 and kept.count() == 5
        last = keep_outside(kept)
    assert len(_cuts(spark) - before) == 1 and last.count() == 5


def test_a_failed_job_leaves_none(spark):
    before = _cuts(spark)
    try:
        with temporary_cuts():
            cut_lineage(spark.range(3))
            raise ValueError
    except ValueError:
        pass
    assert _cuts(spark) == before


def test_jobs_leave_at_most_their_result(spark, odd, out_dir):
    before = _cuts(spark)
    assert series.series_regimes(spark, odd, out_dir).count() > 0
    assert _cuts(spark) == before
    assert series.series_trend_by_cluster(spark, odd).count() > 0
    assert len(_cuts(spark) - before) == 1
