"""Rows are split without losing any, and no row of interest lands on the wrong side."""

from marketlab.llm.marked_rows import split_by_key


def test_no_row_is_lost_or_missed(spark):
    rows = spark.range(3000).selectExpr("if(id = 7, null, id) as k", "'x' as __bits_of_text").unionAll(spark.range(5).selectExpr("id", "'again'"))
    keys = spark.range(0, 3000, 10).selectExpr("if(id = 0, null, id) as wanted")
    maybe, others = (part.collect() for part in split_by_key(rows, "k", keys))
    assert len(maybe) + len(others) == 3005
    wanted = {r.wanted for r in keys.collect()}
    assert wanted <= {r.k for r in maybe} and not wanted & {r.k for r in others} and len(others) > 2500
    assert split_by_key(rows, "k", keys.where("false"))[0].isEmpty()
