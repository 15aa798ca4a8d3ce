"""Keyed merges into stored tables, on small made-up rows."""

from marketlab.sources.sinks import merge_into, read_stored

SCHEMA = "symbol string, day int, value double"


def _merge(spark, out_dir, rows, deletes=None):
    gone = spark.createDataFrame(deletes, "symbol string, day int") if deletes else None
    merge_into(spark.createDataFrame(rows, SCHEMA), "merged", ["symbol", "day"], ["symbol"], out_dir, gone)


def _rows(spark, out_dir):
    return sorted(tuple(r) for r in read_stored(spark, "merged", out_dir, SCHEMA, ["symbol"])
                  .select("symbol", "day", "value").collect())


def test_an_emptied_partition_leaves_the_others_untouched(spark, tmp_path):
    out_dir = str(tmp_path)
    _merge(spark, out_dir, [("0700", 1, 1.0), ("AAAA", 1, 2.0), ("AAAA", 2, 3.0), ("BBBB", 1, 4.0)])
    files = lambda symbol: sorted(f.name for f in (tmp_path / "merged" / f"symbol={symbol}").glob("*.parquet"))
    before = files("0700"), files("AAAA")
    _merge(spark, out_dir, [], [("BBBB", 1)])
    assert (files("0700"), files("AAAA")) == before
    assert _rows(spark, out_dir) == [("0700", 1, 1.0), ("AAAA", 1, 2.0), ("AAAA", 2, 3.0)]

    # The same deletes again change nothing, and the partition can fill up again.
    _merge(spark, out_dir, [], [("BBBB", 1)])
    _merge(spark, out_dir, [("BBBB", 5, 9.0), ("AAAA", 2, 7.0)], [("AAAA", 1)])
    assert _rows(spark, out_dir) == [("0700", 1, 1.0), ("AAAA", 2, 7.0), ("BBBB", 5, 9.0)]
    assert spark.read.parquet(f"{out_dir}/merged").where("day is null").count() == 0


def test_a_new_table_has_one_file_for_each_small_partition(spark, tmp_path):
    rows = spark.createDataFrame([(f"S{i % 3}", i, 1.0) for i in range(300)], SCHEMA).repartition(8)
    merge_into(rows, "merged", ["symbol", "day"], ["symbol"], str(tmp_path))
    assert [len(list((tmp_path / "merged" / f"symbol=S{i}").glob("*.parquet"))) for i in range(3)] == [1, 1, 1]
    assert len(_rows(spark, str(tmp_path))) == 300


def test_a_merge_reads_no_other_partitions(spark, tmp_path):
    _merge(spark, str(tmp_path), [("AAAA", 1, 1.0), ("AAAA", 2, 2.0), ("BBBB", 1, 3.0)])
    # Made up for the test: nobody can read this partition any more.
    for file in (tmp_path / "merged" / "symbol=BBBB").iterdir():
        file.write_bytes(b"not a Parquet file")
    _merge(spark, str(tmp_path), [("AAAA", 2, 5.0), ("CCCC", 1, 6.0)])
    stored = spark.read.schema(SCHEMA).parquet(f"{tmp_path}/merged").where("symbol != 'BBBB'")
    assert sorted((r.symbol, r.day, r.value) for r in stored.collect()) == [("AAAA", 1, 1.0), ("AAAA", 2, 5.0), ("CCCC", 1, 6.0)]


def test_rows_without_a_key_and_repeated_rows(spark, tmp_path):
    rows = lambda: sorted(str((r.symbol, r.day, r.value)) for r in read_stored(spark, "merged", str(tmp_path), SCHEMA).collect())
    _merge(spark, str(tmp_path), [("AAAA", None, 1.0), ("AAAA", 1, 2.0), (None, 1, 3.0), ("BBBB", 1, 4.0)])
    _merge(spark, str(tmp_path), [("AAAA", None, 5.0), ("AAAA", 1, 6.0), ("AAAA", 1, 6.0), (None, 2, 7.0)])
    # A row without a day replaces no other; all rows without a symbol give way to a batch that has some.
    assert rows() == sorted(map(str, [("AAAA", None, 1.0), ("AAAA", None, 5.0), ("AAAA", 1, 6.0), ("AAAA", 1, 6.0),
                                      ("BBBB", 1, 4.0), (None, 2, 7.0)]))
    before = rows()
    _merge(spark, str(tmp_path), [])
    assert rows() == before


def test_partitions_of_several_columns(spark, tmp_path):
    merge = lambda rows: merge_into(spark.createDataFrame(rows, SCHEMA), "merged", ["symbol", "day"], ["symbol", "day"], str(tmp_path))
    merge([("AAAA", 1, 1.0), ("AAAA", 2, 2.0), ("BBBB", 1, 3.0)])
    files = lambda: sorted((tmp_path / "merged" / "symbol=AAAA" / "day=1").iterdir())
    before = files()
    merge([("AAAA", 2, 5.0), ("BBBB", 1, 6.0)])
    assert files() == before
    assert _rows(spark, str(tmp_path)) == [("AAAA", 1, 1.0), ("AAAA", 2, 5.0), ("BBBB", 1, 6.0)]
