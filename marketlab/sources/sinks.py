"""Table sinks: overwrite a stored table, merge a batch into one by key, quarantine.

Every write replaces whole folders or partitions, so rerunning a job after a
failure leaves no duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from marketlab.session import join_path, output_root


def table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Location of stored table ``name`` under ``out_dir`` (default: the session's output root)."""
    return join_path(out_dir or output_root(spark), name)


def store_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Overwrite table ``name`` with ``df`` and return the stored table."""
    spark = df.sparkSession
    path = table_path(spark, name, out_dir)
    if partition_by:
        # Rows of a partition are gathered into few files; large partitions are split again.
        df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    # With its schema, an empty table can be read, and texts of digits stay texts.
    return spark.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, name: str, out_dir: str | None = None,
                schema: StructType | str | None = None,
                partition_by: Sequence[str] | None = None) -> DataFrame | None:
    """The stored table ``name``, or None when it does not exist yet.

    Without a ``schema``, partition values of digits are read as numbers.  Give the
    ``partition_by`` of a table that is merged with deletes: it leaves out the rows that
    mark emptied partitions.
    """
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        table = reader.parquet(table_path(spark, name, out_dir))
    except AnalysisException:
        return None
    return _without_markers(table, partition_by) if partition_by else table


def partitions_of(rows: DataFrame, partition_by: Sequence[str]) -> set[tuple]:
    """The partitions that ``rows`` belong to, for Spark's driver, which knows every folder of a table anyway."""
    return {tuple(row) for row in rows.select(*partition_by).distinct().collect()}


def _partition_rows(partitions: set[tuple], like: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return like.sparkSession.createDataFrame(list(partitions), StructType([like.schema[c] for c in partition_by]))


def in_partitions(table: DataFrame, partitions: set[tuple], partition_by: Sequence[str]) -> DataFrame:
    """The rows of stored ``table`` in these partitions; no other files are read."""
    rows = table
    for i, name in enumerate(partition_by):
        rows = rows.where(F.col(name).isin({values[i] for values in partitions} - {None}))
    if len(partition_by) > 1:  # values that occur only apart from each other have to go
        rows = rows.join(_partition_rows(partitions, table, partition_by), list(partition_by), "left_semi")
    return rows


def _without_markers(table: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return table.na.drop("all", subset=[c for c in table.columns if c not in partition_by])


def merge_into(batch: DataFrame, name: str, keys: Sequence[str], partition_by: Sequence[str],
               out_dir: str | None = None, deletes: DataFrame | None = None, order: Sequence[str] = ()) -> None:
    """Upsert ``batch`` into stored table ``name`` by ``keys``.

    Rows of ``batch`` replace stored rows with the same key; keys listed in
    ``deletes`` are removed.  Only partitions touched by the batch (or the
    deletes) are rewritten, through dynamic partition overwrite.  The
    partition columns must be part of the key, so a key lives in one partition.
    A partition that loses its last row keeps one without any other value, so a stop
    at any time leaves all other partitions as they were.  With ``order``, files are
    sorted by these columns, so that filters on them skip most of a file.
    """
    spark = batch.sparkSession
    keys, partition_by = list(keys), list(partition_by)
    if not set(partition_by) <= set(keys):
        raise ValueError("partition columns must be part of the merge key")
    existing = read_stored(spark, name, out_dir, batch.schema, partition_by if deletes is not None else None)
    path = table_path(spark, name, out_dir)

    def arranged(rows: DataFrame) -> DataFrame:
        # Rows of a partition are gathered into few files; otherwise every task writes one for each partition.
        rows = rows.hint("rebalance", *[F.col(c) for c in partition_by])
        return rows.sortWithinPartitions(*partition_by, *order) if order else rows

    if existing is None:
        # Nothing readable is stored yet (at most an empty folder from an empty batch).
        if deletes is not None:
            batch = batch.join(deletes.select(*keys).distinct(), keys, "left_anti")
        arranged(batch).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return
    batch = batch.select(*existing.columns)
    touched = partitions_of(batch, partition_by)
    # Partitions that lose rows and get none.
    shrunk = partitions_of(deletes, partition_by) - touched if deletes is not None else set()
    kept = in_partitions(existing, touched | shrunk, partition_by).join(batch.select(*keys), keys, "left_anti")
    if deletes is not None:
        kept = kept.join(deletes.select(*keys).distinct(), keys, "left_anti")
    merged = kept.unionByName(batch)
    if shrunk:
        # A dynamic overwrite only replaces partitions that it has rows for.
        emptied = shrunk - partitions_of(in_partitions(kept, shrunk, partition_by), partition_by)
        merged = merged.unionByName(_partition_rows(emptied, batch, partition_by), allowMissingColumns=True)
    # It replaces them when all rows are written, so these may come from the same table.
    arranged(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def with_reason(df: DataFrame, reasons: Sequence[tuple[str, object]]) -> DataFrame:
    """Add ``reason``: the first label whose condition holds, else null (valid)."""
    expr = None
    for label, cond in reversed(list(reasons)):
        expr = F.when(cond, F.lit(label)) if expr is None else F.when(cond, F.lit(label)).otherwise(expr)
    return df.withColumn("reason", expr)
