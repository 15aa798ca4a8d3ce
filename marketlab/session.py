"""Session helpers: building a session and locating shared storage.

Jobs never pick a machine-local folder on a cluster.  Lineage cuts and stored
tables go under the shared folder the cluster names in ``spark.checkpoint.dir``;
only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
OUTPUT_DIR_CONF = "marketlab.output.dir"
#: The setting for how much Python is handed at once, and its value where rows hold whole texts.
BATCH_CONF, TEXT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def build_session(app_name: str = "marketlab", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster")
        configured = tempfile.mkdtemp(prefix="marketlab-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for stored tables: ``marketlab.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/marketlab-tables"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/' so that URIs such as s3a://bucket/x keep their scheme."""
    out = root.rstrip("/")
    for p in parts:
        out += "/" + p.strip("/")
    return out


# Where the innermost open ``temporary_cuts`` block notes the folders made inside it.
_made: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("made", default=None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the reliable checkpoint folder and return it read back.

    One job computes and writes the rows; every later use reads the stored
    columns it needs (Parquet prunes columns and pushes filters), so a long
    lineage or an expensive join is never recomputed, and a lost executor
    costs a re-read, never a recomputation.
    """
    spark = df.sparkSession
    path = join_path(checkpoint_dir(spark), "cuts", uuid.uuid4().hex)
    made = _made.get()
    if made is not None:
        made.append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # without a schema, a job would look for it in the files


@contextmanager
def temporary_cuts() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete what ``cut_lineage`` stores inside the block, or decorated function, when it ends.

    Nothing lazy that reads those rows may leave the block, but for what the given
    function stores: it is ``cut_lineage`` for the block around this one.
    """
    outer, made = _made.get(), []

    def keep(df: DataFrame) -> DataFrame:
        _made.set(outer)
        try:
            return cut_lineage(df)
        finally:
            _made.set(made)

    _made.set(made)
    try:
        yield keep
    finally:
        _made.set(outer)
        for spark, path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For jobs with a small result: store it, and delete the intermediates it was made from."""
    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        with temporary_cuts() as keep:
            return keep(job(*args, **kwargs))
    return run


def in_small_batches(job: Callable[..., T]) -> Callable[..., T]:
    """For jobs that hand whole texts to Python: while one runs, it does so in batches of a few MB.

    Spark's usual batch has 10,000 rows, up to 64 MB, of which an executor holds several
    copies for each of its tasks.  The job's first argument is a DataFrame.  What it returns
    lazily runs with the session's own setting.
    """
    @wraps(job)
    def run(rows: DataFrame, *args, **kwargs) -> T:
        conf = rows.sparkSession.conf
        usual = conf.get(BATCH_CONF)
        conf.set(BATCH_CONF, TEXT_BATCH)
        try:
            return job(rows, *args, **kwargs)
        finally:
            conf.set(BATCH_CONF, usual)
    return run
