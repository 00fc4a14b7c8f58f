"""Spark session settings for league jobs, and the shared checkpoint folder.

Jobs never depend on the session time zone or on these settings for correctness; the settings
only make the plans scale: adaptive execution coalesces small shuffles, splits skewed join
partitions (an open league may hold a large share of all matches) and turns joins against
small measured sides into broadcasts.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A repeated key in a response is valid JSON; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def build_session(app_name: str = "leaguelake", master: str | None = None, **conf: str) -> SparkSession:
    """A session for league jobs; extra settings are passed as keyword arguments with dots
    replaced by double underscores (spark__sql__shuffle__partitions="64")."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir (or that the application
    set with SparkContext.setCheckpointDir).

    Jobs cut lineage and keep their working tables there, never in a machine-local folder.
    Only a local-mode session without any setting gets a fresh scratch folder of its own.
    """
    value = spark_conf(spark, "spark.checkpoint.dir") or _context_checkpoint_dir(spark)
    if value:
        return value.rstrip("/")
    if not (spark_conf(spark, "spark.master") or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store)"
        )
    scratch = tempfile.mkdtemp(prefix="leaguelake-checkpoints-")
    try:
        spark.sparkContext.setCheckpointDir(scratch)
    except Exception:
        pass  # a remote (Connect) session has no local context; the folder is used by path
    _LOCAL_SCRATCH[id(spark)] = scratch
    return scratch


_LOCAL_SCRATCH: dict[int, str] = {}


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    if id(spark) in _LOCAL_SCRATCH:
        return _LOCAL_SCRATCH[id(spark)]
    try:
        found = spark.sparkContext._jsc.getCheckpointDir()
    except Exception:
        return None
    return found.get() if found.isPresent() else None


def materialize(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Compute `df` once for several consumers.

    With a shared checkpoint folder configured (or `reliable`, which requires one), the rows
    are written there as a Parquet table and read back: one computation, lineage cut, and
    later reads get column pruning and filter pushdown. Otherwise they are persisted in memory
    and on disk, which Spark recomputes from lineage if a block is lost.
    """
    spark = df.sparkSession
    if reliable:
        checkpoint_dir(spark)
    if spark_conf(spark, "spark.checkpoint.dir") or _context_checkpoint_dir(spark):
        path = f"{checkpoint_dir(spark)}/leaguelake-tables/{uuid.uuid4().hex}"
        with _shuffles_removed(spark):
            df.write.parquet(path)
        written = _WRITTEN.get()
        if written is not None:
            written.append(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def working_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that `materialize` wrote inside the block when it ends. What is still needed
    must be written elsewhere by then."""
    written: list[str] = []
    token = _WRITTEN.set(written)
    try:
        yield
    finally:
        _WRITTEN.reset(token)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside the block remove their shuffle files at once. A written table is
    read from its own files, so its shuffles would only fill the executors' disks until the driver
    happens to collect garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def spark_conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None
