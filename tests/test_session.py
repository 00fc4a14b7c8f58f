"""Working tables: what a written table leaves behind."""

from pathlib import Path

from pyspark.sql import functions as F

from leaguelake.session import materialize


def shuffle_files(spark) -> set[Path]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {path for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*")}


def test_written_tables_leave_no_shuffle_files(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting, before = spark.conf.get(key, None), shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
    table = materialize(counts, reliable=True)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(key, None) == setting
    assert {(r.digit, r["count"]) for r in table.collect()} == {(digit, 100) for digit in range(10)}
    # A query that is not written can be run again, with its shuffles or without them.
    assert counts.count() == 10 and materialize(counts).count() == 10 and counts.count() == 10
