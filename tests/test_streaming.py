"""Streaming jobs end where the batch jobs end, whatever the micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import as_bag, rows_of
from landing_fixture import match
from leaguelake.operators import marts
from leaguelake.sources.tables import read_folder
from leaguelake.streaming import standings as standings_stream


def test_stream_standings_equal_batch_standings(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    tables = read_folder(spark, folder)
    source = str(scratch / "match-files")
    # Split the matches into several files so the stream sees several micro-batches.
    tables.matches.withColumn("part", F.col("id") % 4).write.partitionBy("part").mode("overwrite").parquet(source)
    got = standings_stream.stream_standings(
        spark, f"{source}/*", tables, str(scratch / "stream-sink"), str(scratch / "stream-ck"), files_per_trigger=1
    )
    want = marts.team_standings(tables)
    assert as_bag(rows_of(got)) == as_bag(rows_of(want))


def test_waiting_match_files_are_ranked_once(spark, data_root, tmp_path):
    tables = read_folder(spark, str(data_root / "sf0.001"))
    tables.matches.repartition(5).write.parquet(f"{tmp_path}/matches")
    standings_stream.stream_standings(spark, f"{tmp_path}/matches", tables, f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
    assert len([p for p in (tmp_path / "checkpoint" / "commits").iterdir() if p.name.isdigit()]) == 1
