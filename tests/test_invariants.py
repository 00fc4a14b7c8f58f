"""Invariants over the generated tables: partitioning does not change results, and the per-team
view is an exact unpivot of the finished match facts."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import as_bag, rows_of
from leaguelake.operators import marts
from leaguelake.sources.tables import read_folder


def test_standings_do_not_depend_on_shuffle_partitions(spark, data_root):
    tables = read_folder(spark, str(data_root / "sf0.01"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(as_bag(rows_of(marts.team_standings(tables))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_per_team_rows_unpivot_finished_facts(spark, data_root):
    tables = read_folder(spark, str(data_root / "sf0.01"))
    fct = marts.fct_matches(tables)
    results = marts.team_match_results(fct)
    finished = fct.where(F.col("status") == "FINISHED").count()
    assert results.count() == 2 * finished
    # With both scores present, the two rows of a match have opposite goal differences.
    per_match = (
        results.where(F.col("goal_difference").isNotNull())
        .groupBy("match_id", "season_id")
        .agg(F.sum("goal_difference").alias("total"))
    )
    assert per_match.where(F.col("total") != 0).count() == 0


def test_positions_run_one_to_n_per_season(spark, data_root):
    standings = marts.team_standings(read_folder(spark, str(data_root / "sf0.01")))
    bad = (
        standings.groupBy("competition_id", "season_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"),
             F.count_distinct("position").alias("distinct"))
        .where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("distinct") != F.col("n")))
    )
    assert bad.count() == 0
