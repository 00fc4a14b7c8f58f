"""Exact rounding, season labels and the skew-safe position operator."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from leaguelake.functions.expressions import rounded_ratio, season_label
from leaguelake.operators.ranking import position_within


def test_ratios_round_half_away_from_zero_exactly(spark):
    cases = [(1, 8, 1, "0.13"), (201, 200, 1, "1.01"), (23, 160, 100, "14.38"), (-1, 8, 1, "-0.13"),
             (2, 3, 1, "0.67"), (5, 0, 1, None), (None, 4, 1, None), (0, 7, 100, "0.00")]
    df = spark.createDataFrame([(n, d) for n, d, _, _ in cases], "n long, d long")
    for (n, d, scale, want), row in zip(cases, df.select(rounded_ratio("n", "d", 1).alias("r1"), rounded_ratio("n", "d", 100).alias("r100")).collect()):
        got = row.r100 if scale == 100 else row.r1
        assert (None if got is None else str(got)) == want, (n, d, scale)


def test_season_label_two_parts(spark):
    df = spark.createDataFrame(
        [("2025-08-01", "2026-05-31"), ("1999-08-01", "2000-05-31"), ("2026-02-03", "2026-11-06")],
        "s string, e string",
    ).select(season_label(F.to_date("s"), F.to_date("e")).alias("label"))
    assert [r.label for r in df.collect()] == ["2025/26", "1999/00", "2026/26"]


def test_position_within_equals_row_number(spark):
    rng = random.Random(7)
    # One hot group holding most rows, several small ones, ties broken by the id.
    rows = [(0 if rng.random() < 0.6 else rng.randint(1, 20), rng.randint(0, 5), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, points int, id int").repartition(6)
    order = [F.col("points").desc(), F.col("id").asc()]
    got = position_within(df, ["g"], order, "pos").select("g", "id", "pos")
    want = df.select("g", "id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("pos"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ratios_of_very_large_counts_are_exact(spark):
    rng = random.Random(11)
    cases = [(rng.randrange(10**12, 10**14), rng.randrange(1, 10**6)) for _ in range(300)]
    rows = spark.createDataFrame(cases, "n long, d long").select("n", "d", rounded_ratio("n", "d").alias("r")).collect()
    assert [int(r.r * 100) for r in rows] == [(200 * r.n + r.d) // (2 * r.d) for r in rows]
