"""Responses are parsed by all tasks alike, and only once. All payloads are made up for the test."""

import re

from landing_fixture import Landing, match
from leaguelake.operators.responses import parse_responses
from pyspark.sql import functions as F


def test_one_file_is_parsed_by_many_tasks(spark, scratch):
    landing = Landing()
    for i in range(40):
        landing.competition(f"C{i}", i, 100 + i, [1, 2], [match(i, 100 + i, 1, 2)])
    path = str(scratch / "one_file")
    landing.frame(spark).coalesce(1).write.parquet(path)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        parsed = parse_responses(spark.read.parquet(path))
        rows = parsed.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(rows) == 8
    assert sum(r["count"] for r in rows) == 40 * (3 + 2 + 1)


def test_bodies_are_parsed_once(spark):
    landing = Landing()
    landing.competition("A", 1, 10, [1, 2], [match(1, 10, 1, 2)])
    plan = parse_responses(landing.frame(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("parse_?json", plan, re.IGNORECASE)) == 1
