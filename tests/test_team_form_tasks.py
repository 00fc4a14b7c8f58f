"""The results of one season are shared out among tasks. The league is made up for the test."""

from leaguelake.operators import marts, reports
from leaguelake.schemas import STORED_TABLES
from leaguelake.sources.tables import LeagueTables
from pyspark.sql import functions as F


def test_teams_of_one_season_are_sorted_by_many_tasks(spark):
    teams = range(1, 41)
    frame = lambda name, rows: spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_TABLES[name]))
    ids = spark.createDataFrame([(t, t % 40 + 1) for t in teams], "home bigint, away bigint")
    values = {
        "id": F.col("home"), "season_id": F.lit(1), "utc_date": F.timestamp_seconds(F.col("home") * 86400), "matchday": F.lit(1),
        "home_team_id": F.col("home"), "away_team_id": F.col("away"), "status": F.lit("FINISHED"),
        "home_goals": F.lit(1), "away_goals": F.lit(0), "winner": F.lit("HOME_TEAM"),
    }
    typed = [values[f.name].cast(f.dataType).alias(f.name) for f in STORED_TABLES["matches"]]
    fill = lambda table, **given: tuple(given.get(f.name) for f in STORED_TABLES[table])
    tables = LeagueTables(
        competitions=frame("competitions", [fill("competitions", id=1, code="A", name="League A")]),
        seasons=frame("seasons", [fill("seasons", id=1, competition_id=1)]).withColumns({"start_date": F.lit("2025-08-01").cast("date"), "end_date": F.lit("2026-05-31").cast("date")}),
        teams=frame("teams", [fill("teams", id=t, name=f"Team {t}") for t in teams]),
        season_teams=frame("season_teams", [fill("season_teams", season_id=1, team_id=t) for t in teams]),
        matches=ids.select(*typed),
    )
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        form = reports.team_form(marts.team_match_results(marts.fct_matches(tables)))
        rows = form.select("team_id", "form", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.team_id: r.form for r in rows} == {t: "LW" if t > 1 else "WL" for t in teams}
    assert len({r.task for r in rows}) > 1
