"""The league table as it stood at the end of every match day.

Results are summed per team and day first. Each day of a season then gets the running totals of all
rostered teams, and each day is ranked by itself, so a task meets the teams of a season on one day at a
time. The many rows of all days are dealt out twice: by team for the totals and by day for the positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import LeagueTables
from .marts import fct_matches, season_participants, standings_order, team_match_results

#: Counters of the table and the columns of team_match_results that they add up.
COUNTERS = {
    "wins": "win", "draws": "draw", "losses": "loss", "goals_for": "goals_for",
    "goals_against": "goals_against", "goal_difference": "goal_difference", "points": "points",
}
_TEAM = ["season_id", "team_id"]


def standings_history(tables: LeagueTables, results: DataFrame | None = None) -> DataFrame:
    """One row for each day on which a season had results and each row of its roster, with the
    counters up to and including that day and the position they gave. On a season's last day the
    rows equal `team_standings`."""
    if results is None:
        results = team_match_results(fct_matches(tables))
    sums = [F.sum(column).cast("long").alias(name) for name, column in COUNTERS.items()]
    daily = materialize(results.groupBy(*_TEAM, "match_date").agg(F.count(F.lit(1)).alias("played"), *sums), reliable=True)
    days = daily.select("season_id", "match_date").distinct()
    roster = season_participants(tables).select("competition_id", *_TEAM, "team_name")

    every_day = roster.select(*_TEAM).distinct().join(days, "season_id")
    # A day's own row sums up all results up to that day, those of the day included.
    counters = ("played", *COUNTERS)
    rows = every_day.select("*", *(F.lit(0).cast("long").alias(name) for name in counters), F.lit(True).alias("is_day"))
    rows = rows.unionByName(daily.withColumn("is_day", F.lit(False)))
    so_far = Window.partitionBy(*_TEAM).orderBy("match_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = rows.select(*_TEAM, "match_date", "is_day", *(F.sum(name).over(so_far).alias(name) for name in counters)).where("is_day")
    day = Window.partitionBy("competition_id", "season_id", "match_date").orderBy(*standings_order())
    ranked = roster.join(totals, _TEAM).withColumn("position", F.row_number().over(day))
    return ranked.select("competition_id", "season_id", "match_date", "position", "team_id", "team_name", "played", *COUNTERS)
