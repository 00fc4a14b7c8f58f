"""Each team's longest runs of results: winning, unbeaten, winless and losing.

The matches of a team are numbered in order of play, and those that belong to a kind of run are numbered
once more by themselves. The two numbers keep their distance as long as a run lasts. Both come from
distributed sorts, so the matches of a team never have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FINISHED, WINNERS
from .ranking import position_within

WIN, DRAW, LOSS = 0, 1, 2
#: Results that keep a run of each kind going.
STREAKS = {"winning": (WIN,), "unbeaten": (WIN, DRAW), "winless": (DRAW, LOSS), "losing": (LOSS,)}


def team_results(matches: DataFrame) -> DataFrame:
    """team_id, utc_date, id and result of either side of every finished match with a known winner.
    Repeated rows count once; matches of a team against itself, or without both teams, do not count."""
    known = (F.col("status") == FINISHED) & F.col("winner").isin(*WINNERS) & (F.col("home_team_id") != F.col("away_team_id"))
    played = matches.where(known).select("id", "utc_date", "home_team_id", "away_team_id", "winner").distinct()
    side = lambda team, won: F.struct(
        F.col(team).alias("team_id"),
        F.when(F.col("winner") == won, WIN).when(F.col("winner") == "DRAW", DRAW).otherwise(LOSS).alias("result"),
    )
    return played.select("id", "utc_date", F.inline(F.array(side("home_team_id", "HOME_TEAM"), side("away_team_id", "AWAY_TEAM"))))


def result_streaks(matches: DataFrame) -> DataFrame:
    """One row per team and kind of run with its longest run; of equally long ones the earliest. Teams
    without a match of that kind have no row for it. Matches at the same instant are ordered by id."""
    numbered = position_within(team_results(matches), ["team_id"], [F.col("utc_date"), F.col("id"), F.col("result")], "number")
    kinds = F.array_compact(F.array(*(F.when(F.col("result").isin(*results), kind) for kind, results in STREAKS.items())))
    members = numbered.select("team_id", "utc_date", "number", F.explode(kinds).alias("streak"))
    counted = position_within(members, ["team_id", "streak"], [F.col("number")], "member")
    runs = counted.groupBy("team_id", "streak", (F.col("number") - F.col("member")).alias("gap")).agg(
        F.count(F.lit(1)).alias("length"), F.min("utc_date").alias("first_match"), F.max("utc_date").alias("last_match")
    )
    # A later run has more matches outside of runs before it, and so a greater gap.
    longest = F.max_by(F.struct("length", "first_match", "last_match"), F.struct(F.col("length"), -F.col("gap")))
    return runs.groupBy("team_id", "streak").agg(longest.alias("run")).select("team_id", "streak", "run.*")
