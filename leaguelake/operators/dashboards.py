"""Dashboard datasets over the marts, one result per competition and season.

Each takes an optional list of competition codes (default: all competitions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import is_finished, rounded_ratio


def _only(df: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    if codes is None:
        return df
    return df.where(F.col("competition_code").isin(list(codes)))


def season_overview(fct: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Finished matches, goals, average goals and draw percentage per competition and season."""
    finished = _only(fct, codes).where(is_finished("status"))
    grouped = finished.groupBy(
        "competition_id", "competition_code", "competition_name", "season_id", "season"
    ).agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("total_goals").alias("goal_sum"),
        F.count("total_goals").alias("scored"),
        F.count(F.when(F.col("winner_code") == "DRAW", F.lit(1))).alias("draws"),
    )
    return grouped.select(
        "competition_id",
        "competition_code",
        "competition_name",
        "season_id",
        "season",
        "matches_played",
        F.coalesce(F.col("goal_sum"), F.lit(0)).cast("long").alias("total_goals"),
        rounded_ratio("goal_sum", "scored").alias("average_goals"),
        rounded_ratio("draws", "matches_played", 100).alias("draw_percentage"),
    )


def league_table(standings: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Position, team and results per competition and season, in position order."""
    return (
        _only(standings, codes)
        .select(
            "competition_code",
            "season_id",
            "season",
            "position",
            "team_name",
            "played",
            "wins",
            "draws",
            "losses",
            "goals_for",
            "goals_against",
            "goal_difference",
            "points",
        )
        .orderBy("competition_code", "season_id", "position")
    )


def home_away_points_per_match(standings: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Each team's home and away points per match (null where it has not played)."""
    return _only(standings, codes).select(
        "competition_code",
        "season_id",
        "season",
        "team_id",
        "team_name",
        "home_points_per_match",
        "away_points_per_match",
    )


def goal_difference_comparison(standings: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Teams ranked by goal difference within each competition and season."""
    return (
        _only(standings, codes)
        .orderBy(
            F.col("competition_code"),
            F.col("season_id"),
            F.col("goal_difference").desc(),
            F.col("position").asc(),
        )
        .select(
            "competition_code", "season_id", "season", "team_id", "team_name", "goal_difference"
        )
    )
