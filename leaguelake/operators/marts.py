"""The three marts: enriched match facts, per-team match results and ranked league tables.

Outcome and points always come from the stored `winner`, never from the score, and only the
exact status FINISHED earns anything. Dimension joins are plain inner equi-joins: Spark picks
broadcast or sort-merge by measured size, and adaptive execution splits skewed partitions
(one open league can hold a large share of all matches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    is_finished,
    match_result,
    rounded_ratio,
    season_label,
    side_points,
    utc_day,
)
from ..sources.tables import LeagueTables
from .ranking import position_within
from .staging import stg_competitions, stg_matches, stg_season_teams, stg_seasons, stg_teams

STANDINGS_COLUMNS = (
    "position", "competition_id", "competition_code", "competition_name", "season_id",
    "season", "team_id", "team_name", "played", "wins", "draws", "losses", "goals_for",
    "goals_against", "goal_difference", "points", "home_played", "home_wins", "home_points",
    "home_points_per_match", "away_played", "away_wins", "away_points",
    "away_points_per_match",
)

_COUNTERS = (
    "played", "wins", "draws", "losses", "goals_for", "goals_against", "goal_difference",
    "points", "home_played", "home_wins", "home_points", "away_played", "away_wins",
    "away_points",
)


def season_dimension(seasons: DataFrame, competitions: DataFrame) -> DataFrame:
    """One row per season joined to its competition, with the season label."""
    return (
        stg_seasons(seasons)
        .join(stg_competitions(competitions), "competition_id", "inner")
        .select(
            "season_id",
            "competition_id",
            "competition_code",
            "competition_name",
            season_label("start_date", "end_date").alias("season"),
        )
    )


def fct_matches(tables: LeagueTables) -> DataFrame:
    """Every stored match of any status with competition, season label, team names, UTC day,
    outcome and points. Rows lacking a season, competition or team drop; repeated dimension
    rows multiply, as an inner join does."""
    seasons = season_dimension(tables.seasons, tables.competitions)
    teams = stg_teams(tables.teams)
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team"))
    joined = (
        stg_matches(tables.matches)
        .join(seasons, "season_id", "inner")
        .join(home, "home_team_id", "inner")
        .join(away, "away_team_id", "inner")
    )
    finished = is_finished("status")
    winner = F.col("winner")
    return joined.select(
        "match_id",
        "competition_id",
        "competition_code",
        "competition_name",
        "season_id",
        "season",
        "matchday",
        "match_datetime_utc",
        utc_day("match_datetime_utc").alias("match_date"),
        "home_team_id",
        "home_team",
        "away_team_id",
        "away_team",
        "status",
        "home_goals",
        "away_goals",
        winner.alias("winner_code"),
        F.when(
            finished,
            F.when(winner == "HOME_TEAM", F.col("home_team")).when(
                winner == "AWAY_TEAM", F.col("away_team")
            ),
        ).alias("winner_team"),
        F.when(finished, match_result(winner)).alias("result"),
        F.when(finished, F.col("home_goals") + F.col("away_goals")).alias("total_goals"),
        F.when(finished, F.col("home_goals") - F.col("away_goals")).alias("goal_difference"),
        F.when(finished, winner == "DRAW").alias("is_draw"),
        F.when(finished, side_points(winner, "HOME_TEAM")).alias("home_points"),
        F.when(finished, side_points(winner, "AWAY_TEAM")).alias("away_points"),
    )


def _side(prefix: str, other: str, venue: str, win_result: str, loss_result: str) -> F.Column:
    return F.struct(
        F.col(f"{prefix}_team_id").alias("team_id"),
        F.col(f"{prefix}_team").alias("team_name"),
        F.col(f"{other}_team_id").alias("opponent_id"),
        F.col(f"{other}_team").alias("opponent_name"),
        F.lit(venue).alias("venue"),
        F.col(f"{prefix}_goals").alias("goals_for"),
        F.col(f"{other}_goals").alias("goals_against"),
        F.col(f"{prefix}_points").alias("points"),
        (F.col("result") == win_result).alias("is_win"),
        (F.col("result") == loss_result).alias("is_loss"),
    )


def team_match_results(fct: DataFrame) -> DataFrame:
    """Each finished match as a HOME row and an AWAY row from that team's point of view.

    Both rows come from one scan via `inline(array(home, away))` rather than a union of two
    reads. Flags derive from the match result, so a finished match without a known winner
    gives two LOSS rows with loss = 0 and no points.
    """
    finished = fct.where(is_finished("status"))
    sides = finished.select(
        "match_id",
        "competition_id",
        "competition_code",
        "competition_name",
        "season_id",
        "season",
        "matchday",
        "match_date",
        (F.col("result") == "DRAW").alias("is_draw_result"),
        F.inline(
            F.array(
                _side("home", "away", "HOME", "HOME_WIN", "AWAY_WIN"),
                _side("away", "home", "AWAY", "AWAY_WIN", "HOME_WIN"),
            )
        ),
    )
    win = F.coalesce(F.col("is_win"), F.lit(False))
    draw = F.coalesce(F.col("is_draw_result"), F.lit(False))
    loss = F.coalesce(F.col("is_loss"), F.lit(False))
    return sides.select(
        "match_id",
        "competition_id",
        "competition_code",
        "competition_name",
        "season_id",
        "season",
        "matchday",
        "match_date",
        "team_id",
        "team_name",
        "opponent_id",
        "opponent_name",
        "venue",
        "goals_for",
        "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        F.when(win, F.lit("WIN")).when(draw, F.lit("DRAW")).otherwise(F.lit("LOSS")).alias("result"),
        "points",
        win.cast("int").alias("win"),
        draw.cast("int").alias("draw"),
        loss.cast("int").alias("loss"),
    )


def season_participants(tables: LeagueTables) -> DataFrame:
    """Named roster: each registered (season, team) with its competition and season label."""
    seasons = season_dimension(tables.seasons, tables.competitions)
    teams = stg_teams(tables.teams).select("team_id", "team_name")
    return (
        stg_season_teams(tables.season_teams)
        .join(seasons, "season_id", "inner")
        .join(teams, "team_id", "inner")
        .select(
            "season_id",
            "competition_id",
            "competition_code",
            "competition_name",
            "season",
            "team_id",
            "team_name",
        )
    )


def team_season_totals(results: DataFrame) -> DataFrame:
    """Counters per (season, team) over team_match_results rows, in one partial+final
    aggregate (map-side combine keeps a hot season cheap to shuffle)."""
    home = F.col("venue") == "HOME"
    away = F.col("venue") == "AWAY"

    def at(cond, value):
        return F.sum(F.when(cond, value).otherwise(F.lit(0)))

    return results.groupBy("season_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("win").cast("long").alias("wins"),
        F.sum("draw").cast("long").alias("draws"),
        F.sum("loss").cast("long").alias("losses"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("goal_difference").cast("long").alias("goal_difference"),
        F.sum("points").cast("long").alias("points"),
        at(home, F.lit(1)).cast("long").alias("home_played"),
        at(home, F.col("win")).cast("long").alias("home_wins"),
        at(home, F.col("points")).cast("long").alias("home_points"),
        at(away, F.lit(1)).cast("long").alias("away_played"),
        at(away, F.col("win")).cast("long").alias("away_wins"),
        at(away, F.col("points")).cast("long").alias("away_points"),
    )


def standings_order(name_collation: str | None = None) -> list:
    """Points, goal difference, goals for (all descending), team name with nulls last, then
    team id: a total order, so positions are reproducible. Names compare by code point unless
    a collation is given (for example 'UNICODE', which sorts accented letters by language)."""
    name = F.col("team_name")
    if name_collation:
        name = F.collate(name, name_collation)
    return [
        F.col("points").desc(),
        F.col("goal_difference").desc(),
        F.col("goals_for").desc(),
        name.asc_nulls_last(),
        F.col("team_id").asc(),
    ]


def rank_standings(
    participants: DataFrame, totals: DataFrame, name_collation: str | None = None
) -> DataFrame:
    """League table from roster rows and per-(season, team) counters.

    Rostered teams without results get zeros and null ratios; teams that played but are not
    on the roster do not appear. Positions run 1..n per competition and season.
    """
    joined = participants.join(totals, ["season_id", "team_id"], "left")
    filled = joined.select(
        "competition_id",
        "competition_code",
        "competition_name",
        "season_id",
        "season",
        "team_id",
        "team_name",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in _COUNTERS],
    )
    with_ratios = filled.withColumn(
        "home_points_per_match", rounded_ratio("home_points", "home_played")
    ).withColumn("away_points_per_match", rounded_ratio("away_points", "away_played"))
    ranked = position_within(
        with_ratios, ["competition_id", "season_id"], standings_order(name_collation), "position"
    )
    return ranked.select(*STANDINGS_COLUMNS)


def team_standings(
    tables: LeagueTables, results: DataFrame | None = None, name_collation: str | None = None
) -> DataFrame:
    """Ranked league table per competition and season with home and away splits."""
    if results is None:
        results = team_match_results(fct_matches(tables))
    return rank_standings(season_participants(tables), team_season_totals(results), name_collation)
