"""Staging: the stored tables with analytics-friendly column names.

Each staging frame is a pure projection (no filter, trim or cast), so Catalyst folds it into
whatever reads it and the Parquet scan still sees pushed filters and pruned columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import LeagueTables


def stg_competitions(competitions: DataFrame) -> DataFrame:
    return competitions.select(
        F.col("id").alias("competition_id"),
        F.col("code").alias("competition_code"),
        F.col("name").alias("competition_name"),
    )


def stg_seasons(seasons: DataFrame) -> DataFrame:
    return seasons.select(
        F.col("id").alias("season_id"),
        "competition_id",
        "start_date",
        "end_date",
        "current_matchday",
    )


def stg_teams(teams: DataFrame) -> DataFrame:
    return teams.select(
        F.col("id").alias("team_id"),
        F.col("name").alias("team_name"),
        "short_name",
        "tla",
        "crest_url",
    )


def stg_season_teams(season_teams: DataFrame) -> DataFrame:
    return season_teams.select("season_id", "team_id")


def stg_matches(matches: DataFrame) -> DataFrame:
    return matches.select(
        F.col("id").alias("match_id"),
        "season_id",
        F.col("utc_date").alias("match_datetime_utc"),
        "matchday",
        "home_team_id",
        "away_team_id",
        "status",
        "home_goals",
        "away_goals",
        "winner",
    )


STAGING_VIEWS = {
    "stg_competitions": ("competitions", stg_competitions),
    "stg_seasons": ("seasons", stg_seasons),
    "stg_teams": ("teams", stg_teams),
    "stg_season_teams": ("season_teams", stg_season_teams),
    "stg_matches": ("matches", stg_matches),
}


def staging(tables: LeagueTables) -> dict[str, DataFrame]:
    """All five staging frames, keyed by view name."""
    frames = tables.as_dict()
    return {view: build(frames[source]) for view, (source, build) in STAGING_VIEWS.items()}


def publish_staging_views(spark: SparkSession, tables: LeagueTables) -> dict[str, DataFrame]:
    """Register the five staging frames as temporary views for SQL users and audits."""
    views = staging(tables)
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return views
