"""Normalizers: usable, counted responses become competition, season, team, roster and match
records; the fatal problems of first fetches become reject rows.

All functions take the records of `responses.counted_responses` (parsed, refetches removed):
one row per response plus one row per element of each usable team or match list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH_COLUMNS = (
    "id", "season_id", "utc_date", "matchday", "home_team_id", "away_team_id", "status",
    "home_goals", "away_goals", "winner",
)


def responses_of(counted: DataFrame, endpoint: str) -> DataFrame:
    """Usable response rows (not list elements) of one endpoint."""
    return counted.where(
        (F.col("endpoint") == endpoint) & ~F.col("is_element") & F.col("reason").isNull()
    )


def list_elements(counted: DataFrame, endpoint: str) -> DataFrame:
    """Element rows of usable `teams` or `matches` lists whose list key is an array."""
    return counted.where((F.col("endpoint") == endpoint) & F.col("is_element"))


def normalize_competitions(counted: DataFrame) -> DataFrame:
    return (
        responses_of(counted, "competition")
        .where(F.col("competition_ok"))
        .select("response_id", "batch_id", "competition_code", "seq", "id", "code", "name")
    )


def normalize_seasons(counted: DataFrame, keep_order: bool = False) -> DataFrame:
    """The current season of each usable competition response, with parsed dates."""
    extra = ["seq"] if keep_order else []
    return (
        responses_of(counted, "competition")
        .where(F.col("season_ok"))
        .select(
            "response_id",
            "batch_id",
            "competition_code",
            *extra,
            F.col("season_ref").alias("id"),
            F.col("id").alias("competition_id"),
            "start_date",
            "end_date",
            "current_matchday",
        )
    )


def normalize_teams(counted: DataFrame) -> DataFrame:
    return (
        list_elements(counted, "teams")
        .where(F.col("team_ok"))
        .select(
            "response_id",
            "batch_id",
            "competition_code",
            "seq",
            "position",
            "id",
            "name",
            "short_name",
            "tla",
            "crest_url",
        )
    )


def normalize_season_teams(seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Each listed team paired with the current season of its competition in the same run."""
    pairs = seasons.select("batch_id", "competition_code", F.col("id").alias("season_id")).join(
        teams.select("batch_id", "competition_code", F.col("id").alias("team_id")),
        ["batch_id", "competition_code"],
        "inner",
    )
    return pairs.distinct()


def normalize_matches(counted: DataFrame) -> DataFrame:
    """Valid-status, complete elements of usable match lists as ten-column match records."""
    return (
        list_elements(counted, "matches")
        .where(F.col("status_valid") & F.col("match_complete"))
        .select("response_id", "batch_id", "competition_code", "seq", "page", "position", *MATCH_COLUMNS)
    )


def invalid_status_matches(counted: DataFrame, keep_order: bool = False) -> DataFrame:
    """Listed matches whose status key holds null or an unknown value: they need a refresh."""
    extra = ["seq"] if keep_order else []
    return (
        list_elements(counted, "matches")
        .where(F.col("has_status") & ~F.col("status_valid"))
        .select(
            "response_id",
            "batch_id",
            "competition_code",
            *extra,
            "page",
            "position",
            F.col("id").alias("match_id"),
            "status",
        )
    )


def payload_rejects(counted: DataFrame) -> DataFrame:
    """Every fatal problem of counted first fetches (attempt 0), one row per problem."""
    first = counted.where(F.col("attempt") == 0)
    response = ~F.col("is_element")
    usable = F.col("reason").isNull()
    endpoint = F.col("endpoint")
    element_reason = (
        F.when((endpoint == "teams") & ~F.col("team_ok"), F.lit("bad_team"))
        .when((endpoint == "matches") & ~F.col("has_status"), F.lit("missing_status"))
        .when(
            (endpoint == "matches") & F.col("status_valid") & ~F.col("match_complete"),
            F.lit("bad_match"),
        )
    )
    response_reason = (
        F.when(~usable, F.col("reason"))
        .when(endpoint.isin("teams", "matches") & F.col("items_size").isNull(), F.lit("not_a_list"))
        .when(
            (endpoint == "competition") & ~(F.col("competition_ok") & F.col("season_ok")),
            F.lit("bad_competition"),
        )
    )
    reason = F.when(response, response_reason).otherwise(element_reason)
    match_id = F.when(F.col("is_element") & (endpoint == "matches"), F.col("id"))
    return (
        first.select(
            "response_id",
            "batch_id",
            "competition_code",
            "endpoint",
            "page",
            "position",
            match_id.alias("match_id"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
