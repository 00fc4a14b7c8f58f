"""Typed schemas and domain constants of the stored league tables and the landing table.

Every read in the library goes through these schemas: tables are never read with an inferred
schema, so a file written with a narrower or wider type is cast at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COMPETITIONS = _schema(("id", LongType()), ("code", StringType()), ("name", StringType()))

SEASONS = _schema(
    ("id", LongType()),
    ("competition_id", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("current_matchday", IntegerType()),
)

TEAMS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("short_name", StringType()),
    ("tla", StringType()),
    ("crest_url", StringType()),
)

SEASON_TEAMS = _schema(("season_id", LongType()), ("team_id", LongType()))

MATCHES = _schema(
    ("id", LongType()),
    ("season_id", LongType()),
    ("utc_date", TimestampType()),
    ("matchday", IntegerType()),
    ("home_team_id", LongType()),
    ("away_team_id", LongType()),
    ("status", StringType()),
    ("home_goals", IntegerType()),
    ("away_goals", IntegerType()),
    ("winner", StringType()),
)

# One row per API response landed on the lake, as the ingest job receives it.
LANDED_RESPONSES = _schema(
    ("response_id", LongType()),
    ("batch_id", LongType()),
    ("competition_code", StringType()),
    ("endpoint", StringType()),
    ("match_id", LongType()),
    ("attempt", IntegerType()),
    ("page", IntegerType()),
    ("seq", LongType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

STORED_TABLES: dict[str, StructType] = {
    "competitions": COMPETITIONS,
    "seasons": SEASONS,
    "teams": TEAMS,
    "season_teams": SEASON_TEAMS,
    "matches": MATCHES,
}

# Parents are listed before children: the order in which a load writes them.
TABLE_ORDER = ("competitions", "seasons", "teams", "season_teams", "matches")

# Match statuses accepted at ingest (the data provider's full list).
MATCH_STATUSES = (
    "SCHEDULED",
    "TIMED",
    "IN_PLAY",
    "PAUSED",
    "EXTRA_TIME",
    "PENALTY_SHOOTOUT",
    "FINISHED",
    "SUSPENDED",
    "POSTPONED",
    "CANCELLED",
    "AWARDED",
)

# Match statuses accepted by the data audit: the ingest list without EXTRA_TIME and
# PENALTY_SHOOTOUT. The two lists disagree on purpose; both can be overridden.
AUDIT_STATUSES = (
    "SCHEDULED",
    "TIMED",
    "IN_PLAY",
    "PAUSED",
    "FINISHED",
    "SUSPENDED",
    "POSTPONED",
    "CANCELLED",
    "AWARDED",
)

# Accepted values of matches.winner.
WINNERS = ("HOME_TEAM", "AWAY_TEAM", "DRAW")

FINISHED = "FINISHED"

# League points for a win and a draw; a loss earns nothing.
POINTS_WIN = 3
POINTS_DRAW = 1

# Declared maximum lengths of the limited string columns: (table, column, characters).
LENGTH_LIMITS = (
    ("competitions", "code", 10),
    ("competitions", "name", 100),
    ("teams", "name", 150),
    ("teams", "short_name", 100),
    ("teams", "tla", 10),
    ("matches", "status", 30),
    ("matches", "winner", 20),
)

# Landing endpoints. The first three must be present for a competition to load.
REQUIRED_ENDPOINTS = ("competition", "teams", "matches")
REFRESH_ENDPOINT = "match"

# Number of single-match refreshes tried for a match whose listed status is invalid.
REFRESH_ATTEMPTS = 2
