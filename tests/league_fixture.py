"""A small hand-worked league (invented for the tests) with its expected results."""

from __future__ import annotations

import datetime as dt

from leaguelake.schemas import COMPETITIONS, MATCHES, SEASON_TEAMS, SEASONS, TEAMS
from leaguelake.sources.tables import LeagueTables


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


COMPETITIONS_ROWS = [(1, "AL", "Alpha"), (2, "BE", "Beta")]
SEASONS_ROWS = [
    (10, 1, dt.date(2025, 8, 1), dt.date(2026, 5, 31), 3),
    (20, 2, dt.date(1999, 8, 1), dt.date(2000, 5, 31), None),
]
TEAMS_ROWS = [(i, n, None, None, None) for i, n in enumerate(["Ash", "Birch", "Cedar", "Dune", "Elm", "Fir", "Gum"], 1)]
SEASON_TEAMS_ROWS = [(10, 1), (10, 2), (10, 3), (10, 4), (20, 5), (20, 6)]
MATCHES_ROWS = [
    (101, 10, _ts("2025-08-15T23:30:00Z"), 1, 1, 2, "FINISHED", 2, 0, "HOME_TEAM"),
    (102, 10, _ts("2025-08-16T15:00:00Z"), 1, 3, 4, "AWARDED", 3, 0, "HOME_TEAM"),
    (103, 10, _ts("2025-08-23T15:00:00Z"), 2, 2, 3, "FINISHED", 1, 1, "DRAW"),
    (104, 10, _ts("2025-08-26T15:00:00Z"), 2, 3, 1, "FINISHED", 0, 3, "AWAY_TEAM"),
    (105, 10, _ts("2025-08-30T15:00:00Z"), 3, 1, 3, "FINISHED", 1, 2, "AWAY_TEAM"),
    (106, 10, _ts("2025-08-31T15:00:00Z"), 3, 4, 2, "EXTRA_TIME", 1, 1, None),
    (107, 10, _ts("2025-09-06T15:00:00Z"), None, 4, 1, "TIMED", None, None, None),
    (201, 20, _ts("1999-08-07T15:00:00Z"), 1, 5, 6, "FINISHED", 1, 1, None),
    (202, 20, _ts("1999-08-14T15:00:00Z"), 2, 6, 5, "FINISHED", None, None, "DRAW"),
    (203, 20, _ts("1999-08-21T15:00:00Z"), 3, 7, 5, "FINISHED", 1, 0, "HOME_TEAM"),
    (204, 20, _ts("1999-08-28T15:00:00Z"), None, 7, 6, "FINISHED", 1, 0, "HOME_TEAM"),
]

# season_id, position, team, played, wins, draws, losses, for, against, difference, points,
# home (played, wins, points, per match), away (played, wins, points, per match)
EXPECTED_STANDINGS = [
    (10, 1, "Ash", 3, 2, 0, 1, 6, 2, 4, 6, (2, 1, 3, "1.50"), (1, 1, 3, "3.00")),
    (10, 2, "Cedar", 3, 1, 1, 1, 3, 5, -2, 4, (1, 0, 0, "0.00"), (2, 1, 4, "2.00")),
    (10, 3, "Birch", 2, 0, 1, 1, 1, 3, -2, 1, (1, 0, 1, "1.00"), (1, 0, 0, "0.00")),
    (10, 4, "Dune", 0, 0, 0, 0, 0, 0, 0, 0, (0, 0, 0, None), (0, 0, 0, None)),
    (20, 1, "Elm", 3, 0, 1, 1, 1, 2, -1, 1, (1, 0, 0, "0.00"), (2, 0, 1, "0.50")),
    (20, 2, "Fir", 3, 0, 1, 1, 1, 2, -1, 1, (1, 0, 1, "1.00"), (2, 0, 0, "0.00")),
]


def league(spark, matches_rows=None, teams_rows=None) -> LeagueTables:
    return LeagueTables(
        competitions=spark.createDataFrame(COMPETITIONS_ROWS, COMPETITIONS),
        seasons=spark.createDataFrame(SEASONS_ROWS, SEASONS),
        teams=spark.createDataFrame(teams_rows or TEAMS_ROWS, TEAMS),
        season_teams=spark.createDataFrame(SEASON_TEAMS_ROWS, SEASON_TEAMS),
        matches=spark.createDataFrame(matches_rows or MATCHES_ROWS, MATCHES),
    )
