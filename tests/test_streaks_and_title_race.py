"""Runs of results, and title chances against an enumeration of every way a small season can end."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import product

import pytest

from leaguelake.operators.streaks import result_streaks
from leaguelake.operators.title_race import title_chances
from leaguelake.schemas import MATCHES

START = dt.datetime(2025, 8, 1, 15, tzinfo=dt.timezone.utc)


def played(match_id, day, home, away, winner, status="FINISHED", season=10):
    return (match_id, season, START + dt.timedelta(days=day), 1, home, away, status, None, None, winner)


def test_streaks_take_the_earliest_of_the_longest_runs(spark):
    rows = [
        played(1, 0, 1, 2, "HOME_TEAM"), played(2, 1, 2, 1, "DRAW"), played(3, 2, 1, 2, "HOME_TEAM"),
        played(4, 3, 2, 1, "HOME_TEAM"), played(4, 3, 2, 1, "HOME_TEAM"),
        # None of these extends or ends a run.
        played(5, 1, 1, 2, None), played(6, 1, 1, 2, "AWAY_TEAM", status="AWARDED"), played(7, 1, 1, 1, "HOME_TEAM"), played(8, 1, None, 1, "DRAW"),
    ]
    found = {(r.team_id, r.streak): (r.length, (r.first_match - r.last_match).days) for r in result_streaks(spark.createDataFrame(rows, MATCHES)).collect()}
    assert found == {
        (1, "winning"): (1, 0), (1, "unbeaten"): (3, -2), (1, "winless"): (1, 0), (1, "losing"): (1, 0),
        (2, "winning"): (1, 0), (2, "unbeaten"): (1, 0), (2, "winless"): (3, -2), (2, "losing"): (1, 0),
    }
    first = result_streaks(spark.createDataFrame(rows, MATCHES)).where("team_id = 1 AND streak = 'winning'").first()
    assert first.first_match.day == 1
    assert result_streaks(spark.createDataFrame([], MATCHES)).count() == 0


def enumerate_season(results, waiting):
    """Expected points and title chance of each team, over all outcomes of the open matches."""
    totals = {w: 1 + sum(r[2] == w for r in results) for w in "HDA"}
    record = defaultdict(lambda: [1, 1])
    points = defaultdict(int)
    for home, away, winner in results:
        for team, won in ((home, "H"), (away, "A")):
            points[team] += 1 if winner == "D" else 3 * (winner == won)
            if winner != "D":
                record[team][winner != won] += 1
    strength = lambda team: record[team][0] / record[team][1]
    teams = {t for row in [*results, *waiting] for t in row[:2]}
    expected, titles = dict.fromkeys(teams, 0.0), dict.fromkeys(teams, 0.0)
    for outcomes in product("HDA", repeat=len(waiting)):
        chance, final = 1.0, {t: points[t] for t in teams}
        for (home, away), outcome in zip(waiting, outcomes):
            draw = totals["D"] / sum(totals.values())
            ahead, behind = totals["H"] * strength(home), totals["A"] * strength(away)
            chance *= {"D": draw, "H": (1 - draw) * ahead / (ahead + behind), "A": (1 - draw) * behind / (ahead + behind)}[outcome]
            final[home] += {"H": 3, "D": 1, "A": 0}[outcome]
            final[away] += {"A": 3, "D": 1, "H": 0}[outcome]
        champions = [t for t in teams if final[t] == max(final.values())]
        for t in teams:
            expected[t] += chance * final[t]
            titles[t] += chance * (t in champions) / len(champions)
    return expected, titles


def test_title_chances_match_an_enumeration(spark):
    results = [(1, 2, "H"), (3, 4, "D"), (1, 3, "A"), (2, 4, "H"), (4, 1, "A"), (5, 1, "A"), (3, 5, "H"), (2, 5, "H")]
    waiting = [(2, 1), (4, 3), (3, 1), (2, 3), (1, 4), (4, 2)]
    winner = {"H": "HOME_TEAM", "D": "DRAW", "A": "AWAY_TEAM"}
    rows = [played(i, i, home, away, winner[w]) for i, (home, away, w) in enumerate(results)]
    rows += [played(100 + i, 50 + i, home, away, None, status="TIMED") for i, (home, away) in enumerate(waiting)]
    rows += [rows[0], rows[-1]]  # repeats count once
    rows += [
        played(0, 60, 1, 2, None, status="TIMED"),  # an older state of a finished match
        played(200, 60, 1, 2, None, status="CANCELLED"), played(201, 60, 1, 1, None, status="TIMED"),
        played(202, 60, 1, 2, None, status="TIMED", season=None), played(203, 60, 1, 2, None, status="later"),
        played(300, 0, 6, 7, "DRAW", season=11),  # nothing left to play
        played(400, 0, 8, 9, None, status="POSTPONED", season=12),  # nothing played yet
    ]
    found = {(r.season_id, r.team_id): r for r in title_chances(spark.createDataFrame(rows, MATCHES)).collect()}
    assert set(found) == {(10, t) for t in range(1, 6)} | {(12, 8), (12, 9)}
    for season, expected, titles in ((10, *enumerate_season(results, waiting)), (12, *enumerate_season([], [(8, 9)]))):
        for team in expected:
            row = found[season, team]
            assert row.expected_points == pytest.approx(expected[team])
            assert row.title_chance == pytest.approx(titles[team], abs=0.03)
        assert sum(found[season, t].title_chance for t in expected) == pytest.approx(1)
    assert (found[10, 5].open_matches, found[10, 5].title_chance) == (0, 0)
    assert title_chances(spark.createDataFrame([], MATCHES)).count() == 0


def test_large_seasons_are_played_out_like_others(spark, monkeypatch):
    rows = [played(i, i, i % 5, (i + 1) % 5, "HOME_TEAM", season=i % 2) for i in range(10)]
    rows += [played(100 + i, 50 + i, i % 5, (i + 2) % 5, None, status="TIMED", season=i % 2) for i in range(10)]
    chances = lambda: {(r.season_id, r.team_id): r.title_chance for r in title_chances(spark.createDataFrame(rows, MATCHES)).collect()}
    by_season = chances()
    monkeypatch.setattr("leaguelake.operators.title_race.SEASON_TEAMS", 0)
    assert by_season == pytest.approx(chances())
    assert len(by_season) == 10
