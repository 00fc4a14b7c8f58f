"""Strength ratings against an exact solver, and the laws of ratings and of the table's history."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from league_fixture import league
from leaguelake.operators import history, marts, ratings

COLUMNS = "season_id long, team_id long, opponent_id long, win int, draw int, loss int"


def made_up_results(seed=1):
    """Both sides' rows of matches made up for the test: a round robin, a chain of teams that each met
    only their neighbours, many repeats of one pairing, a match without a winner, and a team that
    plays itself."""
    rng = random.Random(seed)
    matches = [(1, a, b, rng.choice("WDL")) for a in range(12) for b in range(12) if a != b]
    matches += [(2, a, a + 1, rng.choice("WL")) for a in range(60)]
    matches += [(3, 1, 2, "W")] * 400 + [(3, 2, 3, "D"), (3, 3, 1, "?"), (3, 4, 4, "D")]
    flags = {"W": (1, 0, 0), "D": (0, 1, 0), "L": (0, 0, 1), "?": (0, 0, 0)}
    return [row for s, a, b, r in matches for row in ((s, a, b, *flags[r]), (s, b, a, *flags[r][::-1]))]


def exact(rows):
    found = {}
    for season in {r[0] for r in rows}:
        known = [r for r in rows if r[0] == season and sum(r[3:]) and r[1] != r[2]]
        teams = sorted({r[1] for r in known})
        left, right = 2 * np.eye(len(teams)), np.ones(len(teams))
        for _, team, opponent, win, _, loss in known:
            i, j = teams.index(team), teams.index(opponent)
            left[i, i] += 1
            left[i, j] -= 1
            right[i] += (win - loss) / 2
        for team, rating in zip(teams, np.linalg.solve(left, right)):
            found[season, team] = (sum(r[1] == team for r in known), rating)
    return found


def rated(spark, rows):
    found = ratings.strength_ratings(spark.createDataFrame(rows, COLUMNS)).collect()
    return {(r.season_id, r.team_id): (r.matches, r.rating) for r in found}


def test_ratings_solve_their_equations(spark):
    rows = made_up_results()
    found, wanted = rated(spark, rows), exact(rows)
    assert found.keys() == wanted.keys()
    for key, (matches, rating) in wanted.items():
        assert found[key][0] == matches and found[key][1] == pytest.approx(rating, abs=1e-6)
    for season in (1, 2, 3):
        assert np.mean([rating for (s, _), (_, rating) in found.items() if s == season]) == pytest.approx(0.5, abs=1e-6)


def test_turned_results_turn_ratings(spark):
    rows = made_up_results(2)
    found = rated(spark, rows)
    for key, (_, rating) in rated(spark, [(*r[:3], *r[:2:-1]) for r in rows]).items():
        assert rating == pytest.approx(1 - found[key][1], abs=1e-6)


def test_no_results_give_no_ratings(spark):
    assert rated(spark, []) == {}


def test_the_last_day_of_the_history_is_the_final_table(spark):
    tables = league(spark)
    days = history.standings_history(tables).cache()
    last = days.groupBy("season_id").agg(F.max("match_date").alias("match_date"))
    final = marts.team_standings(tables)
    shared = [c for c in days.columns if c in final.columns]
    assert sorted(days.join(last, ["season_id", "match_date"]).select(shared).collect()) == sorted(final.select(shared).collect())
    first = [(r.position, r.team_name, r.played, r.points) for r in days.where("season_id = 10").orderBy("match_date", "position").limit(4).collect()]
    assert first == [(1, "Ash", 1, 3), (2, "Cedar", 0, 0), (3, "Dune", 0, 0), (4, "Birch", 1, 0)]
    played = {}
    for r in days.orderBy("match_date").collect():
        assert r.played >= played.get((r.season_id, r.team_id), 0)
        played[r.season_id, r.team_id] = r.played


def test_seasons_of_ordinary_size_are_solved_without_steps(spark, monkeypatch):
    monkeypatch.setattr(ratings, "_next_step", None)
    rows = made_up_results()
    assert rated(spark, rows).keys() == exact(rows).keys()


def test_larger_seasons_are_solved_in_steps(spark):
    rows = made_up_results()
    wanted = exact(rows)
    found = {(r.season_id, r.team_id): r.rating for r in ratings.strength_ratings(spark.createDataFrame(rows, COLUMNS), direct_teams=11).collect()}
    assert found.keys() == wanted.keys()
    for key, (_, rating) in wanted.items():
        assert found[key] == pytest.approx(rating, abs=1e-6)


def test_the_history_is_not_joined_by_day(spark):
    """There are as many rows as days and teams; a join by day would shuffle them all once more."""
    plan = history.standings_history(league(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "match_date" in line]
