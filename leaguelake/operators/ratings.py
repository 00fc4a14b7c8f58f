"""Strength ratings: results weighed by the strength of the opponents met.

Within a season, (2 + matches) * rating = 1 + (wins - losses) / 2 + the sum of the opponents' ratings,
once for each match. A season of ordinary size is solved at once in a task. The equations of larger ones
are spread over all tasks: they are symmetric and positive definite, so conjugate gradients solve them.
These seasons advance together, each with step lengths of its own, and a step is a join of the pairings
with the teams and a few sums.

No eigenvalue of the equations is below 2. Half the length of what they leave over is therefore a bound
on the error of every rating, and says when to stop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Largest error of a rating at which the solver stops.
TOLERANCE = 1e-7
#: Most teams of a season that one task solves.
DIRECT_TEAMS = 500
_TEAM = ["season_id", "team_id"]


def pairings(results: DataFrame) -> DataFrame:
    """For each season, team and opponent: met (matches with a known result) and ahead (wins minus
    losses). Repeated rows count each time; matches of a team against itself do not."""
    known = (F.col("win") + F.col("draw") + F.col("loss") == 1) & (F.col("team_id") != F.col("opponent_id"))
    return results.where(known).groupBy(*_TEAM, "opponent_id").agg(
        F.count(F.lit(1)).alias("met"), F.sum(F.col("win") - F.col("loss")).alias("ahead")
    )


def _next_step(teams: DataFrame, pairs: DataFrame) -> DataFrame:
    """One step of conjugate gradients: each season moves along `way` to the lowest point there."""
    opponents = teams.select("season_id", F.col("team_id").alias("opponent_id"), "way")
    across = pairs.join(opponents, ["season_id", "opponent_id"]).groupBy(*_TEAM).agg(F.sum(F.col("met") * F.col("way")).alias("across"))
    changed = teams.join(across, _TEAM).withColumn("change", (2 + F.col("matches")) * F.col("way") - F.col("across"))
    product = lambda a, b: F.sum(F.col(a) * F.col(b))
    sums = changed.groupBy("season_id").agg(
        product("left_over", "left_over").alias("before"), product("way", "change").alias("slope"),
        product("left_over", "change").alias("mixed"), product("change", "change").alias("square"),
    )
    length = F.coalesce(F.try_divide("before", "slope"), F.lit(0.0))
    after = F.greatest(F.col("before") - 2 * length * F.col("mixed") + length * length * F.col("square"), F.lit(0.0))
    steps = sums.select("season_id", length.alias("length"), F.coalesce(F.try_divide(after, F.col("before")), F.lit(0.0)).alias("turn"))
    left_over = F.col("left_over") - F.col("length") * F.col("change")
    return changed.join(steps, "season_id").select(
        *_TEAM, "matches",
        (F.col("rating") + F.col("length") * F.col("way")).alias("rating"),
        left_over.alias("left_over"),
        (left_over + F.col("turn") * F.col("way")).alias("way"),
    )


def _largest_error(teams: DataFrame) -> float:
    squares = teams.groupBy("season_id").agg(F.sum(F.col("left_over") * F.col("left_over")).alias("square"))
    return (squares.agg(F.max("square")).first()[0] or 0.0) ** 0.5 / 2


def _solve(pairs: pd.DataFrame) -> pd.DataFrame:
    """The ratings of one season."""
    teams, team = np.unique(pairs["team_id"], return_inverse=True)
    matches = np.bincount(team, pairs["met"])
    equations = np.diag(2 + matches)
    np.subtract.at(equations, (team, np.searchsorted(teams, pairs["opponent_id"])), pairs["met"])
    rating = np.linalg.solve(equations, 1 + np.bincount(team, pairs["ahead"]) / 2)
    return pd.DataFrame({"season_id": pairs["season_id"].iloc[0], "team_id": teams, "matches": matches.astype(np.int64), "rating": rating})


def strength_ratings(results: DataFrame, tolerance: float = TOLERANCE, direct_teams: int = DIRECT_TEAMS) -> DataFrame:
    """season_id, team_id, matches and rating of every team with a known result in `results`
    (team_match_results rows, which hold each match once for either side). The ratings of a season
    average 0.5."""
    pairs = materialize(pairings(results), reliable=True)
    large = pairs.select(*_TEAM).distinct().groupBy("season_id").count().where(F.col("count") > direct_teams).select("season_id")
    large = materialize(large, reliable=True)
    small = pairs.join(large, "season_id", "left_anti").groupBy("season_id")
    solved = small.applyInPandas(_solve, "season_id bigint, team_id bigint, matches bigint, rating double")
    if large.isEmpty():
        return solved
    pairs = materialize(pairs.join(large, "season_id", "left_semi"), reliable=True)
    half_ahead = F.sum("ahead") / 2
    # Every team starts at 0.5, which leaves half of its wins minus losses over.
    teams = materialize(
        pairs.groupBy(*_TEAM).agg(
            F.sum("met").alias("matches"), F.lit(0.5).alias("rating"), half_ahead.alias("left_over"), half_ahead.alias("way")
        ),
        reliable=True,
    )
    while _largest_error(teams) > tolerance:
        teams = materialize(_next_step(teams, pairs), reliable=True)
    return solved.unionByName(teams.select(*_TEAM, "matches", "rating"))
