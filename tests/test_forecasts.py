"""Match forecasts: quality on results they did not see, and what they may depend on."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leaguelake.operators.forecasts import match_forecasts
from leaguelake.schemas import MATCHES

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def made_up_matches(n=6000, strong=True):
    """Matches of 20 teams, made up for the test; with `strong`, a lower number wins more often."""
    rng, rows = random.Random(7), []
    for i in range(n):
        home, away = rng.sample(range(20), 2)
        edge = (away - home) / 8 if strong else 0
        winner = rng.choices(["HOME_TEAM", "DRAW", "AWAY_TEAM"], [math.exp(edge) * 1.5, 1, math.exp(-edge)])[0]
        rows.append((i, 1, START + dt.timedelta(hours=i), 1, home, away, "FINISHED", None, None, winner))
    return rows


def losses(found, rows):
    """Mean loss of the forecasts, and of the shares of all earlier outcomes."""
    actual = {r[0]: r[9] for r in rows}
    name = {"HOME_TEAM": "home_win", "DRAW": "draw", "AWAY_TEAM": "away_win"}
    before = Counter(r[9] for r in rows if r[0] not in found)
    mine = [-math.log(found[i][name[actual[i]]]) for i in found]
    plain = [-math.log(before[actual[i]] / sum(before.values())) for i in found]
    return sum(mine) / len(mine), sum(plain) / len(plain)


def forecasts(spark, rows, **options):
    found = match_forecasts(spark.createDataFrame(rows, MATCHES).repartition(4), **options).collect()
    return {r.match_id: r.asDict() for r in found}


@pytest.mark.parametrize("strong,most", [(True, 0.93), (False, 1.01)])
def test_forecasts_beat_overall_shares_where_teams_differ(spark, strong, most):
    rows = made_up_matches(strong=strong)
    found = forecasts(spark, rows)
    assert set(found) == set(range(6000 - 24 * 30 - 1, 6000))
    assert all(abs(r["home_win"] + r["draw"] + r["away_win"] - 1) < 1e-9 and min(r["home_win"], r["draw"], r["away_win"]) > 0 for r in found.values())
    mine, plain = losses(found, rows)
    assert mine <= most * plain


def test_later_results_change_nothing(spark):
    rows = made_up_matches(800)
    cutoff = START + dt.timedelta(hours=600)
    turned = [(*r[:7], 3, 0, "DRAW") if r[0] >= 600 else r for r in rows]
    new = [(900, 1, cutoff, None, 77, 78, "TIMED", None, None, None), (900, 1, cutoff, None, 77, 78, "TIMED", None, None, None)]
    first, second = (forecasts(spark, part + new, cutoff=cutoff) for part in (rows, turned))
    assert first == second and set(first) == {*range(600, 800), 900}


def test_stored_matches_are_forecast_at_least_as_well_as_by_shares(spark, data_root):
    from leaguelake.plans import folder as queries

    folder = str(data_root / "sf0.1")
    matches = queries.read_folder(spark, folder).matches
    found = queries.match_forecasts(spark, folder).cache()
    decided = matches.where("status = 'FINISHED' and winner in ('HOME_TEAM', 'DRAW', 'AWAY_TEAM')")
    cutoff = decided.agg(F.max("utc_date") - F.expr("interval 30 days")).first()[0]
    learned = decided.where(F.col("utc_date") < cutoff)
    total = learned.count()
    shares = {r.winner: r["count"] / total for r in learned.groupBy("winner").count().collect()}
    outcomes = decided.groupBy(F.col("id").alias("match_id")).agg(F.min("winner").alias("winner"), F.max("winner").alias("other")).where("winner = other")
    given = F.when(F.col("winner") == "HOME_TEAM", F.col("home_win")).when(F.col("winner") == "DRAW", F.col("draw")).otherwise(F.col("away_win"))
    plain = F.coalesce(*(F.when(F.col("winner") == winner, F.lit(share)) for winner, share in shares.items()))
    r = found.join(outcomes, "match_id").agg(F.count("*"), F.avg(-F.log(given)), F.avg(-F.log(plain))).first()
    assert r[0] >= 1000 and r[1] <= 1.02 * r[2]
    assert found.count() == matches.where(F.col("utc_date") >= cutoff).select("id").distinct().count()
