"""Chances of home win, draw and away win, learned from earlier results.

Each team has its own record at home and its own away. A record counts as much as it has matches; the
shares of all matches stand in for the rest, as if every team had played `weight` average matches
before its first. The chance of an outcome is its overall share, times how much more often than usual
the home team and its opponent see it. The weight comes from the data: the earlier part of the results
forecasts the later part, and the weight that does so best is kept. Where teams differ by luck alone,
a large weight wins and forecasts fall back to the overall shares.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import is_finished
from ..schemas import WINNERS
from ..session import materialize

WEIGHTS = (3, 10, 30, 100, 300, 1_000, 10_000, 1_000_000)
#: Share of the learning time whose results are forecast to choose the weight.
TRIAL_SHARE = 0.2
HORIZON_DAYS = 30
_MICROS_PER_DAY = 86_400_000_000
OUTCOMES = dict(zip(("home_win", "away_win", "draw"), WINNERS))


def decided(matches: DataFrame) -> DataFrame:
    """utc_date (microseconds), both teams and winner of finished matches with a known winner."""
    return matches.where(is_finished("status") & F.col("winner").isin(*WINNERS)).select(
        F.unix_micros("utc_date").alias("at"), "home_team_id", "away_team_id", "winner"
    )


@dataclass(frozen=True)
class OutcomeModel:
    """Overall shares by outcome, and each team's counts of outcomes at home and away."""

    shares: dict[str, float]
    home: DataFrame
    away: DataFrame

    def chances(self, weight: int) -> dict[str, Column]:
        """The chance of each outcome for rows of `with_records`."""
        raw = {}
        for name, share in self.shares.items():
            raw[name] = F.lit(share)
            for side in ("home", "away"):
                total = sum(F.col(f"{side}_{other}") for other in self.shares)
                raw[name] *= (F.col(f"{side}_{name}") / share + weight) / (total + weight)
        return {name: value / sum(raw.values()) for name, value in raw.items()}

    def with_records(self, matches: DataFrame) -> DataFrame:
        """Adds the records of both teams, with zeros for teams not seen before."""
        counts = [f"{side}_{name}" for side in ("home", "away") for name in self.shares]
        joined = matches.join(self.home, "home_team_id", "left").join(self.away, "away_team_id", "left")
        return joined.withColumns({c: F.coalesce(c, F.lit(0)) for c in counts})


def learn(results: DataFrame) -> OutcomeModel:
    """The model of `decided` rows. Every outcome counts once more than it was seen."""
    count = {name: F.count_if(F.col("winner") == winner) for name, winner in OUTCOMES.items()}
    total = results.agg(*(c.alias(name) for name, c in count.items())).first().asDict()
    shares = {name: (n + 1) / (sum(total.values()) + 3) for name, n in total.items()}
    record = lambda side: materialize(results.groupBy(f"{side}_team_id").agg(*(c.alias(f"{side}_{name}") for name, c in count.items())), reliable=True)
    return OutcomeModel(shares, record("home"), record("away"))


def best_weight(results: DataFrame, split: int) -> int:
    """The weight with which results before `split` forecast the others best (least mean of the
    negative logarithm of the chance given to what happened). The largest if there are none."""
    model = learn(results.where(F.col("at") < split))
    trial = model.with_records(results.where(F.col("at") >= split))
    losses = []
    for weight in WEIGHTS:
        chances = model.chances(weight)
        happened = F.coalesce(*(F.when(F.col("winner") == winner, chances[name]) for name, winner in OUTCOMES.items()))
        losses.append(F.avg(-F.log(happened)))
    found = trial.agg(*losses).first()
    return WEIGHTS[-1] if found[0] is None else min(zip(found, WEIGHTS))[1]


def match_forecasts(matches: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """match_id, home_win, draw and away_win (together 1) of every id with a kickoff from `cutoff` on,
    whatever its status. Only results before the cutoff are learned from; by default that is 30 days
    before the latest result. If rows of an id name different teams, the earliest row counts."""
    results = decided(matches)
    first, last = results.agg(F.min("at"), F.max("at")).first()
    if cutoff is not None:
        limit = F.unix_micros(F.lit(cutoff).cast("timestamp"))
        limit = matches.sparkSession.range(1).select(limit).first()[0]
    else:
        limit = (last or 0) - HORIZON_DAYS * _MICROS_PER_DAY
    known = materialize(results.where(F.col("at") < limit), reliable=True)
    weight = best_weight(known, limit - int(TRIAL_SHARE * max(0, limit - (first or limit))))
    model = learn(known)

    order = F.struct("utc_date", "home_team_id", "away_team_id")
    coming = matches.where(F.unix_micros("utc_date") >= limit).groupBy(F.col("id").alias("match_id")).agg(F.min(order).alias("row"))
    coming = model.with_records(coming.select("match_id", "row.home_team_id", "row.away_team_id"))
    chances = model.chances(weight)
    return coming.select("match_id", *(chances[name].alias(name) for name in ("home_win", "draw", "away_win")))
