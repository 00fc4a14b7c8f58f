"""Title chances: every unfinished season is played out thousands of times.

A season of ordinary size is played out by one task, so that no play-out leaves it. Of seasons with more
contenders, the open matches are dealt to all tasks: each adds up the points that its matches bring a team in
every play-out, and holds the totals of one team at a time. The random numbers of a match follow from its key: both teams meet the same outcome, and a repeated task
gives the same points.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FINISHED, MATCH_STATUSES, POINTS_DRAW, POINTS_WIN, WINNERS
from ..session import materialize

#: A chance of one half is off by more than 0.03 in one of ten million cases.
PLAYOUTS = 8192
#: Contenders of a season that one task plays out; their points fill 16 MB.
SEASON_TEAMS = 500
#: Play-outs that one row holds.
BLOCK = 1024
SETTLED = (FINISHED, "CANCELLED", "AWARDED")
_TEAM = ["season_id", "team_id"]
_MATCH = ["id", "season_id", "home_team_id", "away_team_id"]


def results_and_open_matches(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct results (with their winner) and the distinct matches still to be played. Rows without
    a season or with one team on both sides count for neither."""
    valid = matches.where(F.col("season_id").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))
    results = valid.where((F.col("status") == FINISHED) & F.col("winner").isin(*WINNERS)).select(*_MATCH, "winner").distinct()
    waiting = valid.where(F.col("status").isin(*(s for s in MATCH_STATUSES if s not in SETTLED))).select(*_MATCH).distinct()
    settled = valid.where(F.col("status").isin(*SETTLED)).select("id").distinct()
    return results, waiting.join(settled, "id", "left_anti")


def _records(results: DataFrame) -> DataFrame:
    """Wins, draws and losses per season and team."""
    side = lambda team, won: F.struct(
        F.col(team).alias("team_id"), (F.col("winner") == won).alias("win"), (F.col("winner") == "DRAW").alias("draw")
    )
    sides = results.select("season_id", F.inline(F.array(side("home_team_id", "HOME_TEAM"), side("away_team_id", "AWAY_TEAM"))))
    return sides.groupBy(*_TEAM).agg(
        F.count_if("win").alias("wins"), F.count_if("draw").alias("draws"), F.count_if(~F.col("win") & ~F.col("draw")).alias("losses")
    )


def outcome_chances(results: DataFrame, waiting: DataFrame, records: DataFrame) -> DataFrame:
    """home_chance and draw_chance of every open match: a draw by the share of draws in its season, the
    rest by the season's home and away wins and by what each team won and lost there."""
    won = lambda winner, name: F.count_if(F.col("winner") == winner).alias(name)
    seasons = results.groupBy("season_id").agg(won("HOME_TEAM", "home"), won("DRAW", "drawn"), won("AWAY_TEAM", "away"))
    strength = lambda side: records.select(
        "season_id", F.col("team_id").alias(f"{side}_team_id"), ((F.col("wins") + 1) / (F.col("losses") + 1)).alias(f"{side}_strength")
    )
    known = waiting.join(seasons, "season_id", "left")
    for side in ("home", "away"):
        known = known.join(strength(side), ["season_id", f"{side}_team_id"], "left")
    known = known.na.fill(0, ["home", "drawn", "away"]).na.fill(1.0, ["home_strength", "away_strength"])
    draw = (F.col("drawn") + 1) / (F.col("home") + F.col("drawn") + F.col("away") + 3)
    home, away = (F.col("home") + 1) * F.col("home_strength"), (F.col("away") + 1) * F.col("away_strength")
    return known.select(*_MATCH, ((1 - draw) * home / (home + away)).alias("home_chance"), draw.alias("draw_chance"))


def _groups(batches: Iterable[pd.DataFrame], *keys: str) -> Iterator[tuple[tuple, Iterator]]:
    """Rows of sorted batches, grouped by `keys` without holding a group."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    return groupby(rows, key=lambda row: tuple(getattr(row, key) for key in keys))


def _points(rows: Iterable) -> np.ndarray:
    """Points of a team in every play-out: those it has, and those its matches bring."""
    total = np.zeros(PLAYOUTS, np.int32)
    for row in rows:
        total += row.points
        if row.win_to > row.win_from or row.draw_to > row.draw_from:
            drawn = np.random.Generator(np.random.Philox(key=row.match & (2**64 - 1))).random(PLAYOUTS)
            total += POINTS_WIN * ((row.win_from <= drawn) & (drawn < row.win_to)).astype(np.int32)
            total += POINTS_DRAW * ((row.draw_from <= drawn) & (drawn < row.draw_to)).astype(np.int32)
    return total


def _play_seasons(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """title_chance of every team, from all rows of its season; level teams share a title."""
    for (season,), rows in _groups(batches, "season_id"):
        played = {team: _points(own) for team, own in groupby(rows, key=lambda row: row.team_id)}
        points = np.stack(list(played.values()))
        first = points == points.max(axis=0)
        yield pd.DataFrame({"season_id": season, "team_id": list(played), "title_chance": (first / first.sum(axis=0)).sum(axis=1) / PLAYOUTS})


def _play(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Points of each team in every play-out, in blocks."""
    for (season, team), rows in _groups(batches, *_TEAM):
        parts = _points(rows).reshape(-1, BLOCK)
        yield pd.DataFrame({"season_id": season, "team_id": team, "block": range(len(parts)), "points": [p.tobytes() for p in parts]})


def _add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up what several tasks found for the same team."""
    for (season, block, team), rows in _groups(batches, "season_id", "block", "team_id"):
        total = sum(np.frombuffer(row.points, np.int32) for row in rows)
        yield pd.DataFrame({"season_id": [season], "team_id": [team], "block": [block], "points": [total.astype(np.int32).tobytes()]})


def _lead(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The most points in every play-out, and how many teams have them."""
    for (season, block), rows in _groups(batches, "season_id", "block"):
        most, level = np.full(BLOCK, -1, np.int32), np.zeros(BLOCK, np.int32)
        for row in rows:
            points, teams = np.frombuffer(row.most, np.int32), np.frombuffer(row.level, np.int32) if row.level else 1
            level = np.where(points > most, teams, level + np.where(points == most, teams, 0))
            most = np.maximum(points, most)
        yield pd.DataFrame({"season_id": [season], "block": [block], "most": [most.tobytes()], "level": [level.astype(np.int32).tobytes()]})


def _titles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Titles that each team wins in a block of play-outs; level teams share one."""
    for batch in batches:
        share = lambda row: float(np.sum((np.frombuffer(row.points, np.int32) == np.frombuffer(row.most, np.int32)) / np.frombuffer(row.level, np.int32)))
        yield batch[_TEAM].assign(titles=[share(row) for row in batch.itertuples(index=False)])


def _play_out(contenders: DataFrame, chances: DataFrame) -> DataFrame:
    """title_chance of every contender."""
    home, level = F.col("home_chance"), F.col("home_chance") + F.col("draw_chance")
    side = lambda team, low, high: F.struct(F.col(team).alias("team_id"), low.alias("win_from"), high.alias("win_to"))
    sides = chances.select(
        "season_id", F.xxhash64(*_MATCH).alias("match"), home.alias("draw_from"), level.alias("draw_to"),
        F.inline(F.array(side("home_team_id", F.lit(0.0), home), side("away_team_id", level, F.lit(1.0)))),
    ).withColumn("points", F.lit(0).cast("long"))
    none = F.lit(0.0)
    earned = contenders.select(
        "season_id", F.lit(0).cast("long").alias("match"), none.alias("draw_from"), none.alias("draw_to"), "team_id",
        none.alias("win_from"), none.alias("win_to"), "points",
    )
    rows = earned.unionByName(sides.join(contenders.select(*_TEAM), _TEAM, "left_semi"))
    large = materialize(contenders.groupBy("season_id").count().where(F.col("count") > SEASON_TEAMS).select("season_id"), reliable=True)
    whole = rows.join(large, "season_id", "left_anti").repartition("season_id").sortWithinPartitions(*_TEAM, "match")
    chances = whole.mapInPandas(_play_seasons, "season_id bigint, team_id bigint, title_chance double")
    if large.isEmpty():
        return chances
    return chances.unionByName(_play_out_large(rows.join(large, "season_id", "left_semi")))


def _play_out_large(rows: DataFrame) -> DataFrame:
    """title_chance of every contender in seasons that no task could hold."""
    points = "season_id bigint, team_id bigint, block int, points binary"
    parts = rows.orderBy(*_TEAM, "match").mapInPandas(_play, points)
    by_team = ["season_id", "block", "team_id"]
    totals = materialize(parts.repartition(*by_team).sortWithinPartitions(*by_team).mapInPandas(_add, points), reliable=True)

    by_block, leads = ["season_id", "block"], "season_id bigint, block int, most binary, level binary"
    found = totals.select(*by_block, F.col("points").alias("most"), F.lit(None).cast("binary").alias("level"))
    found = found.sortWithinPartitions(*by_block).mapInPandas(_lead, leads)
    found = found.repartition(*by_block).sortWithinPartitions(*by_block).mapInPandas(_lead, leads)
    titles = totals.join(found, by_block).mapInPandas(_titles, "season_id bigint, team_id bigint, titles double")
    return titles.groupBy(*_TEAM).agg((F.sum("titles") / PLAYOUTS).alias("title_chance"))


def title_chances(matches: DataFrame) -> DataFrame:
    """Points, open matches, expected final points and title chance of every team in a season with open
    matches. Level teams share a title, so the chances of a season total 1."""
    results, waiting = results_and_open_matches(matches)
    waiting = materialize(waiting, reliable=True)
    results = materialize(results.join(waiting.select("season_id").distinct(), "season_id", "left_semi"), reliable=True)
    records = materialize(_records(results), reliable=True)
    chances = materialize(outcome_chances(results, waiting, records), reliable=True)

    drawn, home = F.col("draw_chance"), F.col("home_chance")
    side = lambda team, win: F.struct(F.col(team).alias("team_id"), (POINTS_WIN * win + POINTS_DRAW * drawn).alias("gain"))
    gains = chances.select("season_id", F.inline(F.array(side("home_team_id", home), side("away_team_id", 1 - drawn - home))))
    gains = gains.groupBy(*_TEAM).agg(F.count(F.lit(1)).alias("open_matches"), F.sum("gain").alias("gain"))
    earned = records.select(*_TEAM, (POINTS_WIN * F.col("wins") + POINTS_DRAW * F.col("draws")).alias("points"))
    teams = earned.join(gains, _TEAM, "full").na.fill(0)
    teams = materialize(teams, reliable=True)

    # Who cannot reach the points that another team already has is out of the race.
    best = teams.groupBy("season_id").agg(F.max("points").alias("best"))
    contenders = teams.join(best, "season_id").where(F.col("points") + POINTS_WIN * F.col("open_matches") >= F.col("best"))
    chance = _play_out(contenders.select(*_TEAM, "points"), chances)
    return teams.join(chance, _TEAM, "left").select(
        *_TEAM, "points", "open_matches", (F.col("points") + F.col("gain")).alias("expected_points"),
        F.coalesce("title_chance", F.lit(0.0)).alias("title_chance"),
    )
