"""Ad hoc reports over the stored tables: finished matches only, all seasons pooled.

Each report first aggregates the large `matches` table by the key it joins on (season or
team id) and only then joins the small dimensions. Sums and counts distribute over an inner
join, so this equals join-then-aggregate (including repeated dimension rows, which scale the
per-key figures), while the shuffle carries one partial row per key and partition instead of
every match. Groups are per id and name; the output shows the name only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import both_present, is_finished, rounded_ratio, utc_day
from ..sources.tables import LeagueTables


def _finished(matches: DataFrame) -> DataFrame:
    return matches.where(is_finished("status"))


def _per_competition(tables: LeagueTables, per_season: DataFrame) -> DataFrame:
    """Attach competition id and name to per-season partial aggregates (inner joins)."""
    seasons = tables.seasons.select(F.col("id").alias("season_id"), "competition_id")
    competitions = tables.competitions.select(
        F.col("id").alias("competition_id"), F.col("name").alias("competition")
    )
    return per_season.join(seasons, "season_id", "inner").join(
        competitions, "competition_id", "inner"
    )


def _team_multiplicity(teams: DataFrame) -> DataFrame:
    """Groups (team id, name) with the number of identical teams rows behind each."""
    return teams.groupBy("id", "name").agg(F.count(F.lit(1)).alias("copies"))


def top_winning_team(tables: LeagueTables) -> DataFrame:
    """The team with the most wins; ties to the smaller team id, then name by code point."""
    wins = _finished(tables.matches).select(
        F.when(F.col("winner") == "HOME_TEAM", F.col("home_team_id"))
        .when(F.col("winner") == "AWAY_TEAM", F.col("away_team_id"))
        .alias("team_id")
    )
    per_team = wins.where(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("team_wins")
    )
    groups = _team_multiplicity(tables.teams).join(
        per_team, F.col("id") == F.col("team_id"), "inner"
    )
    return groups.select(
        "id", F.col("name").alias("team"), (F.col("team_wins") * F.col("copies")).alias("wins")
    ).orderBy(F.col("wins").desc(), F.col("id").asc(), F.col("team").asc_nulls_last()).limit(
        1
    ).select("team", "wins")


def top_scoring_teams(tables: LeagueTables, top: int = 10) -> DataFrame:
    """Ten teams with the highest goals per finished match, home and away together.

    Each match pairs with its home team and, when different, its away team; a match whose two
    sides are the same team pairs once, with the home goals. Nulls rank above all numbers.
    """
    finished = _finished(tables.matches)
    sides = finished.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("home_team_id").alias("team_id"),
                    F.col("home_goals").alias("goals"),
                    F.lit(True).alias("keep"),
                ),
                F.struct(
                    F.col("away_team_id").alias("team_id"),
                    F.col("away_goals").alias("goals"),
                    (F.col("away_team_id") != F.col("home_team_id")).alias("keep"),
                ),
            )
        )
    ).where(F.col("keep"))
    per_team = sides.groupBy("team_id").agg(
        F.sum("goals").alias("goals"), F.count(F.lit(1)).alias("pairs")
    )
    groups = tables.teams.select("id", "name").distinct().join(
        per_team, F.col("id") == F.col("team_id"), "inner"
    )
    return (
        groups.select(
            "id",
            F.col("name").alias("team"),
            rounded_ratio("goals", "pairs").alias("goals_per_match"),
        )
        .orderBy(
            F.col("goals_per_match").desc_nulls_first(),
            F.col("id").asc(),
            F.col("team").asc_nulls_last(),
        )
        .limit(top)
        .select("team", "goals_per_match")
    )


def average_goals_by_competition(tables: LeagueTables) -> DataFrame:
    """Mean goals per finished match for each competition (matches with both scores)."""
    scored = both_present("home_goals", "away_goals")
    per_season = _finished(tables.matches).groupBy("season_id").agg(
        F.sum(F.when(scored, F.col("home_goals") + F.col("away_goals"))).alias("goals"),
        F.count(F.when(scored, F.lit(1))).alias("scored"),
    )
    per_comp = _per_competition(tables, per_season).groupBy("competition_id", "competition").agg(
        F.sum("goals").alias("goals"), F.sum("scored").alias("scored")
    )
    return (
        per_comp.select(
            "competition_id",
            "competition",
            rounded_ratio("goals", "scored").alias("average_goals"),
        )
        .orderBy(F.col("average_goals").desc_nulls_first(), F.col("competition_id"))
        .select("competition", "average_goals")
    )


def home_record(tables: LeagueTables) -> DataFrame:
    """Finished home matches, home wins and home win percentage per team."""
    per_team = _finished(tables.matches).groupBy("home_team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("winner") == "HOME_TEAM", F.lit(1))).alias("won"),
    )
    groups = _team_multiplicity(tables.teams).join(
        per_team, F.col("id") == F.col("home_team_id"), "inner"
    )
    return (
        groups.select(
            "id",
            F.col("name").alias("team"),
            (F.col("played") * F.col("copies")).alias("home_matches"),
            (F.col("won") * F.col("copies")).alias("home_wins"),
            rounded_ratio("won", "played", 100).alias("home_win_percentage"),
        )
        .orderBy(
            F.col("home_win_percentage").desc_nulls_first(),
            F.col("id"),
            F.col("team").asc_nulls_last(),
        )
        .select("team", "home_matches", "home_wins", "home_win_percentage")
    )


def goals_by_matchday(tables: LeagueTables) -> DataFrame:
    """Total goals per competition and matchday (a null matchday is its own group)."""
    scored = both_present("home_goals", "away_goals")
    per_season = _finished(tables.matches).groupBy("season_id", "matchday").agg(
        F.sum(F.when(scored, F.col("home_goals") + F.col("away_goals"))).alias("goals")
    )
    per_comp = _per_competition(tables, per_season).groupBy(
        "competition_id", "competition", "matchday"
    ).agg(F.sum("goals").cast("long").alias("total_goals"))
    return per_comp.orderBy(
        F.col("total_goals").desc_nulls_first(),
        F.col("competition_id"),
        F.col("matchday").asc_nulls_last(),
    ).select("competition", "matchday", "total_goals")


def scoring_by_weekday(tables: LeagueTables) -> DataFrame:
    """Finished matches and goals per match for each competition and weekday of kickoff in UTC,
    1 for Monday to 7 for Sunday."""
    scored = both_present("home_goals", "away_goals")
    weekday = (F.weekday(utc_day("utc_date")) + 1).alias("weekday")
    per_season = _finished(tables.matches).groupBy("season_id", weekday).agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(F.when(scored, F.col("home_goals") + F.col("away_goals"))).alias("goals"),
        F.count(F.when(scored, F.lit(1))).alias("scored"),
    )
    per_comp = _per_competition(tables, per_season).groupBy(
        "competition_id", "competition", "weekday"
    ).agg(*(F.sum(name).alias(name) for name in ("played", "goals", "scored")))
    return per_comp.select(
        "competition_id",
        "competition",
        "weekday",
        F.col("played").alias("matches"),
        rounded_ratio("goals", "scored").alias("goals_per_match"),
    )


def draw_percentage_by_competition(tables: LeagueTables) -> DataFrame:
    """Share of finished matches whose winner is exactly DRAW, per competition."""
    per_season = _finished(tables.matches).groupBy("season_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("winner") == "DRAW", F.lit(1))).alias("draws"),
    )
    per_comp = _per_competition(tables, per_season).groupBy("competition_id", "competition").agg(
        F.sum("played").alias("played"), F.sum("draws").alias("draws")
    )
    return (
        per_comp.select(
            "competition_id",
            "competition",
            rounded_ratio("draws", "played", 100).alias("draw_percentage"),
        )
        .orderBy(F.col("draw_percentage").desc_nulls_first(), F.col("competition_id"))
        .select("competition", "draw_percentage")
    )


def home_away_goals_by_competition(tables: LeagueTables) -> DataFrame:
    """Home goals against away goals per competition; each side summed on its own."""
    per_season = _finished(tables.matches).groupBy("season_id").agg(
        F.sum("home_goals").alias("home_goals"), F.sum("away_goals").alias("away_goals")
    )
    per_comp = _per_competition(tables, per_season).groupBy("competition_id", "competition").agg(
        F.sum("home_goals").cast("long").alias("home_goals"),
        F.sum("away_goals").cast("long").alias("away_goals"),
    )
    return (
        per_comp.select(
            "competition_id",
            "competition",
            "home_goals",
            "away_goals",
            (F.col("home_goals") - F.col("away_goals")).alias("difference"),
        )
        .orderBy(F.col("difference").desc_nulls_first(), F.col("competition_id"))
        .select("competition", "home_goals", "away_goals", "difference")
    )


def team_form(results: DataFrame, last: int = 5) -> DataFrame:
    """Each team's last `last` finished results per season as a string of W/D/L, oldest first,
    with the points they earned.

    Results are dealt out by match first. They may arrive dealt out by season, and one task would
    then sort all results of the largest season. `row_number() <= last` is planned as a group limit in
    each task before the next shuffle, so a task sends only `last` rows of a team.
    """
    team = ["competition_id", "competition_code", "season_id", "season", "team_id", "team_name"]
    # Newest first; a match in which a team plays itself gives it a HOME and an AWAY row, so
    # the venue breaks that tie.
    newest_first = Window.partitionBy("season_id", "team_id", "team_name").orderBy(
        F.col("match_date").desc(), F.col("match_id").desc(), F.col("venue").asc()
    )
    games = results.select(
        *team, "match_date", "match_id", "venue", "points", F.substring("result", 1, 1).alias("letter")
    ).repartition("season_id", "team_id", "match_id")
    recent = games.withColumn("recency", F.row_number().over(newest_first)).where(F.col("recency") <= last)
    grouped = recent.groupBy(*team).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("recency")).alias("order"), "letter"))).alias("games"),
        F.sum("points").cast("long").alias("form_points"),
    )
    return grouped.select(
        *team,
        F.array_join(F.transform("games", lambda g: g["letter"]), "").alias("form"),
        "form_points",
    )


def head_to_head(results: DataFrame) -> DataFrame:
    """Each team's record against each opponent, over all competitions, seasons and venues.

    A match without a known winner counts as played only. Teams stored under several names take
    the smallest one; a team's matches against itself are left out.
    """
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    return (
        results.where(F.col("team_id") != F.col("opponent_id"))
        .groupBy("team_id", "opponent_id")
        .agg(
            F.min("team_name").alias("team_name"),
            F.min("opponent_name").alias("opponent_name"),
            F.count(F.lit(1)).alias("played"),
            total("win").alias("wins"),
            total("draw").alias("draws"),
            total("loss").alias("losses"),
            total("goals_for").alias("goals_for"),
            total("goals_against").alias("goals_against"),
        )
        .select(
            "team_id", "team_name", "opponent_id", "opponent_name", "played",
            "wins", "draws", "losses", "goals_for", "goals_against",
        )
    )
