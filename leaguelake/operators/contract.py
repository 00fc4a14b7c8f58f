"""Write-time contract: every incoming record of a landed run checked against the rules of the
stored tables before anything is merged.

A broken rule fails the record's competition as a whole (see gate.gated_load). Rules that
need other rows (unknown parents, taken unique keys) compare against the stored tables plus
the run's own incoming rows. Each check is an anti or semi join against a de-duplicated key
set, so the stored tables are read as narrow key columns only.

Several runs can be checked at once. A record then also meets what earlier runs loaded: their records
carry the run that loaded them, and a stored record holds its keys until a run replaces it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import WINNERS
from ..sources.tables import LeagueTables

VIOLATION_COLUMNS = ("batch_id", "competition_code", "table_name", "record_id", "rule")


@dataclass(frozen=True)
class IncomingRecords:
    """Normalized records of landed runs, before repeats are removed."""

    competitions: DataFrame  # normalize_competitions
    seasons: DataFrame  # normalize_seasons
    teams: DataFrame  # normalize_teams
    season_teams: DataFrame  # normalize_season_teams
    matches: DataFrame  # normalize_matches plus loaded refresh records


def _rows(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per record and broken rule (a rule whose outcome is null passes)."""
    checks = F.array(
        *[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules]
    )
    return (
        df.select("batch_id", "competition_code", F.col("id").alias("record_id"), F.explode(checks).alias("rule"))
        .where(F.col("rule").isNotNull())
        .select("batch_id", "competition_code", F.lit(table).alias("table_name"), "record_id", "rule")
    )


def _too_long(limits: dict[str, int]) -> Column:
    out = F.lit(False)
    for column, limit in limits.items():
        out = out | F.coalesce(F.char_length(column) > limit, F.lit(False))
    return out


def row_violations(incoming: IncomingRecords) -> DataFrame:
    """Records that break a rule by themselves."""
    comps, seasons, teams, matches = (
        incoming.competitions,
        incoming.seasons,
        incoming.teams,
        incoming.matches,
    )
    competition_rows = _rows(comps, "competitions", [("too_long", _too_long({"code": 10, "name": 100}))])
    season_rows = _rows(
        seasons,
        "seasons",
        [
            ("end_before_start", F.col("end_date") < F.col("start_date")),
            ("matchday", F.col("current_matchday") <= 0),
        ],
    )
    team_rows = _rows(
        teams, "teams", [("too_long", _too_long({"name": 150, "short_name": 100, "tla": 10}))]
    )
    match_rows = _rows(
        matches,
        "matches",
        [
            ("matchday", F.col("matchday") <= 0),
            ("negative_goals", (F.col("home_goals") < 0) | (F.col("away_goals") < 0)),
            ("same_team", F.col("home_team_id") == F.col("away_team_id")),
            ("bad_winner", F.col("winner").isNotNull() & ~F.col("winner").isin(list(WINNERS))),
            ("too_long", _too_long({"status": 30, "winner": 20})),
        ],
    )

    return competition_rows.unionByName(season_rows).unionByName(team_rows).unionByName(match_rows).select(*VIOLATION_COLUMNS)


def missing_parents(incoming: IncomingRecords, stored: LeagueTables) -> DataFrame:
    """Seasons and teams that matches name but that are neither stored nor part of the same run, one row
    per match record and parent: `rule` says which table lacks `parent_id`."""
    seasons, teams, matches = incoming.seasons, incoming.teams, incoming.matches
    record = ["response_id", "position"]
    found = [*record, "batch_id", "competition_code", F.col("id").alias("record_id")]

    # unknown_season: neither stored nor incoming in the same run.
    m = matches.select(*record, "batch_id", "competition_code", "id", "season_id", "home_team_id", "away_team_id")
    stored_seasons = stored.seasons.select(F.col("id").alias("season_id")).distinct()
    run_seasons = seasons.select("batch_id", F.col("id").alias("season_id")).distinct()
    unknown_season = (
        m.where(F.col("season_id").isNotNull())
        .join(stored_seasons, "season_id", "left_anti")
        .join(run_seasons, ["batch_id", "season_id"], "left_anti")
        .select(*found, F.lit("unknown_season").alias("rule"), F.col("season_id").alias("parent_id"))
    )

    # unknown_team: either side neither stored nor listed by the same competition's run.
    sides = m.select(
        *record,
        "batch_id",
        "competition_code",
        "id",
        F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"),
    ).where(F.col("team_id").isNotNull())
    stored_teams = stored.teams.select(F.col("id").alias("team_id")).distinct()
    run_teams = teams.select("batch_id", "competition_code", F.col("id").alias("team_id")).distinct()
    unknown_team = (
        sides.join(stored_teams, "team_id", "left_anti")
        .join(run_teams, ["batch_id", "competition_code", "team_id"], "left_anti")
        .select(*found, F.lit("unknown_team").alias("rule"), F.col("team_id").alias("parent_id"))
    )
    return unknown_season.unionByName(unknown_team)


def unknown_parents(missing: DataFrame, earlier: LeagueTables | None = None) -> DataFrame:
    """The matches whose missing parents no earlier run loaded either. A match that lacks both of its
    teams counts once."""
    if earlier is not None:
        loads = [
            earlier.as_dict()[table].groupBy(F.lit(rule).alias("rule"), F.col("id").alias("parent_id")).agg(F.min("batch_id").alias("since"))
            for table, rule in (("seasons", "unknown_season"), ("teams", "unknown_team"))
        ]
        known = loads[0].unionByName(loads[1]).withColumnsRenamed({"rule": "known_rule", "parent_id": "known_id"})
        same = (F.col("rule") == F.col("known_rule")) & (F.col("parent_id") == F.col("known_id"))
        missing = missing.join(known, same & (F.col("since") < F.col("batch_id")), "left_anti")
    rows = missing.select("response_id", "position", "batch_id", "competition_code", F.lit("matches").alias("table_name"), "record_id", "rule")
    teams = F.col("rule") == "unknown_team"
    return rows.where(~teams).unionByName(rows.where(teams).distinct()).select(*VIOLATION_COLUMNS)


def _held(stored: DataFrame, earlier: DataFrame | None, keys: list[str]) -> DataFrame:
    """Who holds the unique `keys`, and for which runs: those after `since` up to `until`."""
    columns = [*(F.col(k).alias(f"held_{k}") for k in keys), F.col("id").alias("holder")]
    always = F.lit(None).cast("long")
    if earlier is None:
        held = stored.select(*columns, always.alias("since"), always.alias("until"))
    else:
        first = earlier.groupBy(F.col("id").alias("_id")).agg(F.min("batch_id").alias("until"))
        held = stored.join(first, F.col("id") == F.col("_id"), "left").select(*columns, always.alias("since"), "until")
        later = F.lead("batch_id").over(Window.partitionBy("id").orderBy("batch_id"))
        held = held.unionByName(earlier.select(*columns, F.col("batch_id").alias("since"), later.alias("until")))
    return reduce(DataFrame.where, [F.col(f"held_{k}").isNotNull() for k in keys], held).distinct()


def taken_keys(incoming: IncomingRecords, stored: LeagueTables, earlier: LeagueTables | None = None) -> DataFrame:
    """Competitions and seasons whose unique key another record holds, stored or in the same run."""
    comps, seasons = incoming.competitions, incoming.seasons
    in_force = (F.col("since").isNull() | (F.col("since") < F.col("batch_id"))) & (
        F.col("until").isNull() | (F.col("until") >= F.col("batch_id"))
    )

    # code_taken: another competition id holds the code, stored or in the same run.
    incoming_codes = comps.where(F.col("code").isNotNull()).select(
        "response_id", "batch_id", "competition_code", "id", "code"
    )
    stored_codes = _held(stored.competitions, earlier and earlier.competitions, ["code"])
    run_codes = incoming_codes.select(
        F.col("batch_id").alias("held_batch"), F.col("code").alias("held_code"), F.col("id").alias("holder")
    ).distinct()
    taken_stored = incoming_codes.join(
        stored_codes,
        (F.col("code") == F.col("held_code")) & ~F.col("id").eqNullSafe(F.col("holder")) & in_force,
        "left_semi",
    )
    taken_run = incoming_codes.join(
        run_codes,
        (F.col("batch_id") == F.col("held_batch"))
        & (F.col("code") == F.col("held_code"))
        & ~F.col("id").eqNullSafe(F.col("holder")),
        "left_semi",
    )
    code_taken = taken_stored.unionByName(taken_run).distinct().select(
        "batch_id", "competition_code", F.lit("competitions").alias("table_name"), F.col("id").alias("record_id"), F.lit("code_taken").alias("rule")
    )

    # season_taken: another season id holds (competition_id, start_date, end_date).
    triple = ["competition_id", "start_date", "end_date"]
    incoming_triples = seasons.select("response_id", "batch_id", "competition_code", "id", *triple)
    for c in triple:
        incoming_triples = incoming_triples.where(F.col(c).isNotNull())
    held = [F.col(c).alias(f"held_{c}") for c in triple]
    stored_triples = _held(stored.seasons, earlier and earlier.seasons, triple)
    run_triples = incoming_triples.select(F.col("batch_id").alias("held_batch"), *held, F.col("id").alias("holder")).distinct()
    same_triple = F.lit(True)
    for c in triple:
        same_triple = same_triple & (F.col(c) == F.col(f"held_{c}"))
    other_id = ~F.col("id").eqNullSafe(F.col("holder"))
    taken_stored_s = incoming_triples.join(stored_triples, same_triple & other_id & in_force, "left_semi")
    taken_run_s = incoming_triples.join(
        run_triples, (F.col("batch_id") == F.col("held_batch")) & same_triple & other_id, "left_semi"
    )
    season_taken = taken_stored_s.unionByName(taken_run_s).distinct().select(
        "batch_id", "competition_code", F.lit("seasons").alias("table_name"), F.col("id").alias("record_id"), F.lit("season_taken").alias("rule")
    )

    return code_taken.unionByName(season_taken).select(*VIOLATION_COLUMNS)


def batch_contract_violations(incoming: IncomingRecords, stored: LeagueTables) -> DataFrame:
    return (
        row_violations(incoming)
        .unionByName(unknown_parents(missing_parents(incoming, stored)))
        .unionByName(taken_keys(incoming, stored))
    )
