"""Every league query as a function of (spark, folder), over tables stored as
`<folder>/<table>.parquet`.

These are the entry points a scheduler or notebook calls. Reports over the stored tables are lazy.
Marts, merged tables, audits, load reports and quarantined records are written as tables of their own
when they are called, under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    audits, dashboards, forecasts, history, marts, normalize, ratings, refresh, repair, reports, responses, staging, streaks, title_race,
)
from ..sources.tables import LeagueTables, as_stream_glob, read_folder, read_landing, read_table, table_paths
from ..session import checkpoint_dir, materialize
from ..sources import store as store_module
from ..schemas import TABLE_ORDER
from ..sources.store import TableStore
from ..streaming import landing as landing_stream
from ..streaming import standings as standings_stream
from . import ingest, pipeline


def stg_competitions(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_competitions(read_folder(spark, folder).competitions)


def stg_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_seasons(read_folder(spark, folder).seasons)


def stg_teams(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_teams(read_folder(spark, folder).teams)


def stg_season_teams(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_season_teams(read_folder(spark, folder).season_teams)


def stg_matches(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_matches(read_folder(spark, folder).matches)


def _workspace(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_dir(spark)}/leaguelake/{job}-{uuid.uuid4().hex}"


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table of their own, written anew by each call."""
    path = f"{_workspace(rows.sparkSession, name)}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def fct_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _written(marts.fct_matches(read_folder(spark, folder)), "fct_matches")


def team_match_results(spark: SparkSession, folder: str) -> DataFrame:
    return _written(marts.team_match_results(marts.fct_matches(read_folder(spark, folder))), "team_match_results")


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    return _written(marts.team_standings(read_folder(spark, folder)), "team_standings")


def season_participants(spark: SparkSession, folder: str) -> DataFrame:
    return marts.season_participants(read_folder(spark, folder))


def top_winning_team(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_winning_team(read_folder(spark, folder))


def top_scoring_teams(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_scoring_teams(read_folder(spark, folder))


def average_goals_by_competition(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_goals_by_competition(read_folder(spark, folder))


def home_record(spark: SparkSession, folder: str) -> DataFrame:
    return reports.home_record(read_folder(spark, folder))


def goals_by_matchday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.goals_by_matchday(read_folder(spark, folder))


def draw_percentage_by_competition(spark: SparkSession, folder: str) -> DataFrame:
    return reports.draw_percentage_by_competition(read_folder(spark, folder))


def home_away_goals_by_competition(spark: SparkSession, folder: str) -> DataFrame:
    return reports.home_away_goals_by_competition(read_folder(spark, folder))


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    return reports.team_form(marts.team_match_results(marts.fct_matches(read_folder(spark, folder))))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return reports.head_to_head(marts.team_match_results(marts.fct_matches(read_folder(spark, folder))))


def scoring_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scoring_by_weekday(read_folder(spark, folder))


def strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.strength_ratings(marts.team_match_results(marts.fct_matches(read_folder(spark, folder))))


def standings_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.standings_history(read_folder(spark, folder))


def match_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.match_forecasts(read_folder(spark, folder).matches)


def result_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return streaks.result_streaks(read_folder(spark, folder).matches)


def title_chances(spark: SparkSession, folder: str) -> DataFrame:
    return title_race.title_chances(read_folder(spark, folder).matches)


def season_overview(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.season_overview(marts.fct_matches(read_folder(spark, folder)))


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.league_table(marts.team_standings(read_folder(spark, folder)))


def home_away_points_per_match(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.home_away_points_per_match(marts.team_standings(read_folder(spark, folder)))


def goal_difference_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.goal_difference_comparison(marts.team_standings(read_folder(spark, folder)))


def not_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.not_null_audit(read_folder(spark, folder))


def unique_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unique_audit(read_folder(spark, folder))


def relationship_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.relationship_audit(read_folder(spark, folder))


def accepted_values_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.accepted_values_audit(read_folder(spark, folder))


def range_check_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.range_check_audit(read_folder(spark, folder))


def length_limit_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.length_limit_audit(read_folder(spark, folder))


def same_team_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.same_team_audit(read_folder(spark, folder))


def data_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _written(audits.data_audit(read_folder(spark, folder)), "data_audit")


# ---------------------------------------------------------------------------------------
# Landing: classification, normalization, refreshes, contract, gating and merges.
# ---------------------------------------------------------------------------------------


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, table_paths(folder)["landed_responses"])


def _counted(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed, de-duplicated landing records, computed once for all derived tables."""
    landing = _landing(spark, folder)
    return materialize(responses.counted_responses(responses.parse_responses(landing), landing))


def _parsed(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """Parsed, de-duplicated records of one endpoint, for a single reader. Other responses are left
    out by the scan, before any JSON is parsed."""
    landing = _landing(spark, folder)
    return responses.counted_responses(responses.parse_responses(landing.where(F.col("endpoint") == endpoint)), landing)


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.classify_responses(_landing(spark, folder))


def normalize_competitions(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_competitions(_parsed(spark, folder, "competition"))


def normalize_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_seasons(_parsed(spark, folder, "competition"))


def normalize_teams(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_teams(_parsed(spark, folder, "teams"))


def normalize_season_teams(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_season_teams(normalize_seasons(spark, folder), normalize_teams(spark, folder))


def normalize_matches(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_matches(_parsed(spark, folder, "matches"))


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _written(normalize.payload_rejects(_counted(spark, folder)), "quarantine")


def invalid_status_matches(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.invalid_status_matches(_parsed(spark, folder, "matches"))


def read_match_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.read_match_refreshes(_parsed(spark, folder, "match")).drop("record")


def resolve_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    counted = _counted(spark, folder)
    return refresh.resolve_refreshes(
        normalize.invalid_status_matches(counted), refresh.read_match_refreshes(counted)
    )


def refresh_worklist(spark: SparkSession, folder: str) -> DataFrame:
    counted = _counted(spark, folder)
    return refresh.refresh_worklist(
        normalize.invalid_status_matches(counted), refresh.read_match_refreshes(counted)
    )


def competitions_without_valid_matches(spark: SparkSession, folder: str) -> DataFrame:
    counted = _counted(spark, folder)
    resolved = refresh.resolution(
        normalize.invalid_status_matches(counted), refresh.read_match_refreshes(counted)
    )
    return refresh.competitions_without_valid_matches(counted, resolved)


def _runs(spark: SparkSession, folder: str) -> tuple[DataFrame, ingest.RunFrames, LeagueTables]:
    landing = _landing(spark, folder)
    stored = read_folder(spark, folder)
    return landing, ingest.analyse_runs(landing, stored, _counted(spark, folder)), stored


def batch_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _runs(spark, folder)[1].violations


def gated_load(spark: SparkSession, folder: str) -> DataFrame:
    return _runs(spark, folder)[1].gate


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_runs(spark, folder)[1].report, "load_report")


def _latest_run_merge(spark: SparkSession, folder: str) -> LeagueTables:
    landing = _landing(spark, folder)
    run = ingest.select_run(landing, ingest.latest_batch(landing))
    counted = materialize(responses.counted_responses(responses.parse_responses(run), run))
    stored = read_folder(spark, folder)
    return ingest.merged_tables(stored, ingest.analyse_runs(run, stored, counted))


def upsert_competitions(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_latest_run_merge(spark, folder).competitions, "competitions")


def upsert_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_latest_run_merge(spark, folder).seasons, "seasons")


def upsert_teams(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_latest_run_merge(spark, folder).teams, "teams")


def insert_season_teams(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_latest_run_merge(spark, folder).season_teams, "season_teams")


def upsert_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_latest_run_merge(spark, folder).matches, "matches")


# ---------------------------------------------------------------------------------------
# Jobs that write: each call works in a fresh folder under the session's checkpoint folder
# and starts from the tables stored in `folder`, which it only reads.
# ---------------------------------------------------------------------------------------


def _store(spark: SparkSession, folder: str, job: str) -> TableStore:
    return TableStore(spark, _workspace(spark, job), table_paths(folder))


def daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest landed run; failed competitions are reported in the run's load report
    instead of ending the call with an error."""
    store = _store(spark, folder, "daily_ingest")
    return ingest.daily_ingest(spark, _landing(spark, folder), store, raise_on_failure=False)


def backfill_landed_batches(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, "backfill")
    return ingest.backfill_landed_batches(spark, _landing(spark, folder), store)


def first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create a store from nothing but the landing: five empty tables, then every landed run in order."""
    root = _workspace(spark, "first_load")
    store = TableStore(spark, f"{root}/tables", {name: f"{root}/empty/{name}" for name in TABLE_ORDER})
    return ingest.backfill_landed_batches(spark, _landing(spark, folder), store)


def source_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every landed run, then list the matches on which the stored tables and the source disagree."""
    store, landing = _store(spark, folder, "source_drift"), _landing(spark, folder)
    counted = ingest.parsed_landing(landing)
    ingest.backfill_landed_batches(spark, landing, store, counted)
    return ingest.source_drift(spark, landing, store, counted)


def load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every landed run and return the log of the records that each inserted or updated."""
    store = _store(spark, folder, "load_changes")
    ingest.backfill_landed_batches(spark, _landing(spark, folder), store)
    return ingest.log_changes(spark, store)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.build_marts(spark, read_folder(spark, folder), _workspace(spark, "marts"))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stage outcomes of one scheduled refresh (stage, status, detail)."""
    root = _workspace(spark, "full_refresh")
    store = TableStore(spark, f"{root}/tables", table_paths(folder))
    stages = pipeline.full_refresh(
        spark, _landing(spark, folder), store, f"{root}/marts", raise_on_failure=False
    )
    return spark.createDataFrame(
        [(s.stage, s.status, s.detail) for s in stages], "stage string, status string, detail string"
    )


def scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled refresh for every landed run; return the outcome of each stage."""
    root = _workspace(spark, "scheduled_runs")
    store = TableStore(spark, f"{root}/tables", table_paths(folder))
    return pipeline.scheduled_runs(spark, _landing(spark, folder), store, f"{root}/marts", f"{root}/stage_log")


def store_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean rows of the five tables and the quarantined ones; return the clean matches."""
    root = _workspace(spark, "store_repair")
    repair.write_repaired(repair.repair(read_folder(spark, folder)), root)
    return read_table(spark, "matches", f"{root}/matches")


def initialize_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create any of the five tables missing from `folder`; report each with its row count."""
    return store_module.initialize_tables(spark, table_paths(folder))


def stream_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matches table as a stream, keep the league table current, return the table
    emitted after the last micro-batch."""
    root = _workspace(spark, "stream_standings")
    static = read_folder(spark, folder)
    return standings_stream.stream_standings(
        spark, as_stream_glob(table_paths(folder)["matches"]), static, f"{root}/standings", f"{root}/checkpoint"
    )


def landing_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landing as a stream and merge each completed run into the stored tables."""
    root = _workspace(spark, "landing_stream")
    store = TableStore(spark, f"{root}/tables", table_paths(folder))
    stream = landing_stream.read_landing_stream(
        spark, as_stream_glob(table_paths(folder)["landed_responses"])
    )
    return landing_stream.landing_stream_ingest(
        spark, stream, store, f"{root}/buffer", f"{root}/checkpoint"
    )
