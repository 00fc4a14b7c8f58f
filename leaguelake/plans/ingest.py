"""The daily load and the backfill: landed responses of a run become merged stored tables.

Runs (batches) are processed as a set of DataFrames over all their competitions at once:
classify and parse every response (one pass), drop refetched responses, normalize,
resolve refreshes, check the write-time contract, decide per competition whether it loads,
merge the loaded competitions into the five tables and switch them in together. Failed
competitions change nothing; the run ends with an error naming them after the good ones are
written. The parsed run is checkpointed to the shared checkpoint folder so that the many
outputs that read it do not re-parse the JSON.

Runs that wait to be applied are applied together, with the result of one after the other. What a
competition may load depends on earlier runs only through the keys these left in the stored tables, so
the decisions are repeated until they agree with the keys that they themselves let in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, contract, drift, gate, merge, normalize, refresh, responses
from ..schemas import STORED_TABLES
from ..session import materialize
from ..sources.store import TableStore, initialize_tables, path_exists
from ..sources.tables import LeagueTables


CHANGES = "batch_id bigint, table_name string, record_key string, change string, changed_columns array<string>"


class IngestFailed(RuntimeError):
    """Raised after a run's good competitions are written, naming the failed ones."""

    def __init__(self, batch_id: int, failed: Sequence[str]):
        self.batch_id = batch_id
        self.failed = list(failed)
        super().__init__(f"run {batch_id}: competitions failed to load: {', '.join(self.failed)}")


@dataclass(frozen=True)
class RunFrames:
    """Lazy frames describing landed runs: what they contain and what may load."""

    counted: DataFrame
    competitions: DataFrame
    seasons: DataFrame
    teams: DataFrame
    season_teams: DataFrame
    listed_matches: DataFrame
    invalid: DataFrame
    refreshes: DataFrame
    resolved: DataFrame
    loaded_refreshes: DataFrame
    rejects: DataFrame
    without_valid: DataFrame
    violations: DataFrame
    gate: DataFrame
    report: DataFrame

    @property
    def incoming_matches(self) -> DataFrame:
        listed = self.listed_matches.select(
            "response_id", "batch_id", "competition_code", "seq", "page", "position",
            *normalize.MATCH_COLUMNS,
        )
        return listed.unionByName(self.loaded_refreshes)


def _decide_in_order(
    incoming: contract.IncomingRecords, stored: LeagueTables, decide: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """The violations and decisions that applying the runs one after the other gives.

    The first run meets only the stored tables, so its decisions are right after one round, those of the
    second after two at the latest. Decisions that a round leaves as they were are therefore final."""
    columns = {"competitions": [*STORED_TABLES["competitions"].names, "seq"], "seasons": [*STORED_TABLES["seasons"].names, "seq"], "teams": ["id"]}
    keys = {name: materialize(getattr(incoming, name).select(*gate.RUN, *names).distinct()) for name, names in columns.items()}
    incoming = replace(incoming, competitions=materialize(incoming.competitions), seasons=materialize(incoming.seasons))
    rows = materialize(contract.row_violations(incoming))
    missing = materialize(contract.missing_parents(incoming, stored))
    first = decision = materialize(decide(rows))
    while True:
        loaded = {name: _loaded_only(records, decision) for name, records in keys.items()}
        for name in ("competitions", "seasons"):
            loaded[name] = merge.latest_per_key(loaded[name], STORED_TABLES[name].names, within=["batch_id"])
        earlier = stored.replace(**loaded)
        broken = materialize(contract.unknown_parents(missing, earlier).unionByName(contract.taken_keys(incoming, stored, earlier)))
        stopped = broken.select(*gate.RUN, F.lit("contract").alias("broken")).distinct()
        reason = F.coalesce("reason", "broken")
        found = materialize(first.join(stopped, gate.RUN, "left").select(*gate.RUN, reason.isNull().alias("loaded"), reason.alias("reason")))
        changed = found.join(decision.select(*gate.RUN, F.col("loaded").alias("before")), gate.RUN).where("loaded <> before")
        if changed.isEmpty():
            return rows.unionByName(broken), found
        decision = found


def analyse_runs(
    landing: DataFrame,
    stored: LeagueTables,
    counted: DataFrame | None = None,
    keep: bool = False,
    several: bool = False,
) -> RunFrames:
    """Every derived table of the landed runs in `landing`, checked against `stored`.

    With `keep`, the small tables that many outputs read (refresh outcomes with their records,
    contract violations, decisions) are computed once and kept, instead of once per output. With
    `several`, each run also meets what the runs before it load.
    """
    if counted is None:
        counted = responses.counted_responses(responses.parse_responses(landing), landing)
    competitions = normalize.normalize_competitions(counted)
    seasons = normalize.normalize_seasons(counted, keep_order=True)
    teams = normalize.normalize_teams(counted)
    season_teams = normalize.normalize_season_teams(seasons, teams)
    listed = normalize.normalize_matches(counted)
    invalid = normalize.invalid_status_matches(counted, keep_order=True)
    refreshes = refresh.read_match_refreshes(counted)
    resolved = refresh.resolution(invalid, refreshes)
    if keep:
        resolved = materialize(resolved)
    loaded = refresh.loaded_refresh_records(invalid, resolved)
    rejects = normalize.payload_rejects(counted)
    without_valid = refresh.competitions_without_valid_matches(counted, resolved)
    incoming = contract.IncomingRecords(
        competitions=competitions,
        seasons=seasons,
        teams=teams,
        season_teams=season_teams,
        matches=listed.unionByName(loaded),
    )
    decide = lambda broken: gate.gated_load(landing, counted, rejects, resolved, without_valid, broken)
    if several:
        violations, decision = _decide_in_order(incoming, stored, decide)
    elif keep:
        violations = materialize(contract.batch_contract_violations(incoming, stored))
        decision = materialize(decide(violations))
    else:
        violations = contract.batch_contract_violations(incoming, stored)
        decision = decide(violations)
    report = gate.load_report(landing, teams, listed, resolved, decision)
    return RunFrames(
        counted=counted,
        competitions=competitions,
        seasons=seasons,
        teams=teams,
        season_teams=season_teams,
        listed_matches=listed,
        invalid=invalid,
        refreshes=refreshes,
        resolved=resolved,
        loaded_refreshes=loaded,
        rejects=rejects,
        without_valid=without_valid,
        violations=violations,
        gate=decision,
        report=report,
    )


def _loaded_only(df: DataFrame, decision: DataFrame) -> DataFrame:
    loaded = decision.where(F.col("loaded")).select("batch_id", "competition_code")
    return df.join(loaded, ["batch_id", "competition_code"], "left_semi")


def loaded_records(frames: RunFrames) -> LeagueTables:
    """The records of the competitions that load: for each run and key the last one fetched."""
    incoming = {"competitions": frames.competitions, "seasons": frames.seasons, "teams": frames.teams, "matches": frames.incoming_matches}
    latest = {
        name: merge.latest_per_key(_loaded_only(rows, frames.gate), STORED_TABLES[name].names, within=["batch_id"])
        for name, rows in incoming.items()
    }
    pairs = _loaded_only(frames.season_teams, frames.gate).select("batch_id", "season_id", "team_id").distinct()
    return LeagueTables(season_teams=pairs, **latest)


def merged_tables(stored: LeagueTables, frames: RunFrames) -> LeagueTables:
    """The five stored tables with the loaded competitions of the runs merged in."""
    return merge.merge_loaded(stored, loaded_records(frames))


def latest_batch(landing: DataFrame) -> int | None:
    """The greatest run id in the landing (one scalar brought to the driver)."""
    row = landing.agg(F.max("batch_id").alias("b")).first()
    return None if row is None else row.b


def select_run(landing: DataFrame, batch_id: int, codes: Sequence[str] | None = None) -> DataFrame:
    run = landing.where(F.col("batch_id") == F.lit(batch_id))
    if codes is not None:
        run = run.where(F.col("competition_code").isin(list(codes)))
    return run


@dataclass(frozen=True)
class RunResult:
    batch_id: int
    version: int
    failed: list[str]
    tables: LeagueTables


def _run_dir(store: TableStore, kind: str, version: int) -> str:
    return f"{store.root}/{kind}/version={version}"


def load_reports(spark: SparkSession, store: TableStore) -> DataFrame:
    """The load report of every applied run; of a run that was applied again, the last one."""
    commits = store.commits()
    if not commits:
        return spark.createDataFrame([], "batch_id bigint, competition_code string, failed boolean")
    last = {c.batch_id: c.written for c in commits}
    reports = spark.read.option("basePath", f"{store.root}/load_report").parquet(*(_run_dir(store, "load_report", v) for v in sorted(set(last.values()))))
    latest = spark.createDataFrame(list(last.items()), "batch_id bigint, version int")
    return reports.join(latest, ["batch_id", "version"], "left_semi").drop("version")


def parsed_landing(landing: DataFrame) -> DataFrame:
    """The parsed records of `landing` without those of refetched responses, computed once."""
    return materialize(responses.counted_responses(responses.parse_responses(landing), landing))


def apply_runs(
    spark: SparkSession,
    landing: DataFrame,
    store: TableStore,
    base_version: int | None = None,
    counted: DataFrame | None = None,
) -> tuple[int, DataFrame]:
    """Apply the runs in `landing` in ascending order, in one go: analyse them, write the quarantine, the load
    report and the merged tables, and commit a version for each run. Returns the last version and the
    decisions.

    A caller that names `base_version` applies the runs anew on that version, whatever came of an
    earlier attempt. One that has parsed the runs already passes their records as `counted`."""
    runs = [(r.batch_id, r["count"]) for r in landing.groupBy("batch_id").count().orderBy("batch_id").collect()]
    anew = base_version is not None
    commits = store.commits()
    if not anew:
        base_version = commits[-1].version if commits else None
    if not base_version:
        initialize_tables(spark, store.initial)
    # A repeated run is judged by the tables it first met, so that what it loaded itself cannot
    # let a competition pass that failed before.
    attempts = [] if anew else [c.base_version for c in commits if c.batch_id == runs[0][0]]
    judged_on = store.read(attempts[0] if attempts else base_version or 0)
    if counted is None:
        counted = parsed_landing(landing)
    frames = analyse_runs(landing, judged_on, counted, keep=True, several=len(runs) > 1)

    quarantine = frames.rejects.select(
        "response_id", "batch_id", "competition_code", "endpoint", "page", "position", "match_id",
        F.col("reason"), F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("long").alias("record_id"),
    ).unionByName(
        frames.violations.select(
            F.lit(None).cast("long").alias("response_id"), "batch_id", "competition_code",
            F.lit(None).cast("string").alias("endpoint"), F.lit(None).cast("int").alias("page"),
            F.lit(None).cast("int").alias("position"), F.lit(None).cast("long").alias("match_id"),
            F.col("rule").alias("reason"), "table_name", "record_id",
        )
    )
    version = (commits[-1].version if commits else 0) + len(runs)
    quarantine.write.mode("overwrite").parquet(_run_dir(store, "quarantine", version))
    frames.report.write.mode("overwrite").parquet(_run_dir(store, "load_report", version))
    return store.commit(loaded_records(frames), runs, base_version), frames.gate


def apply_run(spark: SparkSession, landing_run: DataFrame, store: TableStore, batch_id: int) -> RunResult:
    """Apply one run to the store's current tables."""
    version, decision = apply_runs(spark, landing_run, store)
    failed = sorted(r.competition_code for r in decision.where(~F.col("loaded")).select("competition_code").collect())
    return RunResult(batch_id, version, failed, store.read(version))


def daily_ingest(
    spark: SparkSession,
    landing: DataFrame,
    store: TableStore,
    batch_id: int | None = None,
    codes: Sequence[str] | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load one landed run (default: the latest) and return the merged matches table.

    Raises IngestFailed after writing when any competition failed and `raise_on_failure`.
    """
    if batch_id is None:
        batch_id = latest_batch(landing)
    if batch_id is None:
        return store.read().matches
    result = apply_run(spark, select_run(landing, batch_id, codes), store, batch_id)
    if result.failed and raise_on_failure:
        raise IngestFailed(batch_id, result.failed)
    return result.tables.matches


def backfill_landed_batches(
    spark: SparkSession, landing: DataFrame, store: TableStore, counted: DataFrame | None = None
) -> DataFrame:
    """Apply every landed run in ascending order, each on the tables the previous one left.

    Runs already committed in the store are skipped, so a stopped backfill resumes at the
    first run not yet applied and a finished one changes nothing when run again. The waiting runs
    are applied together, so the stored tables are rewritten once, however many runs there are.
    `counted` holds the records of `landing` if they are parsed already (`parsed_landing`).
    """
    applied = [c.batch_id for c in store.commits()]
    still_waiting = F.col("batch_id") > max(applied) if applied else F.lit(True)
    waiting = landing.where(still_waiting)
    if not waiting.isEmpty():
        apply_runs(spark, waiting, store, counted=None if counted is None else counted.where(still_waiting))
    return store.read().matches


def log_changes(spark: SparkSession, store: TableStore) -> DataFrame:
    """Adds what each applied run changed to the change log of the store, and returns the log. Runs
    that it already holds are skipped, and one that changed nothing adds no rows."""
    path = f"{store.root}/changes"
    bases: dict[int, int] = {}
    for commit in store.commits():
        bases.setdefault(commit.written, commit.base_version)
    for version, base in bases.items():
        target = f"{path}/version={version}"
        if not path_exists(spark, target):
            changes.load_changes(store.read(base), store.loaded(version)).write.mode("overwrite").parquet(target)
    return spark.read.schema(CHANGES).parquet(path).select("batch_id", "table_name", "record_key", "change", "changed_columns")


def source_drift(spark: SparkSession, landing: DataFrame, store: TableStore, counted: DataFrame | None = None) -> DataFrame:
    """Where the stored matches disagree with the latest run of each competition that `landing` holds.
    Matches count as no longer listed only where that run loaded, by the load reports of the store.
    `counted` holds the records of `landing` if they are parsed already (`parsed_landing`)."""
    latest = drift.latest_runs(landing)
    runs = landing.join(latest, drift.RUN, "left_semi")
    counted = parsed_landing(runs) if counted is None else counted.join(latest, drift.RUN, "left_semi")
    stored = store.read()
    frames = analyse_runs(runs, stored, counted)
    invalid = frames.invalid.select(*drift.RUN, "match_id")
    listed = frames.listed_matches.select(*drift.RUN, F.col("id").alias("match_id")).unionByName(invalid)
    differing = drift.differing_matches(stored.matches, frames.incoming_matches)
    loaded = load_reports(spark, store).where(~F.col("failed"))
    seasons = frames.seasons.join(loaded, drift.RUN, "left_semi")
    return differing.unionByName(drift.unlisted_matches(stored.matches, seasons, listed))
