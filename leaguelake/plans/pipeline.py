"""Building the marts and the scheduled full refresh.

build_marts publishes the staging views and rebuilds the three marts from the stored tables,
each fully replacing its previous version. full_refresh is the scheduled entry point: ingest
the latest landed run, rebuild the marts, then audit; a failing stage stops the stages after
it, and the audit results are written before a failing audit ends the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits, marts
from ..operators.staging import publish_staging_views
from ..session import materialize
from ..sources.store import TableStore
from ..sources.tables import LeagueTables
from . import ingest

MART_NAMES = ("fct_matches", "team_match_results", "team_standings")
STAGE_LOG = "batch_id bigint, stage string, outcome string, failures bigint"


def build_marts(spark: SparkSession, tables: LeagueTables, marts_dir: str) -> DataFrame:
    """Publish the five staging views, write the three marts, return team_standings.

    Each mart is written in full (overwrite) and read back before the next one is built, so
    team_match_results reads the written match facts instead of recomputing their joins.
    """
    publish_staging_views(spark, tables)
    root = marts_dir.rstrip("/")
    marts.fct_matches(tables).write.mode("overwrite").parquet(f"{root}/fct_matches")
    fct = spark.read.parquet(f"{root}/fct_matches")
    marts.team_match_results(fct).write.mode("overwrite").parquet(f"{root}/team_match_results")
    results = spark.read.parquet(f"{root}/team_match_results")
    marts.team_standings(tables, results).write.mode("overwrite").parquet(f"{root}/team_standings")
    return spark.read.parquet(f"{root}/team_standings")


@dataclass(frozen=True)
class Stage:
    stage: str
    status: str  # 'succeeded', 'failed' or 'skipped'
    detail: str
    failures: int | None = None  # failed competitions or data tests; None for a skipped stage


def full_refresh(
    spark: SparkSession,
    landing: DataFrame,
    store: TableStore,
    marts_dir: str,
    raise_on_failure: bool = True,
    batch_id: int | None = None,
) -> list[Stage]:
    """Ingest a run (default: the latest), rebuild staging and marts, then audit the stored tables."""
    stages: list[Stage] = []
    if batch_id is None:
        batch_id = ingest.latest_batch(landing)
    if batch_id is None:
        stages.append(Stage("ingest", "succeeded", "no landed run", 0))
    else:
        result = ingest.apply_run(spark, ingest.select_run(landing, batch_id), store, batch_id)
        if result.failed:
            stages.append(Stage("ingest", "failed", f"run {batch_id}: {', '.join(result.failed)}", len(result.failed)))
            stages += [Stage("build_marts", "skipped", ""), Stage("data_audit", "skipped", "")]
            if raise_on_failure:
                raise ingest.IngestFailed(batch_id, result.failed)
            return stages
        stages.append(Stage("ingest", "succeeded", f"run {batch_id} as version {result.version}", 0))
    return stages + publish(spark, store.read(), marts_dir, raise_on_failure)


def publish(spark: SparkSession, tables: LeagueTables, marts_dir: str, raise_on_failure: bool = True) -> list[Stage]:
    """Rebuild staging and marts from the stored tables, then audit these."""
    build_marts(spark, tables, marts_dir)
    stages = [Stage("build_marts", "succeeded", marts_dir, 0)]
    audit = audits.data_audit(tables)
    audit.write.mode("overwrite").parquet(f"{marts_dir.rstrip('/')}/data_audit")
    failed = audits.failed_tests(spark.read.parquet(f"{marts_dir.rstrip('/')}/data_audit"))
    if failed:
        stages.append(Stage("data_audit", "failed", "; ".join(failed), len(failed)))
        if raise_on_failure:
            raise audits.AuditFailed("data tests failed: " + "; ".join(failed))
    else:
        stages.append(Stage("data_audit", "succeeded", "27 tests passed", 0))
    return stages


def scheduled_runs(spark: SparkSession, landing: DataFrame, store: TableStore, marts_dir: str, log_dir: str) -> DataFrame:
    """Runs the scheduled refresh for every landed run in ascending order, whatever became of the one
    before, and returns the log: batch_id, stage, outcome and failures of each stage.

    All waiting runs are ingested together. Marts and audits then follow for each run that loaded every
    competition, from the tables as that run left them. Its log is written when it ends, so a stopped
    job keeps what it had done."""
    ingest.backfill_landed_batches(spark, landing, store)
    versions = {c.batch_id: c.version for c in store.commits()}
    if not versions:
        return spark.createDataFrame([], STAGE_LOG)
    ingested = ingest.load_reports(spark, store).groupBy("batch_id").agg(F.count_if("failed").alias("failures"))
    log = lambda rows, name: rows.coalesce(1).write.mode("overwrite").parquet(f"{log_dir}/run={name}")
    skipped = F.array(*(F.struct(F.lit(stage).alias("stage"), F.lit("skipped").alias("outcome"), F.lit(None).cast("long").alias("failures")) for stage in ("marts", "audit")))
    first = F.array(F.struct(F.lit("ingest").alias("stage"), F.lit("failed").alias("outcome"), F.col("failures")))
    log(ingested.where("failures > 0").select("batch_id", F.inline(F.concat(first, skipped))), "failed")
    names = {"build_marts": "marts", "data_audit": "audit"}
    for batch_id in sorted(r.batch_id for r in ingested.where("failures = 0").select("batch_id").collect()):
        tables = store.read(versions[batch_id])
        if versions[batch_id] != store.current_version():
            tables = LeagueTables(**{name: materialize(rows, reliable=True) for name, rows in tables.as_dict().items()})
        stages = publish(spark, tables, marts_dir, raise_on_failure=False)
        rows = [(batch_id, "ingest", "succeeded", 0), *((batch_id, names[s.stage], s.status, s.failures) for s in stages)]
        log(spark.createDataFrame(rows, STAGE_LOG), batch_id)
    return spark.read.schema(STAGE_LOG).parquet(log_dir).select("batch_id", "stage", "outcome", "failures")
