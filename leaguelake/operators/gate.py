"""All-or-nothing loading per competition, and the load report of a landed run.

Each competition of a run loads completely or not at all. The decision is a small table
(one row per run and competition code) built from the reject, refresh and contract tables;
the merge keeps only records of loaded competitions via a join on that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import REQUIRED_ENDPOINTS

RUN = ["batch_id", "competition_code"]


# Reasons that stop a competition, in the order they are reported (the first one wins).
STOP_REASONS = ("missing_response", "payload", "refresh_failed", "no_valid_matches", "contract")


def gated_load(
    landing: DataFrame,
    counted: DataFrame,
    rejects: DataFrame,
    resolved: DataFrame,
    without_valid: DataFrame,
    violations: DataFrame,
) -> DataFrame:
    """Whether each (run, competition) loads, with the first reason that stops it.

    Every source of a stop contributes (run, competition, rank) rows to one union; a single
    aggregate keeps the lowest rank per competition and one join attaches it to the runs.
    """
    runs = landing.select(*RUN).distinct()
    complete = (
        counted.where(F.col("endpoint").isin(list(REQUIRED_ENDPOINTS)))
        .groupBy(*RUN)
        .agg(F.count_distinct("endpoint").alias("endpoints"))
        .where(F.col("endpoints") == len(REQUIRED_ENDPOINTS))
        .select(*RUN)
    )
    missing = runs.join(complete, RUN, "left_anti")

    def ranked(df: DataFrame, reason: str) -> DataFrame:
        return df.select(*RUN, F.lit(STOP_REASONS.index(reason) + 1).alias("rank"))

    stops = (
        ranked(missing, "missing_response")
        .unionByName(ranked(rejects, "payload"))
        .unionByName(ranked(resolved.where(F.col("outcome") == "failed"), "refresh_failed"))
        .unionByName(ranked(without_valid, "no_valid_matches"))
        .unionByName(ranked(violations, "contract"))
    )
    first = stops.groupBy(*RUN).agg(F.min("rank").alias("rank"))
    names = F.array(*[F.lit(r) for r in STOP_REASONS])
    reason = F.when(F.col("rank").isNotNull(), F.element_at(names, F.col("rank")))
    return runs.join(first, RUN, "left").select(*RUN, reason.isNull().alias("loaded"), reason.alias("reason"))


def load_report(
    landing: DataFrame,
    teams: DataFrame,
    matches: DataFrame,
    resolved: DataFrame,
    gate: DataFrame,
) -> DataFrame:
    """Per (run, competition): listed teams, loadable matches, skipped match ids, failure."""
    runs = landing.select(*RUN).distinct()
    team_counts = teams.groupBy(*RUN).agg(F.count(F.lit(1)).alias("teams"))
    match_counts = matches.groupBy(*RUN).agg(F.count(F.lit(1)).alias("listed_valid"))
    outcomes = resolved.groupBy(*RUN).agg(
        F.count_if(F.col("outcome") == "loaded").alias("refreshed"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.sort_array(F.collect_list(F.when(F.col("outcome") == "skipped", F.col("match_id")))).alias(
            "skipped_ids"
        ),
    )
    joined = (
        runs.join(team_counts, RUN, "left")
        .join(match_counts, RUN, "left")
        .join(outcomes, RUN, "left")
        .join(gate.select(*RUN, "loaded"), RUN, "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        *RUN,
        F.coalesce(F.col("teams"), zero).alias("teams"),
        (F.coalesce(F.col("listed_valid"), zero) + F.coalesce(F.col("refreshed"), zero)).alias(
            "valid_matches"
        ),
        F.coalesce(F.col("skipped"), zero).alias("skipped"),
        F.coalesce(F.col("skipped_ids"), F.array().cast("array<bigint>")).alias("skipped_ids"),
        (~F.coalesce(F.col("loaded"), F.lit(False))).alias("failed"),
    )
