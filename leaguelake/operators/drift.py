"""Where the stored matches still disagree with the source after all loads.

Failed and skipped loads leave gaps that no later run may fill. The source's latest word on each
competition is compared with the stored rows, so that the gaps can be fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .merge import ORDER
from .normalize import MATCH_COLUMNS

RUN = ["batch_id", "competition_code"]
_COLUMNS = [c for c in MATCH_COLUMNS if c != "id"]


def latest_runs(landing: DataFrame) -> DataFrame:
    """The last run that fetched each competition."""
    return landing.groupBy("competition_code").agg(F.max("batch_id").alias("batch_id")).select(*RUN)


def differing_matches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Source records that are missing from the stored rows or outdated there, with the columns in which
    any stored row of the id differs. Two nulls are equal."""
    order = F.struct(*ORDER)
    source = incoming.groupBy(*RUN, F.col("id").alias("match_id")).agg(F.max_by(F.struct(*_COLUMNS), order).alias("new"))
    old = stored.select(F.col("id").alias("match_id"), F.struct(*_COLUMNS).alias("old"))
    differs = [F.bool_or(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))).alias(f"differs_{c}") for c in _COLUMNS]
    compared = source.join(old, "match_id", "left").groupBy(*RUN, "match_id").agg(F.count("old").alias("rows"), *differs)
    names = F.array_compact(F.array(*(F.when(F.col(f"differs_{c}"), c) for c in _COLUMNS)))
    missing = F.col("rows") == 0
    found = compared.select(
        *RUN, "match_id", F.when(missing, "missing").otherwise("outdated").alias("drift"),
        F.when(missing, F.array().cast("array<string>")).otherwise(names).alias("differing_columns"),
    )
    return found.where((F.col("drift") == "missing") | (F.size("differing_columns") > 0))


def unlisted_matches(stored: DataFrame, seasons: DataFrame, listed: DataFrame) -> DataFrame:
    """Stored matches of the `seasons` (with their run) that the run's match list no longer holds."""
    current = seasons.select(*RUN, F.col("id").alias("season_id")).distinct()
    held = stored.select("season_id", F.col("id").alias("match_id")).distinct().join(current, "season_id").drop("season_id").distinct()
    return held.join(listed, [*RUN, "match_id"], "left_anti").select(
        *RUN, "match_id", F.lit("unlisted").alias("drift"), F.array().cast("array<string>").alias("differing_columns")
    )
