"""Single-match refreshes for listed matches whose status was null or unknown.

The fetcher asks for a match again, at most twice. Attempts are examined in order; the first
one that is unusable or carries a valid status decides the match: a complete record loads,
anything else fails the competition. If both attempts still carry an invalid status the match
is skipped (any stored row stays). An attempt that has not landed counts as still invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import REFRESH_ATTEMPTS
from .normalize import MATCH_COLUMNS, normalize_matches, responses_of

MATCH_KEY = ["batch_id", "competition_code", "match_id"]


def read_match_refreshes(counted: DataFrame) -> DataFrame:
    """Counted single-match responses of attempts 1..2 with usability and status checks."""
    usable = F.col("reason").isNull()
    status_valid = usable & F.col("status_valid")
    record = F.struct(*[F.col(c) for c in MATCH_COLUMNS])
    return counted.where(
        (F.col("endpoint") == "match")
        & ~F.col("is_element")
        & F.col("attempt").between(1, REFRESH_ATTEMPTS)
    ).select(
        "batch_id",
        "competition_code",
        "match_id",
        "attempt",
        "seq",
        usable.alias("usable"),
        F.when(usable & F.col("has_status"), F.col("status")).alias("status"),
        status_valid.alias("status_valid"),
        (status_valid & F.col("match_complete")).alias("complete"),
        F.when(usable, record).alias("record"),
    )


def resolution(invalid: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Outcome per invalid-status match, with the deciding refresh record when loaded."""
    keys = invalid.where(F.col("match_id").isNotNull()).select(*MATCH_KEY).distinct()
    decisive = refreshes.where(~F.col("usable") | F.col("status_valid")).select(
        *MATCH_KEY,
        "attempt",
        F.struct(
            F.when(F.col("usable") & F.col("complete"), F.lit("loaded"))
            .otherwise(F.lit("failed"))
            .alias("outcome"),
            F.col("attempt").alias("attempt"),
            F.col("record").alias("record"),
        ).alias("decision"),
    )
    first = decisive.groupBy(*MATCH_KEY).agg(F.min_by("decision", "attempt").alias("decision"))
    joined = keys.join(first, MATCH_KEY, "left")
    d = F.col("decision")
    return joined.select(
        *MATCH_KEY,
        F.coalesce(d["outcome"], F.lit("skipped")).alias("outcome"),
        d["attempt"].alias("attempt"),
        F.when(d["outcome"] == "loaded", d["record"]).alias("record"),
    )


def resolve_refreshes(invalid: DataFrame, refreshes: DataFrame) -> DataFrame:
    return resolution(invalid, refreshes).select(*MATCH_KEY, "outcome", "attempt")


def loaded_refresh_records(invalid: DataFrame, resolved: DataFrame) -> DataFrame:
    """Loaded refresh records, each placed at the last listed position of its match so that
    merging orders it like the listing it replaces."""
    listing = invalid.where(F.col("match_id").isNotNull()).groupBy(*MATCH_KEY).agg(
        F.max(F.struct("seq", "page", "position", "response_id")).alias("at")
    )
    loaded = resolved.where(F.col("outcome") == "loaded")
    at = F.col("at")
    return loaded.join(listing, MATCH_KEY, "inner").select(
        at["response_id"].alias("response_id"),
        "batch_id",
        "competition_code",
        at["seq"].alias("seq"),
        at["page"].alias("page"),
        at["position"].alias("position"),
        *[F.col("record")[c].alias(c) for c in MATCH_COLUMNS],
    )


def refresh_worklist(invalid: DataFrame, refreshes: DataFrame) -> DataFrame:
    """The next refresh attempt to fetch for each undecided invalid-status match."""
    keys = invalid.where(F.col("match_id").isNotNull()).select(*MATCH_KEY).distinct()
    landed = refreshes.groupBy(*MATCH_KEY).agg(
        F.max(F.when(F.col("attempt") == 1, F.lit(True))).alias("first_landed"),
        F.max(F.when(F.col("attempt") == 1, F.col("usable") & ~F.col("status_valid"))).alias(
            "first_still_invalid"
        ),
        F.max(F.when(F.col("attempt") == 2, F.lit(True))).alias("second_landed"),
    )
    joined = keys.join(landed, MATCH_KEY, "left")
    next_attempt = F.when(F.col("first_landed").isNull(), F.lit(1)).when(
        F.coalesce(F.col("first_still_invalid"), F.lit(False)) & F.col("second_landed").isNull(),
        F.lit(2),
    )
    return joined.select(*MATCH_KEY, next_attempt.alias("next_attempt")).where(
        F.col("next_attempt").isNotNull()
    )


def competitions_without_valid_matches(counted: DataFrame, resolved: DataFrame) -> DataFrame:
    """Runs of a competition whose non-empty match list yields no loadable match."""
    run = ["batch_id", "competition_code"]
    listed = (
        responses_of(counted, "matches")
        .where(F.col("items_size").isNotNull())
        .groupBy(*run)
        .agg(F.sum("items_size").cast("long").alias("listed"))
    )
    valid = normalize_matches(counted).groupBy(*run).agg(F.count(F.lit(1)).alias("valid"))
    loaded = (
        resolved.where(F.col("outcome") == "loaded")
        .groupBy(*run)
        .agg(F.count(F.lit(1)).alias("loaded"))
    )
    joined = listed.join(valid, run, "left").join(loaded, run, "left")
    loadable = F.coalesce(F.col("valid"), F.lit(0)) + F.coalesce(F.col("loaded"), F.lit(0))
    return joined.where((F.col("listed") > 0) & (loadable == 0)).select(*run, "listed")
