"""Upserts of a landed run into the stored tables, as set operations on DataFrames.

For each key the last incoming record wins (by fetch order, then page, then position); it
replaces every stored row with that key wholesale, nulls included. Stored rows whose key is
not incoming are kept unchanged, repeats included. Nothing is deleted and there is no
freshness check, so applying the same run again gives the same table.

The winner per key is a partial+final `max_by` aggregate (no sort of whole rows), and the
stored side is only read through an anti join on the key, which Spark broadcasts when the
incoming key set is measured small and otherwise sort-merges with skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import LeagueTables

ORDER = ("seq", "page", "position")


def latest_per_key(
    incoming: DataFrame,
    columns: Sequence[str],
    key: str = "id",
    order: Sequence[str] = ORDER,
    within: Sequence[str] = (),
) -> DataFrame:
    """One row per key (and value of the `within` columns): the incoming record last in `order`."""
    order_cols = [c for c in order if c in incoming.columns]
    ordered = incoming.select(
        *within,
        F.col(key).alias("_key"),
        F.struct(*[F.col(c) for c in columns]).alias("_record"),
        F.struct(*[F.col(c) for c in order_cols]).alias("_order"),
    )
    latest = ordered.groupBy(*within, "_key").agg(F.max_by("_record", "_order").alias("_record"))
    return latest.select(*within, "_record.*")


def upsert(stored: DataFrame, incoming: DataFrame, key: str = "id", order: Sequence[str] = ORDER) -> DataFrame:
    """Stored rows whose key is not incoming, plus the last incoming row per key."""
    columns = stored.columns
    latest = latest_per_key(incoming, columns, key, order)
    kept = stored.join(latest.select(F.col(key).alias("_incoming")), F.col(key) == F.col("_incoming"), "left_anti")
    return kept.unionByName(latest.select(*columns))


def insert_new_pairs(stored: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("season_id", "team_id")) -> DataFrame:
    """Stored roster unchanged plus each distinct incoming pair not already stored."""
    keys = list(keys)
    new = incoming.select(*keys).distinct().join(stored.select(*keys).distinct(), keys, "left_anti")
    return stored.unionByName(new.select(*stored.columns))


def merge_loaded(stored: LeagueTables, loaded: LeagueTables) -> LeagueTables:
    """The five tables after the runs that loaded `loaded`, one after the other: the record of the last run
    counts (`batch_id`, one record per run and key)."""
    tables = {name: upsert(rows, loaded.as_dict()[name], order=["batch_id"]) for name, rows in stored.as_dict().items() if name != "season_teams"}
    return LeagueTables(season_teams=insert_new_pairs(stored.season_teams, loaded.season_teams), **tables)
