"""What loads changed: the records before and after each run, compared column by column.

Rows are first compared by a hash, so that only keys and hashes are shuffled. Full rows are read again for
the keys whose rows differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import LeagueTables

KEYS = {"season_teams": ["season_id", "team_id"]}


def _changed_keys(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Keys for which the two versions hold different rows. How often a row repeats does not count."""
    hashed = lambda rows, side: rows.select(*keys, F.sha2(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}), 256).alias("_row"), F.lit(side).alias("_side"))
    sides = hashed(before, 0).unionByName(hashed(after, 1)).groupBy(*keys, "_row").agg(F.min("_side").alias("low"), F.max("_side").alias("high"))
    return sides.where("low = high").select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()


def table_changes(before: DataFrame, after: DataFrame, keys: list[str], runs: list[str] | None = None) -> DataFrame:
    """record_key, change ('inserted' or 'updated') and changed_columns of every key with a new row.
    Nulls are equal to each other; of several rows stored before, all are compared. With `runs`, columns
    that tell runs apart, each run is compared by itself."""
    runs = runs or []
    names_key, keys = keys, [*runs, *keys]
    changed = materialize(_changed_keys(before, after, keys), reliable=True)
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    rows = lambda version, name: version.join(changed, same_key, "left_semi").select(*keys, F.struct(*version.columns).alias(name)).distinct()
    pairs = rows(after, "new").join(rows(before, "old"), keys, "left")
    others = [c for c in after.columns if c not in keys]
    differs = [F.bool_or(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))).alias(f"differs_{c}") for c in others]
    found = pairs.groupBy(*keys).agg(F.count("old").alias("stored"), *differs)
    names = F.filter(F.array(F.lit(None).cast("string"), *(F.when(F.col(f"differs_{c}"), c) for c in others)), lambda name: name.isNotNull())
    return found.select(
        *runs,
        F.concat_ws(",", *names_key).alias("record_key"),
        F.when(F.col("stored") > 0, "updated").otherwise("inserted").alias("change"),
        F.when(F.col("stored") > 0, names).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def _met(stored: DataFrame, loaded: DataFrame, keys: list[str]) -> DataFrame:
    """For each loaded record, the rows of its key that its run met: what the last run before it loaded,
    else the stored rows."""
    last = F.lag(F.struct(*stored.columns)).over(Window.partitionBy(*keys).orderBy("batch_id"))
    earlier = loaded.select("batch_id", last.alias("met")).where(F.col("met").isNotNull()).select("batch_id", "met.*")
    first = loaded.groupBy(*keys).agg(F.min("batch_id").alias("batch_id"))
    return earlier.unionByName(stored.join(first, keys).select("batch_id", *stored.columns))


def load_changes(stored: LeagueTables, loaded: LeagueTables) -> DataFrame:
    """The changes that each run made to the five tables: `loaded` has one record for each run and key,
    `stored` the tables that the first run met. Only keys that were loaded are compared."""
    parts = []
    for name, rows in loaded.as_dict().items():
        keys, before = KEYS.get(name, ["id"]), stored.as_dict()[name]
        found = table_changes(_met(before, rows, keys), rows, keys, runs=["batch_id"])
        parts.append(found.select("batch_id", F.lit(name).alias("table_name"), "record_key", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, parts)
