"""Splits stored tables into rows that keep every rule of the schema and rows to quarantine.

Rules are applied parents first: a row whose foreign key names an unclean row is unclean itself, so a
bad competition takes its seasons, their rosters and their matches along. Every rule that a row breaks is
kept with it. Values are never altered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import LENGTH_LIMITS, MATCH_STATUSES, TABLE_ORDER, WINNERS
from ..session import materialize
from ..sources.tables import LeagueTables
from .audits import NOT_NULL_COLUMNS, RANGE_CHECKS, RELATIONSHIPS, UNIQUE_KEYS


@dataclass(frozen=True)
class RepairedTables:
    """`quarantine` has table_name, record (the row as JSON) and broken_rules (array of string)."""

    clean: LeagueTables
    quarantine: DataFrame


def row_rules(table: str) -> dict[str, Column]:
    """Rules that a row breaks by itself, each with its condition."""
    rules = {f"{c} is null": F.col(c).isNull() for t, c in NOT_NULL_COLUMNS if t == table}
    rules |= {f"not {rule}": ~F.expr(rule) for _, t, rule in RANGE_CHECKS if t == table}
    rules |= {f"{c} is longer than {most}": F.char_length(c) > most for t, c, most in LENGTH_LIMITS if t == table}
    if table == "matches":
        rules["a team plays itself"] = F.col("home_team_id") == F.col("away_team_id")
        rules["status is unknown"] = ~F.col("status").isin(*MATCH_STATUSES)
        rules["winner is unknown"] = ~F.col("winner").isin(*WINNERS)
    return rules


def _with_broken_rules(table: str, stored: DataFrame, clean: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of a table with the names of all rules they break."""
    rows = stored.distinct()
    rules = row_rules(table)
    for number, (_, keys) in enumerate(entry for entry in UNIQUE_KEYS if entry[0] == table):
        names = [f"_key{number}_{i}" for i in range(len(keys))]
        filled = stored.distinct().dropna(subset=list(keys))
        repeated = filled.groupBy(*(F.col(k).alias(n) for k, n in zip(keys, names))).count()
        repeated = repeated.where("count > 1").select(*names, F.lit(True).alias(f"_repeated{number}"))
        rows = rows.join(repeated, [F.col(k) == F.col(n) for k, n in zip(keys, names)], "left").drop(*names)
        rules[f"{', '.join(keys)} not unique"] = F.col(f"_repeated{number}")
    for number, (_, column, parent, parent_column) in enumerate(entry for entry in RELATIONSHIPS if entry[0] == table):
        named = clean[parent].select(F.col(parent_column).alias(f"_parent{number}"))
        rows = rows.join(named, F.col(column) == F.col(f"_parent{number}"), "left")
        rules[f"{column} names no clean row of {parent}"] = F.col(column).isNotNull() & F.col(f"_parent{number}").isNull()
    broken = F.filter(F.array(*(F.when(condition, rule) for rule, condition in rules.items())), lambda rule: rule.isNotNull())
    return rows.select(*stored.columns, broken.alias("broken_rules"))


def repair(tables: LeagueTables) -> RepairedTables:
    """Clean and quarantined rows of the five tables. Identical rows count as one. A key that different
    rows share makes all of them unclean. Repairing the clean tables again removes nothing."""
    clean: dict[str, DataFrame] = {}
    quarantine = None
    for name in TABLE_ORDER:
        stored = tables.as_dict()[name]
        judged = materialize(_with_broken_rules(name, stored, clean), reliable=True)
        clean[name] = judged.where(F.size("broken_rules") == 0).select(*stored.columns)
        unclean = judged.where(F.size("broken_rules") > 0).select(
            F.lit(name).alias("table_name"), F.to_json(F.struct(*stored.columns)).alias("record"), "broken_rules"
        )
        quarantine = unclean if quarantine is None else quarantine.unionByName(unclean)
    return RepairedTables(LeagueTables(**clean), quarantine)


def write_repaired(repaired: RepairedTables, folder: str) -> None:
    """Writes the clean tables as `<folder>/<table>` and all other rows as `<folder>/quarantine`."""
    for name, rows in repaired.clean.as_dict().items():
        rows.write.parquet(f"{folder}/{name}")
    repaired.quarantine.write.parquet(f"{folder}/quarantine")
