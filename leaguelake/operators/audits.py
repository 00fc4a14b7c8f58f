"""Data-quality audits of the stored tables.

The stored tables are written without constraints, so every rule of the table definitions
and every data test is an operator that counts (or lists) violating rows. Nulls pass every
rule except not-null, strings compare exactly, and repeated rows count each time.

Each audit reads a table once per key it groups on: row-level rules of one table share one
aggregate, foreign keys are pre-aggregated per child value before the anti join, and key
uniqueness is a partial+final aggregate, so no audit moves whole rows through a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import AUDIT_STATUSES, LENGTH_LIMITS, WINNERS
from ..sources.tables import LeagueTables

# Columns that must never be null: (table, column).
NOT_NULL_COLUMNS = (
    ("competitions", "id"),
    ("competitions", "code"),
    ("seasons", "id"),
    ("seasons", "competition_id"),
    ("teams", "id"),
    ("teams", "name"),
    ("season_teams", "season_id"),
    ("season_teams", "team_id"),
    ("matches", "id"),
    ("matches", "season_id"),
    ("matches", "home_team_id"),
    ("matches", "away_team_id"),
    ("matches", "status"),
)

# Primary and unique keys: (table, key columns).
UNIQUE_KEYS = (
    ("competitions", ("id",)),
    ("competitions", ("code",)),
    ("seasons", ("id",)),
    ("seasons", ("competition_id", "start_date", "end_date")),
    ("teams", ("id",)),
    ("season_teams", ("season_id", "team_id")),
    ("matches", ("id",)),
)

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("seasons", "competition_id", "competitions", "id"),
    ("season_teams", "season_id", "seasons", "id"),
    ("season_teams", "team_id", "teams", "id"),
    ("matches", "season_id", "seasons", "id"),
    ("matches", "home_team_id", "teams", "id"),
    ("matches", "away_team_id", "teams", "id"),
)

# Range rules: (check name, table, predicate as SQL). A null outcome passes.
RANGE_CHECKS = (
    ("valid_season_dates", "seasons", "end_date >= start_date"),
    ("valid_current_matchday", "seasons", "current_matchday > 0"),
    ("valid_matchday", "matches", "matchday > 0"),
    ("valid_home_goals", "matches", "home_goals >= 0"),
    ("valid_away_goals", "matches", "away_goals >= 0"),
)


def _rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of same-shaped audit parts."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _counts_to_rows(agg: DataFrame, labels: Sequence[tuple], label_names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with columns c0..cN into one row per label via `stack`."""
    parts = []
    for i, label in enumerate(labels):
        parts.extend(F.lit(v) for v in label)
        parts.append(F.col(f"c{i}"))
    names = [*label_names, "failures"]
    return agg.select(F.stack(F.lit(len(labels)), *parts).alias(*names))


def _row_rules(tables: LeagueTables, rules: Sequence[tuple[str, str, str, Column]]) -> DataFrame:
    """Rows that break each rule (test name, table, columns, condition of a broken row). Each table is
    read once for all of its rules."""
    frames = tables.as_dict()
    out = []
    for table in dict.fromkeys(rule[1] for rule in rules):
        own = [rule for rule in rules if rule[1] == table]
        agg = frames[table].agg(*[F.count_if(rule[3]).alias(f"c{i}") for i, rule in enumerate(own)])
        out.append(_counts_to_rows(agg, [rule[:3] for rule in own], ["test_name", "table_name", "column_name"]))
    return _rows(out).withColumn("failures", F.col("failures").cast("long"))


def _null_rules() -> list[tuple[str, str, str, Column]]:
    return [("not_null", table, column, F.col(column).isNull()) for table, column in NOT_NULL_COLUMNS]


def not_null_audit(tables: LeagueTables) -> DataFrame:
    """Null count of each of the thirteen required columns; zero counts still appear."""
    return _row_rules(tables, _null_rules()).drop("test_name")


def _duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per repeated key value: how many rows carry it (rows with a null key are ignored)."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    counted = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") >= 2)


def unique_audit(tables: LeagueTables) -> DataFrame:
    """Distinct key values held by two or more rows, and the rows carrying them, per key."""
    frames = tables.as_dict()
    out = []
    for table, keys in UNIQUE_KEYS:
        dup = _duplicates(frames[table], keys).agg(
            F.count(F.lit(1)).alias("failures"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
        )
        out.append(
            dup.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                "failures",
                "duplicate_rows",
            )
        )
    return _rows(out)


def relationship_audit(tables: LeagueTables) -> DataFrame:
    """Child rows pointing to no parent, for the six foreign keys.

    Each child table is read once. Its rows are counted per key value before the values are looked up,
    so a key that many rows share is looked up once."""
    frames = tables.as_dict()
    out = []
    for child in dict.fromkeys(r[0] for r in RELATIONSHIPS):
        links = [r[1:] for r in RELATIONSHIPS if r[0] == child]
        keys = [F.struct(F.lit(c).alias("link"), F.lit(p).alias("parent"), F.col(c).alias("value")) for c, p, _ in links]
        values = frames[child].select(F.inline(F.array(*keys))).where(F.col("value").isNotNull())
        counted = values.groupBy("link", "parent", "value").agg(F.count(F.lit(1)).alias("rows"))
        parents = _rows([frames[p].select(F.lit(p).alias("parent"), F.col(k).alias("value")) for p, k in dict.fromkeys(r[1:] for r in links)])
        missing = counted.join(parents, ["parent", "value"], "left_anti")
        sums = [F.coalesce(F.sum(F.when(F.col("link") == c, F.col("rows"))), F.lit(0)).alias(f"c{i}") for i, (c, _, _) in enumerate(links)]
        labels = ["child_table", "child_column", "parent_table", "parent_column"]
        out.append(_counts_to_rows(missing.agg(*sums), [(child, *link) for link in links], labels))
    return _rows(out).withColumn("failures", F.col("failures").cast("long"))


def accepted_values_audit(
    tables: LeagueTables,
    statuses: Sequence[str] = AUDIT_STATUSES,
    winners: Sequence[str] = WINNERS,
) -> DataFrame:
    """Values of matches.status and matches.winner outside their lists, with row counts."""
    m = tables.matches
    pairs = m.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("status").alias("column_name"),
                    F.col("status").alias("value"),
                    (~F.col("status").isin(list(statuses))).alias("bad"),
                ),
                F.struct(
                    F.lit("winner").alias("column_name"),
                    F.col("winner").alias("value"),
                    (~F.col("winner").isin(list(winners))).alias("bad"),
                ),
            )
        )
    )
    return (
        pairs.where(F.col("value").isNotNull() & F.col("bad"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def range_check_audit(tables: LeagueTables) -> DataFrame:
    """Rows breaking each of the five range rules (a rule that is unknown passes)."""
    frames = tables.as_dict()
    out = []
    for table in ("seasons", "matches"):
        checks = [(name, expr) for name, t, expr in RANGE_CHECKS if t == table]
        agg = frames[table].agg(
            *[F.count_if(~F.expr(expr)).alias(f"c{i}") for i, (_, expr) in enumerate(checks)]
        )
        out.append(_counts_to_rows(agg, [(n, table) for n, _ in checks], ["check_name", "table_name"]))
    return _rows(out).select(
        "check_name", "table_name", F.col("failures").cast("long").alias("failures")
    )


def length_limit_audit(tables: LeagueTables) -> DataFrame:
    """Values longer (in characters, blanks included) than their column's declared maximum."""
    frames = tables.as_dict()
    out = []
    for table in dict.fromkeys(t for t, _, _ in LENGTH_LIMITS):
        limits = [(c, n) for t, c, n in LENGTH_LIMITS if t == table]
        agg = frames[table].agg(
            *[F.count_if(F.char_length(c) > n).alias(f"c{i}") for i, (c, n) in enumerate(limits)]
        )
        parts = []
        for i, (c, n) in enumerate(limits):
            parts.extend([F.lit(table), F.lit(c), F.lit(n), F.col(f"c{i}")])
        out.append(
            agg.select(
                F.stack(F.lit(len(limits)), *parts).alias(
                    "table_name", "column_name", "max_length", "failures"
                )
            )
        )
    return _rows(out).select(
        "table_name",
        "column_name",
        F.col("max_length").cast("int").alias("max_length"),
        F.col("failures").cast("long").alias("failures"),
    )


def same_team_audit(tables: LeagueTables) -> DataFrame:
    """Stored matches in which a team plays itself, as often as they are stored."""
    return tables.matches.where(F.col("home_team_id") == F.col("away_team_id")).select(
        F.col("id").alias("match_id"),
        "season_id",
        F.col("home_team_id").alias("team_id"),
        "status",
    )


def data_audit(tables: LeagueTables, statuses: Sequence[str] = AUDIT_STATUSES) -> DataFrame:
    """The 27 data tests with their failure counts; `passed` is failures = 0.

    not_null, relationships and the same-team test count offending rows; unique and
    accepted_values count distinct offending values.
    """
    same_team = ("no_same_team_in_match", "matches", "home_team_id,away_team_id", F.col("home_team_id") == F.col("away_team_id"))
    row_rules = _row_rules(tables, [*_null_rules(), same_team])
    unique_parts = []
    frames = tables.as_dict()
    for table, column in (
        ("competitions", "id"),
        ("seasons", "id"),
        ("teams", "id"),
        ("matches", "id"),
        ("competitions", "code"),
    ):
        unique_parts.append(
            _duplicates(frames[table], [column]).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit("unique").alias("test_name"),
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "failures",
            )
        )
    relationships = relationship_audit(tables).select(
        F.lit("relationships").alias("test_name"),
        F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column_name"),
        "failures",
    )
    accepted = accepted_values_audit(tables, statuses).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    expected = tables.matches.sparkSession.createDataFrame(
        [("status",), ("winner",)], "column_name string"
    )
    accepted_rows = expected.join(accepted, "column_name", "left").select(
        F.lit("accepted_values").alias("test_name"),
        F.lit("matches").alias("table_name"),
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failures"),
    )
    parts = [row_rules, *unique_parts, relationships, accepted_rows]
    out = _rows(parts)
    return out.select(
        "test_name",
        "table_name",
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


class AuditFailed(RuntimeError):
    """Raised after the audit results are written when at least one data test failed."""


def failed_tests(audit: DataFrame) -> list[str]:
    """Names of failing tests (a bounded list: at most one entry per test)."""
    rows = audit.where(~F.col("passed")).select("test_name", "table_name", "column_name").collect()
    return sorted(f"{r.test_name}:{r.table_name}.{r.column_name}" for r in rows)
