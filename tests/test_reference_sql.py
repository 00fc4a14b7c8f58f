"""Every query over the stored tables agrees with its reference SQL run by DuckDB.

The SQL joins first and aggregates after; the DataFrame code aggregates before joining, ranks
without a per-season window and uses exact integer rounding, so agreement checks the rewrite.
For the landing, DuckDB's own JSON functions parse the same bodies the Spark VARIANT code does.
The session runs in a non-UTC time zone to show that dates do not depend on it.
"""

from __future__ import annotations

import duckdb
import pytest

from helpers import as_bag, norm, rows_of
from leaguelake.operators import sql as reference_sql
from leaguelake.plans import folder as queries

TABLES = ("competitions", "seasons", "teams", "season_teams", "matches", "landed_responses")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        path = data_root.parent / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(autouse=True)
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, folder, duck, name):
    got = rows_of(getattr(queries, name)(spark, folder))
    want = [tuple(norm(v) for v in row) for row in duck.execute(reference_sql.statement(name)).fetchall()]
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize(
    "name,order",
    [
        ("league_table", ["competition_code", "season_id", "position"]),
        ("goal_difference_comparison", None),
        ("average_goals_by_competition", None),
        ("home_record", None),
    ],
)
def test_sorted_reports_keep_their_order(spark, folder, duck, name, order):
    """Order-sensitive outputs: the sort keys must be non-increasing/non-decreasing."""
    df = getattr(queries, name)(spark, folder)
    rows = df.collect()
    if name == "league_table":
        keys = [(r.competition_code or "", r.season_id, r.position) for r in rows]
        assert keys == sorted(keys)
    elif name == "goal_difference_comparison":
        keys = [(r.competition_code or "", r.season_id, -r.goal_difference) for r in rows]
        assert keys == sorted(keys)
    elif name == "average_goals_by_competition":
        values = [r.average_goals for r in rows]
        nulls = [v is None for v in values]
        assert nulls == sorted(nulls, reverse=True)
        numbers = [v for v in values if v is not None]
        assert numbers == sorted(numbers, reverse=True)
    else:
        values = [r.home_win_percentage for r in rows]
        assert values == sorted(values, reverse=True)
