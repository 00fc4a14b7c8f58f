"""Physical plans: equi-joins only, no Python in the hot path, pruned scans, no per-season window."""

from __future__ import annotations

import pytest

from leaguelake.plans import folder as queries

NO_PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")
NO_CROSS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(autouse=True)
def before_writing(monkeypatch):
    """Queries that write their table return the plan that makes it."""
    monkeypatch.setattr(queries, "_written", lambda rows, name: rows)


@pytest.mark.parametrize(
    "name",
    [
        "fct_matches", "team_match_results", "team_standings", "top_winning_team",
        "top_scoring_teams", "average_goals_by_competition", "home_record", "goals_by_matchday",
        "draw_percentage_by_competition", "home_away_goals_by_competition", "season_overview",
        "data_audit", "normalize_matches", "gated_load", "upsert_matches",
    ],
)
def test_no_python_and_no_nested_loop_join(spark, folder, name):
    plan = plan_of(getattr(queries, name)(spark, folder))
    for op in NO_PYTHON + NO_CROSS:
        assert op not in plan, f"{name} plans {op}"


def test_reports_read_only_needed_columns_with_pushed_filters(spark, folder):
    df = queries.top_winning_team(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    matches_scan = [line for line in text.splitlines() if "matches.parquet" in line]
    assert matches_scan, text
    scan = matches_scan[0]
    assert "ReadSchema: struct<home_team_id:bigint,away_team_id:bigint,status:string,winner:string>" in scan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,FINISHED)]" in scan


def test_standings_rank_without_a_per_season_window(spark, folder):
    df = queries.team_standings(spark, folder)
    plan = plan_of(df)
    assert "row_number" not in plan
    # The ranked input is read back from its materialized copy; the source tables are not
    # scanned again for the offsets or the output.
    assert "matches.parquet" not in plan and "season_teams.parquet" not in plan


def test_team_form_limits_each_group_before_the_shuffle(spark, folder):
    plan = plan_of(queries.team_form(spark, folder))
    # One group limit in the map stage and one after the exchange: a team with very many
    # matches still sends only its last few rows through the shuffle.
    assert plan.count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name,endpoint",
    [("normalize_competitions", "competition"), ("normalize_teams", "teams"), ("normalize_matches", "matches"), ("read_match_refreshes", "match")],
)
def test_only_the_needed_responses_are_parsed(spark, folder, name, endpoint):
    plan = plan_of(getattr(queries, name)(spark, folder))
    bodies = [line for line in plan.splitlines() if "FileScan" in line and ",body#" in line]
    assert len(bodies) == 1 and f"EqualTo(endpoint,{endpoint})" in bodies[0]


def test_the_audit_reads_matches_four_times(spark, folder):
    """For the row rules, the foreign keys, the accepted values and the repeated ids."""
    plan = queries.data_audit(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "utc_date" in line for line in plan.splitlines()) == 4
