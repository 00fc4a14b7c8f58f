"""Marts, reports and audits on the hand-worked league."""

from __future__ import annotations

import datetime as dt

from league_fixture import EXPECTED_STANDINGS, TEAMS_ROWS, league
from leaguelake.operators import audits, dashboards, marts, reports


def test_fact_and_per_team_row_counts(spark):
    t = league(spark)
    fct = marts.fct_matches(t)
    assert fct.count() == 11
    assert marts.team_match_results(fct).count() == 16


def test_season_label_and_utc_day_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = {r.match_id: r for r in marts.fct_matches(league(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[101].match_date == dt.date(2025, 8, 15)
    assert rows[101].season == "2025/26"
    assert rows[201].season == "1999/00"


def test_outcome_follows_winner_and_only_finished_scores(spark):
    rows = {r.match_id: r for r in marts.fct_matches(league(spark)).collect()}
    awarded = rows[102]
    assert awarded.winner_code == "HOME_TEAM" and awarded.result is None and awarded.home_points is None
    no_winner = rows[201]
    assert no_winner.result is None and no_winner.is_draw is None
    assert (no_winner.home_points, no_winner.away_points) == (0, 0)
    assert rows[202].is_draw is True and rows[202].total_goals is None


def test_finished_match_without_winner_gives_two_losses_without_loss_flag(spark):
    tmr = marts.team_match_results(marts.fct_matches(league(spark)))
    sides = tmr.where("match_id = 201").collect()
    assert sorted((r.venue, r.result, r.loss, r.points) for r in sides) == [
        ("AWAY", "LOSS", 0, 0),
        ("HOME", "LOSS", 0, 0),
    ]


def test_standings_match_hand_worked_table(spark):
    rows = marts.team_standings(league(spark)).collect()
    got = sorted(
        (
            r.season_id, r.position, r.team_name, r.played, r.wins, r.draws, r.losses,
            r.goals_for, r.goals_against, r.goal_difference, r.points,
            (r.home_played, r.home_wins, r.home_points,
             None if r.home_points_per_match is None else str(r.home_points_per_match)),
            (r.away_played, r.away_wins, r.away_points,
             None if r.away_points_per_match is None else str(r.away_points_per_match)),
        )
        for r in rows
    )
    assert got == sorted(EXPECTED_STANDINGS)


def test_reports_on_hand_worked_league(spark):
    t = league(spark)
    assert [tuple(r) for r in reports.top_winning_team(t).collect()] == [("Ash", 2)]
    scoring = [(r.team, str(r.goals_per_match)) for r in reports.top_scoring_teams(t).collect()]
    assert scoring == [("Ash", "2.00"), ("Cedar", "1.00"), ("Gum", "1.00"), ("Birch", "0.50"),
                       ("Elm", "0.33"), ("Fir", "0.33")]
    avg = [(r.competition, str(r.average_goals)) for r in reports.average_goals_by_competition(t).collect()]
    assert avg == [("Alpha", "2.50"), ("Beta", "1.33")]
    home = [(r.team, r.home_matches, r.home_wins, str(r.home_win_percentage)) for r in reports.home_record(t).collect()]
    assert home[:2] == [("Gum", 2, 2, "100.00"), ("Ash", 2, 1, "50.00")]
    by_day = [(r.competition, r.matchday, r.total_goals) for r in reports.goals_by_matchday(t).collect()]
    assert by_day[0] == ("Beta", 2, None)
    assert sorted(by_day[1:], key=repr) == sorted(
        [("Alpha", 2, 5), ("Alpha", 3, 3), ("Alpha", 1, 2), ("Beta", 1, 2), ("Beta", 3, 1), ("Beta", None, 1)],
        key=repr,
    )
    draws = sorted((r.competition, str(r.draw_percentage)) for r in reports.draw_percentage_by_competition(t).collect())
    assert draws == [("Alpha", "25.00"), ("Beta", "25.00")]
    ha = [tuple(r) for r in reports.home_away_goals_by_competition(t).collect()]
    assert ha == [("Beta", 3, 1, 2), ("Alpha", 4, 6, -2)]


def test_season_overview_on_hand_worked_league(spark):
    rows = dashboards.season_overview(marts.fct_matches(league(spark))).collect()
    got = sorted((r.competition_name, r.matches_played, r.total_goals, str(r.average_goals), str(r.draw_percentage)) for r in rows)
    assert got == [("Alpha", 4, 10, "2.50", "25.00"), ("Beta", 4, 4, "1.33", "25.00")]
    only_beta = dashboards.season_overview(marts.fct_matches(league(spark)), ["BE"]).collect()
    assert [r.competition_code for r in only_beta] == ["BE"]


def test_audit_fails_only_on_extra_time_status(spark):
    rows = audits.data_audit(league(spark)).collect()
    assert len(rows) == 27
    failed = [(r.test_name, r.column_name) for r in rows if not r.passed]
    assert failed == [("accepted_values", "status")]


def test_each_audit_rule_can_fail(spark):
    """Dirty rows (made up for the test) make every rule family report failures."""
    from league_fixture import MATCHES_ROWS

    dirty_matches = MATCHES_ROWS + [
        (101, 10, MATCHES_ROWS[0][2], 0, 1, 1, "Finished", -1, 0, "HOME"),
        (301, 99, MATCHES_ROWS[0][2], None, 8, 9, None, None, None, None),
    ]
    dirty_teams = TEAMS_ROWS + [(1, "Ash again", None, "TOO-LONG-TLA", None), (8, None, None, None, None)]
    t = league(spark, matches_rows=dirty_matches, teams_rows=dirty_teams)
    audit = {(r.test_name, r.table_name, r.column_name): r.failures for r in audits.data_audit(t).collect()}
    assert audit[("not_null", "matches", "status")] == 1
    assert audit[("not_null", "teams", "name")] == 1
    assert audit[("unique", "matches", "id")] == 1
    assert audit[("unique", "teams", "id")] == 1
    assert audit[("relationships", "matches", "season_id")] == 1
    assert audit[("relationships", "matches", "away_team_id")] == 1
    assert audit[("accepted_values", "matches", "status")] == 2
    assert audit[("accepted_values", "matches", "winner")] == 1
    assert audit[("no_same_team_in_match", "matches", "home_team_id,away_team_id")] == 1
    ranges = {r.check_name: r.failures for r in audits.range_check_audit(t).collect()}
    assert ranges["valid_matchday"] == 1 and ranges["valid_home_goals"] == 1
    lengths = {(r.table_name, r.column_name): r.failures for r in audits.length_limit_audit(t).collect()}
    assert lengths[("teams", "tla")] == 1
    same = audits.same_team_audit(t).collect()
    assert [(r.match_id, r.team_id) for r in same] == [(101, 1)]


def test_team_form_on_hand_worked_league(spark):
    results = marts.team_match_results(marts.fct_matches(league(spark)))
    form = {(r.season_id, r.team_name): (r.form, r.form_points) for r in reports.team_form(results).collect()}
    assert form == {
        (10, "Ash"): ("WWL", 6),
        (10, "Birch"): ("LD", 1),
        (10, "Cedar"): ("DLW", 4),
        (20, "Elm"): ("LDL", 1),
        (20, "Fir"): ("LDL", 1),
        (20, "Gum"): ("WW", 6),
    }
    last_two = {(r.season_id, r.team_name): r.form for r in reports.team_form(results, last=2).collect()}
    assert last_two[(10, "Ash")] == "WL"


def test_name_tie_break_by_code_point_or_collation(spark):
    """Two rostered teams without games tie on every counter; only the name decides."""
    from league_fixture import TEAMS_ROWS

    teams = [row for row in TEAMS_ROWS if row[0] not in (3, 4)] + [
        (3, "Zeta", None, None, None),
        (4, "Élan", None, None, None),
    ]
    from leaguelake.schemas import MATCHES

    t = league(spark, teams_rows=teams).replace(matches=spark.createDataFrame([], MATCHES))
    by_code_point = [r.team_name for r in marts.team_standings(t).where("season_id = 10").orderBy("position").collect()]
    assert by_code_point.index("Zeta") < by_code_point.index("Élan")
    collated = [r.team_name for r in marts.team_standings(t, name_collation="UNICODE").where("season_id = 10").orderBy("position").collect()]
    assert collated.index("Élan") < collated.index("Zeta")
