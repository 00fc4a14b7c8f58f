"""Splitting stored tables into clean and quarantined rows."""

from __future__ import annotations

import json

from league_fixture import MATCHES_ROWS, TEAMS_ROWS, league
from leaguelake.operators import repair
from leaguelake.plans import folder as queries


def test_unclean_rows_take_their_children_along_with_every_reason(spark):
    renamed = (2, "Birch FC", None, None, None)
    odd = (108, 10, MATCHES_ROWS[0][2], 0, 3, 3, "finished", -1, 0, "HOME")
    tables = league(spark, matches_rows=[*MATCHES_ROWS, MATCHES_ROWS[1], odd], teams_rows=[*TEAMS_ROWS, TEAMS_ROWS[0], renamed])
    found = repair.repair(tables)
    assert sorted(r.id for r in found.clean.teams.collect()) == [1, 3, 4, 5, 6, 7]
    assert sorted(r.id for r in found.clean.matches.collect()) == [102, 104, 105, 107, 201, 202, 203, 204]
    broken = {(r.table_name, json.loads(r.record).get("id")): set(r.broken_rules) for r in found.quarantine.collect()}
    assert broken["teams", 2] == {"id not unique"}
    assert broken["matches", 101] == {"away_team_id names no clean row of teams"}
    assert broken["matches", 108] == {"not matchday > 0", "not home_goals >= 0", "a team plays itself", "status is unknown", "winner is unknown"}


def test_repairing_again_removes_nothing(spark, data_root):
    first = repair.repair(queries.read_folder(spark, str(data_root / "sf0.001")))
    again = repair.repair(first.clean)
    assert again.quarantine.isEmpty()
    for name, rows in again.clean.as_dict().items():
        assert rows.count() == first.clean.as_dict()[name].count() > 0
