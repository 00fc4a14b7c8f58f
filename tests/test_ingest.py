"""Ingest of landed responses: classification, refreshes, gating and idempotent merging."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landing_fixture import Landing, match
from leaguelake.operators import normalize, refresh, responses
from leaguelake.schemas import COMPETITIONS, MATCHES, SEASON_TEAMS, SEASONS, TEAMS
from leaguelake.sources.tables import LeagueTables


def empty_tables(spark) -> LeagueTables:
    return LeagueTables(
        competitions=spark.createDataFrame([], COMPETITIONS),
        seasons=spark.createDataFrame([], SEASONS),
        teams=spark.createDataFrame([], TEAMS),
        season_teams=spark.createDataFrame([], SEASON_TEAMS),
        matches=spark.createDataFrame([], MATCHES),
    )


def counted_of(spark, landing):
    df = landing.frame(spark)
    return responses.counted_responses(responses.parse_responses(df), df)


def test_classify_reasons_and_supersession(spark):
    landing = Landing()
    landing.add("A", "competition", None, http_status=None)
    landing.add("A", "teams", "{}", http_status=503)
    landing.add("A", "matches", '{"matches": [', http_status=200)
    landing.add("A", "matches", "[1, 2]", http_status=200)
    landing.add("B", "teams", '  {"teams": []}', http_status=200)
    landing.add("B", "matches", '{"matches": []} trailing', http_status=200)
    landing.add("B", "competition", '"just text"', http_status=200)
    got = {r.response_id: (r.reason, r.superseded) for r in responses.classify_responses(landing.frame(spark)).collect()}
    assert got == {
        1001: ("no_response", False),
        1002: ("http_error", False),
        1003: ("invalid_json", True),
        1004: ("not_object", False),
        1005: (None, False),
        1006: ("invalid_json", False),
        1007: ("not_object", False),
    }


def test_strict_fields_and_optional_score(spark):
    landing = Landing()
    quoted = match(3, 10, 1, 2)
    quoted["score"]["fullTime"]["home"] = "1"
    no_score = match(4, 10, 1, 2, status="TIMED", score=None, utc="2025-09-01T15:00+02:00")
    bad_date = match(5, 10, 1, 2, utc="2025-02-30T15:00:00Z")
    null_home = match(6, 10, 1, 2)
    null_home["homeTeam"] = None
    missing_status = match(7, 10, 1, 2)
    del missing_status["status"]
    unknown = match(8, 10, 1, 2, status="LIVE")
    landing.competition("A", 1, 10, [1, 2], [match(1, 10, 1, 2), quoted, no_score, bad_date, null_home, missing_status, unknown])
    counted = counted_of(spark, landing)
    loaded = {r.id: r for r in normalize.normalize_matches(counted).collect()}
    assert sorted(loaded) == [1, 4]
    assert loaded[4].home_goals is None and loaded[4].winner is None
    assert loaded[4].utc_date == dt.datetime(2025, 9, 1, 13, 0)
    rejects = sorted((r.position, r.match_id, r.reason) for r in normalize.payload_rejects(counted).collect())
    assert rejects == [(1, 3, "bad_match"), (3, 5, "bad_match"), (4, 6, "bad_match"), (5, 7, "missing_status")]
    invalid = [(r.match_id, r.status) for r in normalize.invalid_status_matches(counted).collect()]
    assert invalid == [(8, "LIVE")]


def test_refresh_resolution_order(spark):
    landing = Landing()
    listed = [match(1, 10, 1, 2), match(2, 10, 1, 2, status=None), match(3, 10, 2, 1, status="x"),
              match(4, 10, 1, 2, status="?"), match(5, 10, 2, 1, status="?"), match(6, 10, 1, 2, status="?")]
    landing.competition("A", 1, 10, [1, 2], listed)
    # match 2: attempt 1 invalid again, attempt 2 valid -> loaded at attempt 2
    landing.add("A", "match", match(2, 10, 1, 2, status="LIVE"), match_id=2, attempt=1)
    landing.add("A", "match", match(2, 10, 1, 2, status="FINISHED", score=(3, 3), winner="DRAW"), match_id=2, attempt=2)
    # match 3: both attempts invalid -> skipped; a stray attempt 3 is ignored
    landing.add("A", "match", match(3, 10, 2, 1, status="x"), match_id=3, attempt=1)
    landing.add("A", "match", match(3, 10, 2, 1, status="x"), match_id=3, attempt=2)
    landing.add("A", "match", match(3, 10, 2, 1), match_id=3, attempt=3)
    # match 4: attempt 1 fails with HTTP 500 -> failed
    landing.add("A", "match", None, http_status=500, match_id=4, attempt=1)
    # match 5: attempt 1 valid but incomplete -> failed
    incomplete = match(5, 10, 2, 1)
    del incomplete["utcDate"]
    landing.add("A", "match", incomplete, match_id=5, attempt=1)
    # match 6: nothing landed yet -> worklist asks for attempt 1, counts as skipped
    counted = counted_of(spark, landing)
    invalid = normalize.invalid_status_matches(counted)
    refreshes = refresh.read_match_refreshes(counted)
    got = {r.match_id: (r.outcome, r.attempt) for r in refresh.resolve_refreshes(invalid, refreshes).collect()}
    assert got == {2: ("loaded", 2), 3: ("skipped", None), 4: ("failed", 1), 5: ("failed", 1), 6: ("skipped", None)}
    work = {r.match_id: r.next_attempt for r in refresh.refresh_worklist(invalid, refreshes).collect()}
    assert work == {6: 1}
