"""Landed API responses built by the tests. All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from leaguelake.schemas import LANDED_RESPONSES

FETCHED = dt.datetime(2026, 3, 2, 5, 0, tzinfo=dt.timezone.utc)


def competition_body(comp_id, code, name, season_id, start="2025-08-01", end="2026-05-31", matchday=3):
    return json.dumps({
        "id": comp_id, "code": code, "name": name, "area": {"name": "Test"},
        "currentSeason": {"id": season_id, "startDate": start, "endDate": end, "currentMatchday": matchday},
    })


def teams_body(*teams):
    return json.dumps({"count": len(teams), "teams": [
        {"id": t, "name": f"Team {t}", "shortName": None, "tla": f"T{t}", "crest": None, "founded": 1900}
        for t in teams
    ]})


def match(mid, season, home, away, status="FINISHED", score=(1, 0), winner="HOME_TEAM", utc="2025-09-01T15:00:00Z", matchday=1):
    body = {"id": mid, "utcDate": utc, "status": status, "matchday": matchday, "season": {"id": season},
            "homeTeam": {"id": home}, "awayTeam": {"id": away}, "referees": []}
    if score is not None:
        body["score"] = {"winner": winner, "fullTime": {"home": score[0], "away": score[1]}}
    return body


class Landing:
    """Accumulates landing rows with rising ids and fetch order."""

    def __init__(self, batch_id=20260302):
        self.batch_id = batch_id
        self.rows = []
        self.seq = 0

    def add(self, code, endpoint, body, http_status=200, match_id=None, attempt=0, page=0, batch_id=None):
        self.seq += 1
        if not isinstance(body, str) and body is not None:
            body = json.dumps(body)
        self.rows.append((
            1000 + self.seq, batch_id or self.batch_id, code, endpoint, match_id, attempt, page,
            self.seq, FETCHED + dt.timedelta(seconds=self.seq), http_status, body,
        ))
        return self

    def competition(self, code, comp_id, season_id, team_ids, matches, **kw):
        self.add(code, "competition", competition_body(comp_id, code, f"League {code}", season_id), **kw)
        self.add(code, "teams", teams_body(*team_ids), **kw)
        self.add(code, "matches", {"matches": matches}, **kw)
        return self

    def frame(self, spark):
        return spark.createDataFrame(self.rows, LANDED_RESPONSES)
