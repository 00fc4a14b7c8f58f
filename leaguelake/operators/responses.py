"""Landed API responses: classification, de-duplication of refetches, and one-pass parsing.

Every response body is parsed once, into narrow typed records: one per response and one per
element of its team or match list. All normalizers, rejects and refresh decisions read those
records. The responses are dealt to all tasks before they are parsed: JSON compresses well, so a
few file blocks may hold all of it, and match lists often lie side by side. Only the narrow key
columns of the landing go through the window that finds refetched (superseded) responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_fields import bad, extract_fields, object_root, ok, present, whole_documents
from ..schemas import MATCH_STATUSES

# A response is refetched when another row has the same values of these columns (nulls
# compare equal) and a higher seq; only the last fetch counts.
RESPONSE_KEY = ("batch_id", "competition_code", "endpoint", "page", "match_id", "attempt")

LANDING_COLUMNS = (
    "response_id", "batch_id", "competition_code", "endpoint", "match_id", "attempt", "page",
    "seq",
)


def response_reason(http_status: Column, body: Column, doc: Column) -> Column:
    """Why a response cannot be used (null when usable), first applicable reason wins."""
    return (
        F.when(http_status.isNull(), F.lit("no_response"))
        .when(http_status >= 400, F.lit("http_error"))
        .when(body.isNull() | doc.isNull(), F.lit("invalid_json"))
        .when(~object_root(body), F.lit("not_object"))
    )


def classify_responses(landing: DataFrame) -> DataFrame:
    """Every landed response with the reason it cannot be used (or null) and whether a later
    fetch of the same request supersedes it."""
    doc = F.col("doc")
    labelled = whole_documents(landing, "body", "doc").select(
        "response_id",
        "batch_id",
        "competition_code",
        "endpoint",
        "attempt",
        "seq",
        "page",
        "match_id",
        response_reason(F.col("http_status"), F.col("body"), doc).alias("reason"),
    )
    latest = F.max("seq").over(Window.partitionBy(*RESPONSE_KEY))
    return labelled.select(
        "response_id",
        "batch_id",
        "competition_code",
        "endpoint",
        "attempt",
        "seq",
        "reason",
        (F.col("seq") < latest).alias("superseded"),
    )


def superseded_ids(landing: DataFrame) -> DataFrame:
    """response_id of every refetched response (narrow columns only; a small table)."""
    latest = F.max("seq").over(Window.partitionBy(*RESPONSE_KEY))
    keyed = landing.select("response_id", "seq", latest.alias("_latest"))
    return keyed.where(F.col("seq") < F.col("_latest")).select("response_id")


# Fields read from any JSON node: a competition body, a team element, a match element or a
# refreshed match body. {column: (json path, kind)}; see functions.json_fields.
FIELDS = {
    "id": ("$.id", "long"),
    "name": ("$.name", "string"),
    "code": ("$.code", "string"),
    "season_ref": ("$.currentSeason.id", "long"),
    "start_date": ("$.currentSeason.startDate", "date"),
    "end_date": ("$.currentSeason.endDate", "date"),
    "current_matchday": ("$.currentSeason.currentMatchday", "int"),
    "short_name": ("$.shortName", "string"),
    "tla": ("$.tla", "string"),
    "crest_url": ("$.crest", "string"),
    "status": ("$.status", "string"),
    "season_id": ("$.season.id", "long"),
    "utc_date": ("$.utcDate", "instant"),
    "matchday": ("$.matchday", "int"),
    "home_team_id": ("$.homeTeam.id", "long"),
    "away_team_id": ("$.awayTeam.id", "long"),
    "home_goals": ("$.score.fullTime.home", "int"),
    "away_goals": ("$.score.fullTime.away", "int"),
    "winner": ("$.score.winner", "string"),
}


def parse_responses(landing: DataFrame) -> DataFrame:
    """Landed responses as narrow typed records, parsed once by all tasks alike.

    Every response gives one row (`is_element` false) carrying `reason` (null when usable)
    and, for list endpoints, `items_size` (null when the list key is absent or not an array).
    Each element of a usable teams or matches list gives one more row (`is_element` true,
    0-based `position`). All rows carry the typed fields of their JSON node and the flags:
    has_status, status_valid, competition_ok, season_ok, team_ok, match_complete.
    """
    needed = landing.select(*LANDING_COLUMNS, "http_status", "body").repartition("response_id")
    landing = whole_documents(needed, "body", "doc")
    doc = F.col("doc")
    reason = response_reason(F.col("http_status"), F.col("body"), doc)
    staged = landing.select(
        *LANDING_COLUMNS, reason.alias("reason"), F.when(reason.isNull(), doc).alias("doc")
    )
    endpoint = F.col("endpoint")
    items = (
        F.when(endpoint == "teams", F.try_variant_get(F.col("doc"), "$.teams", "array<variant>"))
        .when(endpoint == "matches", F.try_variant_get(F.col("doc"), "$.matches", "array<variant>"))
    )
    with_items = staged.select(*LANDING_COLUMNS, "reason", "doc", items.alias("items"))
    nodes = F.concat(F.array(F.col("doc")), F.coalesce(F.col("items"), F.array().cast("array<variant>")))
    exploded = with_items.select(
        *LANDING_COLUMNS,
        "reason",
        F.when(endpoint.isin("teams", "matches"), F.size("items")).alias("list_size"),
        # There is always a first node. The outer form spares a filter on the array, which would parse the body again.
        F.posexplode_outer(nodes).alias("slot", "node"),
    )
    rows = exploded.select(
        *LANDING_COLUMNS,
        "reason",
        (F.col("slot") > 0).alias("is_element"),
        F.when(F.col("slot") > 0, F.col("slot") - 1).alias("position"),
        F.when((F.col("slot") == 0) & (F.col("list_size") >= 0), F.col("list_size")).alias("items_size"),
        "node",
    )
    typed = extract_fields(rows, "node", FIELDS)
    match_complete = (
        ok("id") & ok("season_id") & ok("utc_date") & ok("home_team_id") & ok("away_team_id")
        & ~bad("matchday") & ~bad("home_goals") & ~bad("away_goals")
    )
    return typed.select(
        *LANDING_COLUMNS,
        "reason",
        "is_element",
        "position",
        "items_size",
        *FIELDS.keys(),
        present("status").alias("has_status"),
        F.coalesce(F.col("status").isin(list(MATCH_STATUSES)), F.lit(False)).alias("status_valid"),
        (ok("id") & ok("code") & ok("name")).alias("competition_ok"),
        (ok("id") & ok("season_ref") & ok("start_date") & ok("end_date") & ~bad("current_matchday")).alias(
            "season_ok"
        ),
        (ok("id") & ok("name")).alias("team_ok"),
        match_complete.alias("match_complete"),
    )


def counted_responses(parsed: DataFrame, landing: DataFrame) -> DataFrame:
    """Parsed records without those of refetched responses (anti join on a small id set)."""
    return parsed.join(superseded_ids(landing), "response_id", "left_anti")
