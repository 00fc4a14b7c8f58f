"""A response body is judged by its whole text. All bodies are made up for the test."""

from leaguelake.operators.responses import classify_responses
from leaguelake.schemas import LANDED_RESPONSES

BODIES = {
    '{"a":1}' + " " * 1100: None,
    '{"a":1,"a":2}': None,
    '{"a":1}{"b":2}': "invalid_json",
    '{"teams":[]} oops}': "invalid_json",
    " " * 1100 + '{"a":1}xx': "invalid_json",
    '{"a":1}, "b"': "invalid_json",
    '"abc" xx': "invalid_json",
    "5 xx": "invalid_json",
    "": "invalid_json",
    '["a"]': "not_object",
    "null": "not_object",
}


def test_reason_depends_on_the_whole_body(spark):
    names = LANDED_RESPONSES.fieldNames()
    given = [{"response_id": i, "batch_id": 1, "competition_code": "X", "endpoint": "teams", "attempt": 0, "page": 0, "seq": i, "http_status": 200, "body": body} for i, body in enumerate(BODIES)]
    landing = spark.createDataFrame([tuple(row.get(n) for n in names) for row in given], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDED_RESPONSES))
    found = {r.response_id: r.reason for r in classify_responses(landing).collect()}
    assert [found[i] for i in range(len(BODIES))] == list(BODIES.values())
