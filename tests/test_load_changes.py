"""The change log of loads. All payloads are made up for the test."""

from landing_fixture import match

from leaguelake.operators.changes import table_changes
from leaguelake.schemas import TEAMS


def test_rows_are_compared_column_by_column(spark):
    before = [(1, "A", None, "a", None), (2, "B", None, None, None), (2, "B", "b", None, "u"), (3, "C", None, None, None), (3, "C", None, None, None), (4, "D", "d", None, None), (4, "D", None, None, None)]
    after = [(1, "A", None, None, None), (2, "B", None, None, None), (3, "C", None, None, None), (4, "D", "d", None, None), (4, "D", None, None, None), (5, None, None, None, None)]
    found = table_changes(spark.createDataFrame(before, TEAMS), spark.createDataFrame(after, TEAMS), ["id"]).collect()
    assert sorted((r.record_key, r.change, r.changed_columns) for r in found) == [
        ("1", "updated", ["tla"]), ("2", "updated", ["short_name", "crest_url"]), ("5", "inserted", []),
    ]
