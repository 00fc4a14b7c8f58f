"""Property tests against brute-force Python models on generated rows (nulls and repeats)."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leaguelake.functions.expressions import rounded_ratio
from leaguelake.operators.merge import insert_new_pairs, upsert

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

stored_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
    max_size=12,
)
incoming_rows = st.lists(
    st.tuples(st.integers(1, 6), st.one_of(st.none(), st.sampled_from(["x", "y"])), st.integers(1, 3), st.integers(0, 2), st.integers(0, 5)),
    max_size=12,
    unique_by=lambda r: (r[2], r[3], r[4]),
)


def model_upsert(stored, incoming):
    last = {}
    for row in sorted(incoming, key=lambda r: (r[2], r[3], r[4])):
        last[row[0]] = (row[0], row[1])
    kept = [r for r in stored if r[0] is None or r[0] not in last]
    return sorted(kept + list(last.values()), key=repr)


@SETTINGS
@given(stored=stored_rows, incoming=incoming_rows)
def test_upsert_matches_model_and_is_idempotent(spark, stored, incoming):
    s = spark.createDataFrame(stored, "id long, value string")
    i = spark.createDataFrame(incoming, "id long, value string, seq long, page int, position int")
    once = upsert(s, i)
    assert sorted(map(tuple, once.collect()), key=repr) == model_upsert(stored, incoming)
    twice = upsert(once, i)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


@SETTINGS
@given(
    stored=st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4)), max_size=10),
    incoming=st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4)), max_size=10),
)
def test_roster_insert_keeps_stored_repeats_and_adds_new_pairs_once(spark, stored, incoming):
    s = spark.createDataFrame(stored, "season_id long, team_id long")
    i = spark.createDataFrame(incoming, "season_id long, team_id long")
    got = sorted(map(tuple, insert_new_pairs(s, i).collect()))
    want = sorted(stored + sorted(set(incoming) - set(stored)))
    assert got == want


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=30))
def test_rounded_ratio_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(rounded_ratio("n", "d", 100).alias("r")).collect()]
    want = []
    for n, d in pairs:
        if d == 0:
            want.append(None)
        else:
            want.append((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    # Decimal keeps a signed zero (-0.00 for 0 / -1); compare values, not their text.
    assert got == want
    assert all(g is None or g.as_tuple().exponent == -2 for g in got)
