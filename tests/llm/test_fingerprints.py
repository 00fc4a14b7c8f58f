"""Fingerprints against votes counted one by one, and their search against all pairs. All texts are
made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from leaguelake.llm import fingerprints


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def made_up(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioklmnst") for _ in range(rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = made_up(900, 1)
    texts = [long, long.upper().replace(" ", " \t"), long + " " + made_up(60, 2), made_up(900, 3), "one two", None, "", " \n", "x\x00y é"]
    rows = [(i, text, "mine") for i, text in enumerate(texts)] + [(None, "no number", "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)


def test_each_bit_follows_the_majority_of_term_hashes(docs):
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs).collect()}
    hashes = docs.select("doc_id", F.explode(fingerprints.terms("text")).alias("a")).withColumn("b", F.xxhash64("a")).collect()
    for doc_id, bits in found.items():
        own = [(r.a, r.b) for r in hashes if r.doc_id == doc_id]
        for half in range(2):
            ones = [sum(h[half] >> bit & 1 for h in own) for bit in range(64)]
            assert bits[half] == signed(sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(own)))
    assert found[0] == found[1] != found[3] and found[5] == found[6] == found[7] == [0, 0]
    assert sum(r.doc_id == 4 for r in hashes) == 1 and sum(r.doc_id == 0 for r in hashes) == 896


def test_likeness_tells_edited_from_unrelated_texts(spark, docs):
    of = fingerprints.fingerprints(docs)
    first = of.where("doc_id = 0").select(F.col("fingerprint").alias("first"))
    near = {r.doc_id: r.near for r in of.join(first).select("doc_id", fingerprints.likeness("first", "fingerprint").alias("near")).collect()}
    assert near[1] == 1 and near[2] > 0.8 and 0.3 < near[3] < 0.7


@pytest.mark.parametrize("radius,agree", [(0, 1), (3, 1), (3, 2), (6, 1)])
def test_search_equals_all_pairs(spark, radius, agree):
    rng = random.Random(radius)
    base = [rng.getrandbits(128) for _ in range(12)]
    values = base + [b ^ sum(1 << bit for bit in rng.sample(range(128), rng.randint(0, 7))) for b in base for _ in range(9)]
    rows = [([signed(v & (1 << 64) - 1), signed(v >> 64)], i % 4 == 0) for i, v in enumerate(values + values[:9])] + [(None, True)]
    stored = spark.createDataFrame(rows, "fingerprint array<bigint>, wanted boolean").repartition(3)
    found = fingerprints.near_fingerprints(stored.where("wanted"), stored, radius, agree).collect()
    wanted = {tuple(bits) for bits, chosen in rows if chosen and bits}
    distance = lambda a, b: sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a, b))
    pairs = [(a, b, distance(a, b)) for a in wanted for b in {tuple(bits) for bits, _ in rows if bits} if distance(a, b) <= radius]
    assert sorted((tuple(r.fingerprint), tuple(r.near), r.apart) for r in found) == sorted(pairs)


def test_no_documents_have_no_fingerprints(docs):
    none = fingerprints.fingerprints(docs.limit(0))
    assert none.count() == fingerprints.near_fingerprints(none, none).count() == 0
