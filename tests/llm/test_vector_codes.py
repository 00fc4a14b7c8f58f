"""Vector codes against plain rounds of nearest entries and means. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from leaguelake.llm import vector_codes


def nearest(parts, book):
    distances = ((parts[:, None, :] - book[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


@pytest.mark.parametrize("entries", [1, 2, 40])
def test_search_finds_the_nearest_entry_and_the_first_of_equal_ones(entries):
    rng = np.random.default_rng(entries)
    book = rng.integers(-4, 5, (entries, 6))
    parts = np.concatenate([rng.integers(-9, 10, (500, 6)), np.repeat(book, 2, axis=0)])
    found = vector_codes.SortedEntries(book).nearest(parts)
    for mine, plain in zip(found, nearest(parts, book)):
        assert mine.tolist() == plain.tolist()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist(), f"l{i % 3}" if i % 4 else None, "own") for i in range(600)]
    nan, infinite = float("nan"), float("inf")
    odd = [None, [], [1.0] * 7, [nan] + [0.0] * 7, [infinite] + [0.0] * 7, [None] + [0.0] * 7, [1e30] + [0.0] * 7]
    rows += [(700 + i, vector, "l1", "own") for i, vector in enumerate(odd)] + rows[:5]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, code string").repartition(4)


def test_codes_and_errors_equal_plain_rounds(vectors):
    codebooks = vector_codes.train_codebooks(vectors, parts=2, rounds=3)
    rows = sorted((r.vec_id, tuple(r.embedding), r.label) for r in vectors.collect() if r.vec_id < 700)
    whole = np.floor(1024 * np.array([r[1] for r in rows])).astype("int64")
    codes, errors = [], 0
    for part in range(2):
        values = whole[:, 4 * part : 4 * part + 4]
        book = values[:256].copy()
        for _ in range(3):
            entry, _ = nearest(values, book)
            for e in set(entry.tolist()):
                book[e] = values[entry == e].sum(axis=0) // (entry == e).sum()
        assert codebooks[part].tolist() == book.tolist()
        entry, error = nearest(values, book)
        codes.append(entry)
        errors = errors + error
    found = vector_codes.with_label_errors(vector_codes.encode_vectors(vectors, codebooks)).collect()
    of_label = {label: sum(int(e) for e, r in zip(errors, rows) if r[2] == label) for label in {r[2] for r in rows}}
    wanted = [(r[0], bytes([a, b]), int(e), of_label[r[2]]) for r, a, b, e in zip(rows, *codes, errors)]
    assert sorted((r.vec_id, bytes(r.code), r.error, r.label_error) for r in found) == sorted(wanted)


def test_no_usable_vectors_give_no_codes(vectors):
    for none in (vectors.limit(0), vectors.where("vec_id in (700, 701)")):
        codebooks = vector_codes.train_codebooks(none)
        assert vector_codes.encode_vectors(none, codebooks).count() == 0


def test_vectors_that_cannot_be_cut_are_refused(vectors):
    with pytest.raises(ValueError, match="3 equal parts"):
        vector_codes.train_codebooks(vectors, parts=3)
