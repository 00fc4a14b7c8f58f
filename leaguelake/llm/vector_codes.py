"""Product quantization: each vector is stored as a few one-byte codes, one for each of its parts.

Vectors become whole numbers first, so that distances are exact and results do not depend on how
rows are spread over tasks. Every part position has a codebook of up to 256 entries, refined over a
few rounds: each part counts towards its nearest entry, which then moves to the mean of its parts.
What passes through the driver are the codebooks and the sums for their next entries, whose size
depends on the length of a vector alone.

The nearest entry comes from an equal-average search. Two vectors whose sums differ by g lie at
least g * g / length apart, squared. With the entries sorted by sum, a part meets them outwards from
its own sum, and stops when that bound exceeds the best distance found on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Whole numbers for each unit of a component.
SCALE = 1024
ENTRIES = 256
#: Vectors that are compared at once.
SLICE_ROWS = 8_192


def largest(width: int) -> float:
    """Largest component of a part of `width` components for which all sums fit 64 bits."""
    return 2.0**20 / width


def whole_vectors(vectors: pa.Array, length: int, most: float) -> tuple[np.ndarray, np.ndarray]:
    """(places, values): floor(SCALE * component) of each usable vector and where it stands. Usable
    are vectors of `length` finite components, none of them null or beyond `most`."""
    right = pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False)
    places = np.flatnonzero(right.to_numpy(zero_copy_only=False))
    flat = vectors.filter(right).flatten().to_numpy(zero_copy_only=False)  # nulls become nan
    values = flat.astype("float64").reshape(-1, length)
    usable = (np.abs(values) <= most).all(axis=1)
    return places[usable], np.floor(SCALE * values[usable]).astype("int64")


class SortedEntries:
    """The entries of one codebook by their sums."""

    def __init__(self, entries: np.ndarray):
        sums = entries.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.sums, self.entries = sums[self.order], entries[self.order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; ties go to the lowest number."""
        own, length, last = parts.sum(axis=1), parts.shape[1], len(self.sums)
        start = np.searchsorted(self.sums, own)
        best, found = np.full(len(parts), np.iinfo("int64").max), np.full(len(parts), last)
        looking = {1: np.arange(len(parts)), -1: np.arange(len(parts))}
        for step in range(last):
            for way, rows in looking.items():
                at = start[rows] + step if way > 0 else start[rows] - 1 - step
                inside = (at >= 0) & (at < last)
                rows, at = rows[inside], at[inside]
                gap = self.sums[at] - own[rows]
                near = -(-gap * gap // length) <= best[rows]
                looking[way] = rows = rows[near]
                at = at[near]
                apart = parts[rows] - self.entries[at]
                distance, number = np.einsum("ij,ij->i", apart, apart), self.order[at]
                better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
                best[rows[better]], found[rows[better]] = distance[better], number[better]
            if not len(looking[1]) and not len(looking[-1]):
                break
        return found, best


def first_codebooks(vectors: DataFrame, key: str, vector: str, parts: int) -> np.ndarray:
    """[part, entry, place]: the parts of the usable vectors with the smallest keys, ascending. The
    first vector that is not empty sets the length."""
    first = vectors.where(F.size(vector) > 0).orderBy(key, vector).select(F.size(vector)).first()
    length = first[0] if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    most = largest(max(1, length // parts))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= most, F.lit(False)))  # nan exceeds every number
    rows = vectors.where((F.size(vector) == length) & usable).orderBy(key, vector).select(vector).limit(ENTRIES).collect()
    values = np.floor(SCALE * np.array([r[0] for r in rows], "float64").reshape(len(rows), length)).astype("int64")
    return np.stack(np.split(values, parts, axis=1))


def _cut(batches: Iterator[pa.RecordBatch], vector: str, codebooks: np.ndarray):
    """(rows, whole vectors cut into [part, row, place]) of the usable vectors."""
    parts, _, width = codebooks.shape
    for whole in batches:
        for at in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(at, SLICE_ROWS)
            places, values = whole_vectors(batch.column(vector), parts * width, largest(width))
            yield batch.take(pa.array(places)), values.reshape(-1, parts, width).transpose(1, 0, 2)


def refine(vectors: DataFrame, codebooks: np.ndarray, vector: str) -> np.ndarray:
    """The codebooks with each entry moved to the mean (rounded down) of the parts nearest to it."""
    names = [f"s{i}" for i in range(codebooks.shape[2])]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [SortedEntries(book) for book in codebooks]
        total, n = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], "int64")
        for _, cut in _cut(batches, vector, codebooks):
            for part, (book, values) in enumerate(zip(books, cut)):
                entry, _ = book.nearest(values)
                np.add.at(total[part], entry, values)
                n[part] += np.bincount(entry, minlength=n.shape[1])
        part, entry = np.nonzero(n)
        columns = [part.astype("int32"), entry.astype("int32"), n[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "n", *names])

    schema = "part int, entry int, n bigint, " + ", ".join(f"{name} bigint" for name in names)
    means = vectors.select(vector).mapInArrow(sums, schema).groupBy("part", "entry").agg(F.sum("n"), *(F.sum(name) for name in names))
    new = codebooks.copy()
    for part, entry, n, *total in means.collect():
        new[part, entry] = np.array(total) // n
    return new


def train_codebooks(vectors: DataFrame, parts: int = 4, rounds: int = 4, key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks [part, entry, place] for `vectors`, which is read once a round. Entries that are
    nearest to no part stay as they are."""
    codebooks = first_codebooks(vectors, key, vector, parts)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = refine(vectors, codebooks, vector)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Replaces the vectors by `code` (binary, one byte for each part) and `error` (bigint, the
    squared distance to what the code stands for, in units of 1 / SCALE squared).

    Left out are rows whose vector is null, has another length than the codebooks, or holds null,
    infinite or undefined components or some beyond `largest`. Repeated rows stay, and columns named
    code or error are replaced."""
    kept = [c for c in vectors.columns if c not in (vector, "code", "error")]
    schema = vectors.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    if not codebooks.size:
        return vectors.sparkSession.createDataFrame([], schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [SortedEntries(book) for book in codebooks]
        for rows, cut in _cut(batches, vector, codebooks):
            found = [book.nearest(values) for book, values in zip(books, cut)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype("uint8")
            new = [pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(sum(error for _, error in found))]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *new], schema.names)

    return vectors.select(*kept, vector).mapInArrow(encode, schema)


def with_label_errors(codes: DataFrame, label: str = "label") -> DataFrame:
    """Adds label_error: the error summed over all rows of the same label, nulls together. `codes`
    is written once and read twice."""
    codes = materialize(codes, reliable=True)
    totals = codes.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col(label).eqNullSafe(F.col("_label")), "left").drop("_label")
