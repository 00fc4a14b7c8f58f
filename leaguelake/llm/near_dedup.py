"""Groups of near-duplicate documents, by SetSketch registers and exact verification.

1. Documents with the same shingle set form a class, which one of them represents from then on.
2. Bands of register values put similar classes into common buckets.
3. Shingles that no other class has bound a class's similarity to all others. A pair is looked at
   only if that bound allows a link, which leaves heavily edited copies out.
4. In every bucket, each class is compared with one pivot, first the one with the fewest shingles of
   its own: the text that the others were copied from. Likely pairs, by the joint likelihood of
   their registers, are verified on their full sets, and verified links are joined to components.
   Classes that a bucket holds in one component need no further comparison, so a large group of
   copies costs one comparison each, not one for every pair. Further rounds take other pivots.
5. Classes that still share a bucket but no component may be linked without their pivot. Either they
   share a shingle that the pivot lacks, and a join on such shingles finds them, or all they share
   is in the pivot, and then what each has in common with it bounds their similarity. So no pivot's
   choice can lose a link, and unlinked copies of one text do not all meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .chunks import text_slices
from .components import connected_components
from .set_sketch import REGISTERS, estimate_similarity, registers, shingle_sets

#: Register values of a band: two sets of similarity 0.85 share one of the 25 bands with a chance of
#: 0.999993, two of 0.8 with 0.9995.
BAND = 6
PIVOT_ROUNDS = 3
#: An estimate may lie this far below the limit before a pair is ruled out (four deviations).
MARGIN = 0.13


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_key (128 bits that identify the set; null if empty), sketch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()), pa.array([registers(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, n_shingles bigint, set_key binary, sketch binary")


def band_buckets(classes: DataFrame) -> DataFrame:
    """bucket, id: for every class and band, the hash of the band's number and values."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.repeat(batch.column("id").to_numpy(), REGISTERS // BAND)
            buckets = [xxhash.xxh3_64_intdigest(s[at : at + 2 * BAND], at) - (1 << 63) for s in batch.column("sketch").to_pylist() for at in range(0, 2 * BAND * (REGISTERS // BAND), 2 * BAND)]
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(ids)], ["bucket", "id"])

    return classes.select("id", "sketch").mapInArrow(rows, "bucket bigint, id bigint")


def unshared_shingles(sets: DataFrame) -> DataFrame:
    """id, alone: how many shingles of each set no other set has."""
    holders = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    return holders.where("n = 1").groupBy("id").agg(F.count("*").alias("alone"))


def possible(n: str, common: str, percent: int) -> Column:
    """Whether a set (columns n and common) and the one described by the given columns can reach
    the similarity, when all shingles that each shares with any other set were in both."""
    most = F.least("common", common)
    return 100 * most >= percent * (F.col("n") + F.col(n) - most)


def likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose registers do not rule the similarity out, with the `estimate`."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                s = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "uint16").reshape(-1, REGISTERS) for c in ("s_a", "s_b")]
                found = estimate_similarity(*s, *(batch.column(c).to_numpy() for c in ("n_a", "n_b")))
                keep = pa.array(found >= similarity - MARGIN)
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found)], ["a", "b", "estimate"]).filter(keep)

    return sized.mapInArrow(rows, "a bigint, b bigint, estimate double")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least `percent` in a hundred of their union."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    joined = joined.select("a", "b", F.size(F.array_intersect("set_a", "set_b")).cast("long").alias("both"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return joined.where(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both"))).select("a", "b")


def remaining_pairs(placed: DataFrame, pivots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes in different components that can be linked, for all buckets of
    `pivots` (bucket, pivot)."""
    members = placed.join(pivots, "bucket")
    of_pivot = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("held"))
    compared = members.select("id", "pivot").distinct().join(sets, "id").join(of_pivot, "pivot")
    compared = materialize(compared.select("id", "pivot", F.array_except("shingles", "held").alias("outside")), reliable=True)

    def pairs(left: DataFrame, keys: list[str]) -> DataFrame:
        """What two sets share is at most the lesser of what they have in the pivot, plus the lesser of
        what they share with others outside it."""
        right = left.select(*keys, F.col("id").alias("b"), F.col("component").alias("other"), *(F.col(c).alias(f"{c}_b") for c in ("n", "within", "beyond")))
        met = left.withColumnRenamed("id", "a").join(right, keys)
        most = F.least("within", "within_b") + F.least("beyond", "beyond_b")
        return met.where((F.col("component") < F.col("other")) & (100 * most >= percent * (F.col("n") + F.col("n_b") - most))).select("a", "b")

    within = F.least("common", F.col("n") - F.size("outside"))
    members = members.join(compared, ["id", "pivot"]).withColumns({"within": within, "beyond": F.col("common") - within})
    inside = members.select("bucket", "id", "component", "n", "within", F.lit(0).alias("beyond")).where(100 * F.col("within") >= percent * F.col("n"))
    outside = members.select("id", "pivot", "component", "n", "within", "beyond", "outside").dropDuplicates(["id", "pivot"])
    outside = outside.withColumn("shingle", F.explode("outside")).drop("outside")
    return pairs(inside, ["bucket"]).union(pairs(outside, ["pivot", "shingle"])).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """doc_id, n_shingles (long), component_id (the smallest doc_id that links lead to), kept
    (whether that is the document itself), for every row of `docs` (doc_id, text).

    Documents are linked if their sets of `width`-word shingles share `percent` in a hundred of
    their union. A text without words, or null, is linked with nothing. Other columns are left out.
    Rows with the same doc_id count as one document with several texts; a null doc_id has no links
    and is kept."""
    documents = materialize(sketch(docs, width), reliable=True)
    members = documents.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first"))
    classes = materialize(members.select("set_key", F.col("first.doc_id").alias("id"), "first.n_shingles", "first.sketch"), reliable=True)
    buckets = band_buckets(classes)
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = materialize(buckets.join(shared, "bucket"), reliable=True)
    sets = materialize(_sets_of(docs, buckets.select("id").distinct(), width), reliable=True)

    own = unshared_shingles(sets)
    sizes = classes.select("id", "n_shingles").join(own, "id", "left").select("id", F.col("n_shingles").alias("n"), (F.col("n_shingles") - F.coalesce("alone", F.lit(0))).alias("common"))
    buckets = materialize(buckets.join(sizes.where(100 * F.col("common") >= percent * F.col("n")), "id"), reliable=True)

    links = None
    components = buckets.select("id", F.col("id").alias("component")).distinct()
    for number in range(PIVOT_ROUNDS + 1):
        placed = materialize(buckets.join(components, "id"), reliable=True)
        open_buckets = placed.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by(F.struct("id", "component", "n", "common"), F.xxhash64("id", F.lit(number)) if 0 < number < PIVOT_ROUNDS else F.struct(F.col("n") - F.col("common"), "id")).alias("pivot"),
        ).where("low <> high")
        if number < PIVOT_ROUNDS:
            met = placed.join(open_buckets, "bucket").where((F.col("component") != F.col("pivot.component")) & possible("pivot.n", "pivot.common", percent))
            pairs = likely(met.select(F.col("id").alias("a"), F.col("pivot.id").alias("b")).distinct(), classes, percent / 100)
            pairs = pairs.groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
        else:
            met = remaining_pairs(placed, open_buckets.select("bucket", F.col("pivot.id").alias("pivot")), sets, percent)
            pairs = likely(met, classes, percent / 100)
        new = materialize(verified(pairs, sets, percent), reliable=True)
        if new.isEmpty():
            continue
        links = new if links is None else links.union(new)
        found = connected_components(links)
        components = components.select("id").join(found, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("component"))

    classed = classes.select("set_key", "id").join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    grouped = documents.select("doc_id", "n_shingles", "set_key").join(classed, "set_key", "left")
    grouped = grouped.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """id, shingles (array of long) of the documents in `ids`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), width)
            ends = np.cumsum([0, *map(len, sets)])
            flat = np.concatenate([*sets, np.empty(0, "uint64")]).view("int64")
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], ["id", "shingles"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return wanted.mapInArrow(rows, "id bigint, shingles array<bigint>")
