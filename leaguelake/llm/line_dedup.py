"""Removes lines that many documents share, and stays reversible when documents come and go.

The exact state is a table of reference counts: for each line key, the number of documents that
hold it. Adding or deleting documents adds or subtracts their keys. Cuckoo filters, sharded by key,
hold the keys whose count has reached the limit; they take insertions and deletions as counts cross
it. Filters can err towards membership, so each shard also carries the counted keys that it would
wrongly claim, about one in 500 million. Together they answer exactly for every line of the counted
documents while needing about ten bytes a key, small enough to travel to the documents instead of
shuffling every line. Where one document is to keep each line, the shards also name that document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .chunks import free_prefix, text_slices
from .cuckoo import CuckooFilter

#: Keys of one filter shard, and bytes of shards that travel to the tasks at once.
SHARD_KEYS = 50_000
SENT_BYTES = 250_000_000
#: Keeper of lines that only documents without an id hold; these documents count as having this id.
NO_ID = (1 << 63) - 1
FILTERS = "shard int, n_shards int, slots binary, stash array<bigint>, wrong array<bigint>"
BLANKS = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(text: str = "text"):
    """(high, low) of the 128-bit key of each line: blanks stripped at both ends, A-Z lower-cased.
    Lines that are then empty have the key null."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    plain = F.transform(lines, lambda line: F.translate(F.btrim(line, F.lit(BLANKS)), CAPITALS, CAPITALS.lower()))
    key = lambda line: F.struct(F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low"))
    return F.transform(plain, lambda line: F.when(line != "", key(line)))


def count_lines(docs: DataFrame, text: str = "text", keeper: str | None = None) -> DataFrame:
    """Reference counts: high, low, n_docs (documents with the line, each counted once) and, if
    `keeper` names a column of ids, first_id (the smallest id among these documents)."""
    ids = [F.coalesce(F.col(keeper).cast("long"), F.lit(NO_ID)).alias("id")] if keeper else []
    keys = docs.select(F.explode(F.array_distinct(line_keys(text))).alias("key"), *ids).where("key is not null")
    first = [F.min("id").alias("first_id")] if keeper else []
    return keys.groupBy("key.high", "key.low").agg(F.count("*").alias("n_docs"), *first)


def change_counts(counts: DataFrame, added: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The counts after documents were added and deleted; lines that no document holds any more
    are gone."""
    parts = [counts] + ([count_lines(added)] if added else [])
    if deleted:
        parts.append(count_lines(deleted).withColumn("n_docs", -F.col("n_docs")))
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return counts.groupBy("high", "low").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def _load(row) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(row["slots"], "uint32").reshape(-1, 4).copy(), list(row["stash"]))


def _shards(high: np.ndarray, n: int) -> np.ndarray:
    return (high.view("uint64") >> np.uint64(32)).astype("int64") % n


def _shard(n: int):
    return F.pmod(F.shiftrightunsigned("high", 32), F.lit(n)).cast("int")


def _parts(filters: DataFrame) -> Iterator[DataFrame]:
    """The filters in parts that travel at once. A shard without keepers takes about half a megabyte,
    keepers another one."""
    size = SHARD_KEYS * (30 if "keepers" in filters.columns else 11)
    step = max(1, SENT_BYTES // size)
    for at in range(0, filters.first()["n_shards"], step):
        yield filters.where(F.col("shard").between(at, at + step - 1))


def build_filters(counts: DataFrame, min_docs: int) -> DataFrame:
    """One filter per shard over the keys held by at least `min_docs` documents."""
    frequent = counts.where(F.col("n_docs") >= min_docs)
    n = 1 + frequent.count() // SHARD_KEYS
    empty = counts.sparkSession.range(n).select(
        F.col("id").cast("int").alias("shard"), F.lit(n).alias("n_shards"),
        F.lit(CuckooFilter.sized(2 * SHARD_KEYS if n > 1 else SHARD_KEYS).table.tobytes()).alias("slots"),
        F.array().cast("array<bigint>").alias("stash"), F.array().cast("array<bigint>").alias("wrong"),
    )
    return change_filters(empty, None, counts, min_docs)


def change_filters(filters: DataFrame, before: DataFrame | None, after: DataFrame, min_docs: int) -> DataFrame:
    """The filters after the counts changed from `before` (None: no documents) to `after`: keys
    that reached the limit are inserted, keys that fell below it deleted."""
    crossed = after.where(F.col("n_docs") >= min_docs).select("high", "low", F.lit(1).alias("change"))
    if before:
        was = before.where(F.col("n_docs") >= min_docs).select("high", "low", F.lit(-1).alias("change"))
        crossed = crossed.unionByName(was).groupBy("high", "low").agg(F.sum("change").cast("int").alias("change")).where("change <> 0")
    n = filters.first()["n_shards"]

    def apply(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        row = old.iloc[0].to_dict()
        held = _load(row)
        for high, low, change in zip(changes["high"], changes["low"], changes["change"]):
            (held.insert if change > 0 else held.delete)(high & 0xFFFFFFFFFFFFFFFF, low & 0xFFFFFFFFFFFFFFFF)
        return pd.DataFrame([row | {"slots": held.table.tobytes(), "stash": held.stash, "wrong": []}])

    changed = filters.groupBy("shard").cogroup(crossed.withColumn("shard", _shard(n)).groupBy("shard")).applyInPandas(apply, FILTERS)
    return _note_wrong_claims(materialize(changed, reliable=True), after.where(F.col("n_docs") < min_docs))


def _note_wrong_claims(filters: DataFrame, rare: DataFrame) -> DataFrame:
    """Fills `wrong` with the counted keys below the limit that a filter claims to hold."""
    for part in _parts(filters):
        held = LineFilters(part)

        def claimed(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = [batch.column(c).to_numpy() for c in ("high", "low")]
                hit = held.contains(*keys)
                yield pa.RecordBatch.from_arrays([pa.array(_shards(keys[0], held.n)[hit], pa.int32()), pa.array(keys[1][hit])], ["shard", "low"])

        wrong = rare.select("high", "low").mapInArrow(claimed, "shard int, low bigint").groupBy("shard").agg(F.collect_list("low").alias("more"))
        filters = filters.join(wrong, "shard", "left").select(
            "shard", "n_shards", "slots", "stash", F.concat("wrong", F.coalesce("more", F.array().cast("array<bigint>"))).alias("wrong")
        )
    return materialize(filters, reliable=True)


def with_keepers(filters: DataFrame, counts: DataFrame, min_docs: int) -> DataFrame:
    """Adds to each shard the low halves of its keys and the documents that keep these lines."""
    shared = counts.where(F.col("n_docs") >= min_docs).withColumn("shard", _shard(filters.first()["n_shards"]))
    keepers = shared.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("low", "first_id"))).alias("keepers"))
    return materialize(filters.join(keepers, "shard", "left"), reliable=True)


class LineFilters:
    """Some shards, on their way to the tasks."""

    def __init__(self, filters: DataFrame):
        rows = filters.collect()
        self.n = rows[0]["n_shards"]
        self.shards = filters.sparkSession.sparkContext.broadcast({r["shard"]: (_load(r), np.array(sorted(r["wrong"]), "int64")) for r in rows})
        keepers = {r["shard"]: np.array(r["keepers"] or [], "int64").reshape(-1, 2).T.copy() for r in rows} if "keepers" in filters.columns else None
        self.keepers = filters.sparkSession.sparkContext.broadcast(keepers)

    def __getstate__(self):
        return {"n": self.n, "shards": self.shards, "keepers": self.keepers}

    def contains(self, high: np.ndarray, low: np.ndarray, ids: np.ndarray | None = None) -> np.ndarray:
        """Whether these keys are held. With `ids`, the documents that the lines stand in, lines that
        their own document keeps do not count."""
        found = np.zeros(len(high), bool)
        of = _shards(high, self.n)
        for shard in np.unique(of):
            if shard in self.shards.value:
                held, wrong = self.shards.value[shard]
                at = np.flatnonzero(of == shard)
                at = at[held.contains(high[at].view("uint64"), low[at].view("uint64")) & ~np.isin(low[at], wrong)]
                if ids is not None and len(at):
                    lows, keepers = self.keepers.value[shard]
                    place = np.minimum(np.searchsorted(lows, low[at]), len(lows) - 1)
                    at = at[(lows[place] != low[at]) | (keepers[place] != ids[at])]
                found[at] = True
        return found


def drop_lines(docs: DataFrame, filters: DataFrame, text: str = "text", keeper: str | None = None) -> DataFrame:
    """Takes the lines that `filters` hold out of `text` and adds n_lines (before) and n_dropped
    (both long; columns of these names are replaced). Null or empty text is one empty line, which
    always stays, and comes back empty. Lines keep their order; no row is dropped. Documents that
    were not counted can lose a line wrongly, about once in 500 million lines. If the filters name
    keepers, `keeper` is the column of ids by which a document knows the lines it keeps."""
    docs = docs.select([c for c in docs.columns if c not in ("n_lines", "n_dropped")])
    names = docs.columns
    docs = docs.withColumns({"n_dropped": F.lit(0).cast("long"), "n_lines": F.lit(None).cast("long")})
    for number, part in enumerate(_parts(filters)):
        docs = materialize(docs, reliable=True) if number else docs
        docs = _drop_held(docs, LineFilters(part), text, keeper)
    return docs.select(*names, "n_lines", "n_dropped")


def _drop_held(docs: DataFrame, held: LineFilters, text: str, keeper: str | None) -> DataFrame:
    keys = line_keys(text)
    part = lambda name: F.transform(keys, lambda key: F.coalesce(key[name], F.lit(0)))
    highs, lows, ids = (free_prefix(docs.columns) + name for name in ("high", "low", "id"))
    hashed = docs.withColumns({highs: part("high"), lows: part("low")})
    if keeper:
        hashed = hashed.withColumn(ids, F.coalesce(F.col(keeper).cast("long"), F.lit(NO_ID)))
    schema = T.StructType(list(docs.schema))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            high, low = (batch.column(c).flatten().to_numpy() for c in (highs, lows))
            ends = np.cumsum([0, *map(len, batch.column(highs))])
            of = np.repeat(batch.column(ids).to_numpy(), np.diff(ends)) if keeper else None
            hit = held.contains(high, low, of) & ((high != 0) | (low != 0))
            gone = np.diff(np.concatenate([[0], np.cumsum(hit)])[ends])
            texts = batch.column(text)
            if gone.any():
                texts = texts.to_pylist()
                for i in np.flatnonzero(gone):
                    lines = zip(texts[i].split("\n"), hit[ends[i] : ends[i + 1]])
                    texts[i] = "\n".join(line for line, dropped in lines if not dropped)
                texts = pa.array(texts, pa.string())
            known = batch.column("n_lines").to_numpy(zero_copy_only=False)
            new = {
                text: texts,
                "n_lines": pa.array(np.where(np.isnan(known.astype("float64")), np.diff(ends), known).astype("int64")),
                "n_dropped": pa.array(batch.column("n_dropped").to_numpy() + gone),
            }
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in schema.names], schema.names)

    return hashed.mapInArrow(drop, schema)


def drop_shared_lines(docs: DataFrame, min_docs: int, text: str = "text", keeper: str | None = None) -> DataFrame:
    """Counts the lines of `docs` and drops those found in at least `min_docs` of them. If `keeper`
    names a column of integer ids, the document with the smallest id keeps the line, so none is
    lost; documents without id come last."""
    counts = materialize(count_lines(docs, text, keeper), reliable=True)
    filters = build_filters(counts, min_docs)
    if keeper:
        filters = with_keepers(filters, counts, min_docs)
    return drop_lines(docs, filters, text, keeper)
