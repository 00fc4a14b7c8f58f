"""Repairs the structure of conversations with the fewest changes, and says what it changed.

A trainable conversation is an optional system turn followed by pairs of a user and an assistant
turn. Blank and repeated turns must go; other turns may be kept, given another role or deleted, and
empty turns may be inserted, whichever costs least (see `edit_costs`).

A conversation may hold a large share of all turns. So turns are put in order by a global sort of
their small features, in which a conversation can span many tasks. Only one symbol for each turn
comes together, as the audit has one letter for each. Whole texts are shuffled once, when the edits
are carried out, and stream through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .edit_costs import cheapest_edits

BLANKS = " \t\n\x0b\f\r"
#: Turns whose symbols are joined in one task first: 2 ** 12 of them.
BLOCK_BITS = 12
BATCH_ROWS = 1_000


def in_order(turns: DataFrame) -> tuple[DataFrame, list[str]]:
    """The turns with text and role never null, and the columns that put them in order: by turn
    (nulls first), role, the first 64 characters of the text, then hashes of role and text."""
    named = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashes = {"high": F.xxhash64("role", "text"), "low": F.xxhash64(F.lit(1), "text", "role")}
    return named.withColumns({"start": F.substring("text", 1, 64)} | hashes), ["conv_id", "turn", "role", "start", "high", "low"]


def _initial(role: str) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("x")


def describe(turns: DataFrame) -> DataFrame:
    """conv_id, gaps (turn numbers missing between the first and the last), symbols: for each turn
    in order two letters, the role's initial (s, u, a; x for others) and its first fault: b(lank),
    d(uplicate of an earlier turn), t(runcated: it ends without . ! or ?), or o(k)."""
    rows, order = in_order(turns)
    plain = F.btrim("text", F.lit(BLANKS))
    fault = F.when(plain == "", "b").when(F.right(plain, F.lit(1)).isin(".", "!", "?"), "o").otherwise("t")
    rows = rows.select(*order, _initial("role").alias("initial"), fault.alias("fault"))
    ordered = materialize(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), reliable=True)

    first = ordered.groupBy("conv_id", "high", "low").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    repeated = F.col("first").isNull() & (F.col("fault") != "b")
    marked = ordered.join(first, "at", "left").select("conv_id", "at", F.concat("initial", F.when(repeated, "d").otherwise(F.col("fault"))).alias("symbol"))

    def joined(groups: DataFrame, at: str, symbol: str) -> Column:
        pairs = F.array_sort(F.collect_list(F.struct(F.col(at).alias("at"), F.col(symbol).alias("symbol"))))
        return F.array_join(F.transform(pairs, lambda pair: pair["symbol"]), "").alias("symbols")

    blocks = marked.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(joined(marked, "at", "symbol"))
    whole = blocks.groupBy("conv_id").agg(joined(blocks, "block", "symbols"))
    numbers = ordered.groupBy("conv_id", "turn").count().groupBy(F.col("conv_id").alias("_conv_id"))
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    return whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).select("conv_id", "gaps", "symbols")


def audit(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `turns` (conv_id, turn, role, text): gaps, the numbers of
    blank, duplicate and truncated turns (each turn's first fault counts), illegal (neighbouring
    roles other than system-user, user-assistant and assistant-user), the least cost of a repair,
    and audit: its edits in order, one letter each (see `edit_costs.cheapest_edits`).

    Null roles and texts are empty, rows without conv_id form one conversation, and repeated rows
    are duplicates. Other columns are ignored."""
    described = describe(turns)
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    schema = F.struct("conv_id", "gaps", *(F.lit(0).cast("long").alias(c) for c in counts), F.lit("").alias("audit"))
    schema = described.select(schema.alias("all")).select("all.*").schema

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for symbols in batch.column("symbols").to_pylist():
                roles, faults = symbols[::2], symbols[1::2]
                legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
                turn = {"o": str, "t": str.upper, "b": lambda role: "-", "d": lambda role: "-"}
                cost, edits = cheapest_edits("".join(turn[fault](role) for role, fault in zip(roles, faults)))
                found.append((faults.count("b"), faults.count("d"), faults.count("t"), len(roles) - 1 - legal, cost, edits))
            columns = [pa.array([row[i] for row in found], pa.int64() if i < 5 else pa.string()) for i in range(6)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *columns], schema.names)

    return described.mapInArrow(repair, schema)


def _edited(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit, as a row of its own, before its turns in order, all in one task."""
    rows, order = in_order(turns)
    heads = audits.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("text"))
    both = heads.unionByName(rows.withColumn("part", F.lit(1)), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "part", *order[1:]).select("conv_id", "part", "role", "text")


def _carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str | None, str | None, str | None]]:
    """(conv_id, edit, role, text) of every repaired turn, and (conv_id, None, None, None) after the
    last turn of each conversation. Holds one audit and one batch at a time."""
    conversation, edits, at, last = None, None, 0, "assistant"

    def inserted():
        nonlocal at, last
        while edits[at : at + 1] == "I":
            at, last = at + 1, "assistant" if last == "user" else "user"
            yield conversation, "I", last, ""

    for batch in batches:
        for conv_id, part, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "role", "text"))):
            if part == 0:
                if edits is not None:
                    yield from inserted()
                    yield conversation, None, None, None
                conversation, edits, at, last = conv_id, text, 0, "assistant"
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit == "R":
                role = "assistant" if last == "user" else "user"
            if edit != "D":
                last = "user" if role[:1] == "u" else "assistant"
                yield conversation, edit, role, text
    if edits is not None:
        yield from inserted()
        yield conversation, None, None, None


def _in_batches(batches: Iterator[pa.RecordBatch], rows, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches of what `rows` makes of the repaired turns: tuples that begin with a conv_id."""
    first = next(batches, None)
    if first is None:
        return
    found = rows(_carry_out(chain([first], batches)))
    while some := list(islice(found, BATCH_ROWS)):
        ids, *others = zip(*some)
        yield pa.RecordBatch.from_arrays([pa.array(ids, first.column("conv_id").type), *map(pa.array, others)], names)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id, turn (from 0), edit (K, R or I), role and text of all repaired conversations, given
    the `audit` of the same turns."""

    def numbered(edited):
        turn = 0
        for conv_id, edit, role, text in edited:
            if edit:
                yield conv_id, turn, edit, role, text
            turn = turn + 1 if edit else 0

    rows = _edited(turns, audits)
    schema = rows.select("conv_id", F.lit(0).cast("long").alias("turn"), F.lit("").alias("edit"), "role", "text").schema
    return rows.mapInArrow(lambda batches: _in_batches(batches, numbered, schema.names), schema)


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the digest of the repaired turns as `role:text`, one a line.
    Texts are hashed as they stream by, so a conversation may be longer than a task's memory."""

    def digests(edited):
        digest, between = hashlib.sha256(), ""
        for conv_id, edit, role, text in edited:
            if edit:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            else:
                yield conv_id, digest.hexdigest()
                digest, between = hashlib.sha256(), ""

    rows = _edited(turns, audits)
    schema = rows.select("conv_id", F.lit("").alias("repaired_sha256")).schema
    return rows.mapInArrow(lambda batches: _in_batches(batches, digests, schema.names), schema)
