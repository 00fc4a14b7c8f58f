"""Finds benchmark passages in documents: a prefix-filtered set join with exact verification.

Every benchmark item gives windows of consecutive words. A window can only occur in a document
that holds all of its words, so one word of it, the prefix, is enough to find candidates: the word
that is rarest in the whole corpus. Each occurrence of a prefix word in a document meets only the
windows filed under it; its place in the window fixes where the window must begin (positional
bound), the window must fit into the document (length bound), and the words are then compared in
full. Benchmarks are joined in blocks of a fixed number of windows, so the memory that a task needs
depends neither on the corpus nor on the size of the benchmark.

Passages name their window, not its items: a phrase may stand in very many of these. `items_of_sets`
looks the items up on Spark, once for all documents that hold the same windows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import md5
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .chunks import free_prefix

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
find_words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
#: Windows that travel to the tasks at once.
BLOCK_WINDOWS = 200_000

MATCHES = T.ArrayType(T.StructType().add("window", "string").add("first", "integer").add("after", "integer"))


def words_of(text: str | None) -> list[str]:
    return find_words((text or "").translate(ASCII_LOWER)) if text and not text.isascii() else find_words((text or "").lower())


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct pairs of item_id and words (one of the item's windows, joined by blanks). An item of
    fewer words is one window; one without words, or without text, has none."""
    schema = "item_id string, words string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (item, " ".join(words[at : at + width]))
                for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist())
                if (words := words_of(text))
                for at in range(max(1, len(words) - width + 1))
            ]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["item_id", "words"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return items.mapInArrow(cut, schema).distinct()


def word_counts(docs: DataFrame, words: set[str]) -> Counter:
    """How often each of `words` occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                total.update(filter(words.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({r.word: r.n for r in counted.toLocalIterator()})


class WindowIndex:
    """Windows filed under their rarest word."""

    def __init__(self, windows: Iterable[str], counts: Counter):
        self.by_word: dict[str, list[tuple[int, tuple[str, ...], str]]] = defaultdict(list)
        for joined in windows:
            words = tuple(joined.split(" "))
            at = min(range(len(words)), key=lambda i: (counts[words[i]], words[i]))
            self.by_word[words[at]].append((at, words, md5(joined.encode()).hexdigest()))

    def matches(self, words: list[str]) -> list[dict]:
        """Every occurrence of a window, as (window, first word, word after the last)."""
        if self.by_word.keys().isdisjoint(words):
            return []
        found = []
        for place, word in enumerate(words):
            for at, window, name in self.by_word.get(word, ()):
                first, after = place - at, place - at + len(window)
                if first >= 0 and after <= len(words) and tuple(words[first:after]) == window:
                    found.append({"window": name, "first": first, "after": after})
        return found


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Adds to every row of `docs` (with `text`) n_words (long) and passages: all occurrences of
    windows of `width` benchmark words, each with its window (MD5 of its words), first word and the
    word after its last. Columns of these names are replaced; nulls count as texts without words. Repeated rows, of either table, change nothing for others."""
    spark = docs.sparkSession
    docs = docs.select([c for c in docs.columns if c not in ("n_words", "passages")])
    joined, n_blocks, free = docs, 0, free_prefix(docs.columns)
    rows = (row.words for row in item_windows(benchmark, width).select("words").distinct().toLocalIterator())
    for windows in chain(batched(rows, BLOCK_WINDOWS), [()]):
        if windows or not n_blocks:
            counts = word_counts(docs, {word for words in windows for word in words.split(" ")}) if windows else Counter()
            # A task holds one block at a time: what earlier blocks found is written first.
            joined = materialize(joined, reliable=True) if n_blocks else joined
            joined = _join_block(joined, spark.sparkContext.broadcast(WindowIndex(windows, counts)), [f"{free}words_{n_blocks}", f"{free}passages_{n_blocks}"])
            n_blocks += 1
    found = [F.col(f"{free}passages_{n}") for n in range(n_blocks)]
    return joined.select(*docs.columns, F.col(f"{free}words_0").alias("n_words"), reduce(F.concat, found).alias("passages"))


def _join_block(docs: DataFrame, index, names: list[str]) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("window", pa.string()), ("first", pa.int32()), ("after", pa.int32())]))
        for batch in batches:
            sizes, passages = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                sizes.append(len(words))
                passages.append(index.value.matches(words))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64()), pa.array(passages, kind)], [*batch.schema.names, *names])

    added = [T.StructField(names[0], T.LongType()), T.StructField(names[1], MATCHES)]
    return docs.mapInArrow(join, T.StructType([*docs.schema, *added]))


def _windows(passages: str):
    return F.array_sort(F.array_distinct(F.transform(passages, lambda p: p["window"])))


def set_id(passages: str = "passages"):
    """A digest of the set of windows in the passages; null if there are none."""
    return F.when(F.size(passages) > 0, F.sha2(F.array_join(_windows(passages), ","), 256))


def items_of_sets(found: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """For each distinct set of windows in the passages of `found`: its set_id and items, the sorted
    ids of all items with one of these windows. An item without id has the empty id. `found` should
    be a written table, and `width` the one it was made with."""
    sets = found.select(set_id().alias("set_id"), _windows("passages").alias("windows")).where("set_id is not null").dropDuplicates(["set_id"])
    items = item_windows(benchmark, width).select(F.md5("words").alias("window"), "item_id")
    pairs = sets.select("set_id", F.explode("windows").alias("window")).join(items, "window")
    return pairs.groupBy("set_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def words_hit(passages: str = "passages"):
    """Words that lie in at least one passage (long)."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["first"], p["after"])))
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reached"))
    step = lambda done, span: F.struct(
        (done["hit"] + F.greatest(F.lit(0), span["after"] - F.greatest(span["first"], done["reached"]))).alias("hit"),
        F.greatest(done["reached"], span["after"]).alias("reached"),
    )
    return F.aggregate(spans, start, step, lambda done: done["hit"].cast("long"))
