"""Whole texts as columns of recurring chunks, so that Python handles each distinct chunk once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are cut and counted together; one longer text stays whole.
SLICE_BYTES = 6_000_000
#: Chunks that one Python worker remembers before it starts to forget those not met lately.
REMEMBERED = 120_000

#: Separator control characters, which Unicode does not count as white space but Arrow does.
SEPARATORS = r"[\x1c-\x1f]"
WHITE_SPACE = r"[\s\x0b\x{85}\p{Z}]"


def free_prefix(columns: list[str]) -> str:
    """Begins no name in `columns`."""
    return "_" * (1 + max(map(len, columns), default=0))


def slices(batch: pa.RecordBatch, sizes: pa.Array, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of up to `size` bytes, when each row takes `sizes` bytes (null: none)."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype="int64")
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
        pa.default_memory_pool().release_unused()


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of up to `size` bytes of text, nulls in `text` made empty."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        batch = batch.set_column(at, text, pc.fill_null(batch.column(at), ""))
        yield from slices(batch, pc.binary_length(batch.column(at)), size)


def split_at_blanks(texts: pa.Array) -> pa.ListArray:
    """Chunks between Unicode white space; empty chunks may occur."""
    if pc.any(pc.match_substring_regex(texts, SEPARATORS)).as_py():
        return pc.split_pattern_regex(texts, WHITE_SPACE + "+")
    return pc.utf8_split_whitespace(texts)


def distinct(lists: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct chunks, the number of the chunk at each place, and where each text ends."""
    coded = lists.flatten().dictionary_encode()
    ends = np.cumsum([0, *pc.list_value_length(lists).to_pylist()], dtype="int64")
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), ends


class Remembered:
    """Values of chunks, computed for many missing ones at a time. Two generations: when the
    young one is full it becomes the old one, whose chunks return to life when met again."""

    def __init__(self, compute: Callable[[list[str]], list], room: int = REMEMBERED):
        self.compute, self.room = compute, room
        self.young: dict = {}
        self.old: dict = {}

    def values(self, keys: list[str]) -> list:
        if len(self.young) > self.room:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        found = list(map(young.get, keys))
        if old:
            found = [old.get(k) if v is None else v for k, v in zip(keys, found)]
        missing = [k for k, v in zip(keys, found) if v is None]
        computed = iter(self.compute(missing) if missing else [])
        found = [next(computed) if v is None else v for v in found]
        young.update(zip(keys, found))
        return found


def spell_out(packed: list[bytes], codes: np.ndarray, ends: np.ndarray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Concatenates the integers packed for each chunk in the order of `codes`; returns them and
    where each text ends among them."""
    width = np.dtype(dtype).itemsize
    sizes = np.fromiter(map(len, packed), "int64", len(packed)) // width
    starts = np.cumsum(sizes) - sizes
    taken = sizes[codes]
    after = np.concatenate([[0], np.cumsum(taken)])
    places = np.arange(after[-1]) + np.repeat(starts[codes] - after[:-1], taken)
    return np.frombuffer(b"".join(packed), dtype)[places], after[ends]
