"""Cuckoo filters: sets of 128-bit keys in about four bytes a key that also allow deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Different fingerprints. A filter wrongly claims about one key in 500 million.
MARKS = (1 << 32) - 1
#: Moves after which a key goes to the stash instead.
MOVES = 200


def fingerprints(low: np.ndarray) -> np.ndarray:
    """32 bits of the key, never 0, which marks a free slot."""
    return (low % np.uint64(MARKS)).astype("uint32") + np.uint32(1)


def jump(prints):
    """Distance between the two buckets of a fingerprint, the same from either of them."""
    return ((prints & 0xFFFF) * 0x9E3779B1) >> 8


class CuckooFilter:
    """`table` has a row for each bucket (a power of two of them); `stash` keeps, as bucket and
    fingerprint, the few keys that found no room."""

    def __init__(self, table: np.ndarray, stash: list[int]):
        self.table, self.stash, self.mask = table, stash, len(table) - 1

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(keys / SLOTS / 0.8).bit_length())
        return cls(np.zeros((buckets, SLOTS), "uint32"), [])

    def _places(self, high: int, low: int) -> tuple[int, int, int]:
        mark = low % MARKS + 1
        first = high & self.mask
        return mark, first, first ^ (jump(mark) & self.mask)

    def insert(self, high: int, low: int) -> None:
        mark, first, second = self._places(high, low)
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if free.size:
                self.table[bucket, free[0]] = mark
                return
        bucket = second
        for move in range(MOVES):
            slot = move % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket ^= jump(mark) & self.mask
            free = np.flatnonzero(self.table[bucket] == 0)
            if free.size:
                self.table[bucket, free[0]] = mark
                return
        self.stash.append(bucket << 32 | mark)

    def delete(self, high: int, low: int) -> None:
        """Takes out a key that was inserted before."""
        mark, first, second = self._places(high, low)
        for bucket in (first, second):
            if bucket << 32 | mark in self.stash:
                self.stash.remove(bucket << 32 | mark)
                return
            held = np.flatnonzero(self.table[bucket] == mark)
            if held.size:
                self.table[bucket, held[0]] = 0
                return

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        marks = fingerprints(low)
        first = (high & np.uint64(self.mask)).astype("int64")
        second = first ^ (jump(marks.astype("int64")) & self.mask)
        found = ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)
        if self.stash:
            wide = marks.astype("int64")
            found |= np.isin(first << 32 | wide, self.stash) | np.isin(second << 32 | wide, self.stash)
        return found
