"""Elias-Fano coding of non-decreasing integers: about 2 + log2(last / count) bits a value."""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQB")
#: Ones between two remembered positions in the upper bits.
SAMPLE = 1024


def encode(values: np.ndarray) -> bytes:
    """The low bits of each value packed side by side, the high bits as a row of unary gaps."""
    n, last = len(values), int(values[-1]) if len(values) else 0
    low = max(0, (last // n).bit_length() - 1) if n else 0
    lows = (values[:, None] >> np.arange(low)) & 1
    highs = np.zeros((last >> low) + n + 1, "uint8")
    highs[(values >> low) + np.arange(n)] = 1
    packed = np.packbits(lows.astype("uint8").ravel(), bitorder="little"), np.packbits(highs, bitorder="little")
    return HEADER.pack(n, last, low) + b"".join(p.tobytes() for p in packed)


class EliasFano:
    """Reads encoded values: one by one with `select`, or all of them."""

    def __init__(self, data: bytes):
        self.n, _, self.low = HEADER.unpack_from(data)
        split = HEADER.size + (self.n * self.low + 7) // 8
        self.lows = np.frombuffer(data[HEADER.size : split], "uint8")
        self.highs = np.frombuffer(data[split:], "uint8")
        ones = np.cumsum(np.bitwise_count(self.highs), dtype="int64")
        #: The byte that holds every SAMPLE-th one, and the ones before that byte.
        self.bytes = np.searchsorted(ones, np.arange(1, self.n + 1, SAMPLE))
        self.before = ones[self.bytes] - np.bitwise_count(self.highs[self.bytes]) if self.n else ones[:0]

    def select(self, i: int) -> int:
        """Value number i, from the sampled byte nearest before it."""
        at = int(self.bytes[i // SAMPLE])
        wanted, width = i - int(self.before[i // SAMPLE]), 64
        while (ones := np.flatnonzero(np.unpackbits(self.highs[at : at + width], bitorder="little"))).size <= wanted:
            wanted, at = wanted - ones.size, at + width
        high = at * 8 + int(ones[wanted]) - i
        bits = np.arange(i * self.low, (i + 1) * self.low)
        lows = (self.lows[bits >> 3] >> (bits & 7)) & 1
        return high << self.low | int((lows.astype("int64") << np.arange(self.low)).sum())

    def values(self) -> np.ndarray:
        highs = np.flatnonzero(np.unpackbits(self.highs, bitorder="little")) - np.arange(self.n)
        lows = np.unpackbits(self.lows, bitorder="little", count=self.n * self.low).reshape(self.n, self.low)
        return (highs << self.low) + (lows.astype("int64") << np.arange(self.low)).sum(axis=1)
