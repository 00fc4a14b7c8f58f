"""Shingle sets of texts and their SetSketch registers.

A register keeps the smallest of the exponentially distributed hash values of a set, truncated to
powers of `BASE`. Registers of a union are the maxima of the parts' registers, and two sets agree in
a register about as often as they share elements.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from .chunks import distinct

REGISTERS = 150
BASE = 1.05
#: Elements that are hashed for all registers at once.
STEP = 4096


@lru_cache(maxsize=1)
def multipliers() -> np.ndarray:
    rng = np.random.default_rng(20240229)
    return rng.integers(1, 1 << 63, REGISTERS, dtype="uint64") | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of `width` words (A-Z
    lower-cased, between ASCII white space); of all words if it has fewer; empty without words."""
    words, codes, ends = distinct(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    real = np.array([w != "" for w in words], bool) if "" in words else None
    sets = []
    for a, b in zip(ends, ends[1:]):
        own = codes[a:b]
        own = hashes[own if real is None else own[real[own]]]
        n = min(width, len(own))
        if not n:
            sets.append(np.empty(0, "uint64"))
            continue
        runs = np.full(len(own) - n + 1, n, "uint64")
        for i in range(n):
            runs = mix(runs * np.uint64(0x2545F4914F6CDD1D) + own[i : len(own) - n + 1 + i])
        sets.append(np.unique(runs))
    return sets


def registers(elements: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set; all 0 for an empty one."""
    if not len(elements):
        return np.zeros(REGISTERS, "uint16")
    lowest = np.full(REGISTERS, 0xFFFFFFFF, "uint32")
    for at in range(0, len(elements), STEP):
        values = (elements[at : at + STEP, None] * multipliers()) >> np.uint64(32)
        np.minimum(lowest, values.min(axis=0).astype("uint32"), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32)
    return np.floor(1 - np.log(exponential) / np.log(BASE) + 100).clip(1, 65535).astype("uint16")


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity with the highest joint likelihood of the registers (a row for each pair),
    given the sizes of both sets."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    same = a.shape[1] - more - less
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.minimum(u / v, v / u) * np.linspace(0, 1, 101)
    chance = lambda x: np.clip(-np.log(1 - np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)
    first, second = chance(u - v * grid), chance(v - u * grid)
    likelihood = more * np.log(first) + less * np.log(second) + same * np.log(np.clip(1 - first - second, 1e-12, 1))
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]
