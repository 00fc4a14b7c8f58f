"""Probability of a word's spelling, summed over all ways to cut it into vocabulary pieces."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import exp, log

import numpy as np

#: How vocabularies mark the piece that begins a word.
START = "▁"
#: Words of one length from which array operations are faster than one word at a time.
MANY = 12


def log_sum(values: list[float]) -> float:
    most = max(values)
    return most + log(sum(exp(v - most) for v in values)) if len(values) > 1 else most


class PieceLattice:
    """A word is its first piece, then further pieces until it stops. `weights` has the weight of
    each piece; characters without a piece are spelled as UTF-8 bytes (`<0x00>` to `<0xFF>`).
    Scores are natural logarithms; first and further pieces each add up to 1."""

    def __init__(self, weights: dict[str, float], stops: float, smooth: float = 0.01):
        """`stops`: share of pieces that are the last of their word."""
        total = {first: sum(w + smooth for p, w in weights.items() if p.startswith(START) == first) for first in (True, False)}
        self.scores = {p: log((w + smooth) / total[p.startswith(START)]) + (0 if p.startswith(START) else log(1 - stops)) for p, w in weights.items()}
        self.stop = log(stops)
        #: Scores of pieces, and None for what only begins one.
        self.begun: dict[str, float | None] = {p[:n]: None for p in weights for n in range(1, len(p))} | self.scores

    def arcs(self, word: str) -> list[list[tuple[int, str, float]]]:
        """For each end in the marked word: (start, piece, score)."""
        marked, scores = START + word.replace(START, ""), self.scores
        ends = [[] for _ in range(len(marked) + 1)]
        begun, size = self.begun, len(marked)
        for start in range(size):
            for end in range(start + 1, size + 1):
                piece = marked[start:end]
                if (score := begun.get(piece, 0.0)) == 0.0:
                    break
                if score is not None:
                    ends[end].append((start, piece, score))
            if marked[start] not in scores:
                spelled = [f"<0x{b:02X}>" for b in marked[start].encode()]
                ends[start + 1].append((start, "", sum(scores.get(b, -20.0) for b in spelled)))
        return ends

    def forward(self, ends: list[list[tuple[int, str, float]]]) -> list[float]:
        reached = [0.0]
        for arcs in ends[1:]:
            reached.append(log_sum([reached[start] + score for start, _, score in arcs]))
        return reached

    def score(self, word: str) -> float:
        return self.forward(self.arcs(word))[-1] + self.stop

    def add_expected(self, word: str, counts: Counter) -> None:
        """Adds how often each piece is expected in the word, over all its segmentations."""
        ends = self.arcs(word)
        reached = self.forward(ends)
        after: list[list[float]] = [[] for _ in ends]
        after[-1] = [0.0]
        for end in range(len(ends) - 1, 0, -1):
            rest = log_sum(after[end]) if after[end] else float("-inf")
            for start, piece, score in ends[end]:
                after[start].append(score + rest)
                counts[piece] += exp(reached[start] + score + rest - reached[-1])


def _roll(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of strings that are each one letter longer."""
    mixed = (hashes + letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of the same length, a row for each."""
    return np.array(words, f"<U{len(words[0])}").view("<u4").reshape(len(words), -1).astype("uint64")


class WordLattices:
    """The lattices of many words at once: words of the same length advance letter by letter
    together. Pieces and their beginnings are found by 64-bit hashes."""

    def __init__(self, lattice: PieceLattice):
        self.lattice = lattice
        self.pieces = [p for p, score in lattice.begun.items() if score is not None]
        number = {p: i for i, p in enumerate(self.pieces)}
        by_length = defaultdict(list)
        for begun in lattice.begun:
            by_length[len(begun)].append(begun)
        hashes, numbers = [], []
        for length, same in by_length.items():
            letters, found = _letters(same), np.zeros(len(same), "uint64")
            for at in range(length):
                found = _roll(found, letters[:, at])
            hashes.append(found)
            numbers += [number.get(p, -1) for p in same]
        hashes, numbers = np.concatenate(hashes), np.array(numbers)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], numbers[order]
        self.scores = np.array([lattice.scores[p] for p in self.pieces])

    def _grouped(self, words: list[str]) -> Iterator[tuple[list[int], list[str]]]:
        """Places and marked forms of the words of each length."""
        groups = defaultdict(list)
        for i, word in enumerate(words):
            groups[len(word)].append(i)
        for places in groups.values():
            marked = [START + words[i] for i in places]
            yield places, marked

    def _forward(self, marked: list[str]) -> tuple[np.ndarray, list[tuple]]:
        """Log probability of reaching each letter of each word, and the arcs (start, end, rows,
        pieces, scores) in order of their start."""
        letters = _letters(marked)
        n, size = letters.shape
        reached = np.full((size + 1, n), -np.inf)
        reached[0] = 0.0
        known, codes = np.unique(letters, return_inverse=True)
        scores = self.lattice.scores
        by_bytes = np.array([-np.inf if chr(c) in scores else sum(scores.get(f"<0x{b:02X}>", -20.0) for b in chr(c).encode()) for c in known.tolist()])
        spelled = by_bytes[codes.reshape(n, size)]
        arcs = []
        for start in range(size):
            rows, hashes = np.arange(n), np.zeros(n, "uint64")
            for end in range(start + 1, size + 1):
                hashes = _roll(hashes, letters[rows, end - 1])
                at = np.searchsorted(self.hashes, hashes)
                at[at == len(self.hashes)] = 0
                begun = self.hashes[at] == hashes
                rows, hashes = rows[begun], hashes[begun]
                if not len(rows):
                    break
                pieces = self.numbers[at[begun]]
                whole = pieces >= 0
                if whole.any():
                    arcs.append((start, end, rows[whole], pieces[whole], self.scores[pieces[whole]]))
                    reached[end, rows[whole]] = np.logaddexp(reached[end, rows[whole]], reached[start, rows[whole]] + arcs[-1][4])
            rows = np.flatnonzero(spelled[:, start] > -np.inf)
            if len(rows):
                arcs.append((start, start + 1, rows, np.full(len(rows), len(self.pieces)), spelled[rows, start]))
                reached[start + 1, rows] = np.logaddexp(reached[start + 1, rows], reached[start, rows] + arcs[-1][4])
        return reached, arcs

    def score(self, words: list[str]) -> np.ndarray:
        """What `PieceLattice.score` gives for each word."""
        words = [w.replace(START, "") for w in words]
        scores = np.empty(len(words))
        for places, marked in self._grouped(words):
            if len(places) < MANY:
                scores[places] = [self.lattice.score(words[i]) for i in places]
            else:
                scores[places] = self._forward(marked)[0][-1] + self.lattice.stop
        return scores

    def expected(self, words: list[str], times: np.ndarray | None = None) -> Counter:
        """What `PieceLattice.add_expected` adds for all words, each as often as `times` says."""
        times = np.ones(len(words)) if times is None else times
        words = [w.replace(START, "") for w in words]
        counts: Counter = Counter()
        totals = np.zeros(len(self.pieces) + 1)
        for places, marked in self._grouped(words):
            if len(places) < MANY:
                for i in places:
                    self.lattice.add_expected(words[i], once := Counter())
                    counts.update({piece: n * float(times[i]) for piece, n in once.items()})
                continue
            reached, arcs = self._forward(marked)
            after = np.full(reached.shape, -np.inf)
            after[-1] = 0.0
            shares, often = [], np.asarray(times)[places]
            for start, end, rows, _, scores in reversed(arcs):
                rest = scores + after[end, rows]
                after[start, rows] = np.logaddexp(after[start, rows], rest)
                shares.append(np.exp(reached[start, rows] + rest - reached[-1, rows]) * often[rows])
            pieces = np.concatenate([arc[3] for arc in reversed(arcs)])
            totals += np.bincount(pieces, np.concatenate(shares), len(totals))
        for i in np.flatnonzero(totals).tolist():
            counts[self.pieces[i] if i < len(self.pieces) else ""] += float(totals[i])
        return counts
