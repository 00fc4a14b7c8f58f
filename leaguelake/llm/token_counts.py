"""Token counts of whole texts from a compiled finite-state transducer, without building tokens.

The merges of a word-level byte-pair tokenizer are compiled, transition by transition as texts
need them, into a deterministic transducer over bytes. A state remembers the longest suffix that
may still grow into a vocabulary token and, at each cut inside it, the last token of the encoding
so far; a transition is annotated with the change in the number of emitted tokens. This works
because an encoding is the right one exactly when each two neighbouring tokens stay apart when
merged on their own.

White space always returns the transducer to its start, so each chunk between blanks is a state
map from start to start that adds a count. A prefix scan over the chunks of a whole batch composes
them, and each document's total is a difference of two sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .byte_pairs import Merges, byte_symbols
from .chunks import Remembered, distinct, split_at_blanks, text_slices

#: What the split step of word-level tokenizers keeps as words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Transitions that a worker keeps; a full table is compiled afresh.
TRANSITIONS = 400_000


class CountingTransducer(dict):
    """(state << 9 | last << 8 | byte) -> (next state << 8) + emitted tokens + 128, compiled at
    the first use. `last` marks the final byte of a word."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.tokens = {t: i for t, i in merges.vocabulary.items() if i not in merges.special.values()}
        self.starts = {t[:n] for t in self.tokens for t in [t.removesuffix(merges.word_end)] for n in range(1, len(t) + 1)}
        self.letters = byte_symbols()
        self.apart: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        """State 0 is the start of a word: an empty suffix after no token."""
        self.clear()
        self.apart.clear()
        start = ("", ((None, 0),))
        self.states, self.numbers = [start], {start: 0}

    def stay_apart(self, left: str | None, right: str) -> bool:
        if left is None:
            return True
        if (known := self.apart.get((left, right))) is None:
            end, ids = self.merges.word_end, self.merges.vocabulary
            last = right.endswith(end) and right != end
            symbols = [ids[c] for c in left + (right.removesuffix(end) if last else right)]
            if last:
                symbols[-1] = ids[right.removesuffix(end)[-1] + end]
            known = self.apart[left, right] = self.merges.merge(symbols) == [ids[left], ids[right]]
        return known

    def __missing__(self, key: int) -> int:
        suffix, cuts = self.states[key >> 9]
        suffix += self.letters[key & 255]
        end = self.merges.word_end if key & 256 else ""
        token, count = next(
            (token, count + 1)
            for at, (before, count) in enumerate(cuts)
            if (token := suffix[at:] + end) in self.tokens and self.stay_apart(before, token)
        )
        state = 0
        if not end:
            first = next((at for at in range(len(suffix)) if suffix[at:] in self.starts), len(suffix))
            # Counts are relative to the newest cut, so that equal futures share a state.
            new = (suffix[first:], (*((t, c - count) for t, c in cuts[first:]), (token, 0)))
            if (state := self.numbers.setdefault(new, len(self.states))) == len(self.states):
                self.states.append(new)
        value = self[key] = (state << 8) + count + 128
        return value

    def count(self, word: bytes) -> int:
        """Tokens of one word, 0 for an empty one."""
        if not word:
            return 0
        if len(self) > TRANSITIONS:
            self.reset()
        state = emitted = 0
        for byte in word[:-1]:
            step = self[state << 9 | byte]
            state = step >> 8
            emitted += (step & 255) - 128
        return emitted + (self[state << 9 | 256 | word[-1]] & 255) - 128


class ChunkCounter:
    """Counts the tokens of chunks between blanks."""

    def __init__(self, tokenizer_json: str):
        merges = Merges(tokenizer_json)
        self.transducer = CountingTransducer(merges)
        self.normalize = Tokenizer.from_str(tokenizer_json).normalizer.normalize_str
        self.words = regex.compile(WORDS).findall
        self.special = re.compile("|".join(sorted(map(re.escape, merges.special), key=len, reverse=True)) or r"(?!)")
        self.chunks = Remembered(lambda chunks: list(map(self.count, chunks)))

    def count(self, chunk: str) -> int:
        parts = self.special.split(chunk)
        words = (word for part in parts for word in self.words(self.normalize(part)))
        return len(parts) - 1 + sum(self.transducer.count(word.encode()) for word in words)


@lru_cache(maxsize=2)
def chunk_counter(tokenizer_json: str) -> ChunkCounter:
    """One compiled tokenizer in each Python worker."""
    return ChunkCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Adds `count` (long): tokens of the whole text, special strings inside it counted as one
    each; a column of that name is replaced. A null text becomes an empty one; it and a blank one have none. Rows keep their order
    and number."""
    docs = docs.select([c for c in docs.columns if c != count])

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_counter(tokenizer_json).chunks
        for batch in text_slices(batches, text):
            found, codes, ends = distinct(split_at_blanks(batch.column(text)))
            emitted = np.array(chunks.values(found), "int64")[codes]
            totals = np.diff(np.concatenate([[0], np.cumsum(emitted)])[ends])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals)], [*batch.schema.names, count])

    return docs.mapInArrow(count_batches, T.StructType([*docs.schema, T.StructField(count, T.LongType())]))
