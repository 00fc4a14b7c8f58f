"""Byte-pair encoding and decoding of whole texts.

A word is encoded over two contiguous arrays: the ids of its current parts and the merge rank of
every adjacent pair. Each step scans the ranks for the minimum, deletes that boundary and
refreshes the two neighbouring ranks. The scan is quadratic in the word's length, which is the
fastest form for the short words that make up nearly all text; words above `LONG_WORD` symbols
take the same steps from a heap, so a megabyte without a blank stays near-linear.

The tokenizer's JSON file is read where the plan is built and travels with the tasks.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .chunks import REMEMBERED, Remembered, distinct, slices, spell_out, text_slices

#: Symbols from which a heap replaces the linear scan for the smallest rank.
LONG_WORD = 128
#: Bytes of text, or of ids, that are handled together. A task that encodes and then decodes has two
#: Python workers, so each of them must stay small.
SLICE_BYTES = 2_000_000
#: How byte-level tokenizers split a text before merging.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 60
#: A mark that is put where texts are cut; texts that hold it already are not cut.
CUT = "\x00"
BLANK_BEFORE_WORD = r" ([^\s\x0b\x1c-\x1f\x{85}\p{Z}])"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    where it is printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Merges:
    """Vocabulary and ranked merges of a byte-pair tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        #: left id << ID_BITS | right id -> rank << ID_BITS | id of the merged part
        self.pairs: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merged = left.removesuffix(self.word_end) if self.word_end else left
            self.pairs[self.vocabulary[left] << ID_BITS | self.vocabulary[right]] = rank << ID_BITS | self.vocabulary[merged + right]
        self.byte_ids = [self.vocabulary[s] for s in byte_symbols()]
        self.last_byte_ids = [self.vocabulary[s + self.word_end] for s in byte_symbols()]

    def symbols(self, word: bytes) -> list[int]:
        ids = [self.byte_ids[b] for b in word]
        if word:
            ids[-1] = self.last_byte_ids[word[-1]]
        return ids

    def merge(self, ids: list[int]) -> list[int]:
        """The parts left when no adjacent pair of `ids` can merge any more."""
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank_of = self.pairs.get
        ranks = [rank_of(left << ID_BITS | right, NO_MERGE) for left, right in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            at = ranks.index(lowest)
            ids[at] = merged = lowest & ID_MASK
            del ids[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(merged << ID_BITS | ids[at + 1], NO_MERGE)
            if at:
                ranks[at - 1] = rank_of(ids[at - 1] << ID_BITS | merged, NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        rank_of, n = self.pairs.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank_of(left << ID_BITS | right, NO_MERGE), i, left, right) for i, (left, right) in enumerate(zip(ids, ids[1:]))]
        heapq.heapify(heap)
        while heap and heap[0][0] != NO_MERGE:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j >= n or ids[i] != left or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank & ID_MASK, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) < n:
                    heapq.heappush(heap, (rank_of(ids[a] << ID_BITS | ids[b], NO_MERGE), a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class ByteLevelCodec:
    """Encodes and decodes texts as a byte-level tokenizer file says."""

    def __init__(self, tokenizer_json: str):
        self.merges = merges = Merges(tokenizer_json)
        self.split_words = regex.compile(BYTE_LEVEL_WORDS).findall
        self.special = {s: _packed([i]) for s, i in merges.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split_special = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if self.special else lambda text: [text]
        self.pieces = Remembered(lambda pieces: list(map(self.encode, pieces)))
        self.words: dict[str, bytes] = {}
        as_byte = {s: b for b, s in enumerate(byte_symbols())}
        known = {**merges.vocabulary, **merges.special}
        self.token_bytes = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            inside = all(c in as_byte for c in token)
            self.token_bytes[i] = bytes(as_byte[c] for c in token) if inside else token.encode()

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit little-endian integers."""
        packed = []
        for part in self.split_special(text):
            packed += [self.special[part]] if part in self.special else map(self.encode_word, self.split_words(part))
        return b"".join(packed)

    def encode_word(self, word: str) -> bytes:
        if (ids := self.words.get(word)) is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            ids = self.words[word] = _packed(self.merges.merge(self.merges.symbols(word.encode())))
        return ids

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text ends. The texts are cut before every
        blank that a word follows, where no merge can reach across."""
        if pc.any(pc.match_substring(texts, CUT)).as_py():
            packed = [self.encode(text) for text in texts.to_pylist()]
            return np.frombuffer(b"".join(packed), "<i4"), np.cumsum([0, *(len(p) // 4 for p in packed)])
        pieces, codes, ends = distinct(pc.split_pattern(pc.replace_substring_regex(texts, BLANK_BEFORE_WORD, CUT + r" \1"), CUT))
        return spell_out(self.pieces.values(pieces), codes, ends, "<i4")

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> ByteLevelCodec:
    """One codec per tokenizer in each Python worker."""
    return ByteLevelCodec(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds `ids` (array of int): the token ids of the whole text; a column of that name is
    replaced. A null text counts as empty, gives an empty array and comes back as an empty text. Rows keep their order and
    number, so repeated rows stay repeated."""
    docs = docs.select([c for c in docs.columns if c != ids])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = codec(tokenizer_json).encode_all
        for batch in text_slices(batches, text, SLICE_BYTES):
            found, ends = encode_all(batch.column(text))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, ids])

    return docs.mapInArrow(encode, T.StructType([*docs.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_ids(rows: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds `text`: the text that `ids` stand for; a column of that name is replaced. A null
    array gives null, an empty one an empty text."""
    rows = rows.select([c for c in rows.columns if c != text])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_text = codec(tokenizer_json).decode
        for batch in batches:
            id_bytes = pc.multiply(pc.list_value_length(batch.column(ids)), 4)
            for part in slices(batch, id_bytes, SLICE_BYTES):
                lists = (value.values for value in part.column(ids))
                texts = [None if v is None else decode_text(v.to_numpy(zero_copy_only=False).tolist()) for v in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])

    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField(text, T.StringType())]))
