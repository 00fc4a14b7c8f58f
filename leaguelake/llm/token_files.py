"""Token files for training: one long array of ids in document order, with document boundaries.

A file set is a Parquet folder of blocks. A block concatenates the ids of consecutive documents as
little-endian unsigned integers of 2 or 4 bytes (`id_bytes`) and keeps the end of each document in
Elias-Fano form (`ends`), so a reader finds any document without a table of 64-bit offsets. Blocks
are ordered by `part`, then `block`. Spark's committed writes make the files safe against lost
tasks, and any store that Spark reads can hold them.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from .chunks import Remembered, distinct, spell_out, split_at_blanks, text_slices
from .elias_fano import EliasFano, encode

#: Ids after which a block ends; only a single longer document makes a larger one.
BLOCK_IDS = 2_000_000
#: Bytes of text that are encoded together, and chunks that a worker remembers: the more of either,
#: the fewer chunks are encoded twice.
SLICE_BYTES = 24_000_000
CACHED_CHUNKS = 500_000
#: Punctuation that often follows a word, and the last letter of the Latin-1 block, up to which
#: letters have one form only.
CLOSING_MARKS = ".,;:!?*#$%&"
LAST_LATIN = "ÿ"

BLOCKS = "part int, block int, doc_ids array<bigint>, n_ids bigint, id_bytes int, ids binary, ends binary"


class ChunkEncoder:
    """Packed ids of chunks between blanks, for tokenizers that drop white space and split runs of
    letters from punctuation."""

    def __init__(self, tokenizer_json: str):
        # A task has one core: threads of its own would only take time from other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.letters = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        for tokenizer in (self.tokenizer, self.letters):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        same = lambda *texts: len({tuple(self.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts}) == 1
        self.fold = str.lower if same("A", "a") else str
        # Words of Latin letters need no normalizing but for their case, and no splitting.
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.code = "H" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "I"
        self.chunks = Remembered(self.encode, CACHED_CHUNKS)

    def encode(self, chunks: list[str]) -> list[bytes]:
        words, others = [], []
        for chunk in chunks:
            word = chunk.rstrip(CLOSING_MARKS)
            simple = word.isalpha() and (word.isascii() or max(word) <= LAST_LATIN)
            words.append(self.fold(word) if simple else "")
            others.append(chunk[len(word) :] if simple else chunk)
        packed_words, packed_others = self.pack(self.letters, set(words)), self.pack(self.tokenizer, set(others))
        return [packed_words[word] + packed_others[other] for word, other in zip(words, others)]

    def pack(self, tokenizer: Tokenizer, texts: set[str]) -> dict[str, bytes]:
        waiting, packed = list(texts), {}
        for at in range(0, len(waiting), 10_000):
            some = waiting[at : at + 10_000]
            found = tokenizer.encode_batch_fast(some, add_special_tokens=False)
            packed.update(zip(some, (array(self.code, e.ids).tobytes() for e in found)))
        return packed


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encodes the whole `text` of every row of `docs` (doc_id long, text), adds `end_id`, and
    writes the ids in ascending doc_id order to the new folder `path`.

    A null or blank text has only the end id. Rows without doc_id come first; rows that share one
    stay next to each other, each as a document of its own. Other columns are left out."""
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, numbers = chunk_encoder(tokenizer_json), TaskContext.get().partitionId(), count()
        width = array(encoder.code).itemsize
        end = array(encoder.code, [end_id]).tobytes()
        doc_ids: list[int | None] = []
        packed: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(p) // width for p in packed], dtype="int64")
            row = {"part": part, "block": next(numbers), "doc_ids": doc_ids, "n_ids": int(ends[-1]), "id_bytes": width, "ids": b"".join(packed), "ends": encode(ends)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("ends", pa.binary())]))

        for batch in text_slices(batches, "text", SLICE_BYTES):
            found, codes, ends = distinct(split_at_blanks(batch.column("text")))
            ids, ends = spell_out(encoder.chunks.values(found), codes, ends, f"<u{width}")
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), ends, ends[1:]):
                doc_ids.append(doc_id)
                packed.append(ids[a:b].tobytes() + end)
                size += len(packed[-1]) // width
                if size >= BLOCK_IDS:
                    yield block()
                    doc_ids, packed, size = [], [], 0
        if packed:
            yield block()

    ordered.mapInArrow(pack, BLOCKS).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: doc_id, start (ids before it in the whole set),
    n_tokens, ids_crc32 (of its ids as unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                ends = EliasFano(row["ends"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                crcs = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(crcs, pa.int64())],
                    ["part", "block", "doc_id", "start_in_block", "n_tokens", "ids_crc32"],
                )

    documents = blocks.select("part", "block", "doc_ids", "id_bytes", "ids", "ends").mapInArrow(
        unpack, "part int, block int, doc_id bigint, start_in_block bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return documents.join(block_starts(blocks), ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("start_in_block")).alias("start"), "n_tokens", "ids_crc32"
    )


def block_starts(blocks: DataFrame) -> DataFrame:
    """Ids before each block. Only one row per part, of which there are as many as writing tasks,
    meets in one task."""
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("n_ids").over(before(Window.partitionBy("part").orderBy("block"))), F.lit(0))
    return blocks.select("part", "block", inside.alias("inside")).join(parts, "part").select("part", "block", (F.col("part_start") + F.col("inside")).alias("block_start"))
