"""Encoding and decoding keep little text in memory at a time, however large the batches are."""

from __future__ import annotations

import pyarrow as pa

from leaguelake.llm import byte_pairs
from leaguelake.llm.jobs import tokenizer_file


def test_large_batches_are_handled_in_small_parts(spark, monkeypatch):
    tokenizer, frame = tokenizer_file("byte_bpe_50k.json"), spark.createDataFrame([], "text string, token_ids array<int>")
    monkeypatch.setattr(type(frame), "mapInArrow", lambda self, function, schema: function)
    encode, decode = byte_pairs.encode_texts(frame, tokenizer), byte_pairs.decode_ids(frame.select("token_ids"), tokenizer)
    texts = ["one word after another " * 2_000, None, ""] * 100
    encoded = list(encode([pa.record_batch({"text": texts})]))
    ids = pa.Table.from_batches(encoded).select(["token_ids"]).combine_chunks().to_batches()
    assert len(ids) == 1
    decoded = list(decode(ids))
    assert [t for part in decoded for t in part.column("decoded").to_pylist()] == [t or "" for t in texts]
    assert max(part.column("token_ids").flatten().nbytes for part in encoded + decoded) <= byte_pairs.SLICE_BYTES
