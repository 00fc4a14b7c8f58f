"""Each operation of this package as a job of (spark, folder): it applies the operation, with its
production parameters, to the whole table stored as `<folder>/<table>.parquet`, and returns one
row per input row unless it says otherwise.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, materialize
from . import byte_pairs, chat_perspectives, decontamination, html_extraction, line_dedup, lm_scoring, near_dedup, quality, token_counts, token_files, vector_codes


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer file, at most a few megabytes."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for each run, on the storage that the whole cluster shares."""
    return f"{checkpoint_dir(spark)}/leaguelake/{job}-{uuid.uuid4().hex}"


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair ids of every document and the text they decode to, as digests."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    decoded = byte_pairs.decode_ids(encoded, tokenizer)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_tokens(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of `limit`."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def token_file_index(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Writes the ids of all documents as token files and returns where each document lies in
    them, with a checksum of the ids read back."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id)
    return token_files.read_documents(spark, path)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of a benchmark item."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    benchmark = table(spark, folder, "benchmark")
    found = decontamination.find_passages(docs, benchmark).select(
        "doc_id", "n_words", "passages", decontamination.words_hit().alias("n_hit")
    )
    found = materialize(found, reliable=True)
    items = decontamination.items_of_sets(found, benchmark).select(
        "set_id", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    )
    # Documents without passages match nothing; a key of their own spreads them over the tasks.
    key = F.coalesce(decontamination.set_id(), F.concat(F.lit("none "), F.col("doc_id").cast("string")))
    return found.withColumn("set_id", key).join(items, "set_id", "left").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def shared_line_removal(spark: SparkSession, folder: str, min_docs: int = 10) -> DataFrame:
    """Every document without the lines that `min_docs` or more documents share."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs, min_docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is usual for its language and source."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    stats = materialize(quality.text_statistics(docs).drop("text"), reliable=True)
    return quality.judge(stats).drop("lang", "source")


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from each participant's point of view, one row per turn."""
    return chat_perspectives.rotate_perspectives(table(spark, folder, "conversations"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from about six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = table(spark, folder, "documents").withColumn("held_out", held_out)
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    return lm_scoring.score_documents(docs, lm_scoring.read_pieces(model))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, at a similarity of 0.85."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_extraction.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, the error that it brings, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    codebooks = vector_codes.train_codebooks(vectors)
    coded = vector_codes.with_label_errors(vector_codes.encode_vectors(vectors, codebooks))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
