"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

`run` applies the stages to the table `documents` of a folder. Each stage gets all documents that
the one before it kept, and its result is written before the next begins, so a failed run repeats
one stage at most and no lineage spans two of them. Its working tables, some as large as the
documents, are removed then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.llm import byte_pairs, decontamination, line_dedup, near_dedup, quality
from leaguelake.llm.jobs import new_folder, table, tokenizer_file
from leaguelake.session import materialize, working_tables_removed


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that break the fixed rules or are unusual for their language and source."""
    rows = docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    stats = materialize(quality.text_statistics(rows).drop("text"), reliable=True)
    return quality.judge(stats).where("kept").select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves lines found in ten or more documents only in the one with the smallest doc_id. Drops
    documents of which nothing is left, since others hold all of their lines."""
    lines = line_dedup.drop_shared_lines(docs, min_docs=10, keeper="doc_id")
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(line_dedup.BLANKS)) == "")
    return lines.where(~emptied).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    first = near_dedup.near_duplicates(docs, percent=80).where("kept").select(F.col("doc_id").alias("_first"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat a passage of a benchmark item."""
    found = decontamination.find_passages(docs, table(spark, folder, "benchmark"))
    return found.where(F.size("passages") == 0).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer).drop("text")
    return byte_pairs.decode_ids(encoded, tokenizer, text="text")


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to `<folder>/documents.parquet`; returns the encoded documents."""
    docs, path = table(spark, folder, "documents"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        with working_tables_removed(spark):
            stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
