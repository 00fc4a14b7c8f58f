"""The corpus pipeline, stage by stage and as a whole, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def made_up_text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdelnorst") for _ in range(rng.randint(3, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def table(spark):
    return lambda texts: spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """A folder whose benchmark has one usual item, one short item and one without words."""
    path = f"{scratch}/pipeline-input"
    items = [("long", made_up_text(900, 30)), ("short", "Which river is longest?"), ("blank", " "), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted(row.doc_id for row in df.collect())


def test_one_document_of_each_group_stays(spark, table):
    base = made_up_text(1)
    texts = {5: base, 3: base, 9: base.replace(" ", " edited ", 1), 4: made_up_text(2), 6: None, 7: "", 8: ""}
    kept = corpus_pipeline.keep_one_of_each_group(spark, table(texts), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {row.doc_id: row.text for row in kept.collect()} == {i: texts[i] for i in (3, 4, 6, 7, 8)}


def test_documents_with_benchmark_passages_go(spark, table, folder):
    passage = " ".join(made_up_text(900, 30).split()[7:17])
    texts = {1: f"{made_up_text(3)} {passage.upper()}, and so on", 2: f"{made_up_text(4)} {passage.rsplit(' ', 1)[0]}", 3: "which river -- is longest", 4: "which river is the longest", 5: None}
    assert ids(corpus_pipeline.drop_benchmark_copies(spark, table(texts), folder)) == [2, 4, 5]


def test_encoded_texts_equal_the_tokenizers_library(spark, table, library):
    texts = {1: made_up_text(5), 2: "", 3: None, 4: "É 'tis  <|endoftext|>\n\n 12345"}
    found = {row.doc_id: row for row in corpus_pipeline.encode_texts(spark, table(texts), "").collect()}
    assert sorted(found) == sorted(texts)
    for i, text in texts.items():
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert list(found[i].token_ids) == expected and found[i].text == library.decode(expected, skip_special_tokens=False)


def test_whole_run(spark, table, folder, library, scratch):
    notice = "all rights reserved by the makers of this page"
    texts = {i: made_up_text(i) for i in range(10, 60)}
    texts |= {i: f"{texts[i]}\n{notice}" for i in range(20, 35)}
    clean = dict(texts)
    texts |= {
        70: texts[10],
        71: texts[11].replace(" ", " edited ", 1),
        72: f"{made_up_text(72)} {made_up_text(900, 30)}",
        73: "too short",
        74: "over and over again " * 40,
        75: None,
    }
    table(texts).write.parquet(f"{folder}/documents.parquet")
    working_tables = lambda: set(Path(f"{scratch}/checkpoints/leaguelake-tables").glob("*"))
    before = working_tables()
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert working_tables() == before
    assert sorted(found) == sorted(clean)
    expected = {i: text.replace(f"\n{notice}", "") if i > 20 else text for i, text in clean.items()}
    assert {i: row.text for i, row in found.items()} == expected
    assert all(list(row.token_ids) == library.encode(expected[i], add_special_tokens=False).ids for i, row in found.items())
