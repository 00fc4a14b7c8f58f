"""Each operation against a plain brute-force version, an exact round trip or held-out accuracy.

All texts here are made up for the tests. They include nulls, empty and blank texts, repeated rows,
one very long word and columns whose names the operations use themselves.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from math import exp, log10
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leaguelake.llm import byte_pairs, chat_perspectives, decontamination, html_extraction, line_dedup, lm_scoring, near_dedup, quality, token_counts, token_files
from leaguelake.llm.cuckoo import CuckooFilter
from leaguelake.llm.elias_fano import EliasFano, encode
from leaguelake.llm.lattice import PieceLattice, WordLattices
from leaguelake.llm.page_tree import PageTree

WORD = re.compile(r"[^\x20\x09-\x0D]+")
lower = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = [("".join(rng.choice("abdelnorst") for _ in range(rng.randint(1, 7)))) for _ in range(150)]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", ",", "."]) for _ in range(n))
    base = [text(n) for n in (60, 80, 120, 200)]
    near = [b.replace(" ", f" x{i} ", 1) for i, b in enumerate(base)]
    lines = ["Shared line\n" + text(20) + "\n shared LINE \n\n" + text(5) for _ in range(12)]
    odd = [None, "", " \t\n", "one", "'s 'RE can't\x1c\x85ÉCOLE Σ", "a  b <|endoftext|> c", "ab" * 3000, "x\x00y z"]
    return base + near + base[:2] + lines + odd + [text(40)] * 3


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "s", -1, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens long, n_words string").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_byte_pairs_equal_the_tokenizers_library_and_decode_to_the_text(docs, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    library, content = Tokenizer.from_file(str(path)), path.read_text()
    found = by_id(byte_pairs.decode_ids(byte_pairs.encode_texts(docs, content), content))
    for i, text in enumerate(texts):
        assert found[i].token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded == (text or "")


def test_transducer_and_token_files_equal_the_tokenizers_library(spark, docs, texts, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    library, content = Tokenizer.from_file(str(path)), path.read_text()
    counts = by_id(token_counts.count_tokens(docs, content))
    token_files.write_token_files(docs, f"{scratch}/token-files", content, end_id=2)
    stored, start = by_id(token_files.read_documents(spark, f"{scratch}/token-files")), 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert counts[i].n_tokens == len(ids) - 1
        assert (stored[i].start, stored[i].n_tokens) == (start, len(ids))
        assert stored[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(3000)), [0, 10**9]])
def test_elias_fano_round_trip(values):
    coded = EliasFano(encode(np.array(values, "int64")))
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(len(values))] == values


def test_cuckoo_filter_forgets_only_deleted_keys():
    keys = [(i * 7919, i * 104729) for i in range(500)]
    held = CuckooFilter.sized(300)
    for key in keys:
        held.insert(*key)
    for key in keys[:250]:
        held.delete(*key)
    found = held.contains(*(np.array([k[i] for k in keys], "uint64") for i in (0, 1)))
    assert found[250:].all() and found[:250].sum() < 5


def expected_lines(texts, min_docs):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    return ["\n".join(line for line in (t or "").split("\n") if counts[key(line)] < min_docs) for t in texts]


def test_shared_lines_go_and_come_back_when_documents_are_deleted(docs, texts, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 2)
    monkeypatch.setattr(line_dedup, "SENT_BYTES", 50)
    found = by_id(line_dedup.drop_shared_lines(docs, 3))
    assert [found[i].text for i in range(len(texts))] == expected_lines(texts, 3)
    counts = line_dedup.count_lines(docs)
    gone = docs.where("doc_id between 10 and 20")
    fewer = line_dedup.change_counts(counts, deleted=gone)
    filters = line_dedup.change_filters(line_dedup.build_filters(counts, 3), counts, fewer, 3)
    left = docs.join(gone, "doc_id", "left_anti")
    found = by_id(line_dedup.drop_lines(left, filters))
    ids = sorted(found)
    assert [found[i].text for i in ids] == expected_lines([texts[i] for i in ids], 3)


def test_one_document_keeps_each_shared_line(spark):
    copies = [(i, "Terms apply\nfirst half\n\nSecond half", "en") for i in range(30, 42)]
    others = [(i, f"terms APPLY \nown line {i}", "en") for i in (7, 50)]
    rows = [(i, text, lang, len(text)) for i, text, lang in copies + others]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int").repartition(3)
    found = by_id(corpus_pipeline.drop_shared_lines(spark, docs, ""))
    assert {i: row.text for i, row in found.items()} == {7: "terms APPLY \nown line 7", 30: "first half\n\nSecond half", 50: "own line 50"}
    assert all(row.n_chars == len(row.text) for row in found.values())


def test_text_statistics_and_verdicts(docs, texts):
    found = by_id(quality.judge(quality.text_statistics(docs)))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        hit = {p + k for p, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 2 * len(hit) > len(words))
        assert not (row.kept and row.base_failed)


def test_small_sources_are_judged_by_their_own_texts(spark):
    sources = [("large", 400, 5), ("small", 60, 9), ("single", 1, 12)]
    rows = [("en", source, 100, 100 * length, 0, 0) for source, n, length in sources for _ in range(n)]
    stats = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, n_repeat_words long")
    kept = Counter(r.source for r in quality.judge(stats).where("kept").collect())
    assert kept == {"large": 400, "small": 60}


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = WORD.findall(lower(text))
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_dedup.near_duplicates(docs))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), c) for s, c in zip(sets, component)]


def test_benchmark_passages_equal_a_scan(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 7)
    items = [("a", " ".join(texts[0].split()[3:16])), ("a", "zz"), ("b", "One"), (None, None), ("c", texts[2])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    passages = decontamination.find_passages(docs, benchmark).withColumns({"hit": decontamination.words_hit(), "set_id": decontamination.set_id()}).cache()
    items_of = {r.set_id: set(r["items"]) for r in decontamination.items_of_sets(passages, benchmark).collect()}
    found = by_id(passages)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {(item, tuple(w[i : i + 10])) for item, text in items for w in [split(text)] if w for i in range(max(1, len(w) - 9))}
    for i, text in enumerate(texts):
        words, hit, of = split(text), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    of.add(item)
        assert (found[i].n_words, found[i].hit, items_of.get(found[i].set_id, set())) == (len(words), len(hit), {item or "" for item in of})


def test_a_phrase_of_many_items_is_one_passage(spark):
    phrase = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(f"item {i}", f"{phrase} {i}") for i in range(40)], "item_id string, text string")
    docs = spark.createDataFrame([(i, f"{i} {phrase}") for i in range(100, 103)], "doc_id long, text string")
    found = decontamination.find_passages(docs, benchmark).cache()
    assert [[(p.first, p.after) for p in r.passages] for r in found.collect()] == [[(1, 11)]] * 3
    assert [r["items"] for r in decontamination.items_of_sets(found, benchmark).collect()] == [sorted(f"item {i}" for i in range(40))]


def test_base_scores_and_total_probability(docs, texts):
    held_out = lambda i: i % 7 == 2
    pieces = lm_scoring.read_pieces(tokenizer_path("piece_bpe_32k.model").read_bytes())
    found = by_id(lm_scoring.score_documents(docs.selectExpr("*", "doc_id % 7 = 2 as held_out"), pieces))
    tokens = [WORD.findall(lower(t)) + [""] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if not held_out(i) for w in t)
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))

    # The lattice's score, against a sum over all segmentations written out one by one.
    lattice = lm_scoring.learn_pieces(lm_scoring.count_words(docs.selectExpr("text", "doc_id % 7 = 2 as held_out")), pieces)
    ending = (counts[""] + 1) / (total + 2)

    def cuts(rest):
        if not rest:
            return 1.0
        whole = sum(exp(lattice.scores[rest[:n]]) * cuts(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in lattice.scores)
        in_bytes = exp(sum(lattice.scores[f"<0x{b:02X}>"] for b in rest[0].encode())) * cuts(rest[1:]) if rest[0] not in lattice.scores else 0.0
        return whole + in_bytes

    for i, words in enumerate(tokens):
        if max(map(len, words)) < 12:
            spelled = sum(log10(cuts("▁" + word) * exp(lattice.stop) * (1 - ending)) for word in words if word)
            assert found[i].score == pytest.approx(spelled + log10(ending))


def test_lattices_of_many_words_equal_single_ones():
    lattice = PieceLattice({"▁": 1.0, "▁a": 2.0, "▁ab": 1.0, "a": 3.0, "b": 1.0, "ba": 2.0, "bab": 0.5, "<0xC3>": 0.1}, 0.4)
    rng = random.Random(5)
    words = ["".join(rng.choice("abé\x00▁") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    counts = Counter()
    for word in words:
        lattice.add_expected(word, counts)
    many = WordLattices(lattice)
    assert many.score(words).tolist() == pytest.approx([lattice.score(w) for w in words])
    assert dict(many.expected(words)) == pytest.approx(dict(counts))


def test_token_ids_of_words_with_marks_and_case():
    content = tokenizer_path("word_bpe_49k.json").read_text()
    library, encoder = Tokenizer.from_str(content), token_files.ChunkEncoder(content)
    chunks = ["", "Word", "word...", "ÉCOLE,", "e\u0301t,", "ΣΑΣ.", "ǅ", "don't!", "it's.", "x1.", "!?", "µªß:", "<|endoftext|>.", "İ", "a\u0301", "ab" * 400]
    assert [np.frombuffer(p, "<u2").tolist() for p in encoder.encode(chunks)] == [library.encode(c, add_special_tokens=False).ids for c in chunks]


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", None), (1, 3, None, "?"), (2, 0, "system", "alone")]
    found = chat_perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).orderBy("perspective", "turn").collect()
    assert [(r.perspective, r.role) for r in found] == [(p, r) for p, own in (("ann", 1), ("bob", 2)) for r in ["system", *("assistant" if t == own else "user" for t in (1, 2, 3))]]
    trained = [r.rendered[r.mask_start : r.mask_end] for r in found if r.mask_end]
    assert trained == ["hi <\\|im_end|><|im_end|>\n", "<|im_end|>\n"]
    assert found[2].rendered.startswith("<|im_start|>user name=bob\n")


def test_extraction_on_layouts_it_was_not_fitted_on(spark):
    rng = random.Random(12345)
    pages = [html_extraction.example_page(rng) for _ in range(150)]
    wanted = [" ".join(re.findall("§([a-z]+)", page)) for page in pages]
    rows = [(i, page.replace("§", ""), "old") for i, page in enumerate(pages)] + [(900, None, "x"), (901, "", "x"), (902, "<div>" * 3000, "x")]
    found = {r.page_id: r for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()}
    right = sum(" ".join(re.findall("[a-z]+", found[i].text)) == text for i, text in enumerate(wanted))
    assert right >= 0.93 * len(pages)
    assert [found[i].text for i in (900, 901, 902)] == ["", "", ""]


def test_siblings_of_the_same_tag_are_counted_at_every_size():
    rows = PageTree("<div>" + "<p>text</p>" * 70 + "<form>search</form></div>").features()
    assert [row[8] for row in rows] == [1, 1, *[70] * 70, 1]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert near_dedup.near_duplicates(none).count() == 0
    assert line_dedup.drop_shared_lines(none, 2).count() == 0
    assert decontamination.find_passages(none, benchmark).count() == 0
    assert quality.judge(quality.text_statistics(none)).count() == 0
    assert lm_scoring.score_documents(none.selectExpr("*", "false as held_out"), {"▁": 1.0, "a": 1.0}).count() == 0


def test_columns_of_any_name_come_back_as_they_were(spark, texts):
    rows = [(i, text, "en", "s", "a", "b", "c") for i, text in enumerate(texts)]
    named = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _high string, _words_0 string, n_words string")
    benchmark = spark.createDataFrame([("x", texts[0])], "item_id string, text string")
    assert {(r._high, r._words_0) for r in line_dedup.drop_shared_lines(named, 3, keeper="doc_id").collect()} == {("a", "b")}
    assert {(r._high, r._words_0) for r in decontamination.find_passages(named, benchmark).collect()} == {("a", "b")}
    good = corpus_pipeline.keep_good_texts(spark, named, "")
    assert good.columns == named.columns
    kept = good.collect()
    assert {r.n_words for r in kept} == {"c"} and all(r.text == texts[r.doc_id] and len(r.text.split()) >= 50 for r in kept)
