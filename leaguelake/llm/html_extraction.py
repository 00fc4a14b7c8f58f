"""Main text of web pages: boosted trees judge the nodes, a tree decoding makes the choices agree.

The classifier learns from a fixed number of labelled example pages (`EXAMPLES`), which are laid
out here in many ways. It judges every node of a page on its own. The decoding then finds the most
likely assignment in which each path from the root goes from outside the article, to inside it, to
excluded parts of it, and never back: nothing is kept inside a dropped menu, and an advert inside the
article is dropped with all that it holds.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .boosted_trees import BoostedTrees
from .chunks import text_slices
from .page_tree import TOKENS, PageTree, text_of

#: Labelled pages that the classifier is fitted on.
EXAMPLES = 400
MARK = "§"


def example_page(rng: random.Random) -> str:
    """A made-up page for training. Text of the article is marked with §; all words are invented."""
    word = lambda: "".join(rng.choice("aeioulnrstdm") for _ in range(rng.randint(2, 9)))
    words = lambda low, high, mark="": " ".join(mark + word() for _ in range(rng.randint(low, high)))
    sentence = lambda mark="": ", ".join(words(2, 9, mark) for _ in range(rng.randint(1, 3))) + rng.choice("..!?")
    para = lambda mark, most=6: f"<p>{' '.join(sentence(mark) for _ in range(rng.randint(1, most)))}" + rng.choice(["</p>", "</p>", ""])
    links = lambda n: "<ul>" + "".join(f"<li><a href='/x'>{words(1, 4)}</a></li>" for _ in range(n)) + "</ul>"

    def part(kind: str, tags: str, inside: str) -> str:
        tag = rng.choice(tags.split())
        own = {"nav", "header", "footer", "aside", "form", "article", "main"}
        named = rng.choice(["class", "id"]) + f'="{rng.choice(TOKENS[kind].split())}{rng.choice(["", "-box", " wide", "-1"])}"'
        return f"<{tag} {named if tag not in own or rng.random() < 0.4 else ''}>{inside}</{tag}>"

    menu = lambda: part("navigation", "nav nav div ul", links(rng.randint(3, 12)))
    boiler = [
        lambda: part("header", "header div", f"<h1>{words(1, 4)}</h1>{rng.choice(['', menu()])}{sentence()}"),
        menu,
        lambda: part("advert", "div div aside section", rng.choice([sentence(), para(""), words(2, 8)])),
        lambda: part("notice", "div section aside", para("", 3) + "<button>ok</button>"),
        lambda: part("sidebar", "aside div section", f"<h3>{words(1, 3)}</h3>" + rng.choice([links(6), para("", 3), para("", 2) + para("", 3)])),
        lambda: part("form", "form div", f"<label>{words(1, 3)}</label><input>{words(0, 5)}"),
        lambda: part("share", "div ul", links(rng.randint(2, 5))),
    ]
    comments = lambda: part("comments", "section div ol", f"<h3>{words(1, 2)}</h3>" + "".join(f"<div class='{rng.choice(['comment', 'reply', 'item'])}'>{para('', 4)}</div>" for _ in range(rng.randint(1, 6))))
    footer = lambda: part("footer", "footer footer div", rng.choice([sentence(), para("", 2), links(5) + sentence()]))
    blocks = [f"<{h}>{words(2, 10, MARK)}</{h}>" for h in ["h1"] if rng.random() < 0.8]
    for _ in range(rng.choice([0, 1, 2, 4, 8, 16])):
        blocks.append(rng.choices([para(MARK), para(MARK, 1), f"<h2>{words(1, 6, MARK)}</h2>", f"<ul><li>{words(2, 9, MARK)}</li><li>{words(2, 9, MARK)}</li></ul>", f"<blockquote>{para(MARK, 2)}</blockquote>", rng.choice(boiler[2:])()], [12, 3, 2, 1, 1, 1.5])[0])
    blocks = blocks or [para(MARK)]
    article = part("content", "article article main div section", "".join(blocks) + (comments() if rng.random() < 0.15 else ""))
    if rng.random() < 0.3:
        article = f"<div class='{rng.choice(['wrap', 'container', 'main', 'row'])}'>{article}{rng.choice(boiler)()}</div>"
    before = "".join(rng.choice(boiler)() for _ in range(rng.randint(0, 4)))
    after = "".join(rng.choice([*boiler, comments])() for _ in range(rng.randint(0, 3))) + (footer() if rng.random() < 0.8 else "")
    return f"<html><head><title>{words(2, 6)}</title></head><body>{before}{article}{after}</body></html>"


@lru_cache(maxsize=1)
def fit_classifier(examples: int = EXAMPLES, seed: int = 7) -> BoostedTrees:
    """A node is positive if most of the words in it belong to the article."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(examples):
        page = example_page(rng)
        marked = PageTree(page)
        for node in marked.nodes:
            text = text_of(node, {id(n) for n in marked.nodes})
            labels.append(text.count(MARK) > 0.5 * len(text.split()))
        rows += PageTree(page.replace(MARK, "")).features()
    return BoostedTrees(np.array(rows, "float32"), np.array(labels, float))


def decode(page: PageTree, odds: list[float]) -> set[int]:
    """Ids of the nodes inside the article, by the most likely consistent assignment."""
    scores = {id(n): o for n, o in zip(page.nodes, odds)}
    outside: dict[int, float] = {}
    inside: dict[int, float] = {}
    excluded: dict[int, float] = {}
    for node in reversed(page.nodes):
        key, below = id(node), [id(c) for c in node.children]
        # Log likelihoods relative to "not article"; nodes without text have no say.
        own = scores[key] if node.chars else 0.0
        excluded[key] = 0.0
        inside[key] = own + sum(max(inside[c], excluded[c]) for c in below)
        outside[key] = sum(max(inside[c], outside[c]) for c in below)
    kept: set[int] = set()
    open_above = {id(page.root)}
    for node in page.nodes:
        key, up = id(node), id(node.parent)
        if up in kept:
            chosen = inside[key] >= excluded[key]
        else:
            chosen = (up in open_above or node is page.root) and inside[key] > outside[key]
            if not chosen and up in open_above:
                open_above.add(key)
        if chosen:
            kept.add(key)
            open_above.discard(key)
    return kept


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replaces `html` by `text`, the main text of the whole page; a column of that name is
    replaced. Null or empty pages, and pages without an article, give an empty text. Other columns
    and repeated rows stay as they are."""
    names = [c for c in pages.columns if c != text or c == html]
    pages = pages.select(names)
    model = fit_classifier()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html):
            at = batch.schema.get_field_index(html)
            texts: list[str] = []
            sources = batch.column(at).to_pylist()
            for start in range(0, len(sources), 200):
                trees = [PageTree(source) for source in sources[start : start + 200]]
                odds = iter(model.log_odds(np.array([row for tree in trees for row in tree.features()], "float32")).tolist())
                texts += [text_of(tree.root, decode(tree, [next(odds) for _ in tree.nodes])) for tree in trees]
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, [text if n == html else n for n in batch.schema.names])

    schema = ", ".join(f"`{text if f.name == html else f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(extract, schema)
