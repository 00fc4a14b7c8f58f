"""Log probability of whole documents under a subword lattice.

The model reads a document as words, then one end. A word's probability is the sum over all ways to cut
it into pieces of an existing vocabulary, found by a forward recursion in log space (see `lattice`), so
the score is a marginal probability over every segmentation. The weights of the pieces are how often
each is expected in the training words under the vocabulary's own order.

Words are counted per task before they are shuffled, and each distinct word is scored once. Words so
frequent that they could overload a key travel to the documents (at most `FREQUENT` of them, whatever
the corpus); all others are joined by key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .chunks import distinct, text_slices
from .lattice import PieceLattice, WordLattices

#: A word that makes up more than one in so many tokens is frequent.
FREQUENT = 100_000
#: The token that ends a document; words are never empty.
END = ""
#: Columns that carry a document's sums, or one of its rarer words, to where they are added up.
PARTS = ["row", "word", "times", "document"]
SUMS = ["doc_id", "held_out", "n_tokens", "known", "base", "score"]


def read_pieces(model: bytes) -> dict[str, float]:
    """Pieces of a vocabulary file with a first weight each: its own scores are ranks, and the
    weight falls with the rank."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    usable = [i for i in range(pieces.get_piece_size()) if not pieces.is_control(i) and not pieces.is_unknown(i)]
    return {pieces.id_to_piece(i): 1 / (3 - pieces.get_score(i)) for i in usable}


def _tokens(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    found, codes, ends = distinct(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    return found, codes, ends


def count_words(docs: DataFrame) -> DataFrame:
    """word, n (in all documents), c (in training documents), with the end as word ''."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, codes, ends = _tokens(batch.column("text"))
            trained = ~np.array(batch.column("held_out").to_pylist(), bool)
            n = np.bincount(codes, minlength=len(words))
            c = np.bincount(codes[np.repeat(trained, np.diff(ends))], minlength=len(words))
            keep = [i for i, word in enumerate(words) if word != END]
            columns = [words[i] for i in keep] + [END], np.append(n[keep], len(trained)), np.append(c[keep], trained.sum())
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(x, pa.int64()) for x in columns[1:])], ["word", "n", "c"])

    counted = docs.select("text", "held_out").mapInArrow(count, "word string, n bigint, c bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def _spread(words: DataFrame) -> DataFrame:
    """The words dealt out for work that takes much longer than reading them."""
    return words.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")


def learn_pieces(words: DataFrame, pieces: dict[str, float]) -> PieceLattice:
    """Weights of all pieces, from how often each is expected in the training words."""
    first = WordLattices(PieceLattice(pieces, 0.4))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(first.expected(batch.column("word").to_pylist(), batch.column("c").to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.float64())], ["piece", "n"])

    expected = _spread(words.where("c > 0 and word <> ''").select("word", "c")).mapInArrow(expect, "piece string, n double")
    counts = {r.piece: r.n for r in expected.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    begun = sum(n for p, n in counts.items() if p.startswith("▁"))
    stops = min(0.9, max(0.1, begun / max(sum(counts.values()), 1)))
    return PieceLattice({p: counts.get(p, 0.0) for p in pieces}, stops)


def spelled(words: DataFrame, lattice: PieceLattice) -> DataFrame:
    """Adds `spelling`: log10 of each word's probability, summed over its segmentations; 0 for the
    end."""
    lattices = WordLattices(lattice)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            scores = np.where([w == END for w in words], 0.0, lattices.score(words) / log(10))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "spelling"])

    return _spread(words).mapInArrow(score, "word string, n bigint, c bigint, spelling double")


def learn(docs: DataFrame, pieces: dict[str, float]) -> tuple[DataFrame, int]:
    """The written vocabulary (word, n, known, base, score) of all documents, learned from those not
    held out, and the number of training tokens."""
    words = materialize(count_words(docs), reliable=True)
    ends = F.sum(F.when(F.col("word") == END, F.col("c")))
    tokens, types, documents = (x or 0 for x in words.agg(F.sum("c"), F.count_if(F.col("c") > 0), ends).first())
    ending = (documents + 1) / (tokens + 2)
    vocabulary = spelled(words, learn_pieces(words, pieces)).select(
        "word", "n",
        (F.col("c") > 0).cast("int").alias("known"),
        F.log10((F.col("c") + 1) / F.lit(float(tokens + types + 1))).alias("base"),
        F.when(F.col("word") == END, log10(ending)).otherwise(F.col("spelling") + log10(1 - ending)).alias("score"),
    )
    return materialize(vocabulary, reliable=True), tokens


def score_documents(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Scores every row of `docs` (doc_id, text, held_out); other columns are left out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens (long), base_score and score (double,
    log10): the first charges each token its smoothed share of the training tokens, the second is the
    lattice's. Training uses the rows whose held_out is false; null counts as false. A null text is
    only an end. Repeated rows count and are scored each."""
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    vocabulary, n_train = learn(docs, pieces)
    everything = vocabulary.agg(F.sum("n")).first()[0] or 0
    is_frequent = (F.col("n") * FREQUENT > everything) | (F.col("word") == END)
    rows = vocabulary.where(is_frequent).toLocalIterator()
    frequent = docs.sparkSession.sparkContext.broadcast({r.word: (r.known, r.base, r.score) for r in rows})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums of each document's frequent words, and one for each other word."""
        for batch in text_slices(batches, "text"):
            words, codes, ends = _tokens(batch.column("text"))
            n, size = batch.num_rows, max(len(words), 1)
            documents = np.repeat(np.arange(n), np.diff(ends))
            if END in words:
                real = codes != words.index(END)
                documents, codes = documents[real], codes[real]
            found = [frequent.value.get(word) for word in words]
            values = np.array([v or (0, 0.0, 0.0) for v in found]).reshape(-1, 3)
            known, base, total = (np.bincount(documents, values[codes, i], n) + frequent.value[END][i] for i in range(3))
            tokens = np.bincount(documents, minlength=n) + 1
            sums = [batch.column("doc_id"), batch.column("held_out"), pa.array(tokens, pa.int64()), pa.array(known), pa.array(base), pa.array(total)]
            rows = batch.column("row")
            # No word begins with a blank. The row's number after it spreads these rows over all tasks.
            own = pa.array([f" {row}" for row in rows.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([rows, own, pa.nulls(n, pa.int64()), pa.StructArray.from_arrays(sums, SUMS)], PARTS)
            rare = np.array([v is None for v in found], bool)[codes]
            places, others = pd.factorize(documents[rare] * size + codes[rare])
            if len(others):
                yield pa.RecordBatch.from_arrays(
                    [rows.take(pa.array(others // size)), pa.array(words, pa.string()).take(pa.array(others % size)), pa.array(np.bincount(places), pa.int64()),
                     pa.nulls(len(others), pa.struct([(name, column.type) for name, column in zip(SUMS, sums)]))],
                    PARTS,
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.mapInArrow(add_up, f"row bigint, word string, times bigint, document struct<doc_id:{kind},held_out:boolean,n_tokens:bigint,known:double,base:double,score:double>")
    joined = parts.join(vocabulary.where(~is_frequent).drop("n"), "word", "left")
    total = lambda name, of: F.sum(F.coalesce(F.col(of) * F.col("times"), F.col(f"document.{name}"), F.lit(0.0)))
    return joined.groupBy("row").agg(
        *(F.max(f"document.{name}").alias(name) for name in ("doc_id", "held_out", "n_tokens")),
        total("known", "known").alias("known"), total("base", "base").alias("base_score"), total("score", "score").alias("score"),
    ).select(
        "doc_id", "held_out", "n_tokens", F.round("known").cast("long").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score",
    )
