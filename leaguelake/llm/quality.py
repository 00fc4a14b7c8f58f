"""Quality statistics of texts in whole-stage expressions of Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds, as long (columns of these names are replaced): n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with
    a word that equal an earlier line) and n_repeat_words (words inside three-word windows that
    occur more than once). Words lie between ASCII white space; a null text has none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    length = lambda value: F.char_length(value).cast("long")
    words = F.filter(F.split(whole, "[ \\t-\\r]+"), lambda word: word != "")
    lines = F.filter(F.split(whole, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    docs = docs.withColumns({"_words": words, "_lines": lines})
    last = F.size("_words") - 2
    window = lambda at: F.xxhash64(*(F.get("_words", at + i) for i in range(3)))
    docs = docs.withColumn("_windows", F.when(last > 0, F.transform(F.sequence(F.lit(0), last - 1), window)).otherwise(F.array().cast("array<bigint>")))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    # Sorted together with their places, equal windows stand side by side.
    placed = F.sort_array(F.transform("_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    docs = docs.withColumn("_placed", F.when(repeats, placed))
    same = lambda entry, at: F.get("_placed", at)["window"].eqNullSafe(entry["window"])
    again = F.filter("_placed", lambda entry, at: same(entry, at - 1) | same(entry, at + 1))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda entry: F.array(*(entry["at"] + i for i in range(3))))))
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": length(F.translate(whole, BLANKS, "")),
        "n_symbols": length(whole) - length(F.translate(whole, SYMBOLS, "")),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.size(covered), F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_placed")


#: Measures that are judged against the document's own group, and how far beyond the group's usual
#: range a document may lie before it is unusual, in the measure's own unit.
MEASURES = {"symbol_share": 0.03, "repeat_share": 0.3, "word_length": 1.5}
#: Interquartile ranges that a document may lie beyond its group's quartiles.
SPREAD = 3.0
#: Documents with which a language and source count as much as their whole language, merged from the
#: same sketches; the more a group has, the more its own quantiles count. Quartiles of ten values are
#: off by about a third of their range.
GROUP_DOCS = 10


def measured(stats: DataFrame) -> DataFrame:
    """The measures of each document; null where it has no words."""
    part = lambda of, whole: F.col(of) / F.nullif(F.col(whole), F.lit(0))
    return stats.withColumns({
        "symbol_share": part("n_symbols", "word_chars"),
        "repeat_share": part("n_repeat_words", "n_words"),
        "word_length": part("word_chars", "n_words"),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })


def group_limits(rows: DataFrame) -> DataFrame:
    """Lowest and highest usual value of every measure for each lang and source, from quantile
    sketches of the documents that pass the fixed rules."""
    sketch = {m: F.kll_sketch_agg_double(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in MEASURES}
    groups = rows.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"), *sketch.values())
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(*(F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES))
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))
    own, limits = F.col("n") / (F.col("n") + GROUP_DOCS), []
    quantile = F.kll_sketch_get_quantile_double
    for measure, slack in MEASURES.items():
        low, high = (own * quantile(measure, F.lit(q)) + (1 - own) * quantile(f"lang_{measure}", F.lit(q)) for q in (0.25, 0.75))
        reach = SPREAD * (high - low) + slack
        limits += [(low - reach).alias(f"min_{measure}"), (high + reach).alias(f"max_{measure}")]
    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)


def judge(stats: DataFrame) -> DataFrame:
    """Adds base_failed and kept (boolean) to rows that have `text_statistics`, lang and source. A
    row is kept if it passes the fixed rules and each measure lies in its group's usual range.
    `stats` is read twice, so it should be a written table. Nulls in lang or source form groups of
    their own; repeated rows are judged alike."""
    rows = measured(stats)
    # Written first, the limits have a known size: Spark sends few to the rows instead of shuffling them.
    limits = materialize(group_limits(rows), reliable=True)
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.coalesce(F.col(m).between(F.col(f"min_{m}"), F.col(f"max_{m}")), F.lit(True))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    judged = rows.join(limits, same_group, "left").withColumn("kept", ~F.col("base_failed") & usual)
    return judged.select(*stats.columns, "base_failed", "kept")
