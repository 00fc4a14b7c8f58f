"""SimHash fingerprints: texts that share most of their word sequences differ in few bits.

Every sequence of five words is a term, whose weight is how often it occurs. Each bit of a term's
128-bit hash votes with that weight for or against the bit of the fingerprint. Votes are counted by
ordinary sums: first over blocks of up to 127 terms, where the counts of eight bits fit one 64-bit
number, then over the blocks of a text. So a long text is counted by several tasks, and only sums
are shuffled.

Fingerprints within a small Hamming radius are found through tables of blocks: their bits are cut
into more blocks than the radius, so two such fingerprints agree in some blocks entirely. There is
a table for each choice of those, and a lookup compares only what agrees there.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
WIDTH = 5
BITS = 128
#: Terms whose votes are counted in single bytes. More could reach the sign bit.
BLOCK = 127
#: The lowest bit of each byte, the lowest byte of each half, and the lower half of a 64-bit number.
BYTES, PAIR, HALF = 0x0101010101010101, 0x000000FF000000FF, 0xFFFFFFFF


def terms(text: str, width: int = WIDTH) -> Column:
    """Hashes of all sequences of `width` words; of the whole sequence if there are fewer words, and
    none without words. Words lie between ASCII white space; case does not matter."""
    plain = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(BLANKS))
    starts = lambda words: F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    # Places beyond the last word are null, which adds nothing to a hash.
    hashed = lambda words: F.transform(starts(words), lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(width))))
    # An array of one list, so that the words are split once however often they are used.
    lists = F.when(plain == "", F.array().cast("array<array<string>>")).otherwise(F.array(F.split(plain, "[ \\t-\\r]+")))
    return F.flatten(F.transform(lists, hashed))


def fingerprints(docs: DataFrame, *keys: str, text: str = "text") -> DataFrame:
    """The columns `keys` (doc_id, if none are named) and `fingerprint` (array of two bigint), one row
    for each key. Null, empty and blank texts have the fingerprint zero. Rows that share a key count as
    one document of all their terms; null is a key like others. If `docs` is partitioned by one of the
    keys, nothing is shuffled."""
    keys = keys or ("doc_id",)
    votes = docs.select(*keys, F.posexplode_outer(terms(text)).alias("_at", "_h0")).withColumn("_h1", F.xxhash64("_h0"))
    masked = lambda column, shift, mask: F.shiftrightunsigned(column, shift).bitwiseAND(F.lit(mask))
    # In byte b of _h0_s: how many hashes have bit 8 * b + s.
    by_block = [F.sum(masked(half, s, BYTES)).alias(f"{half}_{s}") for half in ("_h0", "_h1") for s in range(8)]
    blocks = votes.groupBy(*keys, F.expr(f"_at div {BLOCK}").alias("_block")).agg(F.count("_at").alias("_n"), *by_block)
    in_all = [F.sum(masked(f"{half}_{s}", 8 * b, PAIR)).alias(f"{half}_{s}_{b}") for half in ("_h0", "_h1") for s in range(8) for b in range(4)]
    counted = blocks.groupBy(*keys).agg(F.sum("_n").alias("_n"), *in_all)

    def majority(half: str) -> Column:
        chosen = []
        for s in range(8):
            for b in range(4):
                pair = F.col(f"{half}_{s}_{b}")
                for ones, bit in ((pair.bitwiseAND(F.lit(HALF)), 8 * b + s), (F.shiftrightunsigned(pair, 32), 8 * (b + 4) + s)):
                    chosen.append(F.when(2 * ones > F.col("_n"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))
        return reduce(lambda a, b: a.bitwiseOR(b), chosen)

    zero = F.array(F.lit(0).cast("long"), F.lit(0).cast("long"))
    return counted.select(*keys, F.when(F.col("_n") > 0, F.array(majority("_h0"), majority("_h1"))).otherwise(zero).alias("fingerprint"))


def distance(a: str | Column, b: str | Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(2)), F.lit(0))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def as_text(fingerprint: str) -> Column:
    """32 hexadecimal digits."""
    digits = lambda half: F.lpad(F.lower(F.hex(F.col(fingerprint)[half])), 16, "0")
    return F.concat(digits(0), digits(1))


def block_masks(radius: int, agree: int = 1) -> list[tuple[int, int]]:
    """Masks (of both halves) of the bits that each table compares. The bits are cut into radius +
    agree blocks; fingerprints within the radius have at least `agree` of them in common. More
    common blocks mean more tables, but fewer fingerprints that agree by chance."""
    blocks = radius + agree
    masks = []
    for chosen in combinations(range(blocks), agree):
        bits = sum(1 << bit for bit in range(BITS) if bit * blocks // BITS in chosen)
        halves = (bits & (1 << 64) - 1, bits >> 64)
        masks.append(tuple(half - (1 << 64) if half >> 63 else half for half in halves))
    return masks


def _in_tables(rows: DataFrame, radius: int, agree: int) -> DataFrame:
    entries = [
        F.struct(F.lit(table).alias("table"), *(F.col("fingerprint")[i].bitwiseAND(F.lit(mask).cast("long")).alias(f"bits{i}") for i, mask in enumerate(masks)))
        for table, masks in enumerate(block_masks(radius, agree))
    ]
    return rows.select("*", F.inline(F.array(*entries)))


def near_fingerprints(wanted: DataFrame, stored: DataFrame, radius: int = 3, agree: int = 1) -> DataFrame:
    """fingerprint, near (both fingerprints), apart (bits): for each fingerprint of `wanted`, all of
    `stored` that differ in at most `radius` bits, itself included if it is there. Each pair comes
    once, however many rows have these fingerprints; null finds nothing."""
    one = lambda rows: rows.select("fingerprint").where("fingerprint is not null").distinct()
    keys = ["table", "bits0", "bits1"]
    met = _in_tables(one(wanted), radius, agree).join(_in_tables(one(stored), radius, agree).withColumnRenamed("fingerprint", "near"), keys)
    # A pair that agrees in several tables counts in the first of them alone.
    same = lambda masks: reduce(lambda a, b: a & b, ((F.col("fingerprint")[i].bitwiseXOR(F.col("near")[i])).bitwiseAND(F.lit(mask).cast("long")) == 0 for i, mask in enumerate(masks)))
    first = F.coalesce(*(F.when(same(masks), F.lit(table)) for table, masks in enumerate(block_masks(radius, agree))))
    return met.withColumn("apart", distance("fingerprint", "near")).where((F.col("apart") <= radius) & (F.col("table") == first)).select("fingerprint", "near", "apart")
