"""Document fingerprints whose distance tells how alike two texts are (SimHash).

Every word and every pair of neighbouring words of a text is hashed to BITS bits and votes on the
bits of the fingerprint, a pair with twice the weight of a word; a bit is set if more than half of
the votes say so. Texts that share most of their wording agree in most bits.

``near_fingerprints`` finds all fingerprints within a Hamming radius. A fingerprint is cut into
three blocks more than the radius, so two that differ in no more bits share at least three whole
blocks. There is one table for every choice of three blocks, keyed by them, so candidates agree in
the key of a table and are then compared bit by bit. All steps are built-in functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playvalue.llm.text import WHITE_SPACE

BITS = 128
PAIR_WEIGHT = 2
RADIUS = 3
#: Blocks that two fingerprints within the radius share whole.
SHARED_BLOCKS = 3

_LANES = 0x0000000100000001


def word_pairs(text: Column) -> Column:
    """Each word of a text, in lower case, with the word after it (null after the last)."""
    words = F.split(F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))), r"[\x20\x09-\x0D]+")
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))).alias("next"))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys`` and text, with its ``fingerprint`` as hexadecimal digits.

    ``texts`` has ``text`` and the columns of ``keys``, any of which may be null. Equal texts have equal
    fingerprints. A null text counts as empty; texts without words have a fingerprint of zeros.
    Rows that repeat keys and text give one row. Votes are summed where a text lies before they are shuffled,
    and two counters share one number, so a text of any length takes up 64 numbers.
    """
    # The text is hashed before its words become rows, not once for each of them.
    whole = texts.select(*keys, F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text"), word_pairs(F.col("text")).alias("_pairs"))
    terms = whole.select(*keys, "_text", F.explode("_pairs").alias("_t"))
    word = lambda seed: F.xxhash64("_t.word", F.lit(seed))
    pair = lambda seed: F.xxhash64("_t.word", F.lit(seed), "_t.next")
    halves = range(BITS // 64)
    present, paired = (F.col("_t.word") != "").cast("long"), F.col("_t.next").isNotNull().cast("long")
    hashed = terms.select(
        *keys, "_text", (present + PAIR_WEIGHT * paired).alias("_weight"),
        *[F.when(present == 1, word(i)).otherwise(F.lit(0)).alias(f"_w{i}") for i in halves],
        *[F.when(paired == 1, pair(i)).otherwise(F.lit(0)).alias(f"_p{i}") for i in halves])
    lane = lambda name, bit: F.shiftrightunsigned(name, bit).bitwiseAND(F.lit(_LANES))
    votes = hashed.groupBy(*keys, "_text").agg(F.sum("_weight").alias("_weight"), *[
        F.sum(lane(f"_w{i}", bit) + PAIR_WEIGHT * lane(f"_p{i}", bit)).alias(f"_v{i}_{bit}") for i in halves for bit in range(32)])

    def half(i: int) -> Column:
        """64 bits: those of the upper counters, then those of the lower ones."""
        set_bit = lambda count, bit: F.when(2 * count > F.col("_weight"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0))
        counts = lambda bit: (F.col(f"_v{i}_{bit}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_v{i}_{bit}", 32))
        bits = [set_bit(count, bit + 32 * upper) for bit in range(32) for upper, count in enumerate(counts(bit))]
        return F.lpad(F.lower(F.hex(reduce(Column.bitwiseOR, bits))), 16, "0")

    return votes.select(*keys, F.concat(*map(half, halves)).alias("fingerprint"))


def _words(fingerprint: Column) -> list[Column]:
    """A fingerprint as numbers of 32 bits."""
    return [F.conv(F.substring(fingerprint, at + 1, 8), 16, 10).cast("long") for at in range(0, BITS // 4, 8)]


def differing_bits(a: Column, b: Column) -> Column:
    return reduce(Column.__add__, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_words(a), _words(b), strict=True)])


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def block_keys(fingerprint: Column, radius: int) -> Column:
    """The keys of a fingerprint in all block tables, each led by the number of its table."""
    blocks = radius + SHARED_BLOCKS
    bits = F.concat(*[F.lpad(F.conv(F.substring(fingerprint, at + 1, 8), 16, 2), 32, "0") for at in range(0, BITS // 4, 8)])
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [F.substring(bits, edges[i] + 1, edges[i + 1] - edges[i]) for i in range(blocks)]
    return F.array(*[F.xxhash64(F.lit(table), *[parts[i] for i in chosen])
                     for table, chosen in enumerate(combinations(range(blocks), SHARED_BLOCKS))])


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a ``fingerprint`` of ``queries`` and one of ``table`` that differ in at most ``radius`` bits.

    Returns ``fingerprint``, ``near`` and ``distance`` once per pair of different values, equal ones
    included; join either side's documents to it by their fingerprint. Null fingerprints match nothing. As
    repeated fingerprints count once, a group of copies, however large, is one row here.
    """
    tabled = lambda rows, name: rows.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct().select(
        name, F.explode(block_keys(F.col(name), radius)).alias("_key"))
    distance = differing_bits(F.col("fingerprint"), F.col("near"))
    return tabled(queries, "fingerprint").join(tabled(table, "near"), "_key").drop("_key").withColumn(
        "distance", distance).where(F.col("distance") <= radius).distinct()
