"""Quality rules: counts of junk per document, and the likelihood of its n-grams.

Every document gets base counts (symbols, repeated lines, repeated word windows) and a score:
the mean log ratio between how often its hashed one- and two-grams occur in trusted texts and
in the whole corpus, where every distinct line counts once, however many copies it has. Documents
that fail the base rules, or score under a fixed threshold, are not kept. Everything runs in
built-in functions; lines are shuffled once, to find the distinct ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playvalue.llm.text import WHITE_SPACE
from playvalue.session import cut_lineage

SPACE_CLASS = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS, MOST_REPEATED_PERCENT = 20, 30
#: Tokens of the likelihood ratio: runs of letters, of digits, or of other characters.
TOKEN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
BUCKETS = 1 << 13
#: Mean log ratio (natural) below which a document is rejected. Junk lies far lower; the room
#: above it is for clean texts whose words are rarer among the trusted than in the corpus.
MIN_SCORE = -0.25


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, also where lambdas use it for each element."""
    return F.transform(F.array(value), then)[0]


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_CLASS + "+")).otherwise(F.array().cast("array<string>"))


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """The number of words inside windows of ``width`` words that the text has twice or more."""
    def count(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(ordered: Column) -> Column:
            same = lambda i, j: F.get(ordered, j)["h"] == F.get(ordered, i)["h"]
            twice = F.filter(ordered, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        covered = lambda at: F.aggregate(
            at, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(width))).alias("n"), i.alias("last")))["n"]
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(let(pairs, starts), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.when(F.size(h) >= width, F.transform(
        F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])))
        .otherwise(F.array().cast("array<bigint>")))
    return let(windows, count).cast("long")


def base_counts(docs: DataFrame) -> DataFrame:
    """Add the base counts and ``base_failed`` to ``docs``; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = docs.withColumns({
        "n_words": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(SPACE_CLASS))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(words_of(text)),
    })
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def gram_buckets(line: Column) -> Column:
    """The hash buckets of the one- and two-grams of a line's tokens, in lower case."""
    tokens = F.transform(F.regexp_extract_all(F.lower(line), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    return let(tokens, lambda t: F.concat(
        F.transform(t, bucket),
        F.transform(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))), lambda h, i: bucket(F.xxhash64(F.get(t, i), h)))))


def distinct_lines(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Each distinct line of ``docs`` once: ``line``, and ``trusted`` if a trusted document has it.

    Only hashes of lines meet the ids of trusted documents, so texts are shuffled once.
    """
    lines = docs.select(F.explode(lines_of(F.col("text"))).alias("line")).select(
        F.xxhash64("line").alias("hash"), "line", F.lit(False).alias("trusted"))
    hashes = docs.select("doc_id", F.transform(lines_of(F.col("text")), lambda line: F.xxhash64(line)).alias("hashes"))
    marks = hashes.join(trusted, "doc_id", "left_semi").select(
        F.explode("hashes").alias("hash"), F.lit(None).cast("string").alias("line"), F.lit(True).alias("trusted"))
    return lines.union(marks).groupBy("hash").agg(F.max("line").alias("line"), F.max("trusted").alias("trusted")).drop("hash")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket the log of its share in trusted lines over its share in all lines.

    ``trusted`` holds the ``doc_id`` of trusted documents. Copies of a line count once on both
    sides. Counts are smoothed by one, so that no ratio is infinite. At most BUCKETS rows reach
    the driver.
    """
    grams = distinct_lines(docs, trusted).select("trusted", F.explode(gram_buckets(F.col("line"))).alias("bucket"))
    counts = {r["bucket"]: (r["target"], r["corpus"]) for r in grams.groupBy("bucket").agg(
        F.count_if("trusted").alias("target"), F.count("*").alias("corpus")).collect()}
    n, m = (sum(c[side] for c in counts.values()) for side in (0, 1))
    if not n:
        return [0.0] * BUCKETS
    both = [counts.get(b, (0, 0)) for b in range(BUCKETS)]
    return [math.log((target + 1) / (n + BUCKETS)) - math.log((corpus + 1) / (m + BUCKETS)) for target, corpus in both]


def score_quality(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add base counts, ``base_failed``, ``score`` and ``kept`` to every row of ``docs``.

    ``score`` is the mean log ratio over the text's n-grams, 0 for a text without any. Columns
    of ``docs`` with these names are replaced. Without trusted documents all score 0. Repeated
    rows are judged alike, and an empty table stays empty.
    """
    packed = F.split(F.lit(",".join(f"{r:.6f}" for r in log_ratios(docs, trusted))), ",").cast("array<double>")
    mean = let(F.flatten(F.transform(lines_of(F.col("text")), gram_buckets)), lambda grams: F.when(F.size(grams) == 0, 0.0).otherwise(
        F.aggregate(grams, F.lit(0.0), lambda total, b: total + F.get(packed, b)) / F.size(grams)))
    scored = base_counts(docs).withColumn("score", mean)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
