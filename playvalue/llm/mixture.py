"""Mixing sources to target weights with nested hash thresholds.

Every document gets a fixed random place from the hash of its id. Sizes are summed by source
and hash bucket; running sums over the buckets show in which one a source's budget ends. Only
that bucket is split further, so the threshold is found from small histograms, without sorting
documents. A larger budget always keeps what a smaller one kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playvalue.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the hash told apart at each level, and the levels.
LEVEL_BITS, LEVELS = 16, 3
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """Target size of each source: its share of all sizes by weight, at most so many times its own.

    ``sizes`` has one row a source (``source``, ``source_size``). Sources take the weights in turn, in
    code point order with null last. What a capped source cannot take is shared by weight among
    the others. Sources reach their caps in order of size over weight, so running sums in that order
    show the first that does not.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")  # one row a source
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    whole = Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * most_repeats
    budget = F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    rest = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = weighted.select("*", cap.alias("cap"), (budget / rest).alias("level"), F.row_number().over(filling).alias("turn"))
    first = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("turn", "level"))).over(whole)
    return shared.withColumn("first", first).select(
        "source", "source_size", F.when(F.col("turn") >= F.col("first.turn"), F.col("first.level") * F.col("weight"))
        .otherwise(F.col("cap")).cast("double").alias("target"))


def hash_thresholds(places: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source ``copies``, taken of all its documents, and ``threshold``.

    Documents with a ``place`` below the threshold are taken once more. The threshold is the end
    of whole buckets at every level, and of the last one where that comes nearer to the target.
    """
    found = targets.select(
        "*", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("long").alias("copies"),
    ).withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("threshold", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        step = F.lit(1 << shift)
        inside = places.join(found.select(F.col("source").alias("of"), "threshold"),
                             F.col("source").eqNullSafe(F.col("of")))
        if level > 1:  # only the bucket in which the budget ends
            inside = inside.where((F.col("place") >= F.col("threshold")) & (F.col("place") < F.col("threshold") + (1 << (shift + LEVEL_BITS))))
        buckets = inside.groupBy("of", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("size"))
        running = buckets.withColumn("upto", F.sum("size").over(Window.partitionBy("of").orderBy("bucket")))
        limit = found.select(F.col("source").alias("for"), F.col("rest").alias("budget"))
        ends = running.join(limit, F.col("of").eqNullSafe(F.col("for"))).groupBy("of").agg(
            F.max(F.when(F.col("upto") <= F.col("budget"), F.col("upto"))).alias("taken"),
            F.min(F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "size"))).alias("boundary"))
        found = found.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
        taken, at = F.coalesce("taken", F.lit(0)), F.col("boundary.bucket") * step
        if level == LEVELS:  # one document, as good as always: in if that comes nearer
            nearer = F.col("boundary.size") < 2 * (F.col("rest") - taken)
            at = F.when(nearer, at + 1).otherwise(at)
        found = found.select("source", "source_size", "target", "copies", (F.col("rest") - taken).alias("rest"),
                             F.coalesce(at, "threshold").alias("threshold"))
        found = cut_lineage(found, "mix_thresholds")
    return found.drop("rest")


def place(doc_id: Column) -> Column:
    """The fixed random place of a document, a number of all bits of the levels."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 64 - LEVEL_BITS * LEVELS)


def plan_mix(docs: DataFrame, weights: tuple[int, ...], most_repeats: int) -> tuple[DataFrame, DataFrame]:
    """The size and place of every document, and the sources with ``copies`` and ``threshold``."""
    places = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place(F.col("doc_id")).alias("place")), "mix_places")
    targets = cut_lineage(source_targets(places.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats), "mix_targets")
    return places, hash_thresholds(places, targets)


def with_copies(rows: DataFrame, at: Column, sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``_mix`` to rows with a ``source``: what their source's row says, and their own ``copies``."""
    of = F.col("_mix")
    copies = F.least(of["copies"] + (at < of["threshold"]).cast("long"), F.lit(most_repeats))
    joined = rows.join(sources.select(F.struct("*").alias("_mix")), F.col("source").eqNullSafe(of["source"]))
    return joined.withColumn("_mix", of.withField("copies", copies))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Decide how often each document is taken so that every source comes near its target.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``. A null
    source is a source of its own; null or empty texts have size 0 and are taken as others with
    their hash are. Rows that repeat an id, or have none, share a place. An empty table gives no rows.
    """
    places, sources = plan_mix(docs, weights, most_repeats)
    return with_copies(places, F.col("place"), sources, most_repeats).select(
        "doc_id", "source", "size", "_mix.source_size", "_mix.target", "_mix.copies")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it.

    Each row is held against its source's threshold, so texts are neither sorted nor shuffled.
    """
    _, sources = plan_mix(docs, weights, most_repeats)
    taken = with_copies(docs, place(F.col("doc_id")), sources, most_repeats)
    return taken.withColumn("_mix", F.explode(F.array_repeat(F.lit(1), F.col("_mix.copies").cast("int")))).drop("_mix")
