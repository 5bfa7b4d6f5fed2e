"""Near-duplicate documents by compressed min-hashes, confirmed on full shingle sets.

1. Each text gets its set of word shingles, and for each of many buckets the smallest hash of the
   set, kept as its count of leading zeros and a few bits after them (HyperMinHash registers).
   Texts with equal sets fold into the one with the smallest id.
2. Bands of registers bring likely neighbours together. In each band some texts lead, and the others
   are tied to those that they are not far from, by the similarity estimated from the registers less
   chance collisions. Leaders, and texts as near to one as linked texts are, then leave the band: what
   is linked to them is near enough to the same leader to be tied to it, too. Texts not tied to the first
   leader go on, with new leaders from among them, until none is left. So the connected groups of the ties hold every link between
   texts that share a band.
3. Full sets are compared exactly within blocks. A group of one block is settled by that. The
   texts of a larger one are dealt into blocks twice; as the blocks of the two deals overlap,
   near copies come out connected. Only texts outside the largest part so found then meet all
   other blocks of their group. A spanning forest of the links is all that leaves a task, so no
   group is ever listed pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playvalue.llm.components import connected_components
from playvalue.llm.text import mix, shingle_sets, slices
from playvalue.session import cut_lineage

REGISTERS, MANTISSA_BITS = 256, 10
#: Room for the errors of two estimates when texts are tied.
SLACK = 0.2
#: Documents in a block, and their bytes; at most two blocks are compared in one task.
BLOCK, BLOCK_BYTES = 256, 1 << 23
#: Bits of the table that tells which texts may be in a group; it is 8 MB at most, whatever the number of texts.
MARKS = 1 << 26

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FLIPS = (_SEEDS[:REGISTERS] >> np.uint64(32)).astype(np.uint32)
_FACTORS = (_SEEDS[REGISTERS:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of some non-empty sets of 64-bit hashes, one row a set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat((values ^ f) * a, starts) for f, a in zip(_FLIPS, _FACTORS, strict=True)], 1)
    zeros = 32 - np.frexp(least.astype(np.float64))[1]
    after = (least.astype(np.uint64) << (zeros + 1).astype(np.uint64)) & np.uint64(0xFFFFFFFF)
    return (zeros << MANTISSA_BITS | (after >> np.uint64(32 - MANTISSA_BITS)).astype(np.int64)).astype(np.uint16)


def estimated_jaccard(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, less the share that is equal by chance.

    Chance collisions follow from the sizes of the two sets and the bits kept of each hash.
    """
    ratio = np.maximum(n, m) / np.minimum(n, m)
    chance = 0.169919487 * 2.0 ** -MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return np.maximum(0, ((a == b).mean(1) - chance) / (1 - chance))


def sketches(docs: DataFrame, width: int, rows: int) -> DataFrame:
    """Per document ``n_shingles``, ``n_bytes``, ``set_id`` (equal for equal sets), ``registers`` and ``bands``."""
    bands = REGISTERS // rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1), 1 << 19):
                sets = shingle_sets(data, offsets, width)
                full = [s for s in sets if len(s)]
                kept = registers(full) if full else np.zeros((0, REGISTERS), np.uint16)
                keys = np.zeros((len(full), bands), np.uint64)
                for k in range(rows):
                    keys = mix(keys + np.arange(bands, dtype=np.uint64) + kept[:, k * bands:(k + 1) * bands])
                lines = iter(zip(kept, keys.view(np.int64), strict=True))
                both = [next(lines) if len(s) else (None, None) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(np.diff(offsets)),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([None if r is None else r.tobytes() for r, _ in both], pa.binary()),
                    pa.array([k for _, k in both], pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "n_bytes", "set_id", "registers", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, n_bytes long, set_id binary, registers binary, bands array<long>")


def led_members(members: DataFrame, leaders: int) -> DataFrame:
    """Each document ``a`` of a ``band`` beside every leader ``b`` of it, whether it ``leads`` itself, and ``joined`` as given.

    Only documents that have not ``joined`` the band's first leader can lead: the smallest id, and so many others on average,
    picked by hash. Bands without a leader, or with nothing else, are left out.
    """
    free = ~F.col("joined")
    bands = members.groupBy("band").agg(
        F.min(F.when(free, F.col("doc_id"))).alias("first"), F.count_if(free).alias("free"), F.count("*").alias("n")).where("free > 0 and n > 1")
    lot = F.pmod(F.xxhash64("doc_id", "band", F.lit(leaders)), F.col("free"))
    leads = free & ((F.col("doc_id") == F.col("first")) | (lot < leaders - 1))
    marked = members.join(bands, "band").select("band", "doc_id", "joined", leads.alias("leads"), "first")
    if leaders == 1:
        return marked.where("doc_id != first").select("band", F.col("doc_id").alias("a"), F.col("first").alias("b"), "leads", "joined")
    return marked.join(marked.where("leads").select("band", F.col("doc_id").alias("b")), "band").where("doc_id != b").select(
        "band", F.col("doc_id").alias("a"), "b", "leads", "joined")


def likely_ties(sets: DataFrame, percent: int) -> DataFrame:
    """Ties ``a``, ``b`` whose connected groups hold all texts linked at ``percent`` that share a band.

    A band is done once all its texts have joined its first leader or left. Otherwise it takes about as many rounds as
    the logarithm of the number of groups of near copies in it.
    """
    linked = 1 - percent / 100  # the greatest distance of linked texts
    side = lambda name: beside.select(F.col("doc_id").alias(name), F.col("registers").alias(f"{name}_r"), F.col("n_shingles").alias(f"{name}_n"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("a_r", "b_r"))
                distance = 1 - estimated_jaccard(a, b, *(batch.column(c).to_numpy().astype(float) for c in ("a_n", "b_n")))
                close = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(distance <= linked)], names=["a", "b", "leaves"])
                yield close.filter(pa.array(distance <= 2 * linked + SLACK))

    members, ties, leaders = sets.select("doc_id", F.explode("bands").alias("band"), F.lit(False).alias("joined")), [], 1
    while True:
        led = cut_lineage(led_members(members, leaders), "led_members")
        if led.isEmpty():
            return reduce(DataFrame.union, ties, led.select("a", "b"))
        if leaders == 1:  # later rounds are about some of these documents, mostly few of the corpus
            ids = led.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
            beside = cut_lineage(likely_among(sets.select("doc_id", "registers", "n_shingles"), ids), "sets_beside_others")
        pairs = led.select("a", "b").distinct()
        close = cut_lineage(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(near, "a long, b long, leaves boolean"), "close_pairs")
        ties.append(close.select("a", "b"))
        now = led.join(close, ["a", "b"], "left").groupBy("band", "a").agg(
            F.bool_or(F.col("leads") | F.coalesce("leaves", F.lit(False))).alias("gone"),
            F.bool_or(F.col("joined") | (F.col("leaves").isNotNull() & F.lit(leaders == 1))).alias("joined"))
        members, leaders = now.where("not gone").select(F.col("a").alias("doc_id"), "band", "joined"), 4 * leaders


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is connected to by links of at least ``percent``."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    step = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        first, last = np.searchsorted(column, [at, at + step])
        has = np.zeros((len(sets), step), np.float32)
        has[owner[first:last], column[first:last] - at] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None] - common
    linked = 100 * common >= percent * union
    np.fill_diagonal(linked, True)
    roots = np.arange(len(sets))
    while True:
        lower = np.where(linked, roots[None], len(sets)).min(1)
        if (lower == roots).all():
            return roots
        roots = lower


def block_ties(texts: DataFrame, keys: list[str], width: int, percent: int) -> DataFrame:
    """Ties that connect the texts of each block, the rows with equal ``keys``, as their links do."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, order = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        texts = table.column("text").take(pa.array(order)).combine_chunks()
        sets = [s for _, data, offsets in slices(texts) for s in shingle_sets(data, offsets, width)]
        roots = linked_roots(sets, percent)
        tied = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[tied], "b": ids[roots[tied]]})

    return texts.select(*keys, "doc_id", "text").groupBy(*keys).applyInArrow(compare, "a long, b long")


def slot(salt: str, slots: Column) -> Column:
    """One of so many slots for a document, by the hash of its id."""
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), slots).cast("int")


def blocks_of(documents: Column, n_bytes: Column) -> Column:
    """How many blocks so many documents of so many bytes fill."""
    return F.ceil(F.greatest(documents / BLOCK, n_bytes / BLOCK_BYTES, F.lit(1.0))).cast("int")


def unfinished_blocks(groups: DataFrame, ties: DataFrame) -> DataFrame:
    """Place the documents of groups that ``ties`` leave in several parts: ``doc_id``, ``group``, ``own``, ``others``.

    The largest part of a group is connected already, so its blocks meet only those of the rest,
    which come first and meet all.
    """
    parts = connected_components(ties).select(F.col("node").alias("doc_id"), F.col("root").alias("part"))
    placed = groups.join(parts, "doc_id", "left").select("doc_id", "group", "n_bytes", F.coalesce("part", "doc_id").alias("part"))
    sizes = placed.groupBy("group", "part").agg(F.count("*").alias("size"), F.sum("n_bytes").alias("n_bytes"))
    largest = sizes.groupBy("group").agg(
        F.max(F.struct("size", "part", "n_bytes")).alias("largest"), F.sum("size").alias("all"), F.sum("n_bytes").alias("all_bytes"),
    ).where("all > largest.size").select(
        "group", F.col("largest.part").alias("main"), blocks_of(F.col("largest.size"), F.col("largest.n_bytes")).alias("main_blocks"),
        blocks_of(F.col("all") - F.col("largest.size"), F.col("all_bytes") - F.col("largest.n_bytes")).alias("rest_blocks"))
    in_main, rest = F.col("part") == F.col("main"), F.col("rest_blocks")
    own = F.when(in_main, rest + slot("pair", F.col("main_blocks"))).otherwise(slot("pair", rest))
    others = F.sequence(F.lit(0), F.when(in_main, rest).otherwise(rest + F.col("main_blocks")) - 1)
    return placed.join(largest, "group").withColumn("own", own).select(
        "doc_id", "group", "own", F.filter(others, lambda j: j != F.col("own")).alias("others"))


def marked_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``marked``: true for rows with a ``doc_id`` of ``ids``, and for some others whose ids share their mark.

    Each id marks a bit at its hash. As the table of bits has a fixed size, it can be sent to all tasks, and texts without a
    mark need no shuffle. The more ids there are, the more other texts are marked, so an exact join has to follow.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    marked = ids.select(mark.alias("mark")).withColumn("slice", F.bitmap_bucket_number("mark")).repartition("slice")
    bits = marked.groupBy("slice").agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    at = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.col("bits").substr((F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return docs.withColumn("slice", F.bitmap_bucket_number(mark)).join(F.broadcast(bits), "slice", "left").select(
        *docs.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias("marked"))


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``marked_among`` marks."""
    return marked_among(docs, ids).where("marked").drop("marked")


def distinct_sets(sketched: DataFrame, firsts: DataFrame) -> DataFrame:
    """The sketches of the documents that are the ``first`` with their set. Only what may be a copy is shuffled."""
    full = sketched.where("set_id is not null")
    copies = full.select("doc_id", "set_id").join(firsts, "set_id").where("doc_id != first").select("doc_id")
    marked = marked_among(full, copies)
    again = marked.where("marked").join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    return marked.where("not marked").unionByName(again).drop("marked")


def exact_ties(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Ties that connect the documents of each group as their links do. ``groups``: ``doc_id``, ``group``, ``n_bytes``."""
    blocks = groups.groupBy("group").agg(blocks_of(F.count("*"), F.sum("n_bytes")).alias("n"))
    # Groups grow with the corpus, so they are never broadcast to the texts.
    texts = cut_lineage(groups.join(blocks, "group").hint("merge").join(
        likely_among(docs.select(F.col("doc_id").cast("long"), "text"), groups), "doc_id"), "grouped_texts")
    deals = F.when(F.col("n") == 1, F.array(F.lit(0))).otherwise(F.array(slot("first", F.col("n")), F.col("n") + slot("second", F.col("n"))))
    ties = cut_lineage(block_ties(texts.withColumn("block", F.explode(deals)), ["group", "block"], width, percent), "block_ties")

    large = texts.where("n > 1")
    left = unfinished_blocks(large.select("doc_id", "group", "n_bytes"), ties)
    pairs = left.hint("merge").join(large.select("doc_id", "text"), "doc_id").withColumn("other", F.explode("others")).select(
        "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "text")
    return ties.union(block_ties(pairs, ["group", "i", "j"], width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar to ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (true for that document). Words are runs of non-space characters with A-Z lower-cased; a
    text of fewer words has one shingle, its whole sequence. Null and blank texts have none and
    are linked with nothing. Rows without a ``doc_id`` are left out; ids are taken to be unique.
    """
    rows = int(math.log(0.25) / math.log(percent / 100))
    docs = docs.where("doc_id is not null")
    sketched = cut_lineage(sketches(docs, width, rows), "sketches")
    firsts = cut_lineage(sketched.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first")), "set_firsts")
    sets = cut_lineage(distinct_sets(sketched, firsts), "distinct_sets")
    groups = cut_lineage(connected_components(likely_ties(sets, percent)).select(F.col("node").alias("doc_id"), F.col("root").alias("group")).join(
        sets.select("doc_id", "n_bytes"), "doc_id"), "groups")
    links = connected_components(exact_ties(docs, groups, width, percent))
    return sketched.select("doc_id", "n_shingles", "set_id").join(firsts, "set_id", "left").join(
        links, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "first", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
