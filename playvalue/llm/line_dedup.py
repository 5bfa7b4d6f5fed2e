"""Lines that repeat across documents stay only in the first document that has them.

Hashes of the lines are range-partitioned and sorted by document and position, so a stream
over each partition meets the first document of every line first and marks the rest. A line
whose hash fills more than one partition is settled between the edges of the partitions. What
comes back is one compressed bitmap of kept lines per document; the texts never take part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playvalue.llm.text import WHITE_SPACE, row_parts
from playvalue.session import cut_lineage

SPACE = WHITE_SPACE.encode()
MIN_CHARS = 10


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line's key: stripped, with A-Z lower-cased. None for a short key."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return blake2b(key, digest_size=16).digest()


def row_keys() -> tuple[Column, Column]:
    """What tells rows apart, ``doc_id`` and ``text_hash``: also those that share an id. Rows without an id get one beyond all others."""
    text_hash = F.xxhash64("text")
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(text_hash, 2) + F.lit(1 << 62)), text_hash


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct line: ``high``, ``low`` (the hash), ``doc_id``, ``text_hash``, ``lines``.

    ``lines`` holds the positions of the line in the document as 32-bit integers.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_parts(batch, 200):
                keys, owners, places = [], [], []
                for *row, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    found: dict[bytes, list[int]] = {}
                    for at, line in enumerate((text or "").encode().split(b"\n")):
                        if (key := line_hash(line, min_chars)) is not None:
                            found.setdefault(key, []).append(at)
                    keys += found
                    owners += [row] * len(found)
                    places += [np.array(p, "<u4").tobytes() for p in found.values()]
                halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *(pa.array([o[i] for o in owners], pa.int64()) for i in (0, 1)),
                     pa.array(places, pa.binary())], names=["high", "low", "doc_id", "text_hash", "lines"])

    doc_id, text_hash = row_keys()
    return docs.select(doc_id.alias("doc_id"), text_hash.alias("text_hash"), "text").mapInArrow(
        explode, "high long, low long, doc_id long, text_hash long, lines binary")


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted hashes that are not of the first document of their hash in this partition.

    Marked as open, the first rows of the partition's first and last hash come too: such a hash
    may start in an earlier partition or go on in a later one.
    """
    key, owner, last = None, 0, None

    def with_flag(rows: pa.RecordBatch, is_open: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array([is_open] * rows.num_rows, pa.bool_())],
                                          names=[*rows.schema.names, "open"])

    for batch in batches:
        if not batch.num_rows:
            continue
        if last is None:
            yield with_flag(batch.slice(0, 1), True)
        high, low, docs = (batch.column(i).to_numpy() for i in range(3))
        new = np.ones(len(docs), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[0] = (high[0], low[0]) != key
        start = np.maximum.accumulate(np.where(new, np.arange(len(docs)), -1))
        later = np.flatnonzero(docs != np.where(start >= 0, docs[start], owner))
        if len(later):
            yield with_flag(batch.take(pa.array(later)), False)
        key = (high[-1], low[-1])
        if start[-1] >= 0:
            owner, last = docs[start[-1]], batch.slice(int(start[-1]), 1)
    if last is not None:
        yield with_flag(last, True)


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document that loses lines: its keys and ``dropped``, a list of packed positions."""
    kinds = "high long, low long, doc_id long, text_hash long, lines binary, open boolean"
    picked = ["doc_id", "text_hash", "lines"]
    found = cut_lineage(line_hashes(docs, min_chars).repartitionByRange("high", "low", "doc_id")
                        .sortWithinPartitions("high", "low", "doc_id").mapInArrow(_later_copies, kinds), "line_copies")
    edges = found.where("open")  # at most two rows a partition
    owners = edges.groupBy("high", "low").agg(F.min("doc_id").alias("owner"))
    late = edges.join(F.broadcast(owners), ["high", "low"]).where("doc_id > owner").select(picked).distinct()
    return found.where("not open").select(picked).union(late).groupBy("doc_id", "text_hash").agg(
        F.collect_list("lines").alias("dropped"))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document that loses lines: its keys and ``keep_bitmap``.

    The bitmap has a bit for each line up to the last one dropped, 1 for a line that stays, packed
    and deflated; lines beyond it stay. A document without a row keeps every line.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for places in batch.column(2).to_pylist():
                at = np.frombuffer(b"".join(places), "<u4")
                keep = np.ones(int(at.max()) // 8 * 8 + 8, bool)
                keep[at] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(maps, pa.binary())], names=["doc_id", "text_hash", "keep_bitmap"])

    return dropped_lines(docs, min_chars).mapInArrow(pack, "doc_id long, text_hash long, keep_bitmap binary")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Rewrite ``text`` without lines that an earlier document (by ``doc_id``) has too.

    Lines are compared without white space at their ends and without regard to the case of A-Z;
    keys of under ``min_chars`` characters never go, nor do repeats within the first document.
    Adds ``n_lines`` and ``n_dropped`` (replacing columns of those names). A null text counts
    as one empty line and stays null. Of rows that share an id each has lines of its own, but
    none loses a line to another of them; exact repeats are treated alike. Rows without a ``doc_id`` come after all others, in
    the order of a hash of their texts.
    """
    kept = docs.drop("n_lines", "n_dropped")
    schema = T.StructType([*kept.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    doc_id, text_hash = row_keys()
    maps = keep_bitmaps(docs, min_chars).select(F.col("doc_id").alias("_bitmap_doc"), F.col("text_hash").alias("_bitmap_text"), F.col("keep_bitmap").alias("_bitmap"))
    joined = kept.join(maps, (doc_id == F.col("_bitmap_doc")) & (text_hash == F.col("_bitmap_text")), "left").drop("_bitmap_doc", "_bitmap_text")
    where = kept.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_parts(batch):
                texts, total, dropped = part.column(where).to_pylist(), [], []
                for i, bitmap in enumerate(part.column(part.num_columns - 1).to_pylist()):
                    if bitmap is None:
                        total.append((texts[i] or "").count("\n") + 1)
                        dropped.append(0)
                        continue
                    lines = (texts[i] or "").split("\n")
                    keep = np.ones(len(lines), bool)
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).astype(bool)[:len(lines)]
                    keep[:len(bits)] = bits
                    total.append(len(lines))
                    dropped.append(int(len(lines) - keep.sum()))
                    texts[i] = "\n".join([line for line, k in zip(lines, keep, strict=True) if k])
                columns = part.columns[:-1]
                columns[where] = pa.array(texts, part.schema.field(where).type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                                                 names=schema.names)

    return joined.mapInArrow(apply, schema)
