"""Draw documents whose wording is like that of a target collection (importance resampling).

A document's features are its runs of one to three words, hashed to buckets by their CRC-32. A
bucket's gain is the log ratio of its share in the target texts to its share in all documents; a
document weighs the sum of the gains of its features. Adding random noise of a Gumbel distribution
and taking the highest scores draws without replacement, in proportion to the exponential of the weights.

Features are interned batch by batch in an open-addressed table made of numpy arrays: keys are 64-bit
xxhash values, what a slot holds is compared byte by byte before it counts as found, and each slot
keeps its bucket and count. So a checksum is made once per distinct feature, and what a feature
occurs in only looks up its slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.llm.order import numbered
from playvalue.llm.text import slices
from playvalue.session import cut_lineage

BUCKETS = 10000
#: Words interned at a time; three of their numbers fit into 64 bits.
CHUNK = 1 << 17
NUMBER_BITS = 21
#: Longest step by which a checksum is moved on at once.
MOST_SHIFT = 63

_LETTER = np.zeros(256, bool)
_LETTER[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hash_lanes(lanes: np.ndarray, seeds: np.ndarray | int = 0) -> np.ndarray:
    """The xxhash64 of each 8-byte value, with a seed each; chained, that of longer strings."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (
        11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))
    turn = lambda x, n: (x << np.uint64(n)) | (x >> np.uint64(64 - n))
    h = (np.asarray(seeds, np.uint64) + p5 + np.uint64(8)) ^ (turn(lanes * p2, 31) * p1)
    h = turn(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def intern(keys: np.ndarray, same) -> tuple[np.ndarray, np.ndarray]:
    """Put items into an open-addressed table: the slot number of each, and the first item of each slot.

    ``same(a, b)`` compares items (by position) in full; items with equal keys that differ go on to
    the next free place.
    """
    mask = np.int64((1 << max(4, 2 * len(keys) - 1).bit_length()) - 1)
    table = np.full(mask + 1, -1, np.int64)
    place = (keys & np.uint64(mask)).astype(np.int64)
    waiting = np.arange(len(keys))
    while len(waiting):
        at = place[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        other = ~same(table[at], waiting)
        waiting = waiting[other]
        place[waiting] = (place[waiting] + 1) & mask
    used = np.flatnonzero(table >= 0)
    number = np.zeros(mask + 1, np.int64)
    number[used] = np.arange(len(used))
    return number[place], table[used]


@cache
def _shift_tables() -> np.ndarray:
    """What each byte of a CRC-32 adds to it after 0 to MOST_SHIFT more zero bytes."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    values = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).ravel()
    steps = [values]
    for _ in range(MOST_SHIFT):
        values = one[values & 255] ^ (values >> np.uint32(8))
        steps.append(values)
    return np.concatenate(steps)


def joined_checksums(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of two strings in a row, from that of each and the length of the second."""
    tables, first, left = _shift_tables(), first.copy(), length.copy()
    while (more := np.flatnonzero(left > 0)).size:
        step = np.minimum(left[more], MOST_SHIFT)
        now, base = first[more], step * 1024
        first[more] = (tables[base + (now & 255)] ^ tables[base + 256 + (now >> np.uint32(8) & 255)]
                       ^ tables[base + 512 + (now >> np.uint32(16) & 255)] ^ tables[base + 768 + (now >> np.uint32(24))])
        left[more] -= step
    return first ^ second


def chunk_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features that begin with one of the first ``own`` words: the row and slot of each, and each slot's bucket.

    ``data`` ends in eight bytes that belong to no word.
    """
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    lane = lambda words, k: lanes[starts[words] + 8 * k] & _FIRST_BYTES[np.minimum(8, sizes[words] - 8 * k)]
    keys, long = hash_lanes(lane(slice(None), 0)), np.flatnonzero(sizes > 8)
    k = 1
    while len(long):
        keys[long] = hash_lanes(lane(long, k), keys[long])
        k += 1
        long = long[sizes[long] > 8 * k]

    def same_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (sizes[a] == sizes[b]) & (lane(a, 0) == lane(b, 0))
        at = 1
        while len(more := np.flatnonzero(same & (sizes[a] > 8 * at))):
            same[more] = lane(a[more], at) == lane(b[more], at)
            at += 1
        return same

    word, firsts = intern(keys, same_bytes)
    spelled = [data[a:b].tobytes() for a, b in zip(starts[firsts], ends[firsts], strict=True)]
    alone = np.array([zlib.crc32(w) for w in spelled], np.uint32)
    after_space = np.array([zlib.crc32(b" " + w) for w in spelled], np.uint32)
    length = sizes[firsts] + 1

    number = (word + 1).astype(np.uint64)
    follows = lambda k: np.flatnonzero(rows[k:own + k] == rows[:min(own, len(rows) - k)])
    pairs, triples = follows(1), follows(2)
    shifted = lambda at, k: number[at + k] << np.uint64(NUMBER_BITS * k)
    grams = np.concatenate([number[:own], number[pairs] | shifted(pairs, 1), number[triples] | shifted(triples, 1) | shifted(triples, 2)])
    slot, kept = intern(hash_lanes(grams), lambda a, b: grams[a] == grams[b])
    held = grams[kept]
    part = lambda k: (held >> np.uint64(NUMBER_BITS * k) & np.uint64((1 << NUMBER_BITS) - 1)).astype(np.int64) - 1
    sums = alone[part(0)]
    for k in (1, 2):
        has = np.flatnonzero(part(k) >= 0)
        next_word = part(k)[has]
        sums[has] = joined_checksums(sums[has], after_space[next_word], length[next_word])
    return np.concatenate([rows[:own], rows[pairs], rows[triples]]), slot, (sums % BUCKETS).astype(np.int64)


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, list]]:
    """Runs of whole texts: the first row, how many, the words of each, and the features chunk by chunk."""
    for row, data, offsets in slices(texts):
        data = np.concatenate([_LOWER[data], np.zeros(8, np.uint8)])
        letter = np.concatenate([[False], _LETTER[data]])
        edge = letter[1:] != letter[:-1]
        inner = np.unique(offsets[1:-1])
        inner = inner[letter[inner] & letter[inner + 1]]  # where one text's last word meets the next one's first
        bounds = np.sort(np.concatenate([np.flatnonzero(edge), inner, inner]))
        starts, ends = bounds[::2], bounds[1::2]
        rows = np.searchsorted(offsets, starts, "right") - 1
        many = len(offsets) - 1

        def chunks(data=data, starts=starts, ends=ends, rows=rows):
            for at in range(0, len(starts), CHUNK):
                part = slice(at, at + CHUNK + 2)
                yield chunk_features(data, starts[part], ends[part], rows[part], min(CHUNK, len(starts) - at))

        yield row, many, np.bincount(rows, minlength=many), chunks()


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket. One row a bucket and task is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, chunks in features(batch.column(0)):
                for _, slot, bucket in chunks:
                    total += np.bincount(bucket, np.bincount(slot, minlength=len(bucket)), BUCKETS).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log of its share in the target over that in the corpus, rounded down."""
    s_all, t_all = (int(c.sum()) + BUCKETS for c in (corpus, target))
    ratios = [(float(t + 1) * s_all) / (float(s + 1) * t_all) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def feature_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, many, words, chunks in features(batch.column(1)):
                weight = np.zeros(many, np.int64)
                for rows, slot, bucket in chunks:
                    weight += np.bincount(rows, gains[bucket][slot], many).astype(np.int64)
                n = sum(np.maximum(0, words - k) for k in range(3))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, many), *map(pa.array, (words, n, weight))], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those like ``target`` most likely.

    Returns for every row of ``docs`` its ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1, 2, ... for those drawn, highest score first (ties to the smaller id), null for others.
    Words are runs of a-z (A-Z lower-cased), digits and characters beyond ASCII. Null and empty
    texts have no features and weigh 0. The noise follows from ``seed`` and ``doc_id``, so reruns agree, and
    repeated rows score alike. An empty table gives no rows; an empty target favours rare features.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")
    scored = cut_lineage(feature_weights(docs, gains).withColumn("score", F.col("weight") + noise), "resampling_scores")
    enough = F.col("n_words") >= min_words
    ranked = numbered(scored.where(enough), F.desc("score"), F.asc_nulls_last("doc_id"), name="rank")
    drawn = percent * scored.where(enough).count() // 100
    return ranked.withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1)).unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
