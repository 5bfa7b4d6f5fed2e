"""Vectorised text helpers shared by the corpus operators.

White space means the six ASCII characters of ``[\\x20\\x09-\\x0D]`` throughout; words are the
runs between them. Texts are read as the UTF-8 bytes of an Arrow column, so that hashing a
batch is array arithmetic and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Bytes hashed or scanned in one step; bounds the arrays held for one text, however long.
STEP_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE.encode())] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0..n and their inverses, modulo 2**64."""
    up, down = np.full(n + 1, BASE), np.full(n + 1, np.uint64(pow(int(BASE), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the offset of each, plus the end."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(texts: pa.Array, most_bytes: int = 2 * STEP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most_bytes``: the first row, its bytes and its offsets."""
    data, ends = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + most_bytes, "right")) - 1)
        yield row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word with A-Z lower-cased, and the row each word is in."""
    hashes, rows, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    while at < len(data):
        end = min(len(data), at + STEP_BYTES)
        while end < len(data) and not _IS_SPACE[data[end]] and not starts[end]:
            ahead = data[end:end + 4096]
            found = np.flatnonzero(_IS_SPACE[ahead] | starts[end:end + len(ahead)])
            end += int(found[0]) if len(found) else len(ahead)
        piece = _LOWER[data[at:end]]
        word = np.concatenate(([False], ~_IS_SPACE[piece], [False]))
        split = starts[at:end + 1]
        first = np.flatnonzero(word[1:-1] & (~word[:-2] | split[:-1]))
        after = np.flatnonzero(word[1:-1] & (~word[2:] | split[1:])) + 1
        size = STEP_BYTES if len(piece) <= STEP_BYTES else len(piece)
        up, down = _powers(size)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:len(piece)], out=sums[1:])
        hashes.append(mix((sums[after] - sums[first]) * down[first]))
        rows.append(np.searchsorted(offsets, first + at, "right") - 1)
        at = end
    return np.concatenate(hashes), np.concatenate(rows)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one run, its whole sequence; one without words has none.
    """
    words, rows = hash_words(data, offsets)
    bounds = np.searchsorted(rows, np.arange(len(offsets)))
    runs = np.zeros(len(words), np.uint64)
    for k in range(width):
        shifted = np.zeros(len(words), np.uint64)
        shifted[:len(words) - k] = words[k:]
        runs = mix(runs + shifted + np.uint64(k + 1))
    out = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= width:
            out.append(np.unique(runs[first:last - width + 1]))
        elif last > first:
            whole = np.uint64(last - first)
            for w in words[first:last]:
                whole = mix(np.array([whole ^ w]))[0]
            out.append(np.array([whole]))
        else:
            out.append(words[:0])
    return out


def row_parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Shorter batches, so that what is made from them stays small beside the batch itself."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
