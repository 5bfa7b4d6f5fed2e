"""Byte n-gram frequencies and word repeats of whole texts, for classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from playvalue.llm.text import STEP_BYTES, hash_words, slices

DIMENSIONS = 1 << 11
GRAM = 3


def text_features(texts: pa.Array, dimensions: int = DIMENSIONS) -> np.ndarray:
    """For each text the square roots of some shares, and a column of ones.

    They are the shares of hashed byte 3-grams among all, and that of words equal to the word
    before them. Texts of any length are counted whole; an empty one has zeros before its one.
    """
    out = np.zeros((len(texts), dimensions + 2), np.float32)
    for row, data, offsets in slices(texts):
        many = len(offsets) - 1
        counts = np.zeros(many * dimensions, np.int64)
        for at in range(0, len(data) - GRAM + 1, STEP_BYTES):
            piece = data[at:at + STEP_BYTES + GRAM - 1].astype(np.uint32)
            grams = (piece[:-2] << 16 | piece[1:-1] << 8 | piece[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - dimensions.bit_length() + 1)
            places = np.arange(at, at + len(grams))
            owner = np.searchsorted(offsets, places, "right") - 1 if many > 1 else np.zeros(len(grams), np.int64)
            inside = places + GRAM <= offsets[owner + 1]
            counts += np.bincount(owner[inside] * dimensions + grams[inside], minlength=len(counts))
        counts = counts.reshape(many, dimensions)
        words, rows = hash_words(data, offsets)
        again = rows[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])]
        out[row:row + many, -2] = np.sqrt(np.bincount(again, minlength=many) / np.maximum(1, np.bincount(rows, minlength=many)))
        out[row:row + many, :-2] = np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)))
    out[:, -1] = 1
    return out
