"""A quality classifier learned from trusted positives and unlabelled text.

The weights minimise the non-negative unbiased risk: unlabelled texts count as negatives, less
the part of that loss which the positives among them cause, estimated from the trusted ones and
the class prior. Where this difference falls below zero the model has begun to overfit, and the
step goes the other way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playvalue.llm.features import text_features
from playvalue.llm.text import row_parts

#: Positives, and as many unlabelled texts, that the model is fitted on, at most.
MOST_EXAMPLES = 4_000
STEPS, RATE, DECAY = 600, 0.05, 1e-3


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of a linear model under the non-negative risk with logistic loss."""
    weights, n, m = np.zeros(positive.shape[1], np.float32), len(positive), len(unlabelled)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p, u = positive @ weights, unlabelled @ weights
        risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        sign = 1 if risk >= 0 else -1
        slope = unlabelled.T @ (sigmoid(u) * (sign / m)) - positive.T @ ((sigmoid(p) * sign + sigmoid(-p) * (sign > 0)) * (prior / n))
        slope += DECAY * weights
        first += 0.1 * (slope - first)
        second += 0.001 * (slope * slope - second)
        weights -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def sample_features(docs: DataFrame, most: int) -> np.ndarray:
    """Features of the ``most`` texts whose ids have the lowest hashes."""
    width = text_features(pa.array([""])).shape[1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_parts(batch):
                rows = text_features(part.column(0)).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], names=["x"])

    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(most)
    rows = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text").mapInArrow(read, "x binary").collect()
    return np.frombuffer(b"".join(sorted(bytes(r["x"]) for r in rows)), np.float16).reshape(-1, width).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> np.ndarray:
    """Learn from ``docs``, of which ``labels`` (``doc_id``, ``quality``) marks some as good (1) or bad (0).

    Only texts marked good serve as positives; the unlabelled sample is drawn from all of
    ``docs``. The class prior is the share of good ones among the labels. At most ``most`` texts of
    either kind are read. Without positives every text later scores one half.
    """
    marked = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
    share = marked.agg(F.avg("quality")).first()[0]
    good_ids = marked.where("quality = 1").orderBy(F.xxhash64("doc_id", F.lit("good")), "doc_id").limit(most)
    positive = sample_features(docs.join(F.broadcast(good_ids.select("doc_id")), "doc_id", "left_semi"), most)
    unlabelled = sample_features(docs, most)
    if not len(positive) or not len(unlabelled):
        return np.zeros(text_features(pa.array([""])).shape[1], np.float32)
    return fit_positive_unlabelled(positive, unlabelled, float(share))


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts), from the text alone.

    Null and empty texts get the score of the model's constant. A column of that name is replaced.
    """
    kept = docs.drop("score")
    schema = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())])
    at = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_parts(batch):
                scores = sigmoid(text_features(part.column(at)) @ weights)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=schema.names)

    return kept.mapInArrow(score, schema)
