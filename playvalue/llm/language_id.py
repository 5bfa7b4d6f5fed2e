"""Language identification by a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over windows of fixed length, the strongest
response of each filter is kept, and a softmax layer gives the languages. The network is
trained in numpy on labelled texts and applied to all windows of every text; a document's
language is that with the largest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playvalue.llm.text import row_parts

WINDOW, WIDTHS, FILTERS, EMBEDDING = 256, (2, 3, 4), 12, 8
#: Labelled texts of each language that the network is trained on, at most, and windows of each.
MOST_TEXTS, TEXT_WINDOWS = 1_000, 2
EPOCHS, BATCH, RATE = 6, 64, 0.01
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Languages and weights: byte embedding, one filter matrix for all widths, output layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of the filters at each place, and the responses: windows x places x filters.

        Narrow filters have zeros where they don't reach, so all are one matrix product.
        """
        embedded = self.embedding[windows]
        places = windows.shape[1] - max(WIDTHS) + 1
        seen = np.concatenate([embedded[:, k:k + places] for k in range(max(WIDTHS))], axis=2)
        return seen, (seen.reshape(-1, seen.shape[2]) @ self.filters).reshape(len(windows), places, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window of WINDOW bytes."""
        out = np.zeros((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), BATCH):
            pooled = np.maximum(self.responses(windows[at:at + BATCH])[1].max(1) + self.bias, 0)
            out[at:at + BATCH] = softmax(np.c_[pooled, np.ones(len(pooled), np.float32)] @ self.output)
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def text_windows(text: str) -> np.ndarray:
    """All bytes of a text in rows of WINDOW; the last row is filled with spaces."""
    data = np.frombuffer(text.encode(), np.uint8)
    rows = np.full((max(1, -(-len(data) // WINDOW)), WINDOW), 32, np.uint8)
    rows.reshape(-1)[:len(data)] = data
    return rows


def reach() -> np.ndarray:
    """Which of the filters' inputs each filter sees: the first ``width`` bytes."""
    return np.concatenate([np.repeat([[k < w * EMBEDDING] for k in range(max(WIDTHS) * EMBEDDING)], FILTERS, 1) for w in WIDTHS], 1)


def fit_network(windows: np.ndarray, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Train by Adam on cross-entropy; the same rows give the same network."""
    rng = np.random.default_rng(7)
    many, mask = FILTERS * len(WIDTHS), reach()
    draw = lambda *shape: (rng.normal(size=shape) * 0.2).astype(np.float32)
    model = LanguageModel(languages, draw(256, EMBEDDING), draw(*mask.shape) * mask, np.zeros(many, np.float32), draw(many + 1, len(languages)))
    names = ["embedding", "filters", "bias", "output"]
    moments = {n: (np.zeros_like(getattr(model, n)), np.zeros_like(getattr(model, n))) for n in names}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            x, y = windows[rows], labels[rows]
            seen, response = model.responses(x)
            best = response.argmax(1)
            pooled = np.take_along_axis(response, best[:, None], 1)[:, 0] + model.bias
            hidden = np.c_[np.maximum(pooled, 0), np.ones(len(x), np.float32)]
            error = softmax(hidden @ model.output)
            error[np.arange(len(x)), y] -= 1
            error /= len(x)
            back = (error @ model.output[:-1].T) * (pooled > 0)
            inputs = seen[np.arange(len(x))[:, None], best]  # windows x filters x inputs
            slopes = {"output": hidden.T @ error, "bias": back.sum(0),
                      "filters": np.einsum("nf,nfi->if", back, inputs) * mask, "embedding": np.zeros_like(model.embedding)}
            into = (back[:, :, None] * model.filters.T[None]).reshape(len(x), many, max(WIDTHS), EMBEDDING)
            for k in range(max(WIDTHS)):
                np.add.at(slopes["embedding"], x[np.arange(len(x))[:, None], best + k], into[:, :, k])
            step += 1
            for n in names:
                first, second = moments[n]
                first += 0.1 * (slopes[n] - first)
                second += 0.001 * (slopes[n] ** 2 - second)
                value = getattr(model, n)
                value -= (RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def fit_languages(docs: DataFrame, most: int = MOST_TEXTS) -> LanguageModel | None:
    """Train on the texts of ``docs`` (``doc_id``, ``text``, ``lang``) that have letters and a language.

    Of each language the ``most`` texts with the lowest hashes of their ids are used, and of each
    text some windows at hashed places, as many texts open alike. Returns None if there are none.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    share = F.lit(None).cast("double")
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(1.5 * most / count)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    data = F.col("text").cast("binary")
    places = F.transform(F.sequence(F.lit(0), F.floor((F.length(data) - 1) / WINDOW).cast("int")),
                         lambda i: F.struct(F.xxhash64("doc_id", i).alias("hash"), i.alias("i")))
    chosen = F.transform(F.slice(F.array_sort(places), 1, TEXT_WINDOWS), lambda p: F.substring(data, p["i"] * WINDOW + 1, F.lit(WINDOW)))
    rows = labelled.where(place < share).select("lang", place.alias("place"), chosen.alias("windows")).collect()
    languages, windows, labels = sorted(counts), [], []
    for k, lang in enumerate(languages):
        for row in sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["place"], r["windows"]))[:most]:
            windows += [np.frombuffer(bytes(w).ljust(WINDOW), np.uint8) for w in row["windows"]]
            labels += [k] * len(row["windows"])
    return fit_network(np.stack(windows), np.array(labels), languages) if windows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its mean probability over the text's windows).

    Texts that are null or without any letter get ``und`` with score 0, as do all without a model.
    Columns with the new names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    column = kept.columns.index("text")

    def mean_probabilities(windows: list[np.ndarray]) -> np.ndarray:
        ends = np.cumsum([0, *map(len, windows)])
        return np.add.reduceat(model.probabilities(np.concatenate(windows)), ends[:-1], axis=0) / np.diff(ends)[:, None]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_parts(batch, 200):
                texts = part.column(column).to_pylist()
                known = [i for i, t in enumerate(texts) if model and t and LETTER.search(t)]
                langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if known:
                    for i, p in zip(known, mean_probabilities([text_windows(texts[i]) for i in known]), strict=True):
                        langs[i], scores[i] = model.languages[int(p.argmax())], min(1.0, float(p.max()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return kept.mapInArrow(predict, schema)
