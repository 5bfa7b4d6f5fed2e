"""Resampling towards a target collection against a plain version, on texts made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from playvalue.llm import resampling


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return [zlib.crc32(g.encode()) % 10000 for g in grams], len(words)


def plain_resample(docs, target, percent, min_words):
    corpus, wanted = (Counter(f for text in texts for f in plain_features(text)[0]) for texts in (docs.values(), target))
    s_all, t_all = corpus.total() + 10000, wanted.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    rows = {}
    for i, text in docs.items():
        found, words = plain_features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[i] = [words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in rows if rows[i][0] >= min_words), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][4] = rank
    return rows


def test_scores_and_draws_equal_a_plain_version(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdéF1") for _ in range(rng.choice([1, 2, 3, 9, 30])))
    texts = [None, "", "A b C d", "x" * 300 + " " + "y" * 100 + "é", "word", "next", "a b a b " * 20000, ", . ;",
             *[" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(150)]]
    docs, target = dict(enumerate(texts)), [*texts[20:30], None, "only in the target"]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, weight int").repartition(3)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=5)
    assert {r.doc_id: list(r)[1:] for r in found.collect()} == plain_resample(docs, target, 30, 5)


def test_words_beyond_one_chunk_count_once(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(resampling, "CHUNK", 7)
    texts = ["a b c d e f g h i j k l m n o p", "q r", "a b c d e f g h i"]
    found = [0] * 10000
    for *_, chunks in resampling.features(pa.array(texts)):
        for _, slot, bucket in chunks:
            for s in slot:
                found[bucket[s]] += 1
    counts = Counter(f for t in texts for f in plain_features(t)[0])
    assert {b: n for b, n in enumerate(found) if n} == counts


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resampling.resample(none, one).count() == 0
    assert resampling.resample(one, none).first()["rank"] is None
