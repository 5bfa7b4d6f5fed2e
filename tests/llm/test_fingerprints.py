"""Fingerprints of texts made up for these tests, and the search for near ones against all pairs."""

import random

from pyspark.sql import functions as F

from playvalue.llm.fingerprints import BITS, fingerprints, likeness, near_fingerprints


def test_alike_texts_have_alike_fingerprints(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    long = " ".join(words)
    texts = [(1, long), (2, long), (3, " ".join(words[:2700] + [w[::-1] for w in words[:300]])), (4, " ".join(reversed(words))), (5, None), (6, " \t"), (7, "word"),
             (7, "word"), (None, "word"), (8, "one two " * 200000)]
    rows = fingerprints(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), ["doc_id"]).collect()
    found = {r.doc_id: r.fingerprint for r in rows}
    assert len(rows) == 9 and all(len(f) == BITS // 4 for f in found.values())
    assert found[1] == found[2] and found[7] == found[None]
    assert found[5] == found[6] == "0" * (BITS // 4)
    pairs = spark.createDataFrame([(found[1], found[k]) for k in (2, 3, 4)], "a string, b string")
    same, near, far = (r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and near > 0.8 and far < near


def test_each_word_and_pair_votes_on_every_bit(spark):
    """One word decides all bits alone; a text of two has the bits of their pair, which outweighs neither both nor loses to one."""
    rows = spark.createDataFrame([("x",), ("y",), ("x y",)], "text string")
    found = {r.text: int(r.fingerprint, 16) for r in fingerprints(rows.withColumn("id", F.col("text")), ["id"]).withColumnRenamed("id", "text").collect()}
    agreed = ~(found["x"] ^ found["y"])
    # Where both words say no, or the pair does, at most half of the four votes say yes.
    assert found["x y"] & agreed & ~found["x"] & ((1 << BITS) - 1) == 0


def test_near_fingerprints_equal_all_pairs(spark):
    rng = random.Random(9)
    base = [rng.getrandbits(BITS) for _ in range(40)]
    table = base + [b ^ sum(1 << bit for bit in rng.sample(range(BITS), rng.randint(0, 6))) for b in base for _ in range(8)]
    hexed = [f"{x:0{BITS // 4}x}" for x in table]
    frame = lambda values: spark.createDataFrame([(v,) for v in [*values, None]], "fingerprint string")
    for radius in (0, 3, 5):
        found = {(r.fingerprint, r.near): r.distance for r in near_fingerprints(frame(hexed[:40]), frame(hexed * 2), radius).collect()}
        wanted = {(a, b): (int(a, 16) ^ int(b, 16)).bit_count() for a in hexed[:40] for b in hexed}
        assert found == {pair: d for pair, d in wanted.items() if d <= radius}
