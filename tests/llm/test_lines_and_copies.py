"""Line dedup, near dedup and mixing against plain versions, on texts made up for these tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playvalue.llm import near_dedup
from playvalue.llm.components import connected_components
from playvalue.llm.line_dedup import drop_repeated_lines
from playvalue.llm.mixture import mix_sources
from playvalue.llm.near_dedup import REGISTERS, likely_ties, near_duplicates

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, n_lines string"


def table(spark, texts, schema=SCHEMA):
    """Documents with a column whose name an operator uses, too."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in texts], schema).repartition(5)


def odd_texts():
    rng = random.Random(3)
    lines = ["one common line", "  One COMMON line\t", "short", "", "é" * 9, "é" * 10, "another long line", "\x85 not white space"]
    texts = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 6)))) for i in range(60)]
    return [*texts, (60, None), (61, ""), (62, "\n\n"), (63, "one common line"), (64, "one common line\n" * 5000)]


def test_lines_stay_in_their_first_document(spark):
    texts = odd_texts()
    owner = {}
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                owner.setdefault(key(line), i)
    rows = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if owner.get(key(line), i) == i]
        assert (rows[i].text or "", rows[i].n_lines, rows[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_rows_that_share_an_id_or_have_none_keep_their_own_lines(spark):
    x, y, z = (f"the only line of {n}" for n in "xyz")
    rows = [(1, x), (2, x), (2, y), (None, f"{x}\n{z}"), (None, f"{z}\nand more after it")]
    frame = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, keep_bitmap string").repartition(3)
    found = drop_repeated_lines(frame).collect()
    assert {r.keep_bitmap for r in found} == {"mine"}
    assert sorted(r.text for r in found if r.doc_id) == ["", x, y]
    assert "\n".join(r.text for r in found if not r.doc_id).count(z) == 1


def groups(texts, width, percent):
    """Components by comparing all pairs."""
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_copies_group_as_all_pairs_say(spark, width, percent):
    rng = random.Random(5)
    texts = [(0, None), (1, ""), (2, " \n"), (3, "two words"), (4, "TWO\twords"), (5, "two words more")]
    for first in range(10, 70, 10):
        words = [rng.choice("abcdefghijklmnop") * 3 + str(rng.randint(0, 50)) for _ in range(rng.choice([12, 80, 200]))]
        for k in range(9):
            copy = [w if rng.random() > 0.004 * k else "changed" for w in words]
            texts.append((first + k, " ".join(copy)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, texts), width, percent).collect()}
    assert found == groups(texts, width, percent)


def test_groups_of_more_than_one_block(spark, monkeypatch):
    monkeypatch.setattr("playvalue.llm.near_dedup.BLOCK", 8)
    words = [f"w{k}" for k in range(60)]
    texts = [(k, " ".join([*words[:k], f"own{k}", *words[k + 1:]])) for k in range(50)]
    assert {r.component_id for r in near_duplicates(table(spark, texts), 3, 85).collect()} == {0}


def test_groups_whose_parts_are_not_linked(spark, monkeypatch):
    """One group of likely ties: a large part, chains that link up only step by step, and texts without a link."""
    monkeypatch.setattr("playvalue.llm.near_dedup.BLOCK", 6)
    words = [f"w{k}" for k in range(90)]
    texts = [(k, " ".join([*words[:k], f"own{k}", *words[k + 1:]])) for k in range(25)]
    for k in range(30):  # each has one more word changed than the one before it
        texts.append((100 + k, " ".join([f"new{i}" if i < k else w for i, w in enumerate(words)] + ["end", "of", "chain"])))
    for k in range(12):
        texts.append((200 + k, " ".join([*words[:70], *(f"tail{k}.{i}" for i in range(20))])))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, texts), 3, 85).collect()}
    expected = groups(texts, 3, 85)
    assert len({root for _, root in expected.values()}) > 10
    assert found == expected


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_sources_come_near_their_targets(spark):
    rng = random.Random(1)
    texts = [(i, "word " * rng.randint(0, 30)) for i in range(3000)]
    rows = mix_sources(table(spark, texts)).toPandas()
    assert len(rows) == 3000 and rows.copies.between(0, 3).all()
    sources = rows.assign(taken=rows["size"] * rows.copies).groupby("source", dropna=False).agg(
        {"size": "sum", "taken": "sum", "target": "first", "source_size": "first"})
    assert (sources["size"] == sources.source_size).all()
    assert abs(sources.target.sum() - rows["size"].sum()) < 1e-6
    assert (abs(sources.taken - sources.target) <= 30).all()


def test_capped_sources_pass_on_what_they_cannot_take(spark):
    rows = [(1, "w " * 100, "a"), (2, "w " * 4, "b"), (3, None, "c"), (4, "w " * 60, None)]
    mixed = {r.source: r for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    # b takes 3 x 4 and c nothing; the other 152 are shared 1 : 1 between a and the null source
    assert {s: round(r.target, 6) for s, r in mixed.items()} == {"a": 76.0, "b": 12.0, "c": 0.0, None: 76.0}


@pytest.mark.parametrize("operator", [drop_repeated_lines, near_duplicates, mix_sources])
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(table(spark, [(1, "x")]).where(F.lit(False))).count() == 0


def test_near_copies_meet_in_a_band_of_many_other_texts(spark):
    """Sketches made up for this test: all share one band and about a third of their registers, and some are near copies."""
    rng = np.random.default_rng(11)
    common = rng.integers(1, 1 << 16, REGISTERS, dtype=np.uint16)
    fresh = lambda row, share: np.where(rng.random(REGISTERS) < share, rng.integers(1, 1 << 16, REGISTERS, dtype=np.uint16), row)
    rows = [fresh(common, 0.67) for _ in range(400)]
    planted = {400 + k: int(of) for k, of in enumerate(rng.choice(np.arange(1, 400), 60, replace=False))}
    rows += [fresh(rows[of], 0.13) for of in planted.values()]
    sets = spark.createDataFrame([(i, 100, r.astype("<u2").tobytes(), [7]) for i, r in enumerate(rows)],
                                 "doc_id long, n_shingles long, registers binary, bands array<long>")
    root = {r.node: r.root for r in connected_components(likely_ties(sets, 85)).collect()}
    assert all(root[copy] == root[of] for copy, of in planted.items())
    assert len(set(root.values())) > 50


def test_marks_let_every_asked_text_pass(spark, monkeypatch):
    docs = spark.range(-50, 3000).selectExpr("id as doc_id", "'t' as text")
    ids = docs.where("doc_id % 7 = 0").select("doc_id")
    asked = {r.doc_id for r in ids.collect()}
    assert {r.doc_id for r in near_dedup.likely_among(docs, ids).collect()} == asked
    monkeypatch.setattr(near_dedup, "MARKS", 40_000)  # some ids share their mark
    found = [r.doc_id for r in near_dedup.likely_among(docs, ids).collect()]
    assert len(found) == len(set(found)) and asked < set(found) and len(found) < 600
    assert near_dedup.likely_among(docs, ids.where("false")).count() == 0


@pytest.mark.parametrize("marks", [1 << 26, 1 << 15])
def test_only_the_first_document_of_each_set_is_sketched_on(spark, monkeypatch, marks):
    monkeypatch.setattr(near_dedup, "MARKS", marks)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.col("id") % 15_000).cast("string").cast("binary").alias("set_id"))
    firsts = docs.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    found = [r.doc_id for r in near_dedup.distinct_sets(docs, firsts).collect()]
    assert sorted(found) == sorted(r["first"] for r in firsts.collect())
