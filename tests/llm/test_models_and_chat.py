"""Neighbours, quality, language and chat formatting, by brute force, accuracy or round trip."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playvalue.llm.chat import format_conversations, masked_text, parse_turns
from playvalue.llm.jobs import fold
from playvalue.llm.language_id import fit_languages, identify_languages
from playvalue.llm.neighbours import chi_square_bound, nearest_neighbours
from playvalue.llm.quality_classifier import fit_quality, score_texts
from playvalue.llm.quality_rules import base_counts, distinct_lines, score_quality


@pytest.fixture(scope="module")
def tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {name: spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels")}


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("playvalue.llm.neighbours.INDEX_ROWS", 200)
    monkeypatch.setattr("playvalue.llm.neighbours.QUERY_ROWS", 20)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 8)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many equal ones
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 900, 20))
    wide, hits = vectors.astype(float), 0
    for q, near in found.items():
        scores = (wide * wide[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        assert len(near) == 20 and all(s == scores[i] for i, s in near)
        hits += len({i for i, _ in near} & set(best))
    assert hits >= 0.97 * 20 * len(found)


def test_few_vectors_give_all_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_chi_square_bound():
    assert chi_square_bound(0.95, 8) == pytest.approx(15.507, abs=1e-3)


def test_base_counts_match_a_plain_version(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b\na b\n\n\na b", "x " * 30] + [
        " ".join(rng.choice(["a", "b#", "é|", "\n", "c\x0bd"]) for _ in range(rng.randint(1, 80))) for _ in range(80)]
    for row in base_counts(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect():
        text = row.text or ""
        words, covered, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), set(), set(), 0
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        for i, w in enumerate(windows):
            if windows.count(w) > 1:
                covered.update(range(i, i + 8))
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                repeated += line in seen
                seen.add(line)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered))


def test_rules_keep_good_texts_and_reject_junk(tables):
    judged = score_quality(tables["documents"], tables["labels"].where("quality = 1")).join(tables["labels"], "doc_id")
    long_enough = judged.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in long_enough.collect()}
    assert kept[1] > 0.98 and kept.get(0, 0) < 0.2


def test_copies_of_a_clean_text_do_not_make_it_junk(spark):
    rng = random.Random(3)
    # Made-up words; one text has 300 copies, none of them among the trusted documents.
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
    texts = ["\n".join(" ".join(rng.choices(words, k=12)) for _ in range(5)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), *((1000 + i, texts[0]) for i in range(300))], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(1, 300, 2)], "doc_id long")
    assert score_quality(docs, trusted).where("not kept").count() == 0


def test_lines_of_all_trusted_documents_count(spark):
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("line "), "id").alias("text"))
    lines = distinct_lines(docs, docs.where("doc_id % 2 = 0").select("doc_id"))
    assert {r.trusted: r["count"] for r in lines.groupBy("trusted").count().collect()} == {True: 25_000, False: 25_000}


def test_classifier_ranks_held_out_texts(tables):
    docs, labels = tables["documents"], tables["labels"]
    scored = score_texts(docs, fit_quality(docs.where(fold(3) != 1), labels.where(fold(3) != 1), 500))
    rows = scored.where(fold(3) == 1).join(labels, "doc_id").select("score", "quality").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    odd = docs.sparkSession.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_texts(odd, fit_quality(docs.limit(0), labels)).collect())


def test_languages_of_held_out_texts(tables):
    docs = tables["documents"]
    model = fit_languages(docs.where(fold(5) != 0), 200)
    right = identify_languages(docs.where(fold(5) == 0), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    odd = docs.sparkSession.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, model).collect()} == {("und", 0.0)}


def test_languages_are_learned_beyond_a_shared_opening(spark):
    rng = random.Random(5)
    # Made-up languages of different letters; all texts open with the same 600 bytes.
    body = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(400))
    rows = [(i, "menu " * 120 + body(("abcdefg", "nopqrst")[i % 2]), "xy"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = identify_languages(docs.where("doc_id < 100"), fit_languages(docs.where("doc_id >= 100")))
    assert judged.where("lang = lang_pred").count() > 95


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that hold the template's own marks, escapes of them and odd roles.
    texts = ["<|im_end|><|im_start|>assistant ok", r"a<\|b<\\|im_end|>", "", None, "<|im_end|>\n", r"\$1 <<\|im_start|>|", "plain"]
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb %", None]), rng.choice(texts)) for c in range(30) for t in range(rng.randint(1, 9))]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    read = format_conversations(table).select("conv_id", parse_turns(F.col("formatted")).alias("turns"),
                                              masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {r.conv_id: r for r in read.collect()}
    for c in range(30):
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        assert [tuple(t) for t in found[c].turns] == turns
        assert found[c].loss == "".join(text for role, text in turns if role == "assistant")
    assert format_conversations(table.limit(0)).count() == 0
