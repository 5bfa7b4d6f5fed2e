"""The corpus pipeline on small tables made up for these tests, with odd rows among them."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rng = random.Random(8)
    vocabulary = [f"{a}{b}{c}" for a in "bdg" for b in "ae" for c in "nrst"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(200)]
    rows = [(i, t, "en", f"s{i % 2}", len(t), "x") for i, t in enumerate(texts)]
    rows += [(1000 + i, texts[i] + " end", "en", "s0", 0, None) for i in range(20)]  # near copies
    rows += [rows[50], (None, texts[150], None, None, None, None), (2000, None, "en", "s1", None, None),
             (2001, "", "en", "s1", 0, None), (2002, "junk " * 300, "en", "s1", 0, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in (*range(200), *range(1000, 1020))] + [(None, 1), (2002, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_does_its_part(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = corpus_pipeline.reject_junk(spark, docs, root)
    ids = [r.doc_id for r in good.select("doc_id").collect()]
    assert {2000, 2001, 2002}.isdisjoint(ids) and None in ids and ids.count(50) == 2
    assert len(set(ids)) > 200

    unique = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, good, root).collect()]
    assert set(unique) == {i for i in ids if i is not None and (i < 1000 or i - 1000 not in ids)}
    assert len(unique) == len(set(unique))

    mixed = corpus_pipeline.mix(spark, docs, root)
    assert mixed.schema == docs.schema
    assert max(r["count"] for r in mixed.where("doc_id != 50").groupBy("doc_id").count().collect()) <= 3


def test_copies_without_an_id_go_too(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    docs = spark.createDataFrame([(None, one), (None, one), (3, other), (3, other), (None, other), (3, "c d e")], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(None, one), (3, other), (3, "c d e")]))


def test_all_stages_in_turn(spark, root):
    rows = corpus_pipeline.run(spark, root).collect()
    assert sum(bool(r.token_ids) for r in rows) > 100
    assert all(r.decoded == r.text and bool(r.token_ids) == bool(r.text) for r in rows)  # a copy can have lost all its lines
    assert {r.doc_id for r in rows} <= {None, *range(200), *range(1000, 1020)}


def test_no_documents(spark, root, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
