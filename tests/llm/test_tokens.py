"""Encoders against the tokenizers library, on texts made up to be awkward."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playvalue.llm.bpe import BytePairEncoder, _encoder, encode_texts
from playvalue.llm.token_files import SPANS_SCHEMA, WordEncoder, document_spans, read_token_files, write_token_files
from playvalue.session import new_folder

PARTS = ["a", "B", "the", "ing", "É", "ß", " ", " ", "  ", "\n", "\t", "'s", "'LL", "日本", "👍🏽", "́", "\x85", "\xa0", "\x1c",
         "1", "23", "²", "!!", "***", "_", "…", "’", "İ", "Σ", "\x00", "ab" * 40, "<|endoftext|>", "<|endof"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    return ["", "a" * 100_000, *("".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(4000))]


def test_backtracking_gives_the_same_tokens(texts):
    library, own = Tokenizer.from_file(path("byte_bpe_50k.json")), BytePairEncoder(open(path("byte_bpe_50k.json"), encoding="utf-8").read())
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids).decode() == text


def test_words_give_the_same_tokens(texts):
    library, own = Tokenizer.from_file(path("word_bpe_49k.json")), WordEncoder(path("word_bpe_49k.json"), "<u2")
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoding_keeps_rows_and_other_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "a b", "x"), (2, "a b", "x")], "doc_id long, text string, decoded string")
    rows = encode_texts(docs, path("byte_bpe_50k.json")).collect()
    assert sorted((r.doc_id, r.decoded, len(r.token_ids)) for r in rows) == [(1, "", 0), (2, "", 0), (2, "a b", 8), (2, "a b", 8)]


def test_workers_hold_no_words_after_encoding(spark):
    def held(batches):
        for _ in batches:
            encoder = _encoder("byte_bpe_50k.json")
            yield pa.RecordBatch.from_arrays([pa.array([len(encoder.known) + len(encoder.known_pieces)])], names=["n"])

    docs = spark.range(0, 64, 1, 16).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    assert len(encode_texts(docs, path("byte_bpe_50k.json")).collect()) == 64
    assert {r.n for r in spark.range(0, 64, 1, 16).mapInArrow(held, "n long").collect()} == {0}


def test_token_files_read_back_in_order(spark, texts):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    docs = spark.createDataFrame([(7 * i % 401, t) for i, t in enumerate(texts[:401])] + [(1000, None)], "doc_id long, text string")
    folder = new_folder(spark, "token_files")
    write_token_files(docs.repartition(7), path("word_bpe_49k.json"), folder, end_id=1)
    found, start = {r.doc_id: r for r in read_token_files(spark, folder, SPANS_SCHEMA, document_spans).collect()}, 0
    assert len(found) == 402
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents_give_an_empty_index(spark):
    folder = new_folder(spark, "token_files")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert write_token_files(empty, path("word_bpe_49k.json"), folder, end_id=1).count() == 0
    assert read_token_files(spark, folder, SPANS_SCHEMA, document_spans).count() == 0
