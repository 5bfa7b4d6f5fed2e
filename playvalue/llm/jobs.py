"""Corpus jobs over a folder of tables: each takes a session and the folder and returns its result.

Tokenizer files are looked up in the folder ``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playvalue.llm.bpe import encode_texts, token_digests
from playvalue.llm.language_id import fit_languages, identify_languages
from playvalue.llm.line_dedup import drop_repeated_lines
from playvalue.llm.mixture import mix_sources
from playvalue.llm.near_dedup import near_duplicates
from playvalue.llm.neighbours import nearest_neighbours
from playvalue.llm.quality_classifier import fit_quality, score_texts
from playvalue.llm.quality_rules import score_quality
from playvalue.llm.resampling import resample
from playvalue.llm.token_files import SPANS_SCHEMA, document_spans, read_token_files, write_token_files
from playvalue.session import new_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """Which of so many folds a document belongs to, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def neighbours_of_sample(spark: SparkSession, root: str, every: int = 20, k: int = 20) -> DataFrame:
    """The nearest vectors of every vector whose id is divisible by ``every``."""
    vectors = table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def document_tokens(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Encode every document byte-pair by byte-pair, decode it, and digest both."""
    return token_digests(encode_texts(table(spark, root, "documents").select("doc_id", "text"), path or vocabulary("byte_bpe_50k.json")))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document keeps when lines stay in their first document only."""
    kept = drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by base rules and by its likeness to texts labelled as good."""
    good = table(spark, root, "labels").where("quality = 1")
    judged = score_quality(table(spark, root, "documents").select("doc_id", "text"), good).drop("text")
    return judged.select(*[c for c in judged.columns if c != "score"], "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is held out from training."""
    docs = table(spark, root, "documents")
    model = fit_languages(docs.where(fold(5) != 0))
    return identify_languages(docs.select("doc_id", "text", (fold(5) == 0).alias("held_out")), model).drop("text")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at their target weights."""
    mixed = mix_sources(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def near_duplicate_groups(spark: SparkSession, root: str, width: int = 3, percent: int = 85) -> DataFrame:
    """Group documents whose word shingles are nearly the same."""
    return near_duplicates(table(spark, root, "documents"), width, percent)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a classifier learned from labels; a third of them is held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    weights = fit_quality(docs.where(fold(3) != 1), table(spark, root, "labels").where(fold(3) != 1))
    scored = score_texts(docs.withColumn("held_out", fold(3) == 1), weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file_spans(spark: SparkSession, root: str, path: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as binary token files and list where each lies in them."""
    folder = new_folder(spark, "token_files")
    write_token_files(table(spark, root, "documents"), path or vocabulary("word_bpe_49k.json"), folder, end_id)
    return read_token_files(spark, folder, SPANS_SCHEMA, document_spans)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts, and draw a twentieth by weight."""
    drawn = resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
