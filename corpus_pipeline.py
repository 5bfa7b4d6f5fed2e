"""A corpus pipeline: from raw documents to token ids in five stages.

Each stage takes the session, the documents that the stage before it left and the folder of
tables, and returns documents; the last one adds their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playvalue.llm.bpe import encode_texts
from playvalue.llm.jobs import table, vocabulary
from playvalue.llm.line_dedup import drop_repeated_lines
from playvalue.llm.mixture import mixed_documents
from playvalue.llm.near_dedup import near_duplicates
from playvalue.llm.quality_rules import score_quality
from playvalue.session import cut_lineage


def beside_text(docs: DataFrame) -> DataFrame:
    """The id and text of each row, and all its columns but the text in ``_row``, where no operator's columns can clash with them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def whole_rows(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``beside_text`` with the columns of ``docs`` again, ``n_chars`` counted anew."""
    own = {"text": F.col("text"), "n_chars": F.length("text")}
    return rows.select(*[own.get(f.name, F.col("_row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def reject_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    good = table(spark, root, "labels").where("quality = 1")
    return whole_rows(score_quality(beside_text(docs), good).where("kept"), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep repeated lines in their first document only."""
    return whole_rows(drop_repeated_lines(beside_text(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, one without an id last.

    Rows are compared by keys of their own, so repeated rows and those without an id count too.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed_documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring sources to their target weights: documents are left out, or come up to three times."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of each document, and the text they decode to."""
    return encode_texts(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("source mixture", mix),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
