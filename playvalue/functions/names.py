"""Player-name cleaning and matching keys.

Names arrive with accents, double-encoded UTF-8 (read once as latin1 or cp1252), padding
and case differences. ``clean_name`` repairs and folds them; the matching key keeps only
``[a-z0-9]`` of the lower-cased clean name. Unicode normalisation has no Spark built-in,
so a vectorised pandas UDF does that part; callers apply it to distinct spellings.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

# The UDFs below are shipped to executors by value, so workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters whose presence signals UTF-8 text that was decoded as latin1 or cp1252.
MOJIBAKE_MARKERS = ("Ã", "Ä", "Â", "â", "€", "œ", "Å", "�")
# Letters that Unicode decomposition leaves alone, folded to plain Latin.
EXTRA_FOLDS = str.maketrans({"Ł": "L", "ł": "l", "Đ": "D", "đ": "d", "Ø": "O", "ø": "o",
                             "ß": "ss"})


def repair_encoding(text: str) -> str:
    """Undo one round of UTF-8-read-as-latin1/cp1252 when the text shows the signs of it."""
    if not any(m in text for m in MOJIBAKE_MARKERS):
        return text
    for codec in ("latin1", "cp1252"):
        try:
            return text.encode(codec).decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            continue
    return text


def fold_accents(text: str) -> str:
    if text.isascii():
        return text
    decomposed = unicodedata.normalize("NFKD", text)
    kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return kept.translate(EXTRA_FOLDS)


def key_of(text: str) -> str:
    return re.sub("[^a-z0-9]+", "", text.lower())


def clean_text(text: str | None) -> str | None:
    if text is None:
        return None
    return fold_accents(repair_encoding(text.strip()))


def plain_key(text: str | None) -> str | None:
    """Matching key without the encoding repair (used for play-by-play spellings)."""
    if text is None:
        return None
    return key_of(fold_accents(text))


_CLEANED_TYPE = StructType([StructField("clean_name", StringType()),
                            StructField("match_key", StringType())])


@pandas_udf(_CLEANED_TYPE)
def _clean_udf(names: pd.Series) -> pd.DataFrame:
    cleaned = [clean_text(n) for n in names]
    keys = [None if c is None else key_of(c) for c in cleaned]
    return pd.DataFrame({"clean_name": cleaned, "match_key": keys})


@pandas_udf(StringType())
def _plain_key_udf(names: pd.Series) -> pd.Series:
    return pd.Series([plain_key(n) for n in names], dtype="object")


def cleaned(c: str | Column) -> Column:
    """Struct column (clean_name, match_key) for a name column."""
    return _clean_udf(F.col(c) if isinstance(c, str) else c)


def plain_name_key(c: str | Column) -> Column:
    return _plain_key_udf(F.col(c) if isinstance(c, str) else c)


def name_lookup(names: DataFrame, column: str) -> DataFrame:
    """Distinct spellings of ``column`` with their clean name and key.

    Cleaning runs once per distinct spelling, and the result is joined back by the raw
    text, so the Python work grows with the number of spellings, not with the rows.
    """
    distinct = names.select(F.col(column).alias("raw_name")).where(
        F.col("raw_name").isNotNull()).distinct()
    return distinct.select("raw_name", cleaned("raw_name").alias("c")).select(
        "raw_name", F.col("c.clean_name").alias("clean_name"),
        F.col("c.match_key").alias("match_key"))


def plain_key_lookup(names: DataFrame, column: str) -> DataFrame:
    distinct = names.select(F.col(column).alias("raw_name")).where(
        F.col("raw_name").isNotNull()).distinct()
    return distinct.select("raw_name", plain_name_key("raw_name").alias("name_key"))
