"""Yearly name-fixer spreadsheets read straight from their CSV files.

The sheets drift: older files have four name columns, newer ones three (no synergy
column), some carry a byte-order mark and some are cp1252 or latin1 rather than UTF-8.
Each file is therefore decoded and parsed by its own header inside one task
(``binaryFile`` + ``mapInPandas``); a plain folder read would shift the columns of the
three-column files. The result has the landed ``name_sheets`` schema.
"""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from playvalue.sources.feeds import schema_of

# Parsing runs on executors; ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header text of each provider column (matched ignoring case and surrounding spaces).
HEADER_COLUMNS = {
    "bbi names": "bbi_name",
    "pbp stats names": "pbp_name",
    "synergy names": "synergy_name",
    "nba names": "nba_name",
}
CODECS = ("utf-8-sig", "cp1252", "latin1")


def decode_sheet(data: bytes) -> str:
    for codec in CODECS:
        try:
            return data.decode(codec)
        except UnicodeDecodeError:
            continue
    return data.decode("latin1", errors="replace")


def parse_sheet(file_name: str, data: bytes) -> list[dict]:
    """Rows of one sheet as dicts of the landed columns; blanks stay empty strings."""
    reader = csv.reader(io.StringIO(decode_sheet(data), newline=""))
    header = next(reader, None)
    if header is None:
        return []
    columns = [HEADER_COLUMNS.get(h.strip().lower()) for h in header]
    rows = []
    for row_no, values in enumerate(reader):
        rec = {"file_name": file_name, "row_no": row_no, "bbi_name": None, "pbp_name": None,
               "synergy_name": None, "nba_name": None}
        for col, value in zip(columns, values):
            if col:
                rec[col] = value
        rows.append(rec)
    return rows


SHEET_COLUMNS = ["file_name", "row_no", "bbi_name", "pbp_name", "synergy_name", "nba_name"]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = SHEET_COLUMNS
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(parse_sheet(os.path.basename(path), bytes(content)))
        yield pd.DataFrame(rows, columns=columns)


def read_name_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """All ``*.csv`` sheets in ``folder`` as one DataFrame (file name and line order kept)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
             .load(folder).select("path", "content"))
    return files.mapInPandas(_parse_batches, schema=schema_of("name_sheets"))
