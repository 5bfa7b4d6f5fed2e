"""Published tables: the league table written once per version of the landed inputs.

The serving views, checks and the master all read the league table as the season job
wrote it. ``published_league_table`` computes and writes it when no table exists yet for
the current inputs (identified by the paths, sizes and modification times of the landed
files), then reads it back partition-pruned by season.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playvalue import __version__
from playvalue.constants import CONTRACT_LABELS, SK
from playvalue.session import WIDE_TABLE, work_dir
from playvalue.sources.feeds import SCHEMAS, table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def inputs_fingerprint(spark: SparkSession, root: str) -> str:
    digest = hashlib.sha256(__version__.encode())
    for table in sorted(SCHEMAS):
        fs, p = _fs(spark, table_path(root, table))
        digest.update(table.encode())
        for status in fs.globStatus(p) or []:
            summary = fs.getContentSummary(status.getPath())
            digest.update(f"{status.getPath().toString()}|{summary.getLength()}|"
                          f"{summary.getFileCount()}|{status.getModificationTime()}".encode())
    return digest.hexdigest()[:16]


def _publish(spark: SparkSession, name: str, fingerprint: str, build) -> str:
    """Write ``build()`` once to ``<work>/published/<name>-<fingerprint>``.

    The table is written to a fresh folder and renamed into place, so a reader never sees
    a partial table; a concurrent writer that loses the rename simply uses the winner's.
    """
    final = work_dir(spark, "published", f"{name}-{fingerprint}")
    fs, final_path = _fs(spark, final)
    if fs.exists(_fs(spark, os.path.join(final, "_SUCCESS"))[1]):
        return final
    staging = work_dir(spark, "published", f"_tmp-{name}-{uuid.uuid4().hex}")
    # The labels stay in each season's table, so that it is whole by itself.
    build().withColumns({"season": F.col("Year"), "season_type": F.col("`Season type`")}).write.options(**WIDE_TABLE).partitionBy(*SK).parquet(staging)
    fs.mkdirs(final_path.getParent())
    if not fs.rename(_fs(spark, staging)[1], final_path) and not fs.exists(final_path):
        raise RuntimeError(f"could not publish {final}")
    return final


def league_table_folder(spark: SparkSession, root: str) -> str:
    """The folder of the published league table, written first if the inputs have changed."""
    from playvalue.plans.season_model import shared_model
    return _publish(spark, "league_table", inputs_fingerprint(spark, root), lambda: shared_model(spark, root).league_table)


def published_league_table(spark: SparkSession, root: str) -> DataFrame:
    """The published table with its contract labels and ``player_id``; a filter on the season reads only that season's files."""
    df = spark.read.parquet(league_table_folder(spark, root))
    stored_as = {"Year": "season", "Season type": "season_type"}
    return df.select(*[df[f"`{stored_as.get(c, c)}`"].alias(c) for c in CONTRACT_LABELS], "player_id")


def stored_seasons(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[tuple[str, str], list[str]]]:
    """The rows of all season tables under ``folder`` as they are stored, and the columns of each table by season and type."""
    fs, pattern = _fs(spark, os.path.join(folder, "season=*", "season_type=*"))
    columns = {}
    for status in fs.globStatus(pattern):  # one folder a season; only its schema is read
        path = status.getPath()
        key = tuple(unquote(p.getName().split("=", 1)[1]) for p in (path.getParent(), path))
        columns[key] = spark.read.parquet(path.toString()).columns
    return spark.read.option("mergeSchema", True).parquet(folder), columns
