"""Sinks: partitioned Parquet snapshots, JSON reports and CSV exports.

Every write goes to a new version folder ``<out_dir>/v=<time>-<id>`` and is committed
whole (Spark writes ``_SUCCESS`` last), so readers never see a partial result and a
replay writes an identical version instead of touching the previous one. Nothing here
deletes or overwrites data it did not create in the same call; readers pick the newest
complete version with :func:`latest_version`.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.constants import SK

# Header line, empty cells for NULL, and text kept exactly (no trimming of padded names).
CSV_OPTIONS = {"header": True, "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def new_version(out_dir: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(out_dir, f"v={stamp}-{uuid.uuid4().hex[:8]}")


def latest_version(spark, out_dir: str) -> str | None:
    """The newest committed version folder under ``out_dir`` (None when there is none)."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    versions = sorted(st.getPath().getName() for st in fs.listStatus(root)
                      if st.isDirectory() and st.getPath().getName().startswith("v="))
    for name in reversed(versions):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(out_dir, name, "_SUCCESS"))):
            return os.path.join(out_dir, name)
    return None


def write_partitions(df: DataFrame, out_dir: str, keys: list[str]) -> str:
    """A new version of a table partitioned by ``keys``; returns its folder."""
    path = new_version(out_dir)
    df.write.mode("errorifexists").partitionBy(*keys).parquet(path)
    return path


def write_pulls(df: DataFrame, out_dir: str) -> str:
    """Landed rows, partitioned by season and season type."""
    return write_partitions(df, out_dir, SK)


def write_snapshot(df: DataFrame, out_dir: str) -> str:
    """A staging snapshot, partitioned by season and season type."""
    return write_partitions(df, out_dir, SK)


def write_csv(df: DataFrame, out_dir: str, header: bool = True, order: tuple[str, ...] = ()) -> str:
    """One CSV file with a header, sorted by the columns of ``order``; missing values as empty cells.

    Only the sorting and writing run in one task, not the work that makes the rows.
    """
    path = new_version(out_dir)
    rows = df.repartition(1)
    if order:
        rows = rows.sortWithinPartitions(*order)
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).option("header", header).csv(path)
    return path


def write_json(df: DataFrame, out_dir: str) -> str:
    path = new_version(out_dir)
    df.write.mode("errorifexists").json(path)
    return path


def write_season_report(values: DataFrame, errors: DataFrame | None, out_dir: str,
                        kind: str, run_at: dt.datetime | None = None) -> str:
    """Per-season JSON report: metadata, the values as a nested struct, and page errors."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    value_cols = [c for c in values.columns if c not in SK]
    report = values.select(*SK, F.lit(kind).alias("kind"),
                           F.lit(run_at.isoformat()).alias("generated_at"),
                           F.struct(*value_cols).alias("values"))
    if errors is not None:
        errs = errors.groupBy(*SK).agg(F.collect_list(F.struct(
            *[c for c in errors.columns if c not in SK])).alias("errors"))
        report = report.join(errs, on=SK, how="left")
    path = new_version(os.path.join(out_dir, kind))
    report.write.mode("errorifexists").partitionBy(*SK).json(path)
    return path


def csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as True/False text; everything else as Spark writes it (doubles in their
    shortest round-trip form, NULL as an empty cell)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "boolean":
            c = F.when(c, "True").when(~c, "False")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_season_csv(lt: DataFrame, out_dir: str) -> str:
    """One CSV file per season: header of contract labels, then the season's rows.

    Each season's rows go to one task (a season holds a bounded number of players) and
    land in ``<version>/_season=<season>/_season_type=<type>/``. Returns the version.
    """
    from playvalue.constants import CONTRACT_LABELS
    named = lt.where(F.col("Player").isNotNull()
                     & ~F.col("Player").rlike(r"^[\s\p{Z}]*$"))
    ready = csv_ready(named.select(*[F.col(f"`{c}`") for c in CONTRACT_LABELS]))
    ready = ready.withColumn("_season", F.col("Year")).withColumn(
        "_season_type", F.col("`Season type`"))
    path = new_version(out_dir)
    (ready.repartition("_season", "_season_type").write.mode("errorifexists")
     .partitionBy("_season", "_season_type").options(**CSV_OPTIONS).csv(path))
    return path


def read_season_csv(spark, out_dir: str) -> DataFrame:
    """Read one export version's per-season CSV files back with the contract schema."""
    from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType
    from playvalue.constants import BOOLEAN_LABELS, CONTRACT_LABELS, STRING_LABELS
    fields = []
    for c in CONTRACT_LABELS:
        kind = StringType() if c in STRING_LABELS or c in BOOLEAN_LABELS else DoubleType()
        fields.append(StructField(c, kind))
    df = (spark.read.options(**CSV_OPTIONS).option("basePath", out_dir)
          .schema(StructType(fields)).csv(os.path.join(out_dir, "_season=*", "_season_type=*")))
    cols = []
    for c in CONTRACT_LABELS:
        col = F.col(f"`{c}`")
        if c in BOOLEAN_LABELS:
            col = F.when(col == "True", True).when(col == "False", False)
        cols.append(col.cast(BooleanType()).alias(c) if c in BOOLEAN_LABELS else col.alias(c))
    return df.select(*cols)


def read_season_report(spark, path: str) -> DataFrame:
    """Read a season report written by :func:`write_season_report` back as one row per
    season with its values unwrapped (the JSON ``values`` envelope flattened)."""
    df = spark.read.json(path)
    return df.select(*SK, "kind", "generated_at", "values.*")
