"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "playvalue",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution stays on so that the skewed player (one id holds a large share of
    play-type rows) is split by the skew-join rule and small shuffles are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # The per-player model rows are wider than the default 100-field limit of
        # whole-stage code generation; keep them compiled.
        "spark.sql.codegen.maxFields": "1000",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master and master.startswith("local"):
        # Single-machine runs: the driver JVM is also the only executor.
        conf.setdefault("spark.driver.memory", "8g")
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the URI of the shared checkpoint folder of ``spark.checkpoint.dir``.

    Without that setting a single-machine session gets a temporary folder; on a cluster, where
    each machine would see a folder of its own, the call fails instead.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = sc.getConf().get(CHECKPOINT_CONF, None)
        if not folder:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError(f"set {CHECKPOINT_CONF} to storage that all executors share")
            folder = tempfile.mkdtemp(prefix="playvalue-ckpt-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for tables this library writes itself."""
    return os.path.join(ensure_checkpoint_dir(spark), "playvalue", *parts)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that nothing else uses."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex}")


#: Write options for tables of many measured numbers. These hardly repeat, so that looking for repeats takes
#: more time than the rest of the writing and saves no space.
WIDE_TABLE = {"parquet.enable.dictionary": "false"}


def cut_lineage(df, name: str = "stage", wide: bool = False):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used between the stages of the value model so that later stages plan against a short
    lineage, and so that a lost executor re-reads the written table rather than
    recomputing every upstream shuffle. (A reliable ``checkpoint()`` would compute the
    plan twice, once to count and once to save.) ``wide`` tables are written as ``WIDE_TABLE`` says.
    """
    spark = df.sparkSession
    path = new_folder(spark, f"stages/{name}")
    df.write.mode("errorifexists").options(**(WIDE_TABLE if wide else {})).parquet(path)
    return spark.read.parquet(path)
