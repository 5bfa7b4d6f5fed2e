"""Positions of rows in one order over a whole table, without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playvalue.session import cut_lineage


def numbered(rows: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add ``name``, the place of each row from 0 on under ``order``.

    Rows are range-partitioned, sorted and written once; a place is that in the row's partition
    plus the rows of all partitions before it (one number a partition, broadcast).
    """
    placed = cut_lineage(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftrightunsigned("_at", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    starts = counts.select(F.col("_part").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), part == F.col("_of")).withColumn(
        name, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_at", "_of", "_start")
