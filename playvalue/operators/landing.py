"""Landing checks: per-pull feed policy, landed row sets and the dataset manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playvalue.constants import FEED_POLICY, PK, PULL, SK


def has_columns(required: list[str]) -> Column:
    """Whether the rows of a pull have all required columns: one that a file lacks is null throughout."""
    return reduce(Column.__and__, [F.count(c) > 0 for c in required])


def with_pull_policy(rows: DataFrame, min_rows: int, required: list[str]) -> DataFrame:
    """Distinct rows of every pull with ``policy_ok``: the required columns exist and the pull
    has at least ``min_rows`` distinct rows. Pull sizes are one row per pull, so they are broadcast back."""
    distinct = rows.dropDuplicates()
    policy = distinct.groupBy(*PULL).agg(((F.count(F.lit(1)) >= min_rows) & has_columns(required)).alias("policy_ok"))
    return distinct.join(F.broadcast(policy), on=PULL)


def pull_policy(feed: str, rows: DataFrame, required_ok: Column, seasons: DataFrame,
                min_rows: int | None = None, count=None) -> DataFrame:
    """One row per pull of a feed, plus a failing row for each expected season with no
    pull. ``rows`` are the feed's countable rows (distinct rows), or rows that ``count`` sums up, such as pages with
    a number of entries; ``required_ok`` is an aggregate over a pull's rows."""
    min_rows = FEED_POLICY[feed][1] if min_rows is None else min_rows
    pulls = rows.groupBy(*PULL).agg((F.count(F.lit(1)) if count is None else count).alias("n_rows"), required_ok.alias("required_ok"))
    pulls = pulls.withColumn("min_rows", F.lit(min_rows).cast("bigint")).withColumn(
        "n_rows", F.col("n_rows").cast("bigint"))
    absent = (seasons.select(*SK).distinct().join(pulls.select(*SK).distinct(), on=SK,
                                                   how="left_anti")
              .withColumn("fetched_at", F.lit(None).cast("timestamp"))
              .withColumn("n_rows", F.lit(0).cast("bigint"))
              .withColumn("min_rows", F.lit(min_rows).cast("bigint"))
              .withColumn("required_ok", F.lit(False)))
    out = pulls.unionByName(absent)
    return out.select(F.lit(feed).alias("feed"), *SK, "fetched_at", "n_rows", "min_rows",
                      "required_ok",
                      (F.col("required_ok") & (F.col("n_rows") >= F.col("min_rows"))).alias("ok"))


#: The totals that the box score shares with another feed: the other feed's column by the box score's.
SHARED_TOTALS = {
    "passing": {"games": ("gp", "gp"), "minutes": ("minutes", "minutes"), "ast": ("ast", "ast")},
    "pbp": {"games": ("gp", "games_played"), "minutes": ("minutes", "minutes"), "ast": ("ast", "assists"),
            "pts": ("pts", "points"), "tov": ("tov", "turnovers")},
}
#: Two totals agree if the smaller is at least this share of the larger.
AGREEMENT = 0.8


def reconcile_feeds(box: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Each player's totals in the box score beside those of other feeds, one row per player, feed and quantity.

    All frames have one row a player and season; players missing on either side are left out.
    """
    parts = []
    for feed, totals in SHARED_TOTALS.items():
        theirs = others[feed].select(*PK, F.struct(*[F.col(c).cast("double").alias(q) for q, (_, c) in totals.items()]).alias("theirs"))
        parts.append(box.join(theirs, PK).select(*PK, F.lit(feed).alias("feed"), F.inline(F.array(*[
            F.struct(F.lit(q).alias("quantity"), F.col(c).cast("double").alias("box_value"), F.col("theirs")[q].alias("feed_value"))
            for q, (c, _) in totals.items()]))))
    low, high = F.least("box_value", "feed_value"), F.greatest("box_value", "feed_value")
    gap = F.col("feed_value") - F.col("box_value")
    return reduce(DataFrame.union, parts).withColumns({"gap": gap, "agrees": F.when(gap.isNotNull(), low >= AGREEMENT * high)})
