"""The master table: every season's league table under canonical player names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.constants import CONTRACT_LABELS
from playvalue.functions.names import name_lookup
from playvalue.operators.identity import canonical_by_key
from playvalue.operators.views import L
from playvalue.session import cut_lineage

MASTER_KEY = ["Player", "Year", "Season type", "Tm"]


def build_master(lt: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (master, rejected seasons).

    Per season table: drop rows without a player, wholly blank ones among them, rename players to their
    canonical name, and reject the whole season table when a key repeats inside it. The
    surviving tables are stacked; a key repeated across tables keeps the later table's row
    (a per-key maximum of the table order joined back, not a sort of the whole master).
    """
    rows = lt.where(~(L("Player").isNull() | L("Player").rlike(r"^[\s\p{Z}]*$")))
    # Names are settled among themselves and written once. The wide rows are not: what follows reads only their keys,
    # and so does a job that only counts the master's rows.
    canon = canonical_by_key(aliases).select(F.col("source_key").alias("match_key"), "canonical_name")
    names = cut_lineage(name_lookup(rows, "Player").join(canon, on="match_key", how="left").select(
        F.col("raw_name").alias("_raw"), F.coalesce("canonical_name", "clean_name").alias("_name")), "master_names")
    rows = (rows.join(names, L("Player") == F.col("_raw"), "left")
            .withColumn("Player", F.coalesce("_name", L("Player"))).drop("_raw", "_name"))
    rows = rows.withColumn("source_season", L("Year")).withColumn(
        "_table", F.struct(L("Year"), L("Season type")))
    dup = (rows.groupBy("_table", *[L(k).alias(k) for k in MASTER_KEY])
           .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    # One row per rejected season table (bounded by the number of seasons).
    rejected = dup.groupBy("_table").agg(F.count(F.lit(1)).alias("n_duplicate_keys"))
    kept = rows.join(F.broadcast(rejected.select("_table")), on="_table", how="left_anti")
    # The later table wins a key: find each key's last table (a narrow aggregate), then
    # keep the rows of that table. Keys are null-safe: a blank team still forms a key.
    keys = [L(k).alias(f"_k{i}") for i, k in enumerate(MASTER_KEY)]
    last = kept.groupBy(*keys).agg(F.max("_table").alias("_last"))
    tagged = kept.select("*", *keys)
    cond = [tagged[f"_k{i}"].eqNullSafe(last[f"_k{i}"]) for i in range(len(MASTER_KEY))]
    cond.append(tagged["_table"] == last["_last"])
    winners = tagged.join(last, on=cond, how="left_semi")
    master = winners.select(*[L(c).alias(c) for c in CONTRACT_LABELS], "player_id",
                            "source_season")
    rejected = rejected.select(F.col("_table.Year").alias("season"),
                               F.col("_table.`Season type`").alias("season_type"),
                               "n_duplicate_keys")
    return master, rejected
