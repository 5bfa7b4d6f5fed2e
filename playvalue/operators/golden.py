"""Comparison of computed per-game figures with hand-kept spreadsheets of earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.constants import SK
from playvalue.functions.names import plain_key_lookup
from playvalue.operators.views import L

ROLES = {"partner": "Off-ball: Partner", "space": "Off-ball: Space", "crash": "Off-ball: Crash"}
#: Play-type games over games played below which a player's figures are incomplete.
MIN_COVERAGE = 0.8


def compare(lt: DataFrame, covered: DataFrame, golden: DataFrame, tolerance: float, top: int) -> DataFrame:
    """The ``top`` largest gaps between the league table and ``golden``, one row per figure.

    Players are matched by season and name key; of players who share a name, the one whose games
    come nearest to the spreadsheet's. ``covered`` (player and season with ``play_type_games``) tells
    whose play types are incomplete: they are skipped. Every row carries the run's counts.
    """
    computed = lt.select("player_id", L("Player").alias("player"), L("Year").alias("season"), L("Season type").alias("season_type"),
                         L("Games").alias("games"), *[L(f"{label} {kind}/g").alias(f"a_{role}_{kind.lower()}_g")
                                                      for role, label in ROLES.items() for kind in ("Plays", "PC")])
    computed = computed.join(covered, on=["player_id", *SK], how="left").join(
        plain_key_lookup(computed, "player").withColumnRenamed("raw_name", "player"), "player")
    sheets = golden.withColumnRenamed("games", "golden_games").join(
        plain_key_lookup(golden, "player").withColumnRenamed("raw_name", "player"), "player").drop("player").where("name_key != ''")
    figures = [f"{role}_{kind}_g" for role in ROLES for kind in ("plays", "pc")]
    pairs = sheets.join(computed, on=["name_key", *SK]).groupBy("golden_id").agg(F.min_by(
        F.struct("player", *SK, "games", "play_type_games", *figures, *[f"a_{f}" for f in figures]),
        F.struct(F.abs(F.col("games") - F.col("golden_games")), "player_id")).alias("m")).select("golden_id", "m.*")
    complete = F.coalesce(F.col("play_type_games") >= MIN_COVERAGE * F.col("games"), F.lit(False))
    gaps = pairs.where(complete).select("golden_id", "player", *SK, F.inline(F.array(*[
        F.struct(F.lit(f).alias("metric"), F.col(f"a_{f}").alias("actual"), F.col(f).alias("golden")) for f in figures]))).where(
        "actual is not null and golden is not null").withColumn("gap", F.abs(F.col("actual") - F.col("golden")))
    counts = {"n_matched": pairs.agg(F.count("*")), "n_tested": pairs.agg(F.count_if(complete)),
              "n_skipped": pairs.agg(F.count_if(~complete)), "n_over_tolerance": gaps.agg(F.count_if(F.col("gap") > tolerance))}
    worst = gaps.orderBy(F.desc("gap"), "golden_id", "metric").limit(top)
    return worst.withColumns({name: count.scalar() for name, count in counts.items()})
