"""What a player adds by taking on-ball plays from a team's worst options, from simulated teams."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playvalue.operators.views import global_rank
from playvalue.session import cut_lineage

TEAM_PLAYS, CURVE_PLAYS = 90, 45


def random_teams(players: DataFrame, n_teams: int, seed: int = 0) -> DataFrame:
    """Teams of rows drawn from ``players`` (``plays``, ``rortg`` and columns that order them), with repeats, until they have 90 plays.

    The last row drawn is cut to make exactly 90. Returns ``team``, ``plays`` and ``rortg`` of each row drawn. Draws are hashes of the
    team, the draw and the seed, so a lost task draws the same again.
    """
    placed = global_rank(players, [F.asc(c) for c in players.columns], "place").select("place", "plays", "rortg")
    size = placed.agg(F.count("*").alias("rows"), F.avg("plays").alias("mean")).first()
    draws = math.ceil(2 * TEAM_PLAYS / size.mean) if size.rows else 1
    waiting = players.sparkSession.range(n_teams if size.rows else 0).select(F.col("id").alias("team"), F.lit(0.0).alias("had"))
    rounds = []
    while True:  # nearly all teams are full after the first round
        first = len(rounds) * draws
        picks = waiting.select("team", "had", F.explode(F.sequence(F.lit(first), F.lit(first + draws - 1))).alias("draw")).withColumn(
            "place", (F.pmod(F.xxhash64("team", "draw", F.lit(seed)), F.lit(max(size.rows, 1))) + 1).cast("int"))
        earlier = Window.partitionBy("team").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
        drawn = picks.join(placed, "place").withColumn("before", F.col("had") + F.coalesce(F.sum("plays").over(earlier), F.lit(0.0)))
        drawn = cut_lineage(drawn.where(F.col("before") < TEAM_PLAYS).select("team", "before", "plays", "rortg"), "random_teams")
        rounds.append(drawn.select("team", F.least("plays", TEAM_PLAYS - F.col("before")).alias("plays"), "rortg"))
        waiting = drawn.groupBy("team").agg(F.max(F.col("before") + F.col("plays")).alias("had")).where(F.col("had") < TEAM_PLAYS)
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, rounds)


def floor_raising_curve(teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The worst plays of the average team one by one, what taking them over is worth, and a quadratic through that.

    Returns one row per number of plays 1 to 45, and the three coefficients of the quadratic.
    """
    worst = Window.partitionBy("team").orderBy("rortg", "plays")  # a team's few players
    spans = teams.withColumn("upto", F.sum("plays").over(worst.rowsBetween(Window.unboundedPreceding, 0))).withColumn("since", F.col("upto") - F.col("plays"))
    last = F.least(F.ceil("upto"), F.lit(CURVE_PLAYS)).cast("int")
    parts = spans.where(F.col("since") < CURVE_PLAYS).select("team", "since", "upto", "rortg", F.explode(F.sequence(F.floor("since").cast("int") + 1, F.greatest(
        last, F.floor("since").cast("int") + 1))).alias("n_plays"))
    share = F.greatest(F.least("upto", "n_plays") - F.greatest("since", F.col("n_plays") - 1), F.lit(0.0))
    marginal = parts.withColumn("share", share).groupBy("n_plays").agg((F.sum(F.col("share") * F.col("rortg")) / F.sum("share")).alias("marginal_rortg"))
    upto = Window.orderBy("n_plays")  # 45 rows
    curve = cut_lineage(marginal.withColumn("floor_value", -F.sum("marginal_rortg").over(upto) / 100), "floor_raising_curve")
    # Least squares by polynomials that are orthogonal on 1 to 45: 1, c and c * c - spread, with c counted from the middle.
    middle, spread = (CURVE_PLAYS + 1) / 2, (CURVE_PLAYS ** 2 - 1) / 12
    line, bow = F.col("n_plays") - middle, (F.col("n_plays") - middle) ** 2 - spread
    part = lambda p: F.sum(p * F.col("floor_value")) / F.sum(p * p)
    fit = curve.agg(F.avg("floor_value").alias("m"), part(line).alias("l"), part(bow).alias("b"))
    coefficients = fit.select(F.col("b").alias("quadratic"), (F.col("l") - 2 * middle * F.col("b")).alias("linear"),
                              (F.col("m") - middle * F.col("l") + (middle ** 2 - spread) * F.col("b")).alias("constant"))
    fitted = F.expr("quadratic * n_plays * n_plays + linear * n_plays + constant")
    return curve.join(F.broadcast(coefficients)).select("n_plays", "marginal_rortg", "floor_value", fitted.alias("fitted_value")), coefficients
