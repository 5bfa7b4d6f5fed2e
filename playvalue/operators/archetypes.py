"""Types of offensive player: groups of player-seasons with a similar mix of roles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.constants import PK
from playvalue.operators.similar import MIX_GROUPS, distance
from playvalue.session import cut_lineage

#: Starts of the search for centres; the one that ends with the least squared distance counts.
STARTS, MOST_STEPS, SETTLED = 4, 200, 1e-5


def _centres(mixes: DataFrame, k: int) -> list[list[float]]:
    """``k`` centres by k-means, or the different mixes themselves if there are no more than ``k``."""
    few = mixes.select("mix").distinct().limit(k + 1).collect()
    if len(few) <= k:
        return sorted(list(r.mix) for r in few)
    # Equal mixes count as one point of their number, however many rows share one.
    points = cut_lineage(mixes.groupBy("mix").agg(F.count("*").cast("double").alias("weight")).select(array_to_vector("mix").alias("features"), "weight"), "mixes")
    fits = [KMeans(k=k, seed=s, maxIter=MOST_STEPS, tol=SETTLED, weightCol="weight").fit(points) for s in range(STARTS)]
    best = min(fits, key=lambda m: m.summary.trainingCost)
    return sorted([float(x) for x in c] for c in best.clusterCenters())


def role_archetypes(mixes: DataFrame, k: int = 8) -> tuple[DataFrame, DataFrame]:
    """Group the rows of ``role_mixes`` into ``k`` archetypes by nearest centre.

    Returns the rows with ``archetype`` (1 has most members) and ``distance`` to its centre, and the centres with
    ``n_members``. A table without rows gives none of either.
    """
    mixes = cut_lineage(mixes, "role_mixes")
    centres = _centres(mixes, k)
    if not centres:
        near = mixes.withColumn("group", F.lit(0))
    else:
        options = F.array(*[F.struct(F.aggregate(F.zip_with("mix", F.array(*map(F.lit, c)), lambda a, b: (a - b) ** 2), F.lit(0.0), lambda s, x: s + x).alias("gap"),
                                     F.lit(i).alias("group")) for i, c in enumerate(centres)])
        near = mixes.withColumn("group", F.array_min(options)["group"])
    means = near.groupBy("group").agg(F.count("*").alias("n_members"), F.array(*[F.avg(F.get("mix", F.lit(i))) for i in range(len(MIX_GROUPS))]).alias("centre"))
    ranked = means.agg(F.sort_array(F.collect_list(F.struct((-F.col("n_members")).alias("fewer"), "centre", "group"))).alias("all"))  # k rows
    ranked = cut_lineage(ranked.select(F.posexplode("all").alias("at", "a")).select(
        (F.col("at") + 1).alias("archetype"), (-F.col("a.fewer")).alias("n_members"), "a.centre", "a.group"), "archetypes")
    rows = near.join(F.broadcast(ranked.select("group", "archetype", "centre")), "group").select(*PK, "archetype", distance("mix", "centre").alias("distance"))
    return rows, ranked.select("archetype", "n_members", *[F.get("centre", F.lit(i)).alias(g) for i, g in enumerate(MIX_GROUPS)])
