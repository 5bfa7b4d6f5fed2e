"""Players of a season with the most similar mix of roles, without comparing all pairs of them.

A mix is a point. Points in the order of a space-filling curve are cut into blocks of near ones. Within its own block a
point finds how far it has to look; it then meets only the blocks that this distance reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playvalue.constants import PK, SK
from playvalue.operators.views import L, global_rank, qualified
from playvalue.session import cut_lineage

MIX_GROUPS = ["On-ball", "Off-ball: Partner", "Off-ball: Space", "Off-ball: Crash", "Transition"]
#: Bits of each share in the curve; the last share follows from the others.
CURVE_BITS, CURVE_SHARES = 12, 4
#: Different mixes in a block, and how many of them meet a block at a time.
BLOCK, AT_ONCE = 512, 1024
#: Distances are rounded to so many places; equal ones count as ties.
PLACES = 6


def role_mixes(lt: DataFrame) -> DataFrame:
    """Qualified player-seasons with ``mix``, the share of each role group in their plays."""
    plays = F.array(*[F.coalesce(L(f"{g} Plays/g"), F.lit(0.0)) for g in MIX_GROUPS])
    rows = qualified(lt).where(L("Total Plays/g") > 0).select(
        L("Year").alias("season"), L("Season type").alias("season_type"), "player_id", plays.alias("plays"))
    total = F.aggregate("plays", F.lit(0.0), lambda a, x: a + x)
    return rows.withColumn("total", total).where("total != 0").select(*PK, F.transform("plays", lambda x: x / F.col("total")).alias("mix"))


def distance(a: str, b: str) -> Column:
    return F.sqrt(reduce(Column.__add__, [(F.get(a, F.lit(i)) - F.get(b, F.lit(i))) ** 2 for i in range(len(MIX_GROUPS))]))


def curve_place(mix: str) -> Column:
    """The place of a mix on the curve: the bits of its shares in turn, highest first."""
    cells = [F.floor(F.least(F.greatest(F.get(mix, F.lit(i)), F.lit(0.0)), F.lit(1.0)) * ((1 << CURVE_BITS) - 1)).cast("long") for i in range(CURVE_SHARES)]
    bits = [F.shiftleft(F.shiftright(c, b).bitwiseAND(F.lit(1)), b * CURVE_SHARES + i) for i, c in enumerate(cells) for b in range(CURVE_BITS)]
    return reduce(Column.bitwiseOR, bits)


def _points(table: pa.Table, name: str) -> np.ndarray:
    """The mixes of a column, one a row."""
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MIX_GROUPS))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of each row of ``a`` to each of ``b``, summed in the order of ``distance``."""
    return np.sqrt(reduce(np.add, [(a[:, i, None] - b[None, :, i]) ** 2 for i in range(len(MIX_GROUPS))]))


def _parts(table: pa.Table) -> Iterator[pa.Table]:
    return (table.slice(i, AT_ONCE) for i in range(0, table.num_rows, AT_ONCE))


def near_mixes(mixes: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The different mixes of each season with their ``place``, and for each place the mixes that may be among its nearest.

    The latter have their ``gap`` and ``ids``, the ``k + 1`` smallest of their players; together they hold the ``k + 1`` nearest players.
    """
    slack = 2 * 10.0 ** -PLACES  # distances that may be equal once rounded

    def own_reach(block: pa.Table) -> pa.Table:
        mix, reach = _points(block, "mix"), np.full(block.num_rows, np.inf)
        if len(mix) > k:
            reach = np.concatenate([np.partition(_distances(_points(part, "mix"), mix), k, axis=1)[:, k] for part in _parts(block)]) + slack
        return block.append_column("reach", pa.array(reach))

    def within_reach(queries: pa.Table, block: pa.Table) -> pa.Table:
        mix, ids, found = _points(block, "mix"), block["ids"].combine_chunks(), []
        for part in _parts(queries):
            gaps, limit = _distances(_points(part, "mix"), mix), part["reach"].to_numpy()
            if len(mix) > k:
                limit = np.minimum(limit, np.partition(gaps, k, axis=1)[:, k] + slack)
            row, at = np.nonzero(gaps <= limit[:, None])
            found.append(pa.table({"place": part["place"].take(pa.array(row)), "gap": gaps[row, at], "ids": ids.take(pa.array(at))}))
        return pa.concat_tables(found) if found else pa.table({"place": pa.array([], pa.int64()), "gap": pa.array([], pa.float64()), "ids": pa.array([], ids.type)})

    first = Window.partitionBy(*SK, "mix").orderBy("player_id")
    held = mixes.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).groupBy(*SK, "mix").agg(F.collect_list("player_id").alias("ids"))
    placed = global_rank(held, [*map(F.asc, SK), curve_place("mix"), F.asc("mix")], "place").select(
        *SK, "mix", "ids", F.col("place").cast("long"), F.floor(F.col("place") / BLOCK).alias("block"))
    points = cut_lineage(placed.groupBy(*SK, "block").applyInArrow(own_reach, f"{placed.schema.simpleString()[7:-1]},reach:double"), "mixes_on_curve")
    shares = range(len(MIX_GROUPS))
    edges = points.groupBy(*SK, "block").agg(F.max("reach").alias("farthest"), *[f(F.get("mix", F.lit(i))).alias(f"{n}{i}") for i in shares for n, f in [("lo", F.min), ("hi", F.max)]])
    # The distance of a point, or of the box around a block, to the box around another block.
    apart = lambda lo, hi: F.sqrt(reduce(Column.__add__, [F.greatest(F.col(f"to_lo{i}") - hi(i), lo(i) - F.col(f"to_hi{i}"), F.lit(0.0)) ** 2 for i in shares]))
    targets = edges.drop("farthest").withColumnsRenamed({c: f"to_{c}" for c in edges.columns if c not in SK})
    near = edges.join(targets, SK).where(apart(lambda i: F.col(f"lo{i}"), lambda i: F.col(f"hi{i}")) <= F.col("farthest")).select(*SK, "block", *[c for c in targets.columns if c not in SK])
    share = lambda i: F.get("mix", F.lit(i))
    queries = points.join(near, [*SK, "block"]).where(apart(share, share) <= F.col("reach")).select(*SK, "to_block", "place", "mix", "reach")
    blocks = points.select(*SK, "block", "mix", "ids").toDF("of_season", "of_type", "of_block", "mix", "ids").groupBy("of_season", "of_type", "of_block")
    found = queries.groupBy(*SK, "to_block").cogroup(blocks).applyInArrow(
        within_reach, "place long, gap double, ids array<long>")
    return points.select(*SK, "mix", "place"), found


def nearest_mixes(mixes: DataFrame, k: int = 10) -> DataFrame:
    """For each row the ``k`` others of its season with the nearest ``mix``: ``position``, ``similar_id``, ``distance``.

    Ties go to the smaller id. Seasons of fewer rows give all others. Of rows with the same mix only the ``k + 1`` smallest ids can
    be among anyone's nearest, and all of them look for the same ones, so a mix is looked up once however many players share it.
    """
    places, found = near_mixes(mixes, k)
    others = F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(F.round("gap", PLACES).alias("distance"), i.alias("similar_id")))))
    nearest = found.groupBy("place").agg(F.slice(F.array_sort(others), 1, k + 1).alias("nearest"))
    looked_up = places.join(nearest, "place")
    own = F.slice(F.filter("nearest", lambda o: o["similar_id"] != F.col("player_id")), 1, k)
    return mixes.join(looked_up, [*SK, "mix"]).select(*PK, F.posexplode(own).alias("at", "o")).select(
        *PK, (F.col("at") + 1).alias("position"), "o.similar_id", "o.distance")
