"""Nearest neighbours by inner product, from a kd-tree over a few random projections.

Largest inner product becomes smallest distance by one extra component that gives all vectors
the same length. Gaussian projections keep distances in a known way: a projected squared
distance over the true one follows a chi-square law. A kd-tree over the projections yields
candidates from near to far, and each is verified on the full vectors. The search of a query
ends when a vector as near as its k-th best, not seen yet, would with high probability have
come earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Projections (an even number), points in a leaf of the tree, and how sure the search is to
#: have met a neighbour when it ends.
PROJECTIONS, LEAF, CONFIDENCE = 8, 128, 0.97
#: Vectors indexed together, and queries that search them in one task.
INDEX_ROWS, QUERY_ROWS = 1 << 14, 1 << 14
#: Queries whose scores are held at once.
AT_ONCE = 128


def chi_square_bound(confidence: float, freedom: int) -> float:
    """The value that a chi-square variable of an even ``freedom`` stays under so often."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        over = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))
        low, high = (x, high) if over > 1 - confidence else (low, x)
    return high


def kd_leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split points at medians of their widest dimension: their order, and where leaves begin."""
    order, bounds, open_parts = np.arange(len(points)), [], [(0, len(points))]
    while open_parts:
        first, last = open_parts.pop()
        part = points[order[first:last]]
        widths = np.ptp(part, axis=0)
        if last - first <= LEAF or not widths.any():
            bounds.append(first)
            continue
        middle = (last - first) // 2
        order[first:last] = order[first:last][np.argpartition(part[:, widths.argmax()], middle)]
        open_parts += [(first, first + middle), (first + middle, last)]
    return order, np.array([*sorted(bounds), len(points)])


def search(vectors: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query the rows of about its ``k`` or more best vectors, not yet in order."""
    norms = np.linalg.norm(vectors, axis=1)
    extra = np.sqrt(np.maximum(0, norms.max() ** 2 - norms ** 2))
    rng = np.random.default_rng(11)
    axes = rng.normal(size=(vectors.shape[1] + 1, PROJECTIONS))
    points = np.c_[vectors, extra] @ axes
    order, bounds = kd_leaves(points)
    points, stored = points[order], vectors[order]
    low, high = np.minimum.reduceat(points, bounds[:-1]), np.maximum.reduceat(points, bounds[:-1])
    limit, longest, k = chi_square_bound(CONFIDENCE, PROJECTIONS), norms.max(), min(k, len(vectors))
    lengths = np.linalg.norm(queries, axis=1)
    for at in range(0, len(queries), AT_ONCE):
        asked = queries[at:at + AT_ONCE] * (longest / lengths[at:at + AT_ONCE])[:, None]
        placed = asked @ axes[:-1]
        gaps = np.maximum(0, np.maximum(low[None] - placed[:, None], placed[:, None] - high[None]))
        gaps = (gaps ** 2).sum(2)  # squared projected distance to each leaf, at least
        turn = gaps.argsort(1, kind="stable").argsort(1)
        scores = np.full((len(asked), len(stored)), -np.inf)
        active, done, upto = np.ones(len(asked), bool), 0, max(2, -(-2 * k // LEAF))
        while active.any() and done < gaps.shape[1]:
            now = (turn >= done) & (turn < upto) & active[:, None]
            for leaf in np.flatnonzero(now.any(0)):
                rows, part = np.flatnonzero(now[:, leaf]), slice(bounds[leaf], bounds[leaf + 1])
                scores[rows, part] = asked[rows] @ stored[part].T
            done, upto = upto, 4 * upto
            rows = np.flatnonzero(active)
            kth = np.partition(scores[rows], len(stored) - k, axis=1)[:, len(stored) - k]
            farthest = np.maximum(0, 2 * longest ** 2 - 2 * kth)
            ahead = np.where(turn[rows] >= done, gaps[rows], np.inf).min(1)
            active[rows] = ~(ahead > limit * farthest + 1e-9)
        kth = np.partition(scores, len(stored) - k, axis=1)[:, len(stored) - k]
        for row in range(len(asked)):
            yield at + row, order[np.flatnonzero(scores[row] >= kth[row] - 1e-9 * longest ** 2)]


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """Each query's ``k`` best of a block: query id, vector ids and scores, best first.

    Equal vectors are searched once, and all get the same score; ties go to smaller ids.
    """
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    distinct, same = np.unique(vectors[order], axis=0, return_inverse=True)
    members = np.argsort(same.reshape(-1), kind="stable")  # by vector, then by id
    starts = np.searchsorted(same.reshape(-1)[members], np.arange(len(distinct) + 1))
    asked, which = np.unique(queries, axis=0, return_inverse=True)
    askers = np.argsort(which.reshape(-1), kind="stable")
    ends = np.searchsorted(which.reshape(-1)[askers], np.arange(len(asked) + 1))
    for q, rows in search(distinct, asked, k + 1):
        exact = (distinct[rows] * asked[q]).sum(1)
        found = np.concatenate([members[starts[r]:min(starts[r + 1], starts[r] + k + 1)] for r in rows])
        scores = np.repeat(exact, np.minimum(np.diff(starts)[rows], k + 1))
        best = np.lexsort((ids[found], -scores))[:k + 1]
        near, scores = ids[found][best], scores[best]
        for own in query_ids[askers[ends[q]:ends[q + 1]]]:
            others = near != own
            yield own, near[others][:k], scores[others][:k]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, without the query's own row.

    Both tables have ``vec_id`` and ``embedding``; further columns are left out. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (in double precision), ties to the smaller id. All
    candidates come where there are fewer than ``k``. Null or zero vectors, and those with a null or
    non-finite component, take no part, nor do rows without an id. Vectors of different lengths
    are searched apart. Vectors are dealt into blocks by the hash of their ids, so equal ones
    spread; every block of queries meets every block of vectors.
    """
    def dealt(table: DataFrame, rows: int) -> tuple[DataFrame, int]:
        rows_of = table.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("size"))
        blocks = max(1, -(-rows_of.count() // rows))
        return rows_of.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), blocks

    stored, many = dealt(vectors, INDEX_ROWS)
    asked, groups = dealt(queries, QUERY_ROWS)
    stored = stored.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.withColumnRenamed("block", "group").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(many - 1))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        columns: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            rows = [(t.column("vec_id").to_numpy(), t.column("embedding").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)) for t in (left, right)]
            for own, near, scores in best_in_block(*rows[0], *rows[1], k):
                columns["query_id"].append(np.full(len(near), own))
                columns["vec_id"].append(near)
                columns["score"].append(scores)
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, kinds[c]), *v]) for c, v in columns.items()})

    keys = ["size", "block", "group"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
