"""Exact k-means over integer vectors, with few distances computed.

Every vector remembers its nearest and second-nearest centroid and bounds on
how far they are.  Only where the bounds leave doubt is it compared again: from
the closer of the two remembered centroids outwards through that centroid's
sorted neighbours, in a ball that shrinks with every closer one found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import all_finite, stored, vector_cells

STATE = "vec_id long, x array<long>, near int, next int, high double, low double"
LARGEST = 2**28  # squared distances of vectors within this range fit a long
SURE = 1e-9  # what bounds may be off by rounding, as a share


def squares(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to its centroid, or to the only one given."""
    away = x - centroids
    return np.einsum("ij,ij->i", away, away)


def find_nearest(x: np.ndarray, near: np.ndarray, after: np.ndarray, high: np.ndarray, low: np.ndarray, centroids: np.ndarray) -> None:
    """Bring the memory of each row of ``x`` up to date, in place.

    ``high`` is at least the distance to ``near`` and ``low`` at most that to any
    other centroid.  Of equally near centroids the smaller number wins.
    """
    if len(centroids) == 1:
        high[:] = np.sqrt(squares(x, centroids[0]))
        return
    gaps = np.sqrt(np.stack([squares(centroids, c) for c in centroids]))
    around = np.argsort(gaps, axis=1, kind="stable")
    np.fill_diagonal(gaps, np.inf)
    half = gaps.min(axis=1) / 2
    doubtful = lambda rows: rows[high[rows] * (1 + SURE) >= np.maximum(low[rows], half[near[rows]]) * (1 - SURE)]
    rows = doubtful(np.arange(len(x)))
    high[rows] = np.sqrt(squares(x[rows], centroids[near[rows]]))
    rows = doubtful(rows)

    first, second = squares(x[rows], centroids[near[rows]]), squares(x[rows], centroids[after[rows]])
    swap = (second < first) | ((second == first) & (after[rows] < near[rows]))
    a, b = np.where(swap, after[rows], near[rows]), np.where(swap, near[rows], after[rows])
    first, second = np.minimum(first, second), np.maximum(first, second)
    for start in np.unique(a):
        at = np.nonzero(a == start)[0]
        reach = np.sqrt(first[at])
        for c in around[start]:
            if c == start:
                continue
            # Anything nearer than the second-nearest lies within this ball around the start.
            inside = gaps[start, c] <= (reach + np.sqrt(second[at])) * (1 + SURE)
            at, reach = at[inside], reach[inside]
            if not len(at):
                break
            far = squares(x[rows[at]], centroids[c])
            best = (far < first[at]) | ((far == first[at]) & (c < a[at]))
            better = ~best & (far < second[at])
            won, third = at[best], at[better]
            b[won], second[won] = a[won], first[won]
            a[won], first[won] = c, far[best]
            b[third], second[third] = c, far[better]
    near[rows], after[rows], high[rows], low[rows] = a, b, np.sqrt(first), np.sqrt(second)


def assign(state: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Update the memory of all vectors after each centroid moved by ``moved``."""
    width = centroids.shape[1]
    top = np.argmax(moved)
    others = np.full(len(moved), moved[top])  # the furthest that any other centroid moved
    others[top] = np.delete(moved, top).max(initial=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vector_cells(batch.column(1), width)
            if len(x) and np.abs(x).max() >= LARGEST:
                raise ValueError(f"vector entries must stay below {LARGEST} steps")
            near, after, high, low = (np.array(batch.column(i)) for i in range(2, 6))
            high += moved[near]
            low -= others[near]
            find_nearest(x, near, after, high, low, centroids)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, (near, after, high, low))], names=batch.schema.names)

    return state.mapInArrow(run, STATE)


def cluster_totals(state: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Size, summed squared distance and summed vectors of every cluster that has any."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 2), np.int64)
        for batch in batches:
            x, near = vector_cells(batch.column(0), width), np.array(batch.column(1))
            order = np.argsort(near, kind="stable")
            held, begun = np.unique(near[order], return_index=True)
            if len(held):
                each = np.column_stack([np.ones(len(x), np.int64), squares(x, centroids[near]), x])
                total[held] += np.add.reduceat(each[order], begun, axis=0)
        held = np.nonzero(total[:, 0])[0]
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), *(pa.array(c) for c in total[held].T)], names=["near", *(f"t{i}" for i in range(width + 2))])

    names = [f"t{i}" for i in range(width + 2)]
    sums = state.select("x", "near").mapInArrow(run, "near int, " + ", ".join(f"{t} long" for t in names))
    return {r[0]: (r[1], r[2], list(r[3:])) for r in sums.groupBy("near").agg(*[F.sum(t).alias(t) for t in names]).collect()}


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, steps: int = 256, seed: int = 2) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` in steps of ``1 / steps``, exactly.

    Centroids start as the ``k`` vectors whose ids, after ``seed`` and a colon,
    have the smallest SHA-256.  Each round moves every centroid to the floor of
    its vectors' mean; one without vectors stays.  Returns one row per vector:
    ``vec_id, cluster, distance`` (squared, in steps), the sums of ``distance``
    over the cluster and over all, and the digest of the cluster's centroid.

    Vectors that are null, have another length than ``width`` or hold null or
    non-finite entries are left out.  With fewer than ``k`` vectors each starts a
    cluster.  Repeated ids keep a row each.  Other columns are ignored; an empty
    table gives no rows.  Entries of 2**28 steps or more raise an error, as
    their squared distances exceed a long.
    """
    spark = vectors.sparkSession
    x = F.transform("embedding", lambda c: F.floor(F.lit(steps) * c.cast("double")))
    kept = vectors.where((F.size("embedding") == width) & all_finite(F.col("embedding"))).select(F.col("vec_id").cast("long"), x.alias("x"))
    state = stored(kept.select("*", F.lit(0).alias("near"), F.lit(0).alias("next"), F.lit(float("inf")).alias("high"), F.lit(0.0).alias("low")), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = state.select(digest.alias("digest"), "x").orderBy("digest", "x").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["x"] for r in first], np.int64)
    state = state.withColumn("next", F.lit(min(1, len(first) - 1)))
    moved = np.zeros(len(centroids))
    for _ in range(rounds):
        state = stored(assign(state, centroids, moved), "assigned")
        before, centroids = centroids, centroids.copy()
        for c, (n, _, total) in cluster_totals(state, before).items():
            centroids[c] = [t // n for t in total]
        moved = np.sqrt(squares(centroids, before)) * (1 + SURE)
    state = stored(assign(state, centroids, moved), "assigned")
    totals = cluster_totals(state, centroids)

    inertia = sum(t[1] for t in totals.values())
    shown = [(c, [int(v) for v in centroids[c]], t[1], inertia, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, t in totals.items()]
    # One row per cluster, at most k.
    clusters = F.broadcast(spark.createDataFrame(shown, "near int, centroid array<long>, cluster_inertia long, inertia long, centroid_sha256 string"))
    away = F.aggregate(F.zip_with("x", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda s, d: s + d)
    return state.join(clusters, "near").select("vec_id", F.col("near").alias("cluster"), away.alias("distance"), "cluster_inertia", "inertia", "centroid_sha256")
