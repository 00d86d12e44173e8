"""Extremely randomised trees over one training set spread across partitions.

All trees grow together, one level at a time.  Each task sends its rows down the
trees grown so far and sums what a node needs to know; Spark adds the sums up.
The driver only sees one line per open node, whose number the settings bound,
and picks the cuts.  No task holds more rows than an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.forest import TreeParams, leaf_values

NODE_SCHEMA = "tree int, node bigint, feature int, thr double, p double"
# Shares of rows drawn at most 0, 1, 2, ... times into a bootstrap sample of a large set.
DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7, 8]))


def draws(row: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """How often each row is in the sample of each tree (rows, trees); the same whenever it is asked for."""
    key = np.random.default_rng(seed).integers(0, 2**63, trees, dtype=np.uint64)
    z = row.astype(np.uint64)[:, None] ^ key
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN, (z >> np.uint64(11)) / 2.0**53)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_nodes(rows: DataFrame, params: TreeParams, level: int, feature: np.ndarray, cut: np.ndarray, tried: np.ndarray, cuts: np.ndarray | None) -> np.ndarray:
    """One line per node of ``level`` over all trees, for its ``tried`` features.

    Without ``cuts``: rows, weight and positive weight, then the smallest and
    largest value of each tried feature.  With them: rows, weight and positive
    weight at or below the cut of each tried feature.
    """
    trees, slots = params.n_trees, tried.shape[1]
    size, width = trees << level, 3 + 2 * slots if cuts is None else 3 * slots
    names = [f"v{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width))
        if cuts is None:
            total[:, 3 : 3 + slots], total[:, 3 + slots :] = np.inf, -np.inf
        every = np.arange(trees)
        for batch in batches:
            x, y, w = _matrix(batch.column(1)), np.array(batch.column(2)), np.array(batch.column(3))
            at = np.ones((len(x), trees), np.int64)
            drawn = draws(np.array(batch.column(0)), trees, params.seed) if params.bootstrap else np.ones(at.shape)
            for _ in range(level):
                f = feature[every, at]
                right = np.take_along_axis(x, np.maximum(f, 0), axis=1) > cut[every, at]
                at = np.where((f >= 0) & (at > 0), 2 * at + right, 0)  # 0: ended in a leaf further up
            row, tree = np.nonzero((drawn > 0) & (at > 0))
            place = (tree << level) + at[row, tree] - (1 << level)
            weight = drawn[row, tree] * w[row]
            sums = lambda keep: [np.bincount(place[keep], v, size) for v in (None, weight[keep], (weight * y[row])[keep])]
            if cuts is None:
                total[:, :3] += np.column_stack(sums(slice(None)))
            for slot in range(slots):
                value = x[row, tried[place, slot]]
                if cuts is None:
                    np.minimum.at(total[:, 3 + slot], place, value)
                    np.maximum.at(total[:, 3 + slots + slot], place, value)
                else:
                    total[:, 3 * slot : 3 * slot + 3] += np.column_stack(sums(value <= cuts[place, slot]))
        seen = np.nonzero(np.isfinite(total).all(axis=1) & total.any(axis=1))[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), *map(pa.array, total[seen].T)], names=["place", *names])

    found = rows.select("row_id", "x", "y", "w").mapInArrow(run, "place long, " + ", ".join(f"{n} double" for n in names))
    how = [F.sum] * 3 + [F.min] * slots + [F.max] * slots if cuts is None else [F.sum] * width
    out = np.zeros((size, width))
    for r in found.groupBy("place").agg(*[f(n).alias(n) for f, n in zip(how, names)]).collect():
        out[r[0]] = r[1:]
    return out


def _impurity(w: np.ndarray, positive: np.ndarray) -> np.ndarray:
    return 2 * np.divide(positive * (w - positive), w, out=np.zeros_like(w), where=w > 0)


def fit_pooled_extra_trees(rows: DataFrame, params: TreeParams) -> DataFrame:
    """The node table of trees with random cuts over ``rows`` ``(row_id, x, y, w)``.

    ``row_id`` is any long that stays with its row and differs between most
    rows.  ``rows`` is read twice per level, so it should be a written or cached table.
    Nodes are numbered from 1, and the children of k are 2k and 2k + 1.
    """
    spark, rng = rows.sparkSession, np.random.default_rng(params.seed)
    first = rows.select(F.size("x")).first()
    trees, n_features = params.n_trees, first[0] if first else 0
    shape = (trees, 2 << params.max_depth)
    feature, cut, out = np.full(shape, -1), np.zeros(shape), []
    for level in range(params.max_depth + 1 if first else 0):
        size = trees << level
        tried = np.argsort(rng.random((size, n_features)), axis=1)[:, : params.n_candidates]
        last = level == params.max_depth
        found = _sum_nodes(rows, params, level, feature, cut, tried[:, : 0 if last else None], None)
        n, w, positive = found[:, :3].T
        tree, node = np.arange(size) >> level, np.arange(size) % (1 << level) + (1 << level)
        open_ = (n >= params.min_split) & (positive > 0) & (positive < w * (1 - 1e-12)) & (not last)
        if open_.any():
            low, high = np.split(found[:, 3:], 2, axis=1)
            cuts = low + rng.random(low.shape) * (high - low)
            ln, lw, lp = _sum_nodes(rows, params, level, feature, cut, tried, cuts).reshape(size, -1, 3).transpose(2, 0, 1)
            gain = _impurity(w, positive)[:, None] - _impurity(lw, lp) - _impurity(w[:, None] - lw, positive[:, None] - lp)
            gain[(ln < params.min_leaf) | (n[:, None] - ln < params.min_leaf) | ~open_[:, None]] = 0
            best = np.argmax(gain, axis=1)
            split = np.nonzero(gain[np.arange(size), best] > 1e-12)[0]
            feature[tree[split], node[split]] = tried[split, best[split]]
            cut[tree[split], node[split]] = cuts[split, best[split]]
        held = np.nonzero(n)[0]
        out.append(pd.DataFrame({"tree": tree[held], "node": node[held], "p": positive[held] / w[held]}))
        if not (feature[tree, node] >= 0).any():
            break
    if not out:
        return spark.createDataFrame([], NODE_SCHEMA)
    nodes = pd.concat(out, ignore_index=True)
    at = nodes["tree"], nodes["node"]
    return spark.createDataFrame(nodes.assign(feature=feature[at], thr=cut[at])[["tree", "node", "feature", "thr", "p"]], NODE_SCHEMA)


def predict_pooled(nodes: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with column ``name``: the mean leaf probability of feature array ``x`` over all trees."""
    table = nodes.toPandas()  # trees times nodes, bounded by the settings
    arrays = rows.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("tree", "node", "feature", "thr", "p")])

    @F.pandas_udf("double")
    def mean_leaf(x: pd.Series) -> pd.Series:
        if x.empty:
            return pd.Series([], dtype=float)
        return pd.Series(np.concatenate([leaves.mean(axis=1) for _, leaves in leaf_values(*arrays.value, np.stack(x.to_numpy()).astype(float))]))

    return rows.withColumn(name, mean_leaf("x"))
