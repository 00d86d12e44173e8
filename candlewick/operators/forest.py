"""Bagged tree ensembles, grown group by group.

A group is a series and fold, bounded by the history of one series; Spark
spreads the groups over the cluster.  Inside a task the trees of a block grow
together, level by level, on arrays of (tree, row) pairs that stay in the order of
their nodes:

* ``best`` (random forest): class histograms over quantile bins for each node
  and candidate feature, and the cut with the largest Gini decrease;
* ``random`` (extremely randomised trees, Geurts, Ernst and Wehenkel 2006): one
  uniform cut per candidate feature between its ends in the node.

Bootstrap samples are drawn from the seed, group and tree over rows in ``rid``
order, so they can be drawn again to find the rows a tree never saw.  The model
is a node table ``(gid, tree, node, feature, thr, p, gain, weight)``; nodes are
numbered from 1, and the children of k are 2k and 2k + 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

U_RANGE = 1 << 30
TREES_PER_BLOCK = 50
ROWS_PER_PASS = 4096
ROWS_AT_ONCE = 1 << 15
NODE_SCHEMA = "gid bigint, tree int, node bigint, feature int, thr double, p double, gain double, weight double"


@dataclass(frozen=True)
class TreeParams:
    n_trees: int
    max_depth: int
    min_leaf: int
    min_split: int
    n_candidates: int
    seed: int
    rule: str = "best"
    bootstrap: bool = True
    balance_bag: bool = False  # weight rows once more by the class balance of each tree's sample


def uniform(seed: int, *cols) -> Column:
    """A deterministic value in [0, 1) from a hash of ``seed`` and ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(U_RANGE)).cast("double") / F.lit(float(U_RANGE))


def bag_counts(params: TreeParams, gid: int, tree: int, n: int) -> np.ndarray:
    """How often each of ``n`` rows is in the sample of a tree."""
    if not params.bootstrap:
        return np.ones(n, np.int64)
    rng = np.random.default_rng([params.seed, gid % 2**63, tree])
    return np.bincount(rng.integers(0, n, n), minlength=n)


def bag_weights(counts: np.ndarray, y: np.ndarray, w: np.ndarray, balance: bool) -> np.ndarray:
    """Row weights in a tree: count times ``w``, times the balanced weight of the label within the sample."""
    weights = counts * w
    if balance:
        positive = counts[y > 0.5].sum()
        sizes = np.where(y > 0.5, positive, counts.sum() - positive)
        classes = int(0 < positive) + int(positive < counts.sum())
        weights = weights * np.divide(counts.sum(), classes * sizes, out=np.zeros(len(y)), where=sizes > 0)
    return weights


def _gini_mass(w: np.ndarray, wy: np.ndarray) -> np.ndarray:
    return 2.0 * np.divide(wy * (w - wy), w, out=np.zeros_like(w), where=w > 0)


def _bin_middles(x: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per feature and bin, the value halfway between its rows and those of the next filled bin."""
    n_bins = int(b.max()) + 1
    middles = np.full((x.shape[1], n_bins), np.inf)
    for j in range(x.shape[1]):
        low, high = np.full(n_bins + 1, np.inf), np.full(n_bins, -np.inf)
        np.minimum.at(low, b[:, j], x[:, j])
        np.maximum.at(high, b[:, j], x[:, j])
        after = np.minimum.accumulate(low[::-1])[::-1][1:]
        middles[j] = (np.maximum.accumulate(high) + after) / 2
    return middles


def _binned_cuts(start: np.ndarray, base: np.ndarray, size: np.ndarray, row: np.ndarray, w: np.ndarray, wy: np.ndarray, b: np.ndarray, middles: np.ndarray) -> Iterator[np.ndarray]:
    """Weight, positive weight and rows up to every bin, for one feature per node.

    ``start`` is where the feature of each node begins in ``b``, ``size`` the rows of each node.
    """
    key = base + b.take(np.repeat(start, size) + row)
    shape = len(size), middles.shape[1]
    return (np.cumsum(np.bincount(key, v, shape[0] * shape[1]).reshape(shape), axis=1) for v in (w, wy, None))


def _random_cuts(start: np.ndarray, size: np.ndarray, row: np.ndarray, w: np.ndarray, wy: np.ndarray, x: np.ndarray, place: np.ndarray, in_order: bool = False) -> tuple[np.ndarray, ...]:
    """The same up to one cut per node, at ``place`` (0 to 1) between the ends of its feature, and the cuts.

    ``in_order`` adds weights up row by row, which takes longer and may round the last bits otherwise.
    """
    first = np.cumsum(size) - size
    value = x.take(np.repeat(start, size) + row)
    low, high = np.minimum.reduceat(value, first), np.maximum.reduceat(value, first)
    cut = low + place * (high - low)
    left = (value <= np.repeat(cut, size)).astype(float)
    if in_order:
        number = np.repeat(np.arange(len(size)), size)
        return *(np.bincount(number, v, len(size))[:, None] for v in (w * left, wy * left, left)), cut[:, None]
    return *(np.add.reduceat(v, first)[:, None] for v in (w * left, wy * left, left)), cut[:, None]


def _slices(size: np.ndarray) -> Iterator[slice]:
    """Neighbouring nodes with about ``ROWS_AT_ONCE`` rows together, so that they stay in the processor's cache."""
    ends, start = np.cumsum(size), 0
    while start < len(size):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - size[start] + ROWS_AT_ONCE, side="right")))
        yield slice(start, stop)
        start = stop


def _grow_block(gid: int, block: int, x: np.ndarray, b: np.ndarray, middles: np.ndarray, y: np.ndarray, w: np.ndarray, params: TreeParams) -> pd.DataFrame:
    """All trees of one block; ``x`` and ``b`` hold one feature after the other."""
    n_features, n_bins = middles.shape
    tried = min(params.n_candidates, n_features)
    rng = np.random.default_rng([params.seed, gid % 2**63, params.n_trees + block])
    tree = np.arange(block * TREES_PER_BLOCK, min(params.n_trees, (block + 1) * TREES_PER_BLOCK))
    rows, weights = [], []
    for t in tree:
        counts = bag_counts(params, gid, t, len(y))
        rows.append(np.nonzero(counts)[0])
        weights.append(bag_weights(counts, y, w, params.balance_bag)[rows[-1]])

    def is_open(n: np.ndarray, tw: np.ndarray, ty: np.ndarray, level: int) -> np.ndarray:
        return (n >= params.min_split) & (ty > 0) & (ty < tw * (1 - 1e-12)) & (level < params.max_depth)

    # Per node: its tree, number, rows, weight and positive weight; then the rows of the open nodes and their weights.
    node, n, row, ww, out = np.ones(len(tree), np.int64), np.array([len(r) for r in rows]), np.concatenate(rows), np.concatenate(weights), []
    wy, at = ww * y[row], np.repeat(np.arange(len(tree)), n)
    tw, ty = np.bincount(at, ww, len(tree)), np.bincount(at, wy, len(tree))
    open_ = is_open(n, tw, ty, 0)
    row, ww, wy = (v[open_[at]] for v in (row, ww, wy))
    for level in range(params.max_depth + 1):
        size = len(node)
        best, feature, thr = np.full(size, 1e-12), np.full(size, -1), np.full(size, np.nan)
        choices = np.argsort(rng.random((size, n_features)), axis=1)[:, :tried]
        places = rng.random((tried, size)) if params.rule == "random" and open_.any() else None

        def try_cuts(here: np.ndarray, number: np.ndarray | None, m: np.ndarray, r: np.ndarray, v: np.ndarray, vy: np.ndarray, in_order: bool = False) -> np.ndarray:
            """Note the best cut of the nodes ``here``; returns which of them have another that is as good but for rounding."""
            every, tw_here, ty_here = np.arange(len(here)), tw[here, None], ty[here, None]
            whole, second = _gini_mass(tw_here, ty_here), np.zeros(len(here))
            base = number * n_bins if params.rule == "best" else None
            for slot in range(tried):
                chosen = choices[here, slot]
                if params.rule == "best":
                    lw, ly, ln = _binned_cuts(chosen * len(y), base, m, r, v, vy, b, middles)
                    cut = middles[chosen]
                else:
                    lw, ly, ln, cut = _random_cuts(chosen * len(y), m, r, v, vy, x, places[slot, here], in_order)
                gain = whole - _gini_mass(lw, ly) - _gini_mass(tw_here - lw, ty_here - ly)
                gain[(ln < params.min_leaf) | (m[:, None] - ln < params.min_leaf)] = 0
                where = np.argmax(gain, axis=1)
                top = gain[every, where]
                better = top > best[here]
                second = np.maximum(second, np.where(better, best[here], np.abs(top)))
                won = here[better]
                best[won], feature[won], thr[won] = top[better], chosen[better], cut[every, where][better]
            return (second > 0) & (best[here] - second <= 1e-10 * tw[here])

        ids, at, children = np.nonzero(open_)[0], 0, []
        for part in _slices(n[ids]):
            here = ids[part]
            m, own = n[here], slice(at, at + int(n[here].sum()))
            at, r, v, vy = own.stop, row[own], ww[own], wy[own]
            number = np.repeat(np.arange(len(here)), m)
            close = try_cuts(here, number, m, r, v, vy)
            if params.rule == "random" and close.any():
                # Rounding must not decide between equally good cuts, so their sums are taken in one fixed order.
                again, rows_again = here[close], close[number]
                best[again], feature[again], thr[again] = 1e-12, -1, np.nan
                try_cuts(again, None, m[close], r[rows_again], v[rows_again], vy[rows_again], in_order=True)
            # Rows move on to the children that can still be split.
            split = feature[here] >= 0
            child = 2 * number + (x.take(np.repeat(np.maximum(feature[here], 0) * len(y), m) + r) > np.repeat(thr[here], m))
            child_n, child_w, child_wy = (np.bincount(child, of, 2 * len(here)) for of in (None, v, vy))
            exists = np.repeat(split, 2)
            goes_on = exists & is_open(child_n, child_w, child_wy, level + 1)
            place = np.where(goes_on, np.arange(2 * len(here)), 2 * len(here)).astype(np.min_scalar_type(2 * len(here)))  # small integers sort fast
            order = np.argsort(place[child], kind="stable")[: child_n[goes_on].sum()]
            parent = np.repeat(here, 2)[exists]
            side = np.tile([0, 1], len(here))[exists]
            children.append((tree[parent], 2 * node[parent] + side, child_n[exists], child_w[exists], child_wy[exists], goes_on[exists], r[order], v[order], vy[order]))
        out.append(pd.DataFrame({"tree": tree, "node": node, "feature": feature, "thr": thr, "p": ty / tw, "gain": np.where(feature >= 0, best, np.nan), "weight": tw}))
        if not (feature >= 0).any():
            break
        tree, node, n, tw, ty, open_, row, ww, wy = (np.concatenate(c) for c in zip(*children))
    return pd.concat(out, ignore_index=True)


def grow_forest(gid: int, x: np.ndarray, b: np.ndarray, y: np.ndarray, w: np.ndarray, params: TreeParams) -> pd.DataFrame:
    """The node table of one group, from its features, bins, labels and weights in the order of ``rid``."""
    middles, bins = _bin_middles(x, b), b.T.astype(np.min_scalar_type(int(b.max()))).ravel()
    x = x.T.ravel()
    blocks = range((params.n_trees - 1) // TREES_PER_BLOCK + 1)
    nodes = pd.concat([_grow_block(gid, block, x, bins, middles, y, w, params) for block in blocks], ignore_index=True)
    nodes["feature"] = nodes["feature"].astype("Int32").where(nodes["feature"] >= 0)
    nodes.insert(0, "gid", gid)
    return nodes


def fit_bagged_trees(train: DataFrame, params: TreeParams) -> DataFrame:
    """The node table of ``params.n_trees`` trees for every group of ``train`` ``(gid, rid, y, w, x, b)``."""

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rid")
        x, b = np.stack(rows["x"].to_numpy()).astype(float), np.stack(rows["b"].to_numpy()).astype(np.int64)
        return grow_forest(int(rows["gid"].iloc[0]), x, b, rows["y"].to_numpy(float), rows["w"].to_numpy(float), params)

    return train.select("gid", "rid", "y", "w", "x", "b").groupBy("gid").applyInPandas(grow, NODE_SCHEMA)


def leaf_values(tree: np.ndarray, node: np.ndarray, feature: np.ndarray, thr: np.ndarray, value: np.ndarray, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows of ``x`` with the leaf value of each row in each tree, from node rows of one model.

    ``feature`` is -1 in leaves.  Yields the first row of a block and an array
    (rows, trees); memory doesn't grow with the number of rows.
    """
    depth, trees = int(node.max()).bit_length() - 1, int(tree.max()) + 1
    width = 2 << depth
    packed = [np.full((trees, width), fill) for fill in (-1, np.inf, 0.0)]
    for array, values in zip(packed, (feature, np.where(feature < 0, np.inf, thr), value)):
        array[tree, node] = values
    features, cuts, values = packed
    # Leaves hand their value down, so that every row takes the same number of steps.
    for level in range(depth):
        above = slice(1 << level, 2 << level)
        leaf = features[:, above] < 0
        for side in (0, 1):
            below = values[:, (2 << level) + side : 4 << level : 2]
            below[leaf] = values[:, above][leaf]
    features, cuts, values = np.maximum(features, 0).ravel(), cuts.ravel(), values.ravel()
    n_features = x.shape[1]
    for start in range(0, len(x), ROWS_PER_PASS):
        part = np.ascontiguousarray(x[start : start + ROWS_PER_PASS])
        flat, first = part.ravel(), np.arange(len(part)) * n_features
        leaves = np.empty((len(part), trees))
        for t in range(trees):
            at = np.ones(len(part), np.int64)
            own_features, own_cuts = features[t * width : (t + 1) * width], cuts[t * width : (t + 1) * width]
            for _ in range(depth):
                right = flat.take(first + own_features.take(at)) > own_cuts.take(at)
                at += at
                at += right
            leaves[:, t] = values[t * width : (t + 1) * width].take(at)
        yield start, leaves


def forest_probability(nodes: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    """Mean leaf probability of each row of ``x`` over the trees of one group."""
    return np.concatenate([leaves.mean(axis=1) for _, leaves in _forest_leaves(nodes, x)])


def _forest_leaves(nodes: pd.DataFrame, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    feature = nodes["feature"].fillna(-1).to_numpy(np.int64)
    return leaf_values(nodes["tree"].to_numpy(), nodes["node"].to_numpy(), feature, nodes["thr"].fillna(0.0).to_numpy(), nodes["p"].to_numpy(), x)


def predict(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Mean leaf probability over all trees: ``(gid, rid, p)`` for ``rows`` ``(gid, rid, x)``; groups without a model are left out."""

    def run(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or nodes.empty:
            return rows[["gid", "rid"]].head(0).assign(p=0.0)
        return pd.DataFrame({"gid": rows["gid"], "rid": rows["rid"], "p": forest_probability(nodes, np.stack(rows["x"].to_numpy()).astype(float))})

    kind = rows.schema["rid"].dataType.simpleString()
    return rows.select("gid", "rid", "x").groupBy("gid").cogroup(model.groupBy("gid")).applyInPandas(run, f"gid bigint, rid {kind}, p double")


def unseen_votes(gid: int, nodes: pd.DataFrame, x: np.ndarray, params: TreeParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per training row of a group, in the order of ``rid``: how many trees never saw it, their mean probability, and how many exceed one half."""
    n = len(x)
    unseen = np.stack([bag_counts(params, gid, tree, n) == 0 for tree in range(params.n_trees)], axis=1)
    total, positive = np.zeros(n), np.zeros(n, np.int64)
    for start, leaves in _forest_leaves(nodes, x):
        part = unseen[start : start + len(leaves)]
        total[start : start + len(leaves)] = (leaves * part).sum(axis=1)
        positive[start : start + len(leaves)] = ((leaves > 0.5) & part).sum(axis=1)
    votes = unseen.sum(axis=1)
    return votes, total / np.maximum(votes, 1), positive


def out_of_bag(model: DataFrame, train: DataFrame, params: TreeParams) -> DataFrame:
    """``(gid, rid, p, n_trees, n_positive)``: each training row judged by the trees whose sample left it out.

    ``p`` is their mean probability and ``n_positive`` how many exceed one
    half.  Rows that every tree sampled are left out.
    """

    def run(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rid")
        votes, p, positive = unseen_votes(int(rows["gid"].iloc[0]), nodes, np.stack(rows["x"].to_numpy()).astype(float), params)
        frame = pd.DataFrame({"gid": rows["gid"], "rid": rows["rid"], "p": p, "n_trees": votes, "n_positive": positive})
        return frame[votes > 0]

    kind = train.schema["rid"].dataType.simpleString()
    schema = f"gid bigint, rid {kind}, p double, n_trees bigint, n_positive bigint"
    return train.select("gid", "rid", "x").groupBy("gid").cogroup(model.groupBy("gid")).applyInPandas(run, schema)


def importances(model: DataFrame) -> DataFrame:
    """Total weighted impurity decrease per (gid, feature), scaled once so that a group sums to 1."""
    gains = model.where("feature IS NOT NULL").groupBy("gid", "feature").agg(F.sum("gain").alias("g"))
    return gains.select("gid", "feature", (F.col("g") / F.sum("g").over(Window.partitionBy("gid"))).alias("importance"))
