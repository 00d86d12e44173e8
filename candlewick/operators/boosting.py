"""Gradient-boosted trees for log-loss, one boosting run per (series, fold) group.

Boosting is a chain of 150 dependent stages, each a depth-3 tree on the
residuals of the previous ones.  Driving every stage as separate Spark jobs
costs several jobs of scheduling per stage, far more than the work itself
for groups of a few thousand rows.  So Spark groups the training rows by
``gid`` (``applyInPandas``) and each task boosts one group with NumPy
histograms.  A group is one series' training rows, at most one per bar, so one
task holds it; Spark spreads the groups over the cluster.  Rows pooled over many
series need the models of ``plans.pooled``.

The fitting subsample of each stage is decided by Spark's hash of
(seed, stage, gid, row), so the same rows can be found again later (the
held-out rows of the last stage).  Splits use the same quantile bins as the
forests; each split maximises Friedman's improvement
``wl * wr / (wl + wr) * (mean_l - mean_r)^2`` of the weighted residuals and
each leaf takes the Newton step ``sum w r / sum w p (1 - p)``.

The model is a node table ``(gid, stage, level, node, feature, thr, value)``;
stage -1 holds the initial log-odds.  Scoring packs the trees of a group into
arrays and sends its rows through all of them at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.hashing import hash_long
from candlewick.operators.forest import U_RANGE, leaf_values, uniform

NODE_SCHEMA = "gid bigint, stage int, level int, node bigint, feature int, thr double, value double"


@dataclass(frozen=True)
class BoostParams:
    n_stages: int = 150
    max_depth: int = 3
    learning_rate: float = 0.05
    subsample: float = 0.8
    min_leaf: int = 20
    min_split: int = 50
    seed: int = 44
    n_bins: int = 32


def in_sample(params: BoostParams, stage: int | Column) -> Column:
    """Whether a row is in the fitting subsample of ``stage``."""
    s = F.lit(stage) if isinstance(stage, int) else stage
    return uniform(params.seed, s, "gid", "rid") < F.lit(params.subsample)


def _best_splits(bins, node_idx, n_nodes, ws, wr, params, edges):
    """Best (feature, bin) per node index; returns feature (-1 where none) and threshold."""
    n_bins, n_features = params.n_bins, len(bins)
    sums = np.empty((3, n_features, n_nodes * n_bins))
    base = node_idx * n_bins
    for j in range(n_features):
        key = base + bins[j]
        for total, v in zip(sums, (ws, wr, None)):
            total[j] = np.bincount(key, v, n_nodes * n_bins)
    lw, lr, ln = np.cumsum(sums.reshape(3, n_features, n_nodes, n_bins), axis=3)
    tw, tr, tn = lw[..., -1:], lr[..., -1:], ln[..., -1:]
    rw, rr, rn = tw - lw, tr - lr, tn - ln
    with np.errstate(divide="ignore", invalid="ignore"):
        diff = lr / lw - rr / rw
        gain = lw * rw / tw * diff * diff
    ok = (ln >= params.min_leaf) & (rn >= params.min_leaf) & (tn >= params.min_split) & np.isfinite(gain)
    gain = np.where(ok, gain, 0.0).transpose(1, 0, 2).reshape(n_nodes, -1)
    best = np.argmax(gain, axis=1)
    found = gain[np.arange(n_nodes), best] > 0
    feature, b = best // n_bins, best % n_bins
    return np.where(found, feature, -1), np.where(found, edges[feature, b], np.nan)


def _bin_edges(x: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
    """Upper edge of each bin per feature: rows in bins <= b are exactly those with x <= edge."""
    edges = []
    for j in range(x.shape[1]):
        e = np.full(n_bins, -np.inf)
        np.maximum.at(e, bins[:, j], x[:, j])
        edges.append(np.maximum.accumulate(e))
    return np.array(edges)


def boost(gid: int, x: np.ndarray, b: np.ndarray, y: np.ndarray, w: np.ndarray, rid: np.ndarray, stages: np.ndarray, params: BoostParams) -> pd.DataFrame:
    """The node table of one group; ``rid`` and ``stages`` are the rows' ids and the hashes that decide each stage's sample."""
    edges = _bin_edges(x, b, params.n_bins)
    x, bins = x.T.ravel(), np.ascontiguousarray(b.T)
    # A fold with one label keeps odds that can be computed; its trees find nothing to split.
    prior = float(np.clip(np.sum(w * y) / np.sum(w), 1e-6, 1 - 1e-6))
    f0 = float(np.log(prior / (1.0 - prior)))
    score, every = np.full(len(y), f0), np.arange(len(y))
    none = np.array([-1])
    out = [(none, none, np.array([0]), none, np.array([np.nan]), np.array([f0]))]
    for stage in range(params.n_stages):
        p = 1.0 / (1.0 + np.exp(-score))
        fit = _share(hash_long(rid, stages[stage])) < params.subsample
        ws = np.where(fit, w, 0.0)
        wr = ws * (y - p)
        # Only sampled rows decide; a node is its number and a place among the nodes of its level.
        rows = np.nonzero(fit)[0]
        fit_bins, fit_ws, fit_wr = bins[:, rows], ws[rows], wr[rows]
        node, at = np.array([1]), np.zeros(len(y), np.int64)
        for level in range(params.max_depth):
            feat, thr = _best_splits(fit_bins, at[rows], len(node), fit_ws, fit_wr, params, edges)
            split = np.nonzero(feat >= 0)[0]
            if not len(split):
                break
            out.append((np.full(len(split), stage), np.full(len(split), level), node[split], feat[split], thr[split], np.full(len(split), np.nan)))
            right = x.take((np.maximum(feat, 0) * len(y)).take(at) + every) > np.where(feat >= 0, thr, np.inf).take(at)
            # Nodes that didn't split stay as they are; the others give way to their two children.
            number = np.stack([np.where(feat >= 0, 2 * node, node), np.where(feat >= 0, 2 * node + 1, -1)], axis=1).ravel()
            node, at = number[number >= 0], (np.cumsum(number >= 0) - 1).take(2 * at + right)
        num, den = (np.bincount(at, v, len(node)) for v in (wr, ws * p * (1.0 - p)))
        value = np.where(np.abs(den) < 1e-150, 0.0, num / np.where(den == 0, 1.0, den))
        same = np.full(len(node), -1)
        out.append((same + 1 + stage, same + 1 + params.max_depth, node, same, np.full(len(node), np.nan), value))
        score = score + params.learning_rate * value.take(at)
    frame = pd.DataFrame(dict(zip(("stage", "level", "node", "feature", "thr", "value"), map(np.concatenate, zip(*out)))))
    frame["feature"] = frame["feature"].astype("Int32").where(frame["feature"] >= 0)
    frame.insert(0, "gid", gid)
    return frame


def _share(hashed: np.ndarray) -> np.ndarray:
    """The value in [0, 1) that ``forest.uniform`` makes of a hash."""
    return (hashed & (U_RANGE - 1)) / float(U_RANGE)


def stage_hashes(params: BoostParams) -> Column:
    """Per group ``gid``, what the hash of a row's id starts from in each stage."""
    return F.transform(F.sequence(F.lit(0), F.lit(params.n_stages - 1)), lambda stage: F.xxhash64(F.lit(params.seed), stage, F.col("gid")))


def row_number_of(rid: str, rows: DataFrame) -> Column:
    """``rid`` as the bigint that Spark hashes."""
    return F.unix_micros(rid) if rows.schema[rid].dataType.typeName() == "timestamp" else F.col(rid).cast("bigint")


def fit_boosting(train: DataFrame, params: BoostParams) -> DataFrame:
    """Node table of the boosted model of every group of ``train`` ``(gid, rid, y, w, x, b)``."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        x, b = np.stack(rows["x"].to_numpy()).astype(float), np.stack(rows["b"].to_numpy()).astype(np.int64)
        y, w, rid = rows["y"].to_numpy(float), rows["w"].to_numpy(float), rows["rid"].to_numpy()
        return boost(int(rows["gid"].iloc[0]), x, b, y, w, rid, rows["stages"].iloc[0], params)

    rows = train.select("gid", row_number_of("rid", train).alias("rid"), "y", "w", "x", "b", stage_hashes(params).alias("stages"))
    return rows.groupBy("gid").applyInPandas(run, NODE_SCHEMA)


def boosted_score(nodes: pd.DataFrame, x: np.ndarray, params: BoostParams) -> np.ndarray:
    """Raw score ``f0 + lr * sum of leaf values`` of each row of ``x``, from the node rows of one group."""
    raw = np.full(len(x), nodes.loc[nodes["stage"] == -1, "value"].iloc[0])
    trees = nodes[nodes["stage"] >= 0]
    if len(trees):
        arrays = (trees["stage"], trees["node"], trees["feature"].fillna(-1).astype(int), trees["thr"].fillna(0.0), trees["value"].fillna(0.0))
        for first, leaves in leaf_values(*(a.to_numpy() for a in arrays), x):
            raw[first : first + len(leaves)] += params.learning_rate * leaves.sum(axis=1)
    return raw


def predict_raw(nodes: DataFrame, rows: DataFrame, params: BoostParams) -> DataFrame:
    """Raw score ``f0 + lr * sum of leaf values`` for ``rows`` ``(gid, rid, x)``; groups without a model are left out."""

    def run(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or nodes.empty:
            return rows[["gid", "rid"]].head(0).assign(F=0.0)
        raw = boosted_score(nodes, np.stack(rows["x"].to_numpy()).astype(float), params)
        return pd.DataFrame({"gid": rows["gid"], "rid": rows["rid"], "F": raw})

    kind = rows.schema["rid"].dataType.simpleString()
    return rows.select("gid", "rid", "x").groupBy("gid").cogroup(nodes.groupBy("gid")).applyInPandas(run, f"gid bigint, rid {kind}, F double")


def predict(nodes: DataFrame, rows: DataFrame, params: BoostParams) -> DataFrame:
    raw = predict_raw(nodes, rows, params)
    return raw.select("gid", "rid", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("F")))).alias("p"))
