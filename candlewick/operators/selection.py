"""Mutual information between each candidate feature and the label, and top-k selection.

The estimator is the nearest-neighbour one for a continuous feature and a
discrete label (Ross 2014, *Mutual Information between Discrete and
Continuous Data Sets*, PLoS ONE 9(2)), with ``k = 3``:

    MI = max(0, psi(N) + mean psi(k_i) - mean psi(N_y(i)) - mean psi(m_i))

where ``N_y`` counts rows of the row's label, ``k_i = min(k, N_y - 1)``,
``d_i`` is the distance to the ``k_i``-th nearest row of the same label and
``m_i`` counts all rows closer than ``d_i`` (the row itself included).
Labels with a single row are left out.

In one dimension no pairwise comparison is needed: the ``k``-th nearest
same-label row is among the ``k`` previous and ``k`` next rows of that label in
value order, and ``m_i`` is a difference of two places in the value order of all
rows.

A group is one series (and fold).  Its rows go to one task, which sorts one
feature after the other; Spark spreads the groups over the cluster.  Ties are
broken by a tiny deterministic jitter derived from a hash of the row, as common
implementations of this estimator break them with small random noise.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import CANDIDATE_FEATURES
from candlewick.functions.hashing import hash_long

N_NEIGHBORS = 3
TOP_FEATURES = 20
JITTER = 1e-10


def unpivot_features(df: DataFrame, group: Sequence[str], features: Sequence[str], row_id: str = "open_time") -> DataFrame:
    """Long form ``(group..., row_id, feature, x, label)``, one row per feature value, dealt out by group and feature."""
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]))
    return df.select(*group, row_id, "label", stacked.alias("__f")).select(*group, row_id, "label", "__f.feature", "__f.x").repartition(*group, "feature")


def with_jitter(long: DataFrame, group: Sequence[str], row_id: str = "open_time") -> DataFrame:
    """Add ``1e-10 * max(std, mean |x|) * u`` with ``u`` in [-1, 1) from a hash of the row."""
    keys = [*group, "feature"]
    w = Window.partitionBy(*keys)
    scale = F.greatest(F.coalesce(F.stddev_pop("x").over(w), F.lit(0.0)), F.avg(F.abs("x")).over(w))
    u = (F.pmod(F.xxhash64(*group, "feature", row_id), F.lit(1 << 30)).cast("double") / F.lit(float(1 << 29))) - F.lit(1.0)
    return long.withColumn("x", F.col("x") + F.lit(JITTER) * scale * u)


def nearest_information(x: np.ndarray, label: np.ndarray, n_neighbors: int = N_NEIGHBORS) -> float:
    """MI in nats of the values ``x`` of one feature with ``label``; nan if no label has two rows."""
    labels, at, sizes = np.unique(label, return_inverse=True, return_counts=True)
    x, at = x[sizes[at] > 1], at[sizes[at] > 1]
    if not len(x):
        return np.nan
    order = np.argsort(x, kind="stable")
    x, at = x[order], at[order]
    near, psi_k, psi_ny = np.empty(len(x)), 0.0, 0.0
    psi = digamma_table(len(x))
    for one in np.nonzero(sizes > 1)[0]:
        own = np.nonzero(at == one)[0]
        v, n = x[own], len(own)
        k = min(n_neighbors, n - 1)
        # Nearest first; of two equally near rows the lower one.
        padded = np.concatenate([np.full(n_neighbors, np.nan), v, np.full(n_neighbors, np.nan)])
        shifts = [s for j in range(1, n_neighbors + 1) for s in (-j, j)]
        shifts = sorted(shifts, key=lambda s: s > 0)
        others = np.stack([padded[n_neighbors + s : n_neighbors + s + n] for s in shifts])
        kth = np.argsort(np.abs(others - v), axis=0, kind="stable")[k - 1]
        other = others[kth, np.arange(n)]
        d, below = np.abs(other - v), kth < n_neighbors
        # On the neighbour's side its own value bounds the rows that are closer, so rounding never counts it.
        low, high = np.where(below, other, v - d), np.where(below, v + d, other)
        closer = np.searchsorted(x, high, side="left") - np.searchsorted(x, low, side="right")
        near[own] = psi[np.maximum(closer, 1)]
        psi_k, psi_ny = psi_k + n * psi[k], psi_ny + n * psi[n]
    return max(0.0, float(psi[len(x)] + (psi_k - psi_ny) / len(x) - near.mean()))


def digamma_table(n: int) -> np.ndarray:
    """Digamma of 0 (unused), 1, ..., n."""
    return np.concatenate([[np.nan, 0.0], np.cumsum(1.0 / np.arange(1, n))]) - np.euler_gamma


def mutual_information(
    df: DataFrame,
    group: Sequence[str],
    features: Sequence[str] = CANDIDATE_FEATURES,
    n_neighbors: int = N_NEIGHBORS,
    row_id: str = "open_time",
    jitter: bool = True,
) -> DataFrame:
    """MI in nats of every feature with ``label``, per group: ``(group..., feature, score)``.

    A row is shuffled once, whatever the number of features.  The noise is that of ``with_jitter``.
    """
    group, features = list(group), list(features)
    kind = df.schema[row_id].dataType.typeName()
    number = F.unix_micros(row_id) if kind == "timestamp" else F.col(row_id).cast("bigint")
    rows = df.select(
        *group, number.alias("__id"), "label", *[F.col(f).cast("double").alias(f"__x{i}") for i, f in enumerate(features)],
        F.array(*[F.xxhash64(*group, F.lit(f)) for f in features]).alias("__noise"),
    )

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        ids, label, noise, scores = rows["__id"].to_numpy(), rows["label"].to_numpy(), rows["__noise"].iloc[0], []
        for i in range(len(features)):
            x = rows[f"__x{i}"].to_numpy(float)
            known = ~np.isnan(x)
            if jitter and known.any():
                u = (hash_long(ids, noise[i]) & ((1 << 30) - 1)) / float(1 << 29) - 1.0
                x = x + JITTER * max(x[known].std(), np.abs(x[known]).mean()) * u
            scores.append(nearest_information(x[known], label[known], n_neighbors))
        found = pd.DataFrame({"feature": features, "score": scores}).dropna()
        return found.assign(**{name: rows[name].iloc[0] for name in group})[[*group, "feature", "score"]]

    return rows.groupBy(*group).applyInPandas(score, _score_schema(df, group))


def _score_schema(df: DataFrame, group: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*group).schema) + ", feature string, score double"


def mutual_information_long(
    long: DataFrame, group: Sequence[str], n_neighbors: int = N_NEIGHBORS, row_id: str = "open_time"
) -> DataFrame:
    """MI per ``(group..., feature)`` of a long table ``(group..., row_id, feature, x, label)``."""
    group = list(group)

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        value = nearest_information(rows["x"].to_numpy(float), rows["label"].to_numpy(), n_neighbors)
        return rows[[*group, "feature"]].head(1).assign(score=value).dropna(subset=["score"])

    rows = long.filter(F.col("x").isNotNull()).select(*group, "feature", "x", "label")
    return rows.groupBy(*group, "feature").applyInPandas(score, _score_schema(long, group))


def rank_features(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rank 1.. by score descending, then feature name."""
    w = Window.partitionBy(*group).orderBy(F.col("score").desc(), F.col("feature").asc())
    return scores.withColumn("rank", F.row_number().over(w))


def top_features(scores: DataFrame, group: Sequence[str], k: int = TOP_FEATURES) -> DataFrame:
    """The ``k`` best features per group (a top-k report), ``(group..., rank, feature, score)``."""
    group = list(group)
    return rank_features(scores, group).filter(F.col("rank") <= k).select(*group, "rank", "feature", "score")
