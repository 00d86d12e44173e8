"""Mutual information against a brute-force nearest-neighbour estimator."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import selection as sel
from candlewick.plans import training_jobs as tj
from candlewick.plans.bar_jobs import trainable_of

EULER = 0.57721566490153286061


def digamma_int(n: np.ndarray) -> np.ndarray:
    top = int(n.max())
    harmonic = np.concatenate([[0.0], np.cumsum(1.0 / np.arange(1, top + 1))])
    return harmonic[n.astype(int) - 1] - EULER


def brute_mi(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    """Every pair compared: distance to the k-th same-label row, count of rows strictly closer."""
    labels, counts = np.unique(y, return_counts=True)
    keep = np.isin(y, labels[counts > 1])
    x, y = x[keep], y[keep]
    n = len(x)
    ny = np.array([np.sum(y == v) for v in y])
    ks = np.minimum(k, ny - 1)
    m = np.empty(n)
    for i in range(n):
        same = np.abs(x[(y == y[i])] - x[i])
        same.sort()
        d = same[ks[i]]  # same[0] is the row itself
        m[i] = np.sum(np.abs(x - x[i]) < d)
    return max(0.0, float(digamma_int(np.array([n]))[0] + digamma_int(ks).mean() - digamma_int(ny).mean() - digamma_int(m).mean()))


@pytest.fixture(scope="module")
def long_rows(spark, sf01):
    trainable = trainable_of(spark, sf01).filter(F.col("symbol") == "TUNDR/USDC")
    long = sel.with_jitter(sel.unpivot_features(trainable, ["symbol", "timeframe"], ["close", "volume", "rsi_14", "hl_ratio"]), ["symbol", "timeframe"])
    return long.cache()


def test_matches_brute_force_on_untied_values(spark, long_rows):
    got = {r.feature: r.score for r in sel.mutual_information_long(long_rows, ["symbol", "timeframe"]).collect()}
    pdf = long_rows.toPandas()
    for feature, part in pdf.groupby("feature"):
        assert len(np.unique(part.x)) == len(part), "jitter must leave no ties"
        want = brute_mi(part.x.to_numpy(), part.label.to_numpy())
        assert got[feature] == pytest.approx(want, rel=1e-9, abs=1e-12), feature


def test_jitter_changes_scores_within_tolerance(spark, long_rows):
    got = {r.feature: r.score for r in sel.mutual_information_long(long_rows, ["symbol", "timeframe"]).collect()}
    pdf = long_rows.toPandas()
    for feature, part in pdf.groupby("feature"):
        untied = np.round(part.x.to_numpy(), 6)
        if len(np.unique(untied)) < len(untied):
            continue
        want = brute_mi(untied, part.label.to_numpy())
        assert abs(got[feature] - want) <= max(0.002, 0.05 * want), feature


def test_planted_signal_scores_highest(spark):
    rng = np.random.default_rng(7)
    n = 800
    f0 = rng.normal(size=n)
    noise = rng.normal(size=(n, 3))
    label = (f0 + 0.3 * rng.normal(size=n) > 0.8).astype(int)
    # Made-up feature table for the test: f0 drives the label, the others are noise.
    rows = [("S/T", "1h", i, int(label[i]), float(f0[i]), *map(float, noise[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, timeframe string, open_time long, label int, f0 double, f1 double, f2 double, f3 double")
    scores = {r.feature: r.score for r in sel.mutual_information(df, ["symbol", "timeframe"], ["f0", "f1", "f2", "f3"]).collect()}
    assert max(scores, key=scores.get) == "f0"
    assert scores["f0"] > 0.1
    assert all(scores[f] < 0.03 for f in ("f1", "f2", "f3"))


def test_selection_is_top_twenty_of_ranking(spark, sf01):
    ranked = tj.feature_mutual_information(spark, sf01).toPandas()
    chosen = tj.select_top_features(spark, sf01).toPandas()
    for (sym, tf), part in ranked.groupby(["symbol", "timeframe"]):
        assert sorted(part["rank"]) == list(range(1, 24))
        top = part.sort_values("rank").head(20).feature.tolist()
        got = chosen[(chosen.symbol == sym) & (chosen.timeframe == tf)].sort_values("rank").feature.tolist()
        assert got == top


def test_rows_are_not_copied_for_each_feature(spark, sf01):
    scores = tj.feature_scores(trainable_of(spark, sf01))
    assert "Generate" not in scores._jdf.queryExecution().optimizedPlan().toString()
