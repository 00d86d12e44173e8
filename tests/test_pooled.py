"""Trees grown across partitions, and the ensemble pooled over all symbols."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import pooled_trees
from candlewick.operators.forest import TreeParams
from candlewick.plans import pooled
from candlewick.plans.bar_jobs import labelled_of

PARAMS = TreeParams(n_trees=6, max_depth=4, min_leaf=15, min_split=40, n_candidates=2, seed=9, rule="random", bootstrap=False)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 4))
    y = (x[:, 1] + 0.3 * rng.normal(size=3000) > 0.8).astype(float)
    data = [(i, v.tolist(), float(t), 3.0 if t else 1.0) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "row_id long, x array<double>, y double, w double").repartition(7).checkpoint()


def test_nodes_hold_the_rows_that_reach_them(rows):
    nodes = pooled_trees.fit_pooled_extra_trees(rows, PARAMS).toPandas()
    frame = rows.toPandas()
    x, y, w = np.stack(frame["x"]), frame["y"].to_numpy(), frame["w"].to_numpy()
    assert set(nodes["tree"]) == set(range(6)) and nodes["node"].max() < 32
    for tree, part in nodes.groupby("tree"):
        reached = {1: np.ones(len(x), bool)}
        for r in part.sort_values("node").itertuples():
            here = reached[r.node]
            assert here.sum() >= 15 and r.p == pytest.approx((w * y)[here].sum() / w[here].sum())
            if r.feature >= 0:
                assert here.sum() >= 40
                left = x[:, r.feature] <= r.thr
                reached[2 * r.node], reached[2 * r.node + 1] = here & left, here & ~left
        assert len(reached) == len(part)


def test_bootstrapped_trees_learn_a_signal_and_repeat(rows):
    params = TreeParams(**{**vars(PARAMS), "bootstrap": True, "n_trees": 20})
    nodes = pooled_trees.fit_pooled_extra_trees(rows, params)
    again = pooled_trees.fit_pooled_extra_trees(rows.repartition(3), params)
    assert nodes.exceptAll(again.select(nodes.columns)).count() < nodes.count() / 10  # sums may differ by rounding
    scored = pooled_trees.predict_pooled(nodes, rows, "p").toPandas()
    high, low = scored.loc[scored["y"] == 1, "p"], scored.loc[scored["y"] == 0, "p"]
    assert (high.to_numpy()[:, None] > low.to_numpy()).mean() > 0.9
    counts = pooled_trees.draws(np.arange(20_000), 3, 1)
    assert counts.mean(axis=0) == pytest.approx([1, 1, 1], abs=0.04) and counts.var(axis=0) == pytest.approx([1, 1, 1], abs=0.06)


def test_holdout_starts_at_the_last_sixth(spark):
    start = dt.datetime(2025, 1, 1)
    for hours in ([0, 1, 2, 3, 4], [0] * 9, [5, 5, 5, 90, 90, 7, 7, 7, 91, 30, 30, 90], list(range(100))):
        times = sorted(start + dt.timedelta(hours=h) for h in hours)
        n = len(times)
        expected = times[n - n // 6] if n // 6 else None
        assert pooled.holdout_start(spark.createDataFrame([(t,) for t in times], "open_time timestamp")) == expected


def test_pooled_models_are_saved_and_score_any_symbol(spark, sf01, tmp_path, monkeypatch):
    forest, boost = pooled.random_forest, pooled.gradient_boost
    monkeypatch.setattr(pooled, "random_forest", lambda: forest().setNumTrees(10))
    monkeypatch.setattr(pooled, "gradient_boost", lambda: boost().setMaxIter(5))
    monkeypatch.setattr(pooled, "EXTRA_TREES", TreeParams(**{**vars(pooled.EXTRA_TREES), "n_trees": 10}))
    report = pooled.pooled_ensemble(spark, sf01, output=str(tmp_path / "pool")).toPandas()
    rows = labelled_of(spark, sf01).where("timeframe = '1h'").select("symbol", "open_time").toPandas()
    cut = rows["open_time"].sort_values().iloc[len(rows) - len(rows) // 6]
    for r in report.itertuples():
        own = rows.loc[rows["symbol"] == r.symbol, "open_time"]
        assert (r.n_train, r.n_val) == ((own < cut).sum(), (own >= cut).sum())
    assert set(report["symbol"]) == set(rows.loc[rows["open_time"] >= cut, "symbol"])
    models = pooled.load_pooled(spark, str(tmp_path / "pool"))
    new = labelled_of(spark, sf01).where("timeframe = '1h'").limit(50).withColumn("symbol", F.lit("NEW/USDT"))
    scored = pooled.score_pooled(models, new).toPandas()
    blend = 0.4 * scored["p_random_forest"] + 0.35 * scored["p_extra_trees"] + 0.25 * scored["p_gradient_boost"]
    assert len(scored) == 50 and scored["p"].to_numpy() == pytest.approx(blend.to_numpy()) and scored["p"].between(0, 1).all()
