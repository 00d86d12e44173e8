"""Tree ensembles on planted signals: they must find the signal, ignore noise and be deterministic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import boosting as bo
from candlewick.operators import design as de
from candlewick.operators import evaluation as ev
from candlewick.operators import forest as fr
from candlewick.plans import models as md


def _rows(spark, signal: bool, n: int = 1200, seed: int = 5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 20))
    y = (x[:, 0] + 0.5 * rng.normal(size=n) > 1.0) if signal else (rng.random(n) < 0.2)
    # Made-up design rows for the test: feature 0 drives the label when ``signal``.
    rows = [(1, i, float(y[i]), 1.0, [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, rid long, y double, w double, x array<double>")
    df = de.with_bins(de.with_group_id(df, ["g"]), ["gid"], "rid").withColumn("label", F.col("y").cast("int"))
    train = df.filter(F.col("rid") < int(n * 0.75)).checkpoint(eager=True)
    val = df.filter(F.col("rid") >= int(n * 0.75)).checkpoint(eager=True)
    return train, val


def _auc(pred, val):
    scored = pred.join(val.select("gid", "rid", "label"), ["gid", "rid"])
    return ev.exact_auc(scored, ["gid"]).first().auc


@pytest.fixture(scope="module")
def planted(spark):
    return _rows(spark, signal=True)


@pytest.fixture(scope="module")
def noise(spark):
    return _rows(spark, signal=False, seed=9)


@pytest.mark.parametrize("params", [md.RANDOM_FOREST, md.EXTRA_TREES], ids=["random_forest", "extra_trees"])
def test_bagged_trees_find_planted_signal(spark, planted, noise, params):
    train, val = planted
    model = fr.fit_bagged_trees(train, params)
    assert _auc(fr.predict(model, val), val) > 0.8
    ntrain, nval = noise
    nmodel = fr.fit_bagged_trees(ntrain, params)
    assert 0.35 < _auc(fr.predict(nmodel, nval), nval) < 0.65


def test_boosting_finds_planted_signal(spark, planted, noise):
    train, val = planted
    nodes = bo.fit_boosting(train, md.GRADIENT_BOOST)
    assert _auc(bo.predict(nodes, val, md.GRADIENT_BOOST), val) > 0.8
    ntrain, nval = noise
    nnodes = bo.fit_boosting(ntrain, md.GRADIENT_BOOST)
    assert 0.35 < _auc(bo.predict(nnodes, nval, md.GRADIENT_BOOST), nval) < 0.65


def test_forest_importances_sum_to_one_and_rank_signal_first(spark, planted):
    train, _ = planted
    small = fr.TreeParams(n_trees=30, max_depth=8, min_leaf=20, min_split=50, n_candidates=4, seed=42)
    imp = fr.importances(fr.fit_bagged_trees(train, small)).toPandas()
    assert imp.importance.sum() == pytest.approx(1.0)
    assert imp.sort_values("importance").iloc[-1].feature == 0


def test_forest_does_not_depend_on_partitioning(spark, planted):
    train, _ = planted
    small = fr.TreeParams(n_trees=10, max_depth=4, min_leaf=20, min_split=50, n_candidates=4, seed=42, rule="random")
    a = fr.fit_bagged_trees(train, small).toPandas().sort_values(["tree", "node"]).reset_index(drop=True)
    b = fr.fit_bagged_trees(train.repartition(7), small).toPandas().sort_values(["tree", "node"]).reset_index(drop=True)
    assert a[["tree", "node", "feature"]].equals(b[["tree", "node", "feature"]])
    assert np.allclose(a.thr.fillna(0), b.thr.fillna(0)) and np.allclose(a.p, b.p)


@pytest.mark.parametrize("in_order", [False, True])
def test_random_cuts_sum_the_rows_on_the_left_of_each_node(in_order):
    rng = np.random.default_rng(3)
    x, w = rng.normal(size=(3, 50)), rng.random(90)
    wy, row = w * (rng.random(90) < 0.3), rng.integers(0, 50, 90)
    feature, size, place = np.array([2, 0, 1]), np.array([40, 1, 49]), np.array([0.3, 0.5, 0.9])
    lw, ly, ln, cut = fr._random_cuts(feature * 50, size, row, w, wy, x.ravel(), place, in_order)
    start = 0
    for k, n in enumerate(size):
        own = slice(start, start + n)
        values, start = x[feature[k], row[own]], start + n
        assert cut[k, 0] == pytest.approx(values.min() + place[k] * (values.max() - values.min()))
        left = values <= cut[k, 0]
        assert [lw[k, 0], ly[k, 0], ln[k, 0]] == pytest.approx([w[own][left].sum(), wy[own][left].sum(), left.sum()])


def test_out_of_bag_rows_were_left_out(spark, planted):
    train, _ = planted
    small = fr.TreeParams(n_trees=15, max_depth=4, min_leaf=20, min_split=50, n_candidates=4, seed=42)
    model = fr.fit_bagged_trees(train, small)
    oob = fr.out_of_bag(model, train, small).toPandas()
    # Each row is out of bag for about e^-1 of the trees.
    assert oob.n_trees.mean() == pytest.approx(15 * np.exp(-1), rel=0.15)
