"""A small ensemble of real bars: what the reports say must follow from its rows, and saved models must score without training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators.boosting import BoostParams
from candlewick.operators.forest import TreeParams, bag_counts
from candlewick.operators.labelling import labelled_from_bars
from candlewick.plans import history_length, model_jobs, models
from candlewick.sources.bar_feed import clean_bars, latest_n_bars

FOLD = ["symbol", "timeframe", "fold"]


@pytest.fixture(scope="module")
def small():
    """Few trees, as only the rules around them are tested."""
    with pytest.MonkeyPatch.context() as m:
        m.setattr(models, "RANDOM_FOREST", TreeParams(**{**vars(models.RANDOM_FOREST), "n_trees": 8}))
        m.setattr(models, "EXTRA_TREES", TreeParams(**{**vars(models.EXTRA_TREES), "n_trees": 8}))
        m.setattr(models, "GRADIENT_BOOST", BoostParams(n_stages=8))
        yield m


@pytest.fixture(scope="module")
def tables(spark, sf01, tmp_path_factory):
    """The feed of two series, under a folder of its own so that no other models are reused."""
    folder = str(tmp_path_factory.mktemp("tables"))
    feed = spark.read.parquet(f"{sf01}/bar_feed.parquet").where("timeframe = '1h' AND symbol IN ('TUNDR/USDC', 'MELIX/USDT')")
    feed.write.parquet(f"{folder}/bar_feed.parquet")
    return folder


@pytest.fixture(scope="module")
def ensemble(spark, tables, small):
    return models.ensemble_of(spark, tables)


def auc(p, y):
    high, low = p[y == 1], p[y == 0]
    return ((high[:, None] > low).mean() + (high[:, None] == low).mean() / 2) if len(high) and len(low) else 0.5


def test_walk_forward_reports_follow_from_the_scored_rows(spark, tables, ensemble, tmp_path):
    folds = model_jobs.walk_forward_validate(spark, tables, output=str(tmp_path / "scores")).toPandas()
    rows = spark.read.parquet(str(tmp_path / "scores")).toPandas()
    blend = 0.4 * rows["p_random_forest"] + 0.35 * rows["p_extra_trees"] + 0.25 * rows["p_gradient_boost"]
    assert rows["p"].to_numpy() == pytest.approx(blend.to_numpy())
    for r in folds.itertuples():
        part = rows[(rows["symbol"] == r.symbol) & (rows["fold"] == r.fold)]
        p, y = part["p"].to_numpy(), part["label"].to_numpy()
        best = (0.0, 0.5)
        for t in (k / 100 for k in range(35, 66)):
            signal, errors = p > t, ((p > t) != y).sum()
            if 0 < signal.sum() < len(p) and errors:
                score = 1 - errors / len(p) - 0.0012 * len(p) / errors - 0.2 * abs(signal.mean() - 0.5)
                best = max(best, (score, t), key=lambda b: (round(b[0], 12), -b[1]))
        assert r.n_val == len(part) and r.threshold == pytest.approx(best[1])
        assert r.accuracy == pytest.approx(((p > r.threshold) == y).mean()) and r.adjusted_accuracy == pytest.approx(r.accuracy - 0.0012)
        assert r.auc == pytest.approx(auc(p, y))
    for r in model_jobs.fold_summary_of(spark.createDataFrame(folds)).collect():
        own = folds[folds["symbol"] == r.symbol].sort_values("fold")
        assert len(own) == 5 and r.saved_threshold == own["threshold"].iloc[-1]
        assert (r.mean_adjusted_accuracy, r.mean_auc) == pytest.approx((own["adjusted_accuracy"].mean(), own["auc"].mean()))


def test_tree_reports_equal_plain_sums(spark, tables, ensemble):
    nodes, groups = ensemble.random_forest.toPandas(), ensemble.groups.toPandas().set_index("gid")
    names = {r.symbol: r.names for r in ensemble.layout.collect()}
    found = model_jobs.feature_importance(spark, tables).toPandas().set_index(FOLD)
    for gid, part in nodes.groupby("gid"):
        gains = part.dropna(subset=["feature"]).groupby("feature")["gain"].sum()
        key = tuple(groups.loc[gid, FOLD])
        share = {name: gains.get(i, 0) / gains.sum() for i, name in enumerate(names[key[0]])}
        expected = sorted(share.items(), key=lambda s: (-s[1], s[0]))[:10]
        rows = found.loc[[key]].sort_values("rank")
        assert list(rows["feature"]) == [n for n, _ in expected] and rows["importance"].to_numpy() == pytest.approx([v for _, v in expected])

    train = ensemble.train.toPandas()
    judged = model_jobs.forest_oob_accuracy(spark, tables).toPandas().set_index(FOLD)
    loss = model_jobs.boosting_holdout_loss(spark, tables).toPandas().set_index(FOLD)
    assert len(judged) == len(loss) == len(groups) and (loss["holdout_loss"] > 0).all()
    gid = groups.index[0]
    rows = train[train["gid"] == gid].sort_values("rid")
    x, tree_nodes = np.stack(rows["x"]), {k: v.set_index("node") for k, v in nodes[nodes["gid"] == gid].groupby("tree")}
    right = total = 0
    out = np.stack([bag_counts(models.RANDOM_FOREST, int(gid), t, len(rows)) == 0 for t in range(8)])
    for i, y in enumerate(rows["y"]):
        votes = []
        for t in np.nonzero(out[:, i])[0]:
            node = 1
            while tree_nodes[t].loc[node, "feature"] is not None and not np.isnan(tree_nodes[t].loc[node, "thr"]):
                node = 2 * node + (x[i, int(tree_nodes[t].loc[node, "feature"])] > tree_nodes[t].loc[node, "thr"])
            votes.append(tree_nodes[t].loc[node, "p"])
        if votes:
            total, right = total + 1, right + ((np.mean(votes) > 0.5) == (y == 1))
    row = judged.loc[tuple(groups.loc[gid, FOLD])]
    assert row["n_oob"] == total and row["oob_accuracy"] == pytest.approx(right / total)

    votes = model_jobs.forest_oob_votes(spark, tables).toPandas()
    assert len(votes) == len(train) and (votes["p_oob"].isna() == (votes["n_votes"] == 0)).all()
    own = votes.set_index(FOLD).loc[[tuple(groups.loc[gid, FOLD])]].sort_values("open_time")
    assert own["n_votes"].tolist() == out.sum(axis=0).tolist()
    voted = own[own["n_votes"] > 0]
    assert len(voted) == total and ((voted["p_oob"] > 0.5) == voted["label"]).sum() == right


def test_jobs_fit_only_the_models_and_folds_they_need(spark, tables, ensemble, tmp_path):
    bars = clean_bars(spark.read.parquet(f"{tables}/bar_feed.parquet"))
    root = str(tmp_path / "store")
    held_out = models.fit_ensemble(bars, root, models=["extra_trees"], folds=[4, 5])
    assert held_out.random_forest is None and held_out.gradient_boost is None
    assert {r.fold for r in held_out.groups.collect()} == {4, 5}
    assert not [p.name for p in (tmp_path / "store").rglob("*") if p.name.startswith(("random_forest", "gradient_boost", "extra_trees-0"))]

    # Fitted at different times, the trees are those of one fit, each once.
    both = models.fit_ensemble(bars, root, models=["extra_trees"], folds=[0, 5])
    order = ["gid", "tree", "node"]
    expected = ensemble.extra_trees.join(both.groups, "gid", "left_semi").toPandas().sort_values(order).reset_index(drop=True)
    assert both.extra_trees.toPandas().sort_values(order).reset_index(drop=True).equals(expected) and len(expected)


def test_folds_share_one_copy_of_the_training_rows(spark, ensemble):
    stored = spark.read.parquet(f"{ensemble.root}/rows")
    labelled = spark.read.parquet(f"{ensemble.root}/labelled")
    assert stored.count() == labelled.count() < ensemble.train.count()
    sizes = {r.fold: r["count"] for r in ensemble.train.where("symbol = 'TUNDR/USDC'").groupBy("fold").count().collect()}
    n = stored.where("symbol = 'TUNDR/USDC'").count()
    assert sizes == {0: n} | {k: n - (6 - k) * (n // 6) for k in range(1, 6)}


def test_saved_models_score_new_bars_without_training(spark, tables, small, tmp_path, monkeypatch):
    runs = str(tmp_path / "runs")
    config = {r.symbol: r for r in model_jobs.training_run(spark, tables, runs, most_bars=900).collect()}
    assert set(config) == {"TUNDR/USDC", "MELIX/USDT"} and all(r.n_samples < 900 and r.n_features == 20 and len(r.fold_aucs) == 5 for r in config.values())
    assert all(r.reload_matches for r in model_jobs.refit_and_save(spark, tables).collect())

    feed = spark.read.parquet(f"{tables}/bar_feed.parquet")
    later = feed.withColumn("close", F.col("close") * 1.001).withColumn("ingest_seq", F.col("ingest_seq") + 10**9)
    feed.unionByName(later).write.parquet(str(tmp_path / "later" / "bar_feed.parquet"))

    def fit(*_):
        raise AssertionError("scoring must not train")

    monkeypatch.setattr(models, "fit_ensemble", fit)
    scores = model_jobs.score_with_saved_models(spark, str(tmp_path / "later"), runs).toPandas()
    assert scores["p"].between(0, 1).all() and scores["confidence"].to_numpy() == pytest.approx(abs(scores["p"] - 0.5).to_numpy())
    limits = scores["symbol"].map(lambda s: config[s].optimal_threshold)
    assert (scores["signal"] == (scores["p"] > limits)).all()
    latest = model_jobs.latest_signals(spark, str(tmp_path / "later"), runs).toPandas()
    assert sorted(latest["symbol"]) == sorted(config) and (latest["open_time"] >= latest["symbol"].map(scores.groupby("symbol")["open_time"].max())).all()


def test_history_lengths_share_their_later_bars(spark, tables, small):
    report = history_length.history_length_comparison(spark, tables, lengths=(9000, 5000, 600, 250)).toPandas()
    bars = clean_bars(spark.read.parquet(f"{tables}/bar_feed.parquet")).persist()
    for symbol, part in report.groupby("symbol"):
        own = bars.where(F.col("symbol") == symbol)
        labelled = sorted(r["open_time"] for r in labelled_from_bars(own).select("open_time").collect())
        n_val = len(labelled) // 6
        earlier = own.where(F.col("open_time") < F.lit(labelled[-n_val]))
        n = earlier.count()
        assert (part["n_val"] == n_val).all()
        assert sorted(part["max_bars"]) == [b for a, b in ((0, 250), (250, 600), (600, 5000), (5000, 9000)) if a < n]
        for r in part.itertuples():
            assert r.n_train == labelled_from_bars(latest_n_bars(earlier, r.max_bars)).count()
    assert report["accuracy"].between(0, 1).all() and report["auc"].between(0, 1).all() and report["symbol"].nunique() == 2


def test_stored_forests_hold_only_what_is_read(ensemble):
    for nodes in (ensemble.random_forest, ensemble.extra_trees):
        assert "weight" not in nodes.columns
        assert nodes.where("(feature IS NULL) = (p IS NULL)").isEmpty()


def test_out_of_bag_votes_copy_no_row_for_its_folds(spark, tables, ensemble):
    for job in (model_jobs.forest_oob_accuracy, model_jobs.forest_oob_votes):
        plan = job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        assert "explode" not in plan and plan.count("block") > 0
