"""The three-model ensemble: training rows, fitting, scoring and a committed model store.

Groups are ``(symbol, timeframe, fold)``: folds 1..5 of the walk-forward
split train on earlier rows and validate on the following block; fold 0 is
the final refit on all rows, validated in-sample.  All series train together in
one grouped job per model, which fits all folds of a series from one copy of its
rows.

Models and their inputs are written to new folders and committed with marker
files created last.  A job only fits the models and folds that it asks for; each
is committed on its own.  The store is named after the bars it was fitted on: a
later job over the same bars reuses what is there, and new or corrected bars lead
to a new fit.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import BAR_VALUES, SERIES_KEYS
from candlewick.functions.columns import blend, confidence
from candlewick.operators import boosting as bo
from candlewick.operators import design as de
from candlewick.operators import folds as fo
from candlewick.operators import forest as fr
from candlewick.operators import labelling as lb
from candlewick.plans.bar_jobs import clean_bars_of
from candlewick.plans.training_jobs import selected_features
from candlewick.session import checkpoint_root
from candlewick.sources.bar_feed import by_series
from candlewick.sources.files import exists, read_file, write_new_file

SERIES = list(SERIES_KEYS)
GROUP = [*SERIES, "fold"]

# Model settings of the ensemble.
RANDOM_FOREST = fr.TreeParams(n_trees=300, max_depth=8, min_leaf=20, min_split=50, n_candidates=4, seed=42, rule="best", balance_bag=True)
EXTRA_TREES = fr.TreeParams(n_trees=200, max_depth=6, min_leaf=15, min_split=40, n_candidates=10, seed=43, rule="random")
GRADIENT_BOOST = bo.BoostParams()
MODELS = ("random_forest", "extra_trees", "gradient_boost")
ALL_FOLDS = tuple(range(fo.N_SPLITS + 1))
HELD_OUT_FOLDS = ALL_FOLDS[1:]


# What scoring reads of a model's nodes, under the names that all three share.
NODE_COLUMNS = {"random_forest": ("tree", "p"), "extra_trees": ("tree", "p"), "gradient_boost": ("stage", "value")}


@dataclass
class Ensemble:
    """Committed model tables plus the inputs needed to score with them."""

    root: str
    groups: DataFrame  # gid -> symbol, timeframe, fold
    layout: DataFrame  # series -> ordered feature names and positions
    train: DataFrame  # gid, rid, y, w, x, symbol, timeframe, fold, open_time, label
    validation: DataFrame  # gid, rid, x, label, symbol, timeframe, fold, open_time
    rows: DataFrame | None = None  # every labelled row once: symbol, timeframe, open_time, label, block, x
    random_forest: DataFrame | None = None  # models that weren't asked for are None
    extra_trees: DataFrame | None = None
    gradient_boost: DataFrame | None = None


def training_tables(trainable: DataFrame, layout: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every labelled row once, with its features ``x`` and fold ``block``; and the class weights of every fold."""
    blocked = fo.with_blocks(trainable)
    rows = de.with_feature_array(blocked, layout).select(*SERIES, "open_time", "label", "block", "x")
    return rows, de.with_group_id(fo.balanced_class_weights(blocked), GROUP).select("gid", *GROUP, "label", "weight")


def training_rows(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per row and fold that it trains."""
    train = fo.expand_training(rows).join(F.broadcast(weights), [*GROUP, "label"])
    return train.select("gid", F.col("open_time").alias("rid"), F.col("label").cast("double").alias("y"), F.col("weight").alias("w"), "x", *GROUP, "open_time", "label")


def rows_to_validate(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The held-out rows of each fold, and all rows for fold 0."""
    both = fo.validation_rows(rows).unionByName(rows.withColumn("fold", F.lit(0)))
    return both.join(F.broadcast(groups), GROUP).select("gid", F.col("open_time").alias("rid"), "x", "label", *GROUP, "open_time")


def fit_folds(rows: DataFrame, weights: DataFrame, fit: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """The node tables of one kind of model for every series and fold of ``weights``.

    ``fit`` gets a group's id, features, bins, labels, weights and row ids in time order.  All
    folds of a series are fitted where its rows are, so that no row is copied for them.
    """

    def run(rows: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or weights.empty:
            return pd.DataFrame(columns=[column.split()[0] for column in schema.split(", ")])
        rows = rows.sort_values("rid")
        x, label, block, rid = np.stack(rows["x"].to_numpy()).astype(float), rows["label"].to_numpy(float), rows["block"].to_numpy(), rows["rid"].to_numpy()
        b, models = de.quantile_bins(x), []
        for (gid, fold), part in weights.groupby(["gid", "fold"]):
            own = block < (fold or np.inf)
            weight = dict(zip(part["label"], part["weight"]))
            w = np.where(label[own] > 0.5, weight.get(1, 0.0), weight.get(0, 0.0))
            models.append(fit(int(gid), x[own], b[own], label[own], w, rid[own]))
        return pd.concat(models, ignore_index=True)

    rows = by_series(rows.select(*SERIES, F.unix_micros("open_time").alias("rid"), "label", "block", "x"), parts_per_series=2)
    return rows.groupBy(*SERIES).cogroup(weights.groupBy(*SERIES)).applyInPandas(run, schema)


def store_root(spark: SparkSession, tables: str) -> str:
    """One store per input folder under the session's checkpoint root."""
    digest = hashlib.sha1(tables.encode("utf-8")).hexdigest()[:16]
    return posixpath.join(checkpoint_root(spark), "candlewick", f"models-{digest}")


def series_digests(bars: DataFrame) -> dict[tuple[str, str], str]:
    """One digest per series of all its bars, whatever their order (a short list)."""
    rows = bars.groupBy(*SERIES).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("open_time", *BAR_VALUES)).alias("bits")).collect()
    return {(r.symbol, r.timeframe): f"{r.n}:{r.bits}" for r in rows}


def ensemble_of(spark: SparkSession, tables: str, models: Sequence[str] = MODELS, folds: Sequence[int] = ALL_FOLDS) -> Ensemble:
    """The committed ensemble of every series of a folder that has enough rows, or some of its models and folds."""
    return ensemble_for(clean_bars_of(spark, tables), store_root(spark, tables), models=models, folds=folds)


def ensemble_for(bars: DataFrame, root: str, **wanted: Sequence) -> Ensemble:
    """The ensemble committed under ``root`` for exactly these clean bars, fitted on first use."""
    key = hashlib.sha1(repr(sorted(series_digests(bars).items())).encode("utf-8")).hexdigest()[:12]
    return fit_ensemble(bars, posixpath.join(root, f"ensemble-{key}"), **wanted)


def committed_folder(spark: SparkSession, root: str, name: str, write: Callable[[str], None]) -> str:
    """The folder committed as ``name`` under ``root``; if there is none, ``write`` fills a new one.

    A stopped or concurrent writer leaves its own folder behind and never
    touches the committed one.
    """
    marker = posixpath.join(root, f"{name}.committed")
    if not exists(spark, marker):
        attempt = f"{name}-{uuid.uuid4().hex}"
        write(posixpath.join(root, attempt))
        write_new_file(spark, marker, attempt)
    return posixpath.join(root, read_file(spark, marker))


def fit_ensemble(
    bars: DataFrame, root: str, folds: Sequence[int] = ALL_FOLDS, min_rows: int = lb.MIN_TRAINING_ROWS, models: Sequence[str] = MODELS
) -> Ensemble:
    """Fit (or reuse the committed) ``models`` of every series of ``bars`` with ``min_rows`` labelled rows, for some of its folds."""
    spark = bars.sparkSession

    def write(folder: str) -> None:
        def written(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(posixpath.join(folder, name))
            return spark.read.parquet(posixpath.join(folder, name))

        # Feature selection and the fold split both read the labelled rows, and all models the training rows.
        trainable = by_series(written("labelled", lb.trainable(lb.labelled_from_bars(bars), min_rows)))
        layout = written("layout", de.feature_layout(selected_features(trainable)))
        for name, table in zip(("rows", "weights"), training_tables(trainable, layout)):
            written(name, table)

    root = committed_folder(spark, root, "inputs", write)
    layout, rows, weights = (spark.read.parquet(posixpath.join(root, name)) for name in ("layout", "rows", "weights"))
    weights = weights.where(F.col("fold").isin(list(folds)))
    groups = weights.select("gid", *GROUP).distinct()
    # The jobs run side by side: one fills the cores that the last series of another leave idle.
    with ThreadPoolExecutor(len(models)) as pool:
        fitted = dict(zip(models, pool.map(lambda name: _fitted(root, name, rows, weights, groups, folds), models)))
    return Ensemble(
        root=root, groups=groups, layout=layout, train=training_rows(rows, weights), validation=rows_to_validate(rows, groups), rows=rows, **fitted
    )


def _fitted(root: str, name: str, rows: DataFrame, weights: DataFrame, groups: DataFrame, folds: Sequence[int]) -> DataFrame:
    """The nodes of one model for ``folds``; those without a commit are fitted together."""
    spark = rows.sparkSession
    marker = {fold: posixpath.join(root, f"{name}-{fold}.committed") for fold in folds}
    missing = [fold for fold in folds if not exists(spark, marker[fold])]
    if missing:
        attempt, wanted = f"{name}-{uuid.uuid4().hex}", weights.where(F.col("fold").isin(missing))
        _slim(fit_folds(rows, wanted, *_fit_of(name, wanted))).write.parquet(posixpath.join(root, attempt))
        for fold in missing:
            write_new_file(spark, marker[fold], attempt)
    folders: dict[str, list[int]] = {}
    for fold in folds:
        folders.setdefault(read_file(spark, marker[fold]), []).append(fold)
    nodes = None
    for folder, own in folders.items():
        part = spark.read.parquet(posixpath.join(root, folder)).join(F.broadcast(groups.where(F.col("fold").isin(own))), "gid", "left_semi")
        nodes = part if nodes is None else nodes.unionByName(part)
    return nodes


def _slim(nodes: DataFrame) -> DataFrame:
    """Nodes as they are stored: bagged trees keep the probability of their leaves only, and no weights."""
    if "p" not in nodes.columns:
        return nodes
    return nodes.withColumn("p", F.when(F.col("feature").isNull(), F.col("p"))).drop("weight")


def _fit_of(name: str, weights: DataFrame) -> tuple[Callable[..., pd.DataFrame], str]:
    """What ``fit_folds`` runs for a model, and the schema of its nodes."""
    if name == "gradient_boost":
        boost = GRADIENT_BOOST
        stages = weights.select("gid", bo.stage_hashes(boost).alias("stages")).distinct().collect()  # a short list per fold
        stages = {r["gid"]: np.array(r["stages"]) for r in stages}
        return lambda gid, x, b, y, w, rid: bo.boost(gid, x, b, y, w, rid, stages[gid], boost), bo.NODE_SCHEMA
    params = RANDOM_FOREST if name == "random_forest" else EXTRA_TREES
    return lambda gid, x, b, y, w, _: fr.grow_forest(gid, x, b, y, w, params), fr.NODE_SCHEMA


def _nodes_of(ens: Ensemble, models: Sequence[str]) -> DataFrame:
    """The nodes of several models in one table: ``model`` is a place in ``MODELS``, ``number`` the threshold of a split or the value of a leaf."""
    nodes = None
    for name in models:
        tree, value = NODE_COLUMNS[name]
        number = F.when(F.col("feature").isNull(), F.col(value)).otherwise(F.col("thr"))
        part = getattr(ens, name).select("gid", F.lit(MODELS.index(name)).cast("byte").alias("model"), F.col(tree).alias("tree"), "node", "feature", number.alias("number"))
        nodes = part if nodes is None else nodes.unionByName(part)
    return nodes


def _named(name: str, nodes: pd.DataFrame) -> pd.DataFrame:
    """Rows of ``_nodes_of`` as the operators of one model read them."""
    tree, value = NODE_COLUMNS[name]
    return nodes.rename(columns={"tree": tree, "number": value}).assign(thr=nodes["number"])


def _probabilities(nodes: pd.DataFrame, x: np.ndarray, params: bo.BoostParams) -> dict[str, np.ndarray]:
    """The probability of each row of ``x`` by each model of one group, from its rows of ``_nodes_of``."""
    found = {}
    for place, part in nodes.groupby("model"):
        name = MODELS[place]
        part = _named(name, part)
        found[f"p_{name}"] = 1.0 / (1.0 + np.exp(-bo.boosted_score(part, x, params))) if name == "gradient_boost" else fr.forest_probability(part, x)
    return found


def score_rows(ens: Ensemble, rows: DataFrame) -> DataFrame:
    """The three model probabilities, blend and confidence for ``rows`` ``(gid, rid, x, ...)``; rows and models meet once."""
    nodes, params, names = _nodes_of(ens, MODELS), GRADIENT_BOOST, [f"p_{name}" for name in MODELS]

    def run(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        scored = rows[["gid", "rid"]].assign(**dict.fromkeys(names, np.nan))
        if rows.empty or nodes.empty:
            return scored
        x = np.stack(rows["x"].to_numpy()).astype(float)
        return scored.assign(**_probabilities(nodes, x, params))

    kind = rows.schema["rid"].dataType.simpleString()
    schema = f"gid bigint, rid {kind}, " + ", ".join(f"{name} double" for name in names)
    scores = rows.select("gid", "rid", "x").groupBy("gid").cogroup(nodes.groupBy("gid")).applyInPandas(run, schema)
    return rows.join(scores, ["gid", "rid"], "left").withColumn("p", blend()).withColumn("confidence", confidence("p"))


def validation_scores(ens: Ensemble, models: Sequence[str] = MODELS) -> DataFrame:
    """Scores of every fold's validation rows (fold 0: the training rows, in-sample), with the blend if all models are asked for.

    All folds of a series are scored where its rows are, so that no row is copied for them.
    """
    params, names = GRADIENT_BOOST, [f"p_{name}" for name in models]
    nodes = _nodes_of(ens, models).join(F.broadcast(ens.groups), "gid").drop("gid")
    columns = [*GROUP, "open_time", "label", *names]

    def run(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        scored = [pd.DataFrame(columns=columns)]
        if len(rows) and len(nodes):
            x, block = np.stack(rows["x"].to_numpy()).astype(float), rows["block"].to_numpy()
            for fold, own in nodes.groupby("fold"):
                held = block == fold if fold else np.ones(len(rows), bool)
                found = _probabilities(own, x[held], params)
                scored.append(rows.loc[held, [*SERIES, "open_time", "label"]].assign(fold=fold, **found)[columns])
        return pd.concat(scored[1:] or scored, ignore_index=True)

    schema = "symbol string, timeframe string, fold int, open_time timestamp, label int, " + ", ".join(f"{name} double" for name in names)
    rows = by_series(ens.rows.select(*SERIES, "open_time", "label", "block", "x"), parts_per_series=2)
    scores = rows.groupBy(*SERIES).cogroup(nodes.groupBy(*SERIES)).applyInPandas(run, schema)
    return scores.withColumn("p", blend()).withColumn("confidence", confidence("p")) if set(models) == set(MODELS) else scores


def forest_votes(ens: Ensemble) -> DataFrame:
    """Every training row of every fold with the number ``n_trees`` of forest trees that never saw it and their mean probability ``p``.

    All folds of a series are judged where its rows are, so that no row is copied for them.
    """
    params, columns = RANDOM_FOREST, [*GROUP, "open_time", "label", "n_trees", "p"]
    nodes = _nodes_of(ens, ["random_forest"]).join(F.broadcast(ens.groups), "gid")

    def run(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        judged = [pd.DataFrame(columns=columns)]
        if len(rows) and len(nodes):
            rows = rows.sort_values("open_time")
            x, block = np.stack(rows["x"].to_numpy()).astype(float), rows["block"].to_numpy()
            for (gid, fold), own in nodes.groupby(["gid", "fold"]):
                trains = block < (fold or np.inf)
                votes, p, _ = fr.unseen_votes(int(gid), _named("random_forest", own), x[trains], params)
                judged.append(rows.loc[trains, [*SERIES, "open_time", "label"]].assign(fold=fold, n_trees=votes, p=np.where(votes > 0, p, np.nan))[columns])
        return pd.concat(judged[1:] or judged, ignore_index=True)

    schema = "symbol string, timeframe string, fold int, open_time timestamp, label int, n_trees int, p double"
    rows = by_series(ens.rows.select(*SERIES, "open_time", "label", "block", "x"), parts_per_series=2)
    return rows.groupBy(*SERIES).cogroup(nodes.groupBy(*SERIES)).applyInPandas(run, schema)
