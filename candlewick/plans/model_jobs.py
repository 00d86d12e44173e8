"""Jobs over the fitted ensemble: per-model validation, out-of-bag and holdout
quality, importances, walk-forward evaluation, refit/save/reload and scoring.

Every job takes a session and the folder of landed tables.  The ensemble is
fitted once per input folder and session checkpoint root (see
``models.fit_ensemble``) and shared by all of them; a job that needs one model, or
only the walk-forward folds, fits no more than that.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick import CANDIDATE_FEATURES
from candlewick.functions.columns import TRADING_FEE, symbol_slug
from candlewick.operators import boosting as bo
from candlewick.operators import design as de
from candlewick.operators import evaluation as ev
from candlewick.operators import forest as fr
from candlewick.operators import labelling as lb
from candlewick.operators.indicators import with_indicators
from candlewick.plans import bar_jobs
from candlewick.plans import models as md
from candlewick.plans.models import GROUP, SERIES
from candlewick.session import scratch_path
from candlewick.sources.bar_feed import by_series, latest_n_bars
from candlewick.sources.bars_table import of_symbols
from candlewick.sources.files import exists, list_names, series_folder, write_new_file

MODEL_PROBABILITY = {
    "random_forest": "p_random_forest",
    "extra_trees": "p_extra_trees",
    "gradient_boost": "p_gradient_boost",
    "ensemble": "p",
}


def _scores_of(ens: md.Ensemble, models: Sequence[str] = md.MODELS, folds: Sequence[int] = md.ALL_FOLDS) -> DataFrame:
    """The validation scores of an ensemble, computed once and kept in the store."""
    spark, name = ens.rows.sparkSession, "-".join(["scores", *models, *map(str, folds)])
    return spark.read.parquet(md.committed_folder(spark, ens.root, name, lambda folder: md.validation_scores(ens, models).write.parquet(folder)))


def _scores(spark: SparkSession, tables: str, models: Sequence[str] = md.MODELS, folds: Sequence[int] = md.ALL_FOLDS) -> tuple[md.Ensemble, DataFrame]:
    ens = md.ensemble_of(spark, tables, models, folds)
    return ens, _scores_of(ens, models, folds)


def _counts(ens: md.Ensemble) -> DataFrame:
    n_train = ens.train.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_train"))
    n_val = ens.validation.filter(F.col("fold") > 0).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_val"))
    return n_train.join(n_val, GROUP, "left").select(*GROUP, "n_train", F.coalesce("n_val", F.lit(0)).cast("bigint").alias("n_val"))


def _model_quality(ens: md.Ensemble, scores: DataFrame, model: str) -> DataFrame:
    q = MODEL_PROBABILITY[model]
    acc = ev.accuracy_at(scores, GROUP, (F.col(q) > 0.5).cast("int")).select(*GROUP, "accuracy")
    auc = ev.exact_auc(scores, GROUP, score=q)
    return _counts(ens).join(acc, GROUP).join(auc, GROUP).select(
        *SERIES, F.col("fold").cast("int"), F.col("n_train").cast("bigint"), "n_val", "accuracy", "auc"
    )


def train_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    ens, scores = _scores(spark, tables, ["random_forest"])
    return _model_quality(ens, scores, "random_forest")


def train_extra_trees(spark: SparkSession, tables: str) -> DataFrame:
    ens, scores = _scores(spark, tables, ["extra_trees"])
    return _model_quality(ens, scores, "extra_trees")


def train_gradient_boost(spark: SparkSession, tables: str) -> DataFrame:
    ens, scores = _scores(spark, tables, ["gradient_boost"])
    return _model_quality(ens, scores, "gradient_boost")


def train_ensemble(spark: SparkSession, tables: str) -> DataFrame:
    """Validation accuracy and AUC of each model and of the blend, folds 1..5."""
    _, held_out = _scores(spark, tables, folds=md.HELD_OUT_FOLDS)
    stacked = held_out.select(
        *GROUP,
        "label",
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("q")) for m, c in MODEL_PROBABILITY.items()])).alias("__m"),
    ).select(*GROUP, "label", "__m.model", "__m.q")
    group = [*GROUP, "model"]
    acc = ev.accuracy_at(stacked, group, (F.col("q") > 0.5).cast("int"))
    auc = ev.exact_auc(stacked, group, score="q")
    return acc.join(auc, group).select(
        *SERIES, F.col("fold").cast("int"), "model", F.col("n_rows").cast("bigint").alias("n_val"), "accuracy", "auc"
    )


def forest_oob_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of each training row judged only by the trees that left it out of their sample."""
    judged = md.forest_votes(md.ensemble_of(spark, tables, ["random_forest"])).where("n_trees > 0")
    return judged.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_oob"),
        F.avg(((F.col("p") > 0.5).cast("int") == F.col("label")).cast("double")).alias("oob_accuracy"),
    ).select(*SERIES, F.col("fold").cast("int"), F.col("n_oob").cast("bigint"), "oob_accuracy")


def forest_oob_votes(spark: SparkSession, tables: str) -> DataFrame:
    """Each training row with the number and mean probability of the trees that left it out of their sample."""
    votes = md.forest_votes(md.ensemble_of(spark, tables, ["random_forest"]))
    return votes.select(*GROUP, "open_time", "label", F.col("n_trees").alias("n_votes"), F.col("p").alias("p_oob"))


def boosting_holdout_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted binomial deviance of the boosted model on rows its last stage did not sample."""
    ens = md.ensemble_of(spark, tables, ["gradient_boost"])
    params = md.GRADIENT_BOOST
    held = ens.train.filter(~bo.in_sample(params, params.n_stages - 1))
    q = bo.predict(ens.gradient_boost, held.select("gid", "rid", "x"), params)
    rows = held.select("gid", "rid", "y", "w", *GROUP).join(q, ["gid", "rid"])
    eps = 1e-15
    qc = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1.0 - eps))
    ll = F.col("w") * (F.col("y") * F.log(qc) + (F.lit(1.0) - F.col("y")) * F.log(F.lit(1.0) - qc))
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_holdout"),
        (F.lit(-2.0) * F.sum(ll) / F.sum("w")).alias("holdout_loss"),
    ).select(*SERIES, F.col("fold").cast("int"), F.col("n_holdout").cast("bigint"), "holdout_loss")


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """The ten largest impurity-decrease importances of the forest per series and fold."""
    return _top_importances(md.ensemble_of(spark, tables, ["random_forest"]))


def _top_importances(ens: md.Ensemble) -> DataFrame:
    imp = fr.importances(ens.random_forest).join(ens.groups, "gid")
    names = ens.layout.select(*SERIES, F.posexplode("names").alias("feature", "name"))
    full = (
        ens.groups.join(names, SERIES)
        .join(imp.select("gid", "feature", "importance"), ["gid", "feature"], "left")
        .select(*GROUP, F.col("name").alias("feature"), F.coalesce("importance", F.lit(0.0)).alias("importance"))
    )
    w = Window.partitionBy(*GROUP).orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = full.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 10)
    return ranked.select(*SERIES, F.col("fold").cast("int"), F.col("rank").cast("int"), "feature", "importance")


def _tuned(held_out: DataFrame) -> DataFrame:
    return ev.best_threshold(ev.threshold_sweep(held_out, GROUP), held_out, GROUP)


def walk_forward_validate(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per fold: tuned threshold, accuracy, fee-adjusted accuracy and AUC of the blend.

    The scored validation rows are written as a table alongside.
    """
    return _validated(*_scores(spark, tables, folds=md.HELD_OUT_FOLDS), output or scratch_path(spark, "validation_scores"))


def _validated(ens: md.Ensemble, scores: DataFrame, path: str) -> DataFrame:
    scores.filter(F.col("fold") >= 1).select(
        *SERIES, "fold", "open_time", "label", "p_random_forest", "p_extra_trees", "p_gradient_boost", "p", "confidence"
    ).write.partitionBy("symbol").parquet(path)
    return _counts(ens).join(_fold_quality(scores), GROUP).select(
        *SERIES, F.col("fold").cast("int"), F.col("n_train").cast("bigint"), "n_val", "threshold", "accuracy", "adjusted_accuracy", "auc"
    )


def fold_summary_of(folds: DataFrame) -> DataFrame:
    """Mean fee-adjusted accuracy and AUC over folds; the threshold of the last fold is the one saved."""
    return folds.groupBy(*SERIES).agg(
        F.avg("adjusted_accuracy").alias("mean_adjusted_accuracy"),
        F.avg("auc").alias("mean_auc"),
        F.max_by("threshold", "fold").alias("saved_threshold"),
    )


def fold_summary(spark: SparkSession, tables: str) -> DataFrame:
    return fold_summary_of(walk_forward_validate(spark, tables))


def fold_evaluation_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Per fold, every evaluation report of the ensemble in one long table.

    ``section`` names the report (prediction_distribution, classification_report,
    accuracy_by_confidence, high_confidence, top_features), ``item`` the row
    within it and ``metric`` / ``value`` one number of that row.
    """
    ens, held_out = _scores(spark, tables, folds=md.HELD_OUT_FOLDS)
    pred = ev.with_tuned_prediction(held_out, _tuned(held_out), GROUP)

    def longform(df: DataFrame, section: str, item: F.Column, metrics: list[str]) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
        return df.select(*GROUP, F.lit(section).alias("section"), item.cast("string").alias("item"), pairs.alias("__p")).select(
            *GROUP, "section", "item", "__p.metric", "__p.value"
        )

    parts = [
        longform(ev.prediction_distribution(pred, GROUP), "prediction_distribution", F.col("pred_class"), ["n_rows", "percent"]),
        longform(ev.classification_report(pred, GROUP), "classification_report", F.col("row_label"), ["precision", "recall", "f1", "support"]),
        longform(ev.accuracy_by_confidence(pred, GROUP), "accuracy_by_confidence", F.col("min_confidence"), ["n_rows", "share", "accuracy"]),
        longform(ev.high_confidence_summary(pred, GROUP), "high_confidence", F.lit("confidence > 0.20"), ["n_rows", "share", "accuracy", "tn", "fp", "fn", "tp"]),
        longform(_top_importances(ens), "top_features", F.col("feature"), ["rank", "importance"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*SERIES, F.col("fold").cast("int"), "section", "item", "metric", "value")


def run_config_of(folds: DataFrame, ens: md.Ensemble) -> DataFrame:
    """Threshold of the last fold, feature and sample counts, per-fold adjusted accuracy and AUC."""
    per_series = folds.groupBy(*SERIES).agg(
        F.max_by("threshold", "fold").alias("optimal_threshold"),
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "adjusted_accuracy"))), lambda s: s["adjusted_accuracy"]).alias("fold_accuracies"),
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "auc"))), lambda s: s["auc"]).alias("fold_aucs"),
    )
    samples = ens.validation.filter(F.col("fold") == 0).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_samples"))
    features = ens.layout.select(*SERIES, F.size("names").cast("int").alias("n_features"))
    return per_series.join(features, SERIES).join(samples, SERIES).select(
        *SERIES, "optimal_threshold", "n_features", F.col("n_samples").cast("bigint"), "fold_accuracies", "fold_aucs"
    )


def save_final_models(spark: SparkSession, ens: md.Ensemble, run_config: DataFrame, out: str) -> None:
    """Write the refit (fold 0) models, ordered feature lists and run configuration per series."""
    final = ens.groups.filter(F.col("fold") == 0).select("gid", *SERIES)
    for name in md.MODELS:
        model = getattr(ens, name).join(final, "gid")
        model.write.partitionBy("symbol").parquet(posixpath.join(out, name))
    ens.layout.withColumn("slug", symbol_slug("symbol")).write.partitionBy("symbol").parquet(
        posixpath.join(out, "features")
    )
    run_config.withColumn("slug", symbol_slug("symbol")).write.partitionBy("symbol").parquet(
        posixpath.join(out, "config")
    )


def load_saved(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The saved models, feature lists and run configuration under ``out``."""
    return {name: spark.read.parquet(posixpath.join(out, name)) for name in (*md.MODELS, "features", "config")}


def score_saved(saved: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Score labelled rows of the series that have saved models, in each series' saved feature order."""
    layout = saved["features"].select(*SERIES, "names", "positions")
    framed = de.with_feature_array(rows, layout).withColumn("gid", F.xxhash64("symbol", "timeframe", F.lit(0)))
    framed = framed.withColumn("rid", F.col("open_time"))
    models = {name: saved[name].drop(*SERIES) for name in md.MODELS}
    ens = md.Ensemble(
        root="", groups=None, layout=layout, train=None, validation=None,
        random_forest=models["random_forest"], extra_trees=models["extra_trees"], gradient_boost=models["gradient_boost"],
    )
    scored = md.score_rows(ens, framed)
    thresholds = saved["config"].select(*SERIES, F.col("optimal_threshold").alias("threshold"))
    return scored.join(thresholds, SERIES).withColumn("signal", (F.col("p") > F.col("threshold")).cast("int"))


def refit_and_save(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Save the refit models per series, reload them and check that they reproduce the in-sample scores."""
    ens, scores = _scores(spark, tables)
    folds = _validated(ens, scores, scratch_path(spark, "validation_scores"))
    out = output or scratch_path(spark, "saved_models")
    save_final_models(spark, ens, run_config_of(folds, ens), out)
    saved = load_saved(spark, out)
    rows = spark.read.parquet(posixpath.join(ens.root, "labelled"))  # with all candidate features
    reloaded = score_saved(saved, rows).select(
        *SERIES, "open_time", *[F.col(c).alias(f"r_{c}") for c in ("p_random_forest", "p_extra_trees", "p_gradient_boost")]
    )
    original = scores.filter(F.col("fold") == 0).select(*SERIES, "open_time", "label", "p_random_forest", "p_extra_trees", "p_gradient_boost")
    both = original.join(reloaded, [*SERIES, "open_time"], "left")
    same = F.lit(True)
    for c in ("p_random_forest", "p_extra_trees", "p_gradient_boost"):
        same = same & F.coalesce(F.col(c) == F.col(f"r_{c}"), F.lit(False))
    matches = both.groupBy(*SERIES).agg(F.min(same.cast("int")).alias("__m"), F.count(F.lit(1)).alias("n_samples"))
    group = SERIES
    aucs = None
    for name, col in (("random_forest", "p_random_forest"), ("extra_trees", "p_extra_trees"), ("gradient_boost", "p_gradient_boost")):
        a = ev.exact_auc(original, group, score=col).withColumnRenamed("auc", f"auc_{name}")
        aucs = a if aucs is None else aucs.join(a, group)
    features = ens.layout.select(*SERIES, F.size("names").cast("int").alias("n_features"))
    return matches.join(aucs, SERIES).join(features, SERIES).select(
        *SERIES,
        symbol_slug("symbol").alias("slug"),
        F.col("n_samples").cast("bigint"),
        "n_features",
        "auc_random_forest",
        "auc_extra_trees",
        "auc_gradient_boost",
        (F.col("__m") == 1).alias("reload_matches"),
    )


def committed_series(spark: SparkSession, out: str) -> dict[tuple[str, str], dict]:
    """Latest commit of every series under a training output folder."""
    folder = posixpath.join(out, "committed")
    if not exists(spark, folder):
        return {}
    commits = spark.read.schema("symbol string, timeframe string, run string, bars string").json(posixpath.join(folder, "*"))
    latest = commits.groupBy(*SERIES).agg(F.max_by(F.struct("run", "bars"), "_metadata.file_name").alias("commit"))
    return {(r["symbol"], r["timeframe"]): r["commit"].asDict() for r in latest.collect()}


def _commit_series(spark: SparkSession, out: str, symbol: str, timeframe: str, run: str, digest: str) -> None:
    folder = posixpath.join(out, "committed", series_folder(symbol, timeframe))
    body = json.dumps({"symbol": symbol, "timeframe": timeframe, "run": run, "bars": digest})
    number = sum(name.endswith(".json") for name in list_names(spark, folder)) + 1
    if not write_new_file(spark, posixpath.join(folder, f"{number:08d}.json"), body):
        raise RuntimeError(f"series {symbol} {timeframe} was committed concurrently")


def training_run(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    symbols: list[str] | None = None,
    timeframe: str = "1h",
    resume: bool = True,
    series_at_once: int = 50,
    most_bars: int | None = None,
) -> DataFrame:
    """Train and save every series of ``timeframe`` (and ``symbols``) with enough rows.

    The feed is cleaned once, whatever the number of series; with ``most_bars``
    each series only learns from that many of its latest bars.  Series under the
    sample gate are written to ``skipped/<run>``.  Series committed for the same
    bars are not redone on ``resume``; series with new or corrected bars are.
    Series are fitted and committed ``series_at_once`` at a time, so a stop loses
    no more than those.  A rerun of a series writes a new run folder and then a new
    numbered commit, so readers switch to the new outputs at once.  Returns the run
    configuration of all committed series.
    """
    out = output or scratch_path(spark, "training_run")
    bars = bar_jobs.clean_bars_of(spark, tables).filter(F.col("timeframe") == timeframe)
    if symbols:
        bars = bars.filter(F.col("symbol").isin(list(symbols)))
    if most_bars:
        bars = latest_n_bars(bars, most_bars)
    bars = bar_jobs.persist_partitioned(spark, bars, "training_bars")
    gate_path = scratch_path(spark, "sample_gate")
    lb.sample_gate(bars, lb.labelled_from_bars(by_series(bars))).write.parquet(gate_path)
    gate = spark.read.parquet(gate_path)
    gate.filter(~F.col("kept")).write.parquet(posixpath.join(out, "skipped", uuid.uuid4().hex))
    digests = md.series_digests(bars)
    done = {series: info["bars"] for series, info in committed_series(spark, out).items()} if resume else {}
    kept = sorted((r.symbol, r.timeframe) for r in gate.filter("kept").select(*SERIES).collect())
    todo = [series for series in kept if done.get(series) != digests[series]]
    for start in range(0, len(todo), series_at_once):
        batch, run = todo[start : start + series_at_once], uuid.uuid4().hex
        ens = md.ensemble_for(by_series(of_symbols(bars, [symbol for symbol, _ in batch])), md.store_root(spark, tables))
        folds = _walk_forward_of(ens)
        save_final_models(spark, ens, run_config_of(folds, ens), posixpath.join(out, "runs", run))
        for symbol, tf in batch:
            _commit_series(spark, out, symbol, tf, run, digests[symbol, tf])
    return saved_models(spark, out)["config"].select(
        *SERIES, "optimal_threshold", "n_features", "n_samples", "fold_accuracies", "fold_aucs"
    )


def _walk_forward_of(ens: md.Ensemble) -> DataFrame:
    return _fold_quality(_scores_of(ens))


def _fold_quality(scores: DataFrame) -> DataFrame:
    """Tuned threshold, accuracy, fee-adjusted accuracy and AUC of every fold's held-out rows."""
    held_out = scores.filter(F.col("fold") >= 1)
    thresholds = _tuned(held_out)
    acc = ev.accuracy_at(ev.with_tuned_prediction(held_out, thresholds, GROUP), GROUP, F.col("pred")).select(*GROUP, "accuracy")
    auc = ev.exact_auc(held_out, GROUP)
    return thresholds.join(acc, GROUP).join(auc, GROUP).withColumn("adjusted_accuracy", F.col("accuracy") - F.lit(TRADING_FEE))


def saved_models(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Models, feature lists and configs of the latest commit of every series under ``out``."""
    by_run: dict[str, list[tuple[str, str]]] = {}
    for (symbol, tf), info in committed_series(spark, out).items():
        by_run.setdefault(info["run"], []).append((symbol, tf))
    if not by_run:
        raise FileNotFoundError(f"no committed series under {out}")
    parts: dict[str, DataFrame] = {}
    for run, series in by_run.items():
        keep = spark.createDataFrame(series, "symbol string, timeframe string")
        loaded = load_saved(spark, posixpath.join(out, "runs", run))
        for name, df in loaded.items():
            df = df.join(keep, SERIES, "left_semi")
            parts[name] = df if name not in parts else parts[name].unionByName(df)
    return parts


def score_with_saved_models(spark: SparkSession, tables: str, models: str, output: str | None = None) -> DataFrame:
    """Score every labelled bar of the series that ``training_run`` saved under ``models``; written and returned."""
    saved = saved_models(spark, models)
    rows = bar_jobs.labelled_of(spark, tables).join(saved["features"].select(*SERIES), SERIES, "left_semi")
    scored = score_saved(saved, rows).select(
        *SERIES, "open_time", "p_random_forest", "p_extra_trees", "p_gradient_boost", "p", "confidence", "signal"
    )
    path = output or scratch_path(spark, "scores")
    scored.write.partitionBy("symbol").parquet(path)
    return spark.read.schema(scored.schema).parquet(path).select(*scored.columns)


def latest_signals(spark: SparkSession, tables: str, models: str) -> DataFrame:
    """Today's signal: the latest bar of every series saved under ``models`` whose selected features are all defined."""
    saved = saved_models(spark, models)
    feats = with_indicators(bar_jobs.clean_bars_of(spark, tables)).join(saved["features"].select(*SERIES, "names"), SERIES, "inner")
    values = F.create_map(*[x for c in CANDIDATE_FEATURES for x in (F.lit(c), F.col(c).cast("double"))])
    usable = feats.filter(F.forall("names", lambda n: F.element_at(values, n).isNotNull())).drop("names")
    scored = score_saved(saved, latest_n_bars(usable, 1))
    return scored.select(*SERIES, "open_time", "close", "p", "confidence", "threshold", "signal")
