"""One ensemble for all symbols, trained on the pooled rows of every series.

It scores symbols too young for models of their own, so its features are the
indicators that don't depend on a symbol's price level.  Random forest and
boosting are Spark's own; both grow trees over partitioned rows, as the
extremely randomised trees here do.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.functions.columns import blend
from candlewick.operators import evaluation as ev
from candlewick.operators.forest import TreeParams
from candlewick.operators.pooled_trees import fit_pooled_extra_trees, predict_pooled
from candlewick.plans.bar_jobs import labelled_of
from candlewick.session import scratch_path

SERIES = list(SERIES_KEYS)
POOLED_FEATURES = (
    "returns", "log_returns", "hl_ratio", "close_to_sma_5", "close_to_sma_20", "close_to_sma_50",
    "rsi_14", "bb_position", "volume_ratio", "adx", "roc_5", "roc_20",
)
EXTRA_TREES = TreeParams(n_trees=200, max_depth=6, min_leaf=15, min_split=40, n_candidates=6, seed=43, rule="random")
SCHEMA = "symbol string, timeframe string, n_train bigint, n_val bigint, accuracy double, auc double"


def random_forest() -> RandomForestClassifier:
    """300 trees of depth 8 that try 3 features a split.

    Leaves of 25 rows imply splits of at least 50.  The weight is the squared
    class weight: a sample of a large pool has the class balance of the pool, so
    balancing each sample once more multiplies by the same weight again.
    """
    return RandomForestClassifier(
        numTrees=300, maxDepth=8, minInstancesPerNode=25, featureSubsetStrategy="3", seed=42,
        labelCol="y", weightCol="w2", featuresCol="features", checkpointInterval=-1,
    )


def gradient_boost() -> GBTClassifier:
    """150 stages of depth 3 on samples of 80% of the rows."""
    return GBTClassifier(
        maxIter=150, maxDepth=3, stepSize=0.05, subsamplingRate=0.8, minInstancesPerNode=25, seed=44,
        labelCol="y", weightCol="w", featuresCol="features", checkpointInterval=20,
    )


@dataclass
class PooledModels:
    random_forest: RandomForestClassificationModel
    extra_trees: DataFrame
    gradient_boost: GBTClassificationModel


def with_inputs(rows: DataFrame) -> DataFrame:
    """Add the feature array ``x`` and vector ``features``."""
    return rows.withColumn("x", F.array(*[F.col(c).cast("double") for c in POOLED_FEATURES])).withColumn("features", array_to_vector("x"))


def holdout_start(rows: DataFrame, share: int = 6):
    """The time from which rows are held out: that of row ``N - floor(N / share) + 1`` of ``N`` in time order.

    Counts per day, and then per time of one day, find it without sorting rows.
    """
    day = F.to_date("open_time")
    days = sorted(rows.groupBy(day.alias("day")).count().collect())
    n = sum(d["count"] for d in days)
    left = n - n // share + 1
    if left > n:
        return None
    for d in days:
        if left <= d["count"]:
            break
        left -= d["count"]
    for t in sorted(rows.where(day == F.lit(d["day"])).groupBy("open_time").count().collect()):
        if left <= t["count"]:
            return t["open_time"]
        left -= t["count"]


def fit_pooled(train: DataFrame, folder: str) -> PooledModels:
    """Fit the three models on labelled rows, save them under ``folder`` and return them as read back."""
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(sizes) < 2:
        raise ValueError("the pooled training rows hold fewer than two labels")
    weight = F.element_at(F.create_map(*[F.lit(v) for label, n in sizes.items() for v in (label, sum(sizes.values()) / (len(sizes) * n))]), F.col("label"))
    rows = with_inputs(train).select(
        F.xxhash64(*SERIES, "open_time").alias("row_id"), "x", "features", F.col("label").cast("double").alias("y"), weight.alias("w"), (weight * weight).alias("w2")
    ).persist()
    fit_pooled_extra_trees(rows, EXTRA_TREES).write.parquet(posixpath.join(folder, "extra_trees"))
    random_forest().fit(rows).save(posixpath.join(folder, "random_forest"))
    gradient_boost().fit(rows).save(posixpath.join(folder, "gradient_boost"))
    rows.unpersist()
    return load_pooled(train.sparkSession, folder)


def load_pooled(spark: SparkSession, folder: str) -> PooledModels:
    return PooledModels(
        RandomForestClassificationModel.load(posixpath.join(folder, "random_forest")),
        spark.read.parquet(posixpath.join(folder, "extra_trees")),
        GBTClassificationModel.load(posixpath.join(folder, "gradient_boost")),
    )


def score_pooled(models: PooledModels, rows: DataFrame) -> DataFrame:
    """``rows`` of any symbol with the three probabilities and their blend ``p``; all pooled features must be there."""
    scored = with_inputs(rows)
    for model, name in ((models.random_forest, "p_random_forest"), (models.gradient_boost, "p_gradient_boost")):
        model = model.setProbabilityCol("__probability").setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(scored).withColumn(name, vector_to_array("__probability")[1]).drop("__probability")
    return predict_pooled(models.extra_trees, scored, "p_extra_trees").withColumn("p", blend()).drop("x", "features")


def pooled_ensemble(spark: SparkSession, tables: str, timeframe: str = "1h", output: str | None = None) -> DataFrame:
    """Validation of the pooled ensemble per series; the models are saved under ``output``.

    The last sixth of all rows in time validates, the rows before it train.
    """
    output = output or scratch_path(spark, "pooled-ensemble")
    columns = [*SERIES, "open_time", "label", *POOLED_FEATURES]
    labelled_of(spark, tables).where(F.col("timeframe") == timeframe).select(*columns).write.parquet(posixpath.join(output, "rows"))
    rows = spark.read.parquet(posixpath.join(output, "rows"))
    start = holdout_start(rows)
    if start is None:
        return spark.createDataFrame([], SCHEMA)
    trains = F.col("open_time") < F.lit(start)
    models = fit_pooled(rows.where(trains), output)
    score_pooled(models, rows.where(~trains)).select(*SERIES, "open_time", "label", "p").write.parquet(posixpath.join(output, "validation"))
    scored = spark.read.parquet(posixpath.join(output, "validation"))
    counts = rows.groupBy(*SERIES).agg(F.count_if(trains).alias("n_train"), F.count_if(~trains).alias("n_val"))
    accuracy = ev.accuracy_at(scored, SERIES, (F.col("p") > 0.5).cast("int")).select(*SERIES, "accuracy")
    return counts.join(accuracy, SERIES).join(ev.exact_auc(scored, SERIES), SERIES).select(*SERIES, "n_train", "n_val", "accuracy", "auc")
