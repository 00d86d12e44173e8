"""Training jobs: feature selection, model fits, walk-forward validation, refit and scoring.

All series that pass the sample gate are processed together: features are
scored for every series (and fold) in one job, and per-series models are
fitted from the rows of a cached, shared training table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.operators import folds as fo
from candlewick.operators import selection as sel
from candlewick.plans.bar_jobs import trainable_of
from candlewick.session import scratch_path

GROUP = list(SERIES_KEYS)


def feature_scores(trainable: DataFrame) -> DataFrame:
    return sel.mutual_information(trainable, GROUP)


def feature_mutual_information(spark: SparkSession, tables: str) -> DataFrame:
    """MI of all 23 candidates with the label, ranked per trainable series."""
    ranked = sel.rank_features(feature_scores(trainable_of(spark, tables)), GROUP)
    return ranked.select(*GROUP, "feature", "score", F.col("rank").cast("int"))


def selected_features(trainable: DataFrame) -> DataFrame:
    """The 20 best features per series; their rank order is the model input layout."""
    return sel.top_features(feature_scores(trainable), GROUP).select(*GROUP, F.col("rank").cast("int"), "feature", "score")


def select_top_features(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the ordered feature list per series, partitioned by symbol, and return it."""
    chosen = selected_features(trainable_of(spark, tables))
    path = output or scratch_path(spark, "feature_lists")
    chosen.repartition("symbol").sortWithinPartitions(*GROUP, "rank").write.partitionBy("symbol").parquet(path)
    return spark.read.schema(chosen.schema).parquet(path).select(*chosen.columns)


def fold_feature_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Per walk-forward fold, the best 20 features scored on that fold's training rows only."""
    blocked = fo.with_blocks(trainable_of(spark, tables))
    train = fo.expand_training(blocked).filter(F.col("fold") >= 1)
    group = [*GROUP, "fold"]
    scores = sel.mutual_information(train, group)
    return sel.top_features(scores, group).select(
        *GROUP, F.col("fold").cast("int"), F.col("rank").cast("int"), "feature", "score"
    )
