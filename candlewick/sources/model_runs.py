"""The log of training runs: which committed run of a series served when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS


def serving_periods(model_runs: DataFrame) -> DataFrame:
    """One row per committed run with its version and the time it served; ``served_until`` is exclusive.

    Versions follow the commits, not the starts; equal commit times follow the
    run id.  Runs that never committed neither serve nor end another's service.
    """
    committed = model_runs.where("committed_at IS NOT NULL").dropDuplicates(["run_id"])
    commits = Window.partitionBy(*SERIES_KEYS).orderBy("committed_at", "run_id")
    return committed.select(
        "run_id",
        *SERIES_KEYS,
        F.row_number().over(commits).alias("version"),
        "optimal_threshold",
        "n_samples",
        F.col("committed_at").alias("served_from"),
        F.lead("committed_at").over(commits).alias("served_until"),
    )
