"""Labels, complete-row filtering and per-series label statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import BAR_VALUES, INDICATORS, SERIES_KEYS
from candlewick.functions.columns import LABEL_THRESHOLD, finite_or_null, is_finite, safe_div, threshold_label
from candlewick.operators.indicators import with_indicators

MIN_TRAINING_ROWS = 500


def with_next_return(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = "open_time") -> DataFrame:
    """``next close / close - 1`` within the series; NULL on the last bar."""
    w = Window.partitionBy(*keys).orderBy(time_col)
    nxt = F.lead("close", 1).over(w)
    return df.withColumn("next_return", finite_or_null(safe_div(nxt, F.col("close")) - F.lit(1.0)))


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-null and finite."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & is_finite(name)
    return df.filter(cond)


def labelled_from_bars(
    bars: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "open_time",
    threshold: float = LABEL_THRESHOLD,
) -> DataFrame:
    """Clean bars -> indicators -> next return and label -> complete rows only.

    Indicators are computed on every clean bar before any row is dropped.
    """
    feats = with_indicators(bars, keys, time_col)
    labelled = with_next_return(feats, keys, time_col).withColumn("label", threshold_label("next_return", threshold))
    return complete_rows(labelled, [*BAR_VALUES, *INDICATORS, "next_return"])


def class_balance(labelled: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows per label value with their share of the series."""
    counts = labelled.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy(*keys))
    return counts.withColumn("share", F.col("n_rows") / total)


def sample_gate(bars: DataFrame, labelled: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Which series have enough labelled rows to train; every series with a clean bar appears."""
    series = bars.select(*SERIES_KEYS).distinct()
    counts = labelled.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n_samples"))
    return (
        series.join(counts, list(SERIES_KEYS), "left")
        .select(*SERIES_KEYS, F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"))
        .withColumn("kept", F.col("n_samples") >= min_rows)
    )


def trainable(labelled: DataFrame, min_rows: int = MIN_TRAINING_ROWS, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Labelled rows of series with at least ``min_rows`` rows, as a window count (no join)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return labelled.withColumn("__n", n).filter(F.col("__n") >= min_rows).drop("__n")


def label_balance_by_threshold(labelled: DataFrame, thresholds: Sequence[float] | None = None) -> DataFrame:
    """Positive share of labels for a grid of next-return thresholds.

    The default grid is k / 1000 for k = 0..20 (0.005 is the training label).
    Each row is first reduced to the number of thresholds it exceeds, so the
    grid expands a table of at most ``len(thresholds) + 1`` rows per series,
    never the labelled rows themselves.
    """
    if thresholds is None:
        thresholds = [k / 1000.0 for k in range(21)]
    thresholds = sorted(float(t) for t in thresholds)
    r = F.col("next_return")
    exceeded = sum((r > F.lit(t)).cast("int") for t in thresholds)
    per_bucket = labelled.groupBy(*SERIES_KEYS, exceeded.alias("__above")).agg(F.count(F.lit(1)).alias("__n"))
    grid = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(t).alias("t")) for k, t in enumerate(thresholds)])
    expanded = per_bucket.select("*", F.explode(grid).alias("__g"))
    # A row exceeding m thresholds (the m smallest) is positive for grid index k < m.
    return (
        expanded.groupBy(*SERIES_KEYS, F.col("__g.t").alias("threshold"))
        .agg(
            F.sum("__n").alias("n_rows"),
            F.sum(F.when(F.col("__above") > F.col("__g.k"), F.col("__n")).otherwise(F.lit(0))).alias("n_positive"),
        )
        .withColumn("positive_share", F.col("n_positive") / F.col("n_rows"))
    )
