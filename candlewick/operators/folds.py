"""Walk-forward folds and balanced class weights.

With ``n`` labelled rows in time order and ``t = n // (splits + 1)``, fold k
(1..splits) trains on the first ``n - (splits + 1 - k) * t`` rows and validates
on the ``t`` rows after them; the remainder stays in the first training block
and there is no gap.  Every row gets one *block* number: 0 for the first
training block, k for the validation block of fold k.  Fold k then trains on
blocks ``< k`` and validates on block ``k``; fold 0 means all rows (the final
refit).  No row is copied to describe the folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS

N_SPLITS = 5


def with_blocks(
    labelled: DataFrame,
    splits: int = N_SPLITS,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "open_time",
) -> DataFrame:
    """Add ``row_no`` (1..n in time order), ``n_rows`` and the fold ``block``."""
    order = Window.partitionBy(*keys).orderBy(time_col)
    whole = Window.partitionBy(*keys)
    df = labelled.withColumn("row_no", F.row_number().over(order)).withColumn("n_rows", F.count(F.lit(1)).over(whole))
    t = F.floor(F.col("n_rows") / F.lit(splits + 1))
    first_val = F.col("n_rows") - F.lit(splits) * t
    block = F.when(F.col("row_no") <= first_val, F.lit(0)).otherwise(
        F.ceil((F.col("row_no") - first_val) / t).cast("int")
    )
    return df.withColumn("block", block.cast("int"))


def fold_table(blocked: DataFrame, splits: int = N_SPLITS, keys: Sequence[str] = SERIES_KEYS, time_col: str = "open_time") -> DataFrame:
    """One row per (series, fold 1..splits) with row counts and time bounds."""
    per_block = blocked.groupBy(*keys, "block").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
    )
    w = Window.partitionBy(*keys).orderBy("block")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    stats = per_block.select(
        *keys,
        F.col("block").alias("fold"),
        F.sum("rows").over(before).alias("train_rows"),
        F.col("rows").alias("val_rows"),
        F.first("start").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("train_start"),
        F.lag("end", 1).over(w).alias("train_end"),
        F.col("start").alias("val_start"),
        F.col("end").alias("val_end"),
    )
    return stats.filter((F.col("fold") >= 1) & (F.col("fold") <= splits)).select(
        *keys,
        F.col("fold").cast("int"),
        F.col("train_rows").cast("bigint"),
        F.col("val_rows").cast("bigint"),
        "train_start",
        "train_end",
        "val_start",
        "val_end",
    )


def training_folds(block: str = "block", splits: int = N_SPLITS):
    """Folds whose training set holds a row of ``block``: ``block+1 .. splits`` and 0."""
    return F.array_union(F.array(F.lit(0)), F.sequence(F.col(block) + 1, F.greatest(F.col(block) + 1, F.lit(splits))))


def expand_training(blocked: DataFrame, splits: int = N_SPLITS) -> DataFrame:
    """One row per (row, fold) the row trains; fold 0 is the refit on all rows."""
    folds = F.when(F.col("block") < splits, training_folds("block", splits)).otherwise(F.array(F.lit(0)))
    return blocked.select("*", F.explode(folds).alias("fold"))


def validation_rows(blocked: DataFrame) -> DataFrame:
    """Rows of each fold's validation block, with ``fold`` = block."""
    return blocked.filter(F.col("block") >= 1).withColumn("fold", F.col("block"))


def balanced_class_weights(blocked: DataFrame, splits: int = N_SPLITS, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``n_train / (labels present * n_label)`` per (series, fold, label).

    Label counts are taken per block first, so the fold expansion runs over
    at most ``2 * (splits + 1)`` rows per series.
    """
    per_block = blocked.groupBy(*keys, "block", "label").agg(F.count(F.lit(1)).alias("__n"))
    per_fold = expand_training(per_block, splits).groupBy(*keys, "fold", "label").agg(F.sum("__n").alias("n_label"))
    w = Window.partitionBy(*keys, "fold")
    return per_fold.select(
        *keys,
        F.col("fold").cast("int"),
        F.col("label").cast("int"),
        F.col("n_label").cast("bigint"),
        (F.sum("n_label").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_label"))).alias("weight"),
    )
