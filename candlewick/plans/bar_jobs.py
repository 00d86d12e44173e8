"""Jobs over the landed bar feed: cleaning, features, labels and folds.

Each job takes a session and the folder holding the landed tables and
returns a DataFrame; jobs that persist a table write it under the session's
checkpoint folder and return the table as read back, so later steps start
from the written data rather than from the lineage that built it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import BAR_VALUES, INDICATORS, SERIES_KEYS
from candlewick.operators import drift
from candlewick.operators import folds as fo
from candlewick.operators import labelling as lb
from candlewick.operators.indicators import with_indicators
from candlewick.session import scratch_path, use_utc
from candlewick.sources import backfill
from candlewick.sources import bar_feed as bf
from candlewick.sources.tables import read_table

LABELLED_COLUMNS = (*SERIES_KEYS, "open_time", *BAR_VALUES, *INDICATORS, "next_return", "label")
FEATURE_COLUMNS = (*SERIES_KEYS, "open_time", *BAR_VALUES, *INDICATORS)


def clean_bars_of(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return bf.clean_bars(read_table(spark, tables, "bar_feed"))


def labelled_of(spark: SparkSession, tables: str) -> DataFrame:
    return lb.labelled_from_bars(clean_bars_of(spark, tables)).select(*LABELLED_COLUMNS)


def trainable_of(spark: SparkSession, tables: str) -> DataFrame:
    return lb.trainable(labelled_of(spark, tables))


def persist_partitioned(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` partitioned by symbol and return it as read back."""
    path = path or scratch_path(spark, name)
    bf.write_clean_bars(df, path)
    return bf.read_partitioned(spark, path, df)


def bar_feed_clean(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Clean bars written as a table partitioned by symbol."""
    return persist_partitioned(spark, clean_bars_of(spark, tables), "clean_bars", output)


def series_summary(spark: SparkSession, tables: str) -> DataFrame:
    return bf.series_summary(clean_bars_of(spark, tables))


def cleaning_loss_report(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return bf.cleaning_loss_report(read_table(spark, tables, "bar_feed"))


def latest_n_bars(spark: SparkSession, tables: str, n: int = 35_040) -> DataFrame:
    return bf.latest_n_bars(clean_bars_of(spark, tables), n)


def feature_table(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The 18 indicators of every clean bar, written partitioned by symbol."""
    feats = with_indicators(clean_bars_of(spark, tables)).select(*FEATURE_COLUMNS)
    return persist_partitioned(spark, feats, "features", output)


def labelled_table(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The training input: labelled, complete rows, written partitioned by symbol.

    The class balance of each series is counted on the written table and stands
    beside it, in a folder with ``-class-balance`` after its name.
    """
    path = output or scratch_path(spark, "labelled")
    labelled = persist_partitioned(spark, labelled_of(spark, tables), "labelled", path)
    lb.class_balance(labelled).write.parquet(f"{path}-class-balance")
    return labelled


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    return lb.class_balance(labelled_of(spark, tables))


def sample_gate(spark: SparkSession, tables: str) -> DataFrame:
    bars = clean_bars_of(spark, tables)
    labelled = lb.labelled_from_bars(bars)
    return lb.sample_gate(bars, labelled)


def label_balance_by_threshold(spark: SparkSession, tables: str) -> DataFrame:
    return lb.label_balance_by_threshold(labelled_of(spark, tables))


def walk_forward_folds(spark: SparkSession, tables: str) -> DataFrame:
    return fo.fold_table(fo.with_blocks(trainable_of(spark, tables)))


def balanced_class_weights(spark: SparkSession, tables: str) -> DataFrame:
    return fo.balanced_class_weights(fo.with_blocks(trainable_of(spark, tables)))


def latest_indicator_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Latest bar of every series with its indicators and instrument status."""
    feats = with_indicators(clean_bars_of(spark, tables))
    latest = bf.latest_n_bars(feats, 1)
    instruments = read_table(spark, tables, "instruments").select("symbol", "market", "status")
    return latest.join(instruments, "symbol", "left").select(
        *SERIES_KEYS, "open_time", "close", "market", "status", *INDICATORS
    )


def feature_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """How far each feature has moved from its earlier values, month by month."""
    return drift.monthly_drift(labelled_of(spark, tables))


def backfill_plan(spark: SparkSession, tables: str) -> DataFrame:
    """The fewest history requests that fill the holes of each series."""
    use_utc(spark)
    return backfill.backfill_plan(read_table(spark, tables, "bar_feed"))
