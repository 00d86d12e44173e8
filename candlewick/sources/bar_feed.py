"""The landed bar feed: clean bars, cleaning statistics and history limits.

A bar is identified by ``(symbol, timeframe, open_time)``.  The valid copy is
the latest arrival, the one with the largest ``ingest_seq``; it is kept only
if all five values are > 0.  The order matters: an invalid last arrival
removes its time even when an earlier copy was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick import BAR_VALUES, SERIES_KEYS
from candlewick.functions.columns import all_positive

BAR_KEY = (*SERIES_KEYS, "open_time")
CLEAN_BAR_COLUMNS = (*BAR_KEY, *BAR_VALUES)


def read_bar_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def last_arrival(feed: DataFrame, key=BAR_KEY, order_col: str = "ingest_seq") -> DataFrame:
    """One row per key: the row with the largest ``order_col``.

    Exact repeats share ``order_col`` and are identical, so any of them may
    be the one kept.  Runs as a shuffle on the key plus a per-group top-1
    (``WindowGroupLimit``), never a global sort.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return feed.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def by_series(rows: DataFrame, parts_per_series: float = 0.5) -> DataFrame:
    """Deal rows out by series, into partitions whose number grows with that of the series.

    A task then sorts a few series at most, whatever the number of rows.  Long work
    on each series spreads better with more partitions than series.
    """
    n_series = rows.select(*SERIES_KEYS).distinct().count()
    return rows.repartition(int(parts_per_series * n_series) + 4, *SERIES_KEYS)


def clean_bars(feed: DataFrame, cluster_by_series: bool = True) -> DataFrame:
    """Clean bars of a raw feed: last arrival per bar, then all values > 0.

    With ``cluster_by_series`` the feed is hash-partitioned on the series key
    up front.  The per-bar dedup is satisfied by that partitioning, and so
    are the series windows, groupings and writes that follow, so the whole
    chain from raw feed to indicators costs a single shuffle.
    """
    cols = feed.select(*BAR_KEY, *BAR_VALUES, "ingest_seq")
    if cluster_by_series:
        cols = by_series(cols)
    latest = last_arrival(cols)
    return latest.filter(all_positive(BAR_VALUES)).select(*CLEAN_BAR_COLUMNS)


def write_clean_bars(bars: DataFrame, path: str) -> None:
    """Write clean bars partitioned by symbol, each file sorted by series time."""
    (
        bars.repartition(*SERIES_KEYS)
        .sortWithinPartitions(*BAR_KEY)
        .write.partitionBy("symbol")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a table written with ``partitionBy`` in ``like``'s column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def series_summary(bars: DataFrame) -> DataFrame:
    """Bars per series with the first and last bar time."""
    return bars.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("open_time").alias("first_time"),
        F.max("open_time").alias("last_time"),
    )


def cleaning_loss_report(feed: DataFrame) -> DataFrame:
    """Per series, how many raw rows, messages and bar times cleaning keeps and loses."""
    latest = last_arrival(feed.select(*BAR_KEY, *BAR_VALUES, "ingest_seq"))
    per_time = latest.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("distinct_times"),
        F.count_if(~all_positive(BAR_VALUES)).alias("invalid_last"),
    )
    raw = feed.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("ingest_seq").alias("distinct_messages"),
    )
    return raw.join(per_time, list(SERIES_KEYS), "inner").select(
        *SERIES_KEYS,
        "raw_rows",
        "distinct_messages",
        "distinct_times",
        (F.col("distinct_messages") - F.col("distinct_times")).alias("superseded"),
        "invalid_last",
        (F.col("distinct_times") - F.col("invalid_last")).alias("kept_times"),
    )


def latest_n_bars(bars: DataFrame, n: int = 35_040, keys=SERIES_KEYS, time_col: str = "open_time") -> DataFrame:
    """The ``n`` most recent bars of each series; shorter series keep all."""
    w = Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
    return bars.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= n).drop("__rank")
