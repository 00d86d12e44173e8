"""Coarser bars from finer ones (hourly to 4-hour and daily)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.sources.trades import WIDTHS, bucket_start


def resample_bars(bars: DataFrame, widths: Sequence[str] = ("4h", "1d"), source_timeframe: str = "1h") -> DataFrame:
    """Bucket bars of ``source_timeframe`` at UTC multiples of each width.

    Every bar is expanded once per target width (a constant factor) and the
    aggregation runs partial before its shuffle.  Incomplete buckets are kept.
    """
    grid = F.array(*[F.struct(F.lit(w).alias("tf"), F.lit(WIDTHS[w]).alias("s")) for w in widths])
    src = bars.filter(F.col("timeframe") == source_timeframe).select("*", F.explode(grid).alias("__w"))
    cases = None
    for w in widths:
        start = bucket_start("open_time", WIDTHS[w])
        cases = F.when(F.col("__w.tf") == w, start) if cases is None else cases.when(F.col("__w.tf") == w, start)
    src = src.withColumn("__bucket", cases)
    out = src.groupBy("symbol", F.col("__w.tf").alias("timeframe"), F.col("__bucket").alias("open_time")).agg(
        F.min_by("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("bar_count"),
    )
    return out.select("symbol", "timeframe", "open_time", "open", "high", "low", "close", "volume", "bar_count")
