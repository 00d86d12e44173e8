"""Which history requests fill the holes of each bar series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import BAR_VALUES, SERIES_KEYS
from candlewick.functions.columns import all_positive
from candlewick.sources.bar_feed import BAR_KEY, last_arrival

BAR_HOURS = {"1h": 1, "4h": 4, "1d": 24}
HOUR_MS = 3_600_000


def backfill_plan(feed: DataFrame, bars_per_request: int = 1000) -> DataFrame:
    """The fewest requests of ``bars_per_request`` bars that cover all missing bars of each series.

    Bar times are numbered by their place on the grid, and missing ones kept as
    runs.  Each request starts at the first missing bar that earlier ones don't
    cover.  A series has at most one start per ``bars_per_request`` grid places, so
    its starts fit in one array next to every run.
    """
    series = list(SERIES_KEYS)
    width = F.element_at(F.create_map(*[F.lit(v) for name, hours in BAR_HOURS.items() for v in (name, hours * HOUR_MS)]), F.col("timeframe")).cast("long")
    timed = feed.where(F.col("timeframe").isin(list(BAR_HOURS))).repartition(*series).withColumn("width", width)
    timed = timed.where(F.unix_micros("open_time") % (F.col("width") * 1000) == 0)
    bars = last_arrival(timed.select(*BAR_KEY, *BAR_VALUES, "ingest_seq", "width")).select(
        *series, "width", F.expr("unix_micros(open_time) div (width * 1000)").alias("place"), all_positive(BAR_VALUES).alias("clean")
    )
    order = Window.partitionBy(*series).orderBy("place")
    runs = bars.where("clean").select(*series, "width", (F.col("place") + 1).alias("a"), (F.lead("place").over(order) - 1).alias("b")).where("a <= b")

    n = F.lit(bars_per_request).cast("long")
    none = F.array().cast("array<bigint>")

    def extend(starts, run):
        first = F.greatest(run["a"], F.coalesce(F.array_max(starts) + n, run["a"]))
        return F.when(first > run["b"], starts).otherwise(F.concat(starts, F.sequence(first, F.greatest(first, run["b"]), n)))

    starts = runs.groupBy(*series).agg(F.aggregate(F.array_sort(F.collect_list(F.struct("a", "b"))), none, extend).alias("starts"))
    overlap = F.transform("starts", lambda s: F.struct(s.alias("start"), (F.least("b", s + n - 1) - F.greatest("a", s) + 1).alias("missing")))
    missing = runs.join(starts, series).select(*series, "width", F.inline(F.filter(overlap, lambda o: o["missing"] > 0)), F.lit(0).cast("long").alias("arrived"))
    # A bar whose last arrival is invalid is missing too, but did arrive.
    held = F.array_max(F.filter("starts", lambda s: s <= F.col("place")))
    invalid = bars.where("NOT clean").join(starts, series).select(*series, "width", held.alias("start"), F.lit(0).cast("long").alias("missing"), F.lit(1).cast("long").alias("arrived"), "place")
    ends = bars.where("clean").groupBy(*series).agg(F.min("place").alias("first"), F.max("place").alias("last"))
    invalid = invalid.join(ends, series).where("place > first AND place < last").drop("place", "first", "last")
    return missing.unionByName(invalid).groupBy(*series, (F.col("start") * F.col("width")).alias("since_ms")).agg(
        F.sum("missing").alias("n_missing"), (F.sum("missing") - F.sum("arrived")).alias("never_arrived")
    )
