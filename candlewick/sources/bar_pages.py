"""Exchange history pages: stitching overlapping downloads into one bar series.

A download (``fetch_id``) walks backwards: page 0 is the newest.  The bars of
all pages are concatenated oldest page first, the newest ``limit`` elements
of that sequence are kept, and per bar time the element that comes last wins
(so on overlap the page fetched first wins).  An empty page ends the history.

Positions are computed in two phases so no window spans a whole download:
page sizes are tiny, so a cumulative sum over pages gives each page's offset
from the end of the sequence, and every element's position follows from its
page offset and its index inside the page.  The per-bar-time dedup then
shuffles on ``(fetch_id, epoch_ms)``, spreading one long download over all
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import BAR_VALUES, SERIES_KEYS
from candlewick.functions.columns import all_positive

HISTORY_LIMIT = 35_040
MERGED_COLUMNS = ("fetch_id", "symbol", "timeframe", "open_time", *BAR_VALUES)


def page_offsets(pages: DataFrame) -> DataFrame:
    """Live pages (before the first empty one) with the element count of all newer pages."""
    sizes = pages.select("fetch_id", "page_no", F.size("bars").alias("__n"))
    stop = sizes.filter(F.col("__n") == 0).groupBy("fetch_id").agg(F.min("page_no").alias("__stop"))
    live = sizes.join(stop, "fetch_id", "left").filter(F.col("__stop").isNull() | (F.col("page_no") < F.col("__stop")))
    newer = Window.partitionBy("fetch_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    return live.select("fetch_id", "page_no", F.coalesce(F.sum("__n").over(newer), F.lit(0)).alias("__newer"))


def merge_bar_pages(pages: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """One clean bar per (fetch_id, open_time) from the newest ``limit`` sequence elements."""
    pages = pages.select("fetch_id", "symbol", "timeframe", "page_no", "bars")
    offsets = page_offsets(pages)
    elements = pages.join(offsets, ["fetch_id", "page_no"], "inner").select(
        "fetch_id",
        "symbol",
        "timeframe",
        "__newer",
        F.size("bars").alias("__n"),
        F.posexplode("bars").alias("__pos", "__bar"),
    )
    # Elements after this one in the sequence: the rest of its page plus every newer page.
    after = F.col("__newer") + F.col("__n") - F.lit(1) - F.col("__pos")
    kept = elements.select("fetch_id", "symbol", "timeframe", after.alias("__after"), "__bar.*").filter(
        F.col("__after") < limit
    )
    latest = Window.partitionBy("fetch_id", "epoch_ms").orderBy("__after")
    winners = kept.withColumn("__r", F.row_number().over(latest)).filter(F.col("__r") == 1)
    return winners.filter(all_positive(BAR_VALUES) & F.col("epoch_ms").isNotNull()).select(
        "fetch_id", "symbol", "timeframe", F.timestamp_millis("epoch_ms").alias("open_time"), *BAR_VALUES
    )


def series_from_merged(merged: DataFrame, pages: DataFrame) -> DataFrame:
    """Bars keyed by series: where downloads of one series overlap, the latest fetch wins."""
    fetched = pages.groupBy("fetch_id").agg(F.max("fetched_at").alias("__fetched"))
    w = Window.partitionBy(*SERIES_KEYS, "open_time").orderBy(F.col("__fetched").desc(), F.col("fetch_id").desc())
    return (
        merged.join(fetched, "fetch_id", "inner")
        .withColumn("__r", F.row_number().over(w))
        .filter(F.col("__r") == 1)
        .select(*SERIES_KEYS, "open_time", *BAR_VALUES)
    )
