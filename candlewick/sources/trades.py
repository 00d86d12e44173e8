"""Tick trades: deduplication and aggregation into OHLCV bars.

Trades are the largest input and their symbols are skewed (one symbol can
hold a large share of rows).  Deduplication shuffles on ``trade_id`` only,
which spreads a hot symbol over every task; the bar aggregation then runs
partial (map-side) before its shuffle on ``(symbol, bucket)``, so what
crosses the network per task is one row per bar, not one per trade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import is_finite

# Supported bar widths: label -> seconds.
WIDTHS = {"1m": 60, "1h": 3600, "4h": 4 * 3600, "1d": 86400}


def bucket_start(ts: str | Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` width holding ``ts`` (epoch multiples)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per trade_id; copies differ only in ``ingest_time``, the first arrival is kept."""
    first = trades.groupBy("trade_id").agg(
        F.min_by(F.struct(*[c for c in trades.columns if c not in ("trade_id", "ingest_time")]), "ingest_time").alias("t"),
        F.min("ingest_time").alias("first_ingest_time"),
    )
    return first.select("trade_id", "t.*", "first_ingest_time")


def countable(trades: DataFrame) -> DataFrame:
    """Trades that enter bars: a finite price and a quantity > 0."""
    return trades.filter(is_finite("price") & F.coalesce((F.col("qty") > 0) & ~F.isnan("qty"), F.lit(False)))


def trades_to_bars(trades: DataFrame, width: str = "1h") -> DataFrame:
    """OHLCV bars per symbol and bucket; open and close by (trade_time, trade_id)."""
    seconds = WIDTHS[width]
    valid = countable(distinct_trades(trades.select("trade_id", "symbol", "trade_time", "ingest_time", "price", "qty")))
    order = F.struct("trade_time", "trade_id")
    bars = valid.groupBy("symbol", bucket_start("trade_time", seconds).alias("open_time")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return bars.select(
        "symbol", F.lit(width).alias("timeframe"), "open_time", "open", "high", "low", "close", "volume", "trade_count"
    )
