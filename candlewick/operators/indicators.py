"""The eighteen technical indicators, as window stages over each series.

Windows count rows, not time: gaps are neither filled nor detected, and a
trailing statistic is NULL until its whole frame holds values.  Every frame
partitions by the series key.  After one row numbering by bar time, all
frames order by ``(ema block, row)`` so Spark sorts each partition once more
and evaluates the rest of the stages on that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import BAR_VALUES, INDICATORS, SERIES_KEYS
from candlewick.functions.columns import finite_or_null, full_window, safe_div
from candlewick.functions.ema import block_length_for, block_of, with_adjusted_ema

SMA_PERIODS = (5, 20, 50)
ROC_PERIODS = (5, 20)
RSI_PERIOD = 14
ATR_PERIOD = 14
ADX_PERIOD = 14
BOLLINGER_PERIOD = 20
VOLUME_PERIOD = 20
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

ROW_INDEX = "__row"
BLOCK = "__block"
EMA_BLOCK = block_length_for((MACD_FAST, MACD_SLOW, MACD_SIGNAL))


def with_indicators(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = "open_time") -> DataFrame:
    """Add the 18 indicator columns to clean bars.

    ``bars`` holds ``keys``, ``time_col`` and the five bar values, one row per
    bar.  Output columns are the input columns followed by ``INDICATORS``;
    every non-finite result is NULL.
    """
    keys = list(keys)
    base = list(bars.columns)
    by_time = Window.partitionBy(*keys).orderBy(time_col)
    order = Window.partitionBy(*keys).orderBy(BLOCK, ROW_INDEX)

    def trailing(n: int):
        return order.rowsBetween(-(n - 1), 0)

    c, h, lo, v = F.col("close"), F.col("high"), F.col("low"), F.col("volume")

    numbered = bars.withColumn(ROW_INDEX, F.row_number().over(by_time) - 1)
    df = numbered.withColumn(BLOCK, block_of(ROW_INDEX, EMA_BLOCK))

    # Stage 1: lagged inputs.
    prev_close = F.lag(c, 1).over(order)
    df = df.select(
        "*",
        prev_close.alias("__pc"),
        (h - F.lag(h, 1).over(order)).alias("__up"),
        (F.lag(lo, 1).over(order) - lo).alias("__down"),
        *[F.lag(c, n).over(order).alias(f"__c{n}") for n in ROC_PERIODS],
    )
    pc, up, down = F.col("__pc"), F.col("__up"), F.col("__down")
    delta = c - pc
    df = df.select(
        "*",
        F.when(delta > 0, delta).otherwise(F.lit(0.0)).alias("__gain"),
        F.when(delta < 0, -delta).otherwise(F.lit(0.0)).alias("__loss"),
        F.greatest(h - lo, F.abs(h - pc), F.abs(lo - pc)).alias("__tr"),
        F.when(up < 0, F.lit(0.0)).otherwise(up).alias("__dmp"),
        F.when(down < 0, F.lit(0.0)).otherwise(down).alias("__dmm"),
    )

    # Stage 2: trailing means and the two long EMAs.
    df = with_adjusted_ema(
        df, [("__ema_fast", "close", MACD_FAST), ("__ema_slow", "close", MACD_SLOW)], keys, ROW_INDEX, BLOCK, EMA_BLOCK
    )
    df = df.select(
        "*",
        *[full_window(F.avg, c, trailing(n), n).alias(f"__sma{n}") for n in SMA_PERIODS],
        full_window(F.stddev_samp, c, trailing(BOLLINGER_PERIOD), BOLLINGER_PERIOD).alias("__sd20"),
        full_window(F.avg, v, trailing(VOLUME_PERIOD), VOLUME_PERIOD).alias("__vm20"),
        full_window(F.avg, "__gain", trailing(RSI_PERIOD), RSI_PERIOD).alias("__ag"),
        full_window(F.avg, "__loss", trailing(RSI_PERIOD), RSI_PERIOD).alias("__al"),
        full_window(F.avg, "__tr", trailing(ATR_PERIOD), ATR_PERIOD).alias("__atr"),
        full_window(F.avg, "__dmp", trailing(ADX_PERIOD), ADX_PERIOD).alias("__mdp"),
        full_window(F.avg, "__dmm", trailing(ADX_PERIOD), ADX_PERIOD).alias("__mdm"),
        (F.col("__ema_fast") - F.col("__ema_slow")).alias("__macd"),
    )
    di_plus = F.lit(100.0) * safe_div("__mdp", "__atr")
    di_minus = F.lit(100.0) * safe_div("__mdm", "__atr")
    dx = finite_or_null(F.lit(100.0) * safe_div(F.abs(di_plus - di_minus), di_plus + di_minus))
    df = df.select("*", dx.alias("__dx"))

    # Stage 3: statistics of statistics (MACD signal line, ADX).
    df = with_adjusted_ema(df, [("__macd_signal", "__macd", MACD_SIGNAL)], keys, ROW_INDEX, BLOCK, EMA_BLOCK)
    adx = full_window(F.avg, "__dx", trailing(ADX_PERIOD), ADX_PERIOD)

    sma = {n: F.col(f"__sma{n}") for n in SMA_PERIODS}
    m20, s20 = F.col("__sma20"), F.col("__sd20")
    g, l_ = F.col("__ag"), F.col("__al")
    values = {
        "returns": safe_div(c, pc) - F.lit(1.0),
        "log_returns": F.log(safe_div(c, pc)),
        "hl_ratio": safe_div(h, lo),
        "sma_5": sma[5],
        "close_to_sma_5": safe_div(c, sma[5]),
        "sma_20": sma[20],
        "close_to_sma_20": safe_div(c, sma[20]),
        "sma_50": sma[50],
        "close_to_sma_50": safe_div(c, sma[50]),
        "rsi_14": F.lit(100.0) * safe_div(g, g + l_),
        "macd": F.col("__macd"),
        "macd_signal": F.col("__macd_signal"),
        "bb_position": safe_div(c - m20 + F.lit(2.0) * s20, F.lit(4.0) * s20),
        "volume_ratio": safe_div(v, F.col("__vm20")),
        "atr": F.col("__atr"),
        "adx": adx,
        "roc_5": (safe_div(c, F.col("__c5")) - F.lit(1.0)) * F.lit(100.0),
        "roc_20": (safe_div(c, F.col("__c20")) - F.lit(1.0)) * F.lit(100.0),
    }
    return df.select(*base, *[finite_or_null(values[name]).alias(name) for name in INDICATORS])


def feature_columns(keys: Sequence[str] = SERIES_KEYS, time_col: str = "open_time") -> list[str]:
    return [*keys, time_col, *BAR_VALUES, *INDICATORS]
