"""Indicators as they could be known at a past moment.

Corrections and late bars change history, so every prediction has its own
version of it.  No version is stored: each series' feed is sorted once, and a
prediction reads from it the last bars that had arrived when it was scored.
``DEPTH`` bars are enough, since what older ones add to the slowest average is
below double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import BAR_VALUES, INDICATORS, SERIES_KEYS
from candlewick.functions.columns import all_positive, finite_or_null
from candlewick.functions.ema import ema_beta, ema_block_length
from candlewick.operators.indicators import ADX_PERIOD, ATR_PERIOD, BOLLINGER_PERIOD, MACD_FAST, MACD_SIGNAL, MACD_SLOW, ROC_PERIODS, RSI_PERIOD, SMA_PERIODS, VOLUME_PERIOD

# The signal line looks back this far over differences that look back as far as the slow average.
DEPTH = ema_block_length(MACD_SLOW) + ema_block_length(MACD_SIGNAL)
PER_PASS = 256  # predictions computed at once


def known_rows(time: np.ndarray, received: np.ndarray, valid: np.ndarray, bar_time: int, scored_at: int) -> np.ndarray:
    """Places of the last ``DEPTH`` clean bars up to ``bar_time`` as of ``scored_at``, oldest first.

    The arrays are sorted by time and then arrival number.
    """
    end, reach = int(np.searchsorted(time, bar_time, "right")), 2 * DEPTH
    while True:
        start = int(np.searchsorted(time, time[max(0, end - reach)], "left")) if end else 0
        rows = start + np.nonzero(received[start:end] <= scored_at)[0]
        last = np.append(time[rows[1:]] != time[rows[:-1]], True)[: len(rows)]
        rows = rows[last]
        rows = rows[valid[rows]]
        if len(rows) >= DEPTH or start == 0:
            return rows[-DEPTH:]
        reach *= 2


def latest_values(o: np.ndarray, h: np.ndarray, lo: np.ndarray, c: np.ndarray, v: np.ndarray) -> dict[str, np.ndarray]:
    """The 18 indicators of the last column of each row; bars before the first are NaN."""
    there = ~np.isnan(c)
    mean = lambda x, n: x[:, -n:].mean(axis=1)
    now, before = c[:, -1], c[:, -2]
    out = {"returns": now / before - 1, "log_returns": np.log(now / before), "hl_ratio": h[:, -1] / lo[:, -1]}
    for n in SMA_PERIODS:
        out[f"sma_{n}"] = mean(c, n)
        out[f"close_to_sma_{n}"] = now / out[f"sma_{n}"]
    for n in ROC_PERIODS:
        out[f"roc_{n}"] = (now / c[:, -1 - n] - 1) * 100

    change = np.diff(c[:, -RSI_PERIOD - 1 :], axis=1)
    change[np.isnan(change) & there[:, -RSI_PERIOD:]] = 0  # the first bar of a series
    rise, fall = mean(np.maximum(change, 0), RSI_PERIOD), mean(np.maximum(-change, 0), RSI_PERIOD)
    out["rsi_14"] = 100 * rise / (rise + fall)

    sums = {span: (np.zeros(len(c)), np.zeros(len(c))) for span in (MACD_FAST, MACD_SLOW, MACD_SIGNAL)}

    def average(span: int, x: np.ndarray, is_there: np.ndarray) -> np.ndarray:
        total, weight = (s * ema_beta(span) for s in sums[span])
        sums[span] = total + np.where(is_there, x, 0), weight + is_there
        return sums[span][0] / sums[span][1]

    for at in range(c.shape[1]):
        out["macd"] = average(MACD_FAST, c[:, at], there[:, at]) - average(MACD_SLOW, c[:, at], there[:, at])
        out["macd_signal"] = average(MACD_SIGNAL, out["macd"], there[:, at])

    spread = c[:, -BOLLINGER_PERIOD:].std(axis=1, ddof=1)
    out["bb_position"] = (now - mean(c, BOLLINGER_PERIOD) + 2 * spread) / (4 * spread)
    out["volume_ratio"] = v[:, -1] / mean(v, VOLUME_PERIOD)

    n = 2 * ADX_PERIOD - 1
    high, low, close = h[:, -n:], lo[:, -n:], c[:, -n - 1 : -1]
    true_range = np.fmax(high - low, np.fmax(np.abs(high - close), np.abs(low - close)))
    up, down = np.maximum(high - h[:, -n - 1 : -1], 0), np.maximum(lo[:, -n - 1 : -1] - low, 0)
    means = lambda x: np.lib.stride_tricks.sliding_window_view(x, ADX_PERIOD, axis=1).mean(axis=2)
    plus, minus = (100 * means(x) / means(true_range) for x in (up, down))
    out["atr"] = mean(true_range, ATR_PERIOD)
    out["adx"] = mean(100 * np.abs(plus - minus) / (plus + minus), ADX_PERIOD)
    return out


def _series_values(predictions: pd.DataFrame, feed: pd.DataFrame) -> Iterator[pd.DataFrame]:
    feed = feed.sort_values(["open_us", "ingest_seq"])
    time, received, valid = (feed[name].to_numpy() for name in ("open_us", "received_us", "valid"))
    values = np.vstack([feed[list(BAR_VALUES)].to_numpy(float), np.full((1, len(BAR_VALUES)), np.nan)])  # the last line stands for no bar
    for start in range(0, len(predictions), PER_PASS):
        part = predictions.iloc[start : start + PER_PASS]
        rows = np.full((len(part), DEPTH), -1)
        for i, (bar, scored) in enumerate(zip(part["bar_us"], part["scored_us"])):
            known = known_rows(time, received, valid, bar, scored)
            if len(known) and time[known[-1]] == bar:
                rows[i, DEPTH - len(known) :] = known
        bars = [values[rows, i] for i in range(len(BAR_VALUES))]
        with np.errstate(all="ignore"):
            found = latest_values(*bars)
        yield pd.DataFrame({"prediction_id": part["prediction_id"].to_numpy(), "close": bars[3][:, -1], **{name: found[name] for name in INDICATORS}})


def values_when_scored(predictions: DataFrame, feed: DataFrame) -> DataFrame:
    """``(prediction_id, close, indicators)`` of each prediction's bar, from the rows of ``feed`` received by its ``scored_at``.

    All values are null where the bar had not arrived or its last arrival by then
    was invalid.  One task holds the feed of one series, at most a row per bar
    and delivery.
    """
    asked = predictions.select(*SERIES_KEYS, "prediction_id", F.unix_micros("bar_time").alias("bar_us"), F.unix_micros("scored_at").alias("scored_us"))
    bars = feed.dropDuplicates(["ingest_seq"]).select(
        *SERIES_KEYS, "ingest_seq", F.unix_micros("open_time").alias("open_us"), F.unix_micros("received_at").alias("received_us"), all_positive(BAR_VALUES).alias("valid"), *BAR_VALUES
    )

    def run(asked: pd.DataFrame, bars: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame(columns=names), *_series_values(asked, bars)]) if len(asked) else pd.DataFrame(columns=names)

    names = ["prediction_id", "close", *INDICATORS]
    schema = "prediction_id bigint, " + ", ".join(f"{n} double" for n in names[1:])
    found = asked.groupBy(*SERIES_KEYS).cogroup(bars.groupBy(*SERIES_KEYS)).applyInPandas(run, schema)
    return found.select("prediction_id", *[finite_or_null(n).alias(n) for n in names[1:]])
