"""Live monitoring of signal accuracy as predictions and the bars that settle them stream in.

Both streams meet in one keyed state per series, which holds recent bars and
the predictions waiting for them.  Bars may be corrected for ``CORRECTED_FOR`` after
they open.  Once the watermark says that neither a prediction's bar nor the
next clean one can change any more, the prediction is settled, emitted and
forgotten, and so are the bars before it.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick import BAR_VALUES, SERIES_KEYS
from candlewick.functions.columns import LABEL_THRESHOLD, all_positive, blend

CORRECTED_FOR = 7 * 86_400_000_000  # microseconds
DISORDER = "1 minute"  # how far rows of one stream may arrive out of order
SETTLED = "symbol string, model_version string, bar_time timestamp, label int, signal int"


def series_events(feed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Both streams as rows of one shape, each with a watermark on its own arrival time."""
    at = lambda name: F.unix_micros(name).alias("at")
    bars = feed.withWatermark("received_at", DISORDER).select(
        *SERIES_KEYS, F.col("received_at").alias("clock"), at("open_time"), "ingest_seq", F.when(all_positive(BAR_VALUES), F.col("close")).alias("close")
    )
    signal = (blend() > F.col("threshold")).cast("int").alias("signal")
    asked = predictions.withWatermark("scored_at", DISORDER).select(*SERIES_KEYS, F.col("scored_at").alias("clock"), at("bar_time"), "prediction_id", "model_version", signal)
    return bars.unionByName(asked, allowMissingColumns=True)


def settle(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in the events of one series and emit the predictions that have become final."""
    # Bars by time: arrival number and close, null if invalid.  Predictions by id: time, version and signal.
    bars, waiting = json.loads(state.get[0]) if state.exists else ({}, {})
    for part in events:
        arrived = part[part["prediction_id"].isna()]
        for at, seq, close in zip(arrived["at"], arrived["ingest_seq"], arrived["close"]):
            if seq >= bars.get(str(at), [-1])[0]:
                bars[str(at)] = [int(seq), None if pd.isna(close) else close]
        asked = part[part["prediction_id"].notna()]
        for name, at, version, signal in zip(asked["prediction_id"], asked["at"], asked["model_version"], asked["signal"]):
            waiting[str(int(name))] = [int(at), version, int(signal)]

    final = state.getCurrentWatermarkMs() * 1000 - CORRECTED_FOR
    clean = sorted(int(at) for at, (_, close) in bars.items() if close is not None)
    done, wake = [], []
    for name, (at, version, signal) in list(waiting.items()):
        place = bisect_right(clean, at)
        has_bar, after = place > 0 and clean[place - 1] == at, clean[place] if place < len(clean) else None
        if at > final or has_bar and (after is None or after > final):
            wake.append(at if at > final else after)
            continue
        if has_bar:
            label = bars[str(after)][1] / bars[str(at)][1] - 1 > LABEL_THRESHOLD
            done.append((key[0], version, pd.Timestamp(at, unit="us"), int(label), signal))
        del waiting[name]

    oldest = min([final, *(at for at, _, _ in waiting.values())])
    bars = {at: bar for at, bar in bars.items() if int(at) >= oldest}
    state.update((json.dumps([bars, waiting]),))
    # A prediction whose next bar hasn't come waits for new events, not for time to pass.
    wake = [at for at in wake if at is not None]
    if wake:
        state.setTimeoutTimestamp((min(wake) + CORRECTED_FOR) // 1000 + 1)
    if done:
        yield pd.DataFrame(done, columns=["symbol", "model_version", "bar_time", "label", "signal"])


def run_signal_monitor(feed: DataFrame, predictions: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append settled predictions to a Parquet table.

    Predictions must arrive within ``CORRECTED_FOR`` of their bar; copies of one
    are settled once.
    """
    events = series_events(feed, predictions).groupBy(*SERIES_KEYS)
    settled = events.applyInPandasWithState(settle, SETTLED, "held string", "append", GroupStateTimeout.EventTimeTimeout)
    return settled.writeStream.format("parquet").outputMode("append").option("path", table).option("checkpointLocation", checkpoint).start()


def daily_report(spark: SparkSession, table: str) -> DataFrame:
    """Settled predictions, positives, signals and hits per (symbol, model_version, UTC day)."""
    return spark.read.schema(SETTLED).parquet(table).groupBy("symbol", "model_version", F.to_date("bar_time").alias("day")).agg(
        F.count("*").alias("settled"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("signal") == 1).alias("signals"),
        F.count_if(F.col("signal") == F.col("label")).alias("hits"),
    )
