"""candlewick: price-bar (OHLCV) analytics and model training on Spark.

Every operator is a ``DataFrame -> DataFrame`` transform over one long table
that holds any number of series, keyed by ``(symbol, timeframe)``.  Windows
partition by the series key, aggregations run partial + final, and the few
steps without a built-in Spark operator (adjusted EMA, nearest-neighbour
mutual information, extremely randomised trees) are composed from joins,
windows and grouped aggregates rather than driver-side loops.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_KEYS = ("symbol", "timeframe")
BAR_VALUES = ("open", "high", "low", "close", "volume")
INDICATORS = (
    "returns",
    "log_returns",
    "hl_ratio",
    "sma_5",
    "close_to_sma_5",
    "sma_20",
    "close_to_sma_20",
    "sma_50",
    "close_to_sma_50",
    "rsi_14",
    "macd",
    "macd_signal",
    "bb_position",
    "volume_ratio",
    "atr",
    "adx",
    "roc_5",
    "roc_20",
)
# Candidate model inputs: the five bar values and the eighteen indicators.
CANDIDATE_FEATURES = BAR_VALUES + INDICATORS

__all__ = ["SERIES_KEYS", "BAR_VALUES", "INDICATORS", "CANDIDATE_FEATURES"]
