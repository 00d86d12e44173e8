"""What trading on scored predictions would have earned, threshold by threshold.

A month of trades boils down to a few numbers: where equity ends, its highest and
lowest point, and its worst fall, all relative to where it starts.  Months are
computed apart and then chained, so a long series is never one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import TRADING_FEE
from candlewick.operators.evaluation import THRESHOLD_GRID

PART = "threshold double, n_trades bigint, n_wins bigint, total double, growth double, top double, bottom double, fall double"


def _month_of_trades(rows: pd.DataFrame, thresholds: np.ndarray, fee: float) -> pd.DataFrame:
    rows = rows.sort_values(["bar_time", "prediction_id"])
    r = rows["next_return"].to_numpy() - fee
    taken = rows["p"].to_numpy() > thresholds[:, None]
    equity = np.cumprod(np.where(taken, 1 + r, 1.0), axis=1)
    peak = np.maximum(np.maximum.accumulate(equity, axis=1), 1)
    return pd.DataFrame({
        "threshold": thresholds, "n_trades": taken.sum(axis=1), "n_wins": (taken & (r > 0)).sum(axis=1), "total": np.where(taken, r, 0).sum(axis=1),
        "growth": equity[:, -1], "top": peak[:, -1], "bottom": equity.min(axis=1), "fall": (1 - equity / peak).max(axis=1),
    })


def backtest(scored: DataFrame, group: Sequence[str], thresholds: Sequence[float] = THRESHOLD_GRID, fee: float = TRADING_FEE) -> DataFrame:
    """Trades, wins, mean net return, final equity and largest drawdown per group and threshold.

    ``scored`` holds ``prediction_id, bar_time, p`` and ``next_return``.  Every
    prediction above a threshold is one trade; they follow each other by bar time
    and then id.
    """
    group, grid = list(group), np.array(thresholds, float)
    keys = scored.select(*group).schema
    rows = scored.select(*group, "prediction_id", "bar_time", "p", "next_return", F.date_trunc("month", "bar_time").alias("month"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        first = {name: rows[name].iloc[0] for name in (*group, "month")}
        found = _month_of_trades(rows, grid, fee).assign(**first)
        return found[[*group, "month", *(c for c in found.columns if c not in first)]]

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keys)
    months = rows.groupBy(*group, "month").applyInPandas(run, f"{columns}, month timestamp, {PART}")
    start = F.struct(F.lit(1.0).alias("equity"), F.lit(1.0).alias("peak"), F.lit(0.0).alias("fall"))
    chained = F.aggregate(
        F.array_sort(F.collect_list(F.struct("month", "growth", "top", "bottom", "fall"))),
        start,
        lambda s, m: F.struct(
            (s["equity"] * m["growth"]).alias("equity"),
            F.greatest(s["peak"], s["equity"] * m["top"]).alias("peak"),
            F.greatest(s["fall"], m["fall"], 1 - s["equity"] * m["bottom"] / s["peak"]).alias("fall"),
        ),
    )
    totals = months.groupBy(*group, "threshold").agg(*[F.sum(c).alias(c) for c in ("n_trades", "n_wins", "total")], chained.alias("end"))
    return totals.select(
        *group, "threshold", "n_trades", "n_wins", F.try_divide("total", "n_trades").alias("mean_net_return"),
        F.col("end.equity").alias("final_equity"), F.col("end.fall").alias("max_drawdown"),
    )
