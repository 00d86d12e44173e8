"""How far a month's feature values lie from all earlier ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import CANDIDATE_FEATURES, SERIES_KEYS

MIN_EARLIER_ROWS = 500


def distance(before: np.ndarray, month: np.ndarray) -> float:
    """Largest gap between the two shares of values up to any limit (Kolmogorov and Smirnov); both arrays sorted.

    Between two values of ``month`` its share stays and the other only grows, so
    the gap is largest at such a value or just below it.
    """
    return max(np.abs(np.searchsorted(before, month, side) / len(before) - np.searchsorted(month, month, side) / len(month)).max() for side in ("left", "right"))


def monthly_drift(labelled: DataFrame, min_earlier: int = MIN_EARLIER_ROWS) -> DataFrame:
    """``distance`` of every feature per series and calendar month with at least ``min_earlier`` earlier rows.

    Each task takes one series, at most a row per bar; its rows are merged month by month.
    """
    features = list(CANDIDATE_FEATURES)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out, before = [], np.empty((0, len(features)))
        for month, part in rows.groupby("month"):
            now = np.sort(part[features].to_numpy(float), axis=0)
            if len(before) >= min_earlier:
                far = [distance(before[:, i], now[:, i]) for i in range(len(features))]
                out.append(pd.DataFrame({"month": month, "feature": features, "n_before": len(before), "n_month": len(now), "distance": far}))
            before = np.sort(np.vstack([before, now]), axis=0, kind="stable")
        found = pd.concat(out) if out else pd.DataFrame(columns=["month", "feature", "n_before", "n_month", "distance"])
        return found.assign(**{key: rows[key].iloc[0] for key in SERIES_KEYS})[[*SERIES_KEYS, *found.columns]]

    schema = "symbol string, timeframe string, month timestamp, feature string, n_before bigint, n_month bigint, distance double"
    return labelled.select(*SERIES_KEYS, F.date_trunc("month", "open_time").alias("month"), *features).groupBy(*SERIES_KEYS).applyInPandas(run, schema)
