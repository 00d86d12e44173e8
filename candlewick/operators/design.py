"""Design matrices for the tree models: one feature array per row, in each series' selected order.

Features are chosen per series, so the array layout differs between series;
each series' ordered feature list (rank 1 first) turns the 23 candidate
values of a row into its model input.  Each value also gets a quantile bin
(per series and feature, ties sharing a bin) so split search can aggregate
histograms instead of sorting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import CANDIDATE_FEATURES, SERIES_KEYS

N_BINS = 32


def feature_index_map():
    return F.create_map(*[x for i, name in enumerate(CANDIDATE_FEATURES) for x in (F.lit(name), F.lit(i))])


def feature_layout(selection: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: ``names`` and ``positions`` (into the candidate list) in rank order."""
    keys = list(keys)
    ordered = selection.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("rank", "feature"))).alias("__f"))
    index = feature_index_map()
    return ordered.select(
        *keys,
        F.transform("__f", lambda s: s["feature"]).alias("names"),
        F.transform("__f", lambda s: F.element_at(index, s["feature"])).alias("positions"),
    )


def with_feature_array(rows: DataFrame, layout: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add ``x``: the row's selected feature values in its series' layout order.

    The layout table has one row per series; it is joined on the series key.
    """
    keys = list(keys)
    candidates = F.array(*[F.col(c).cast("double") for c in CANDIDATE_FEATURES])
    joined = rows.withColumn("__all", candidates).join(layout.select(*keys, "positions"), keys, "inner")
    return joined.withColumn("x", F.transform("positions", lambda p: F.element_at("__all", p + 1))).drop("__all", "positions")


def quantile_bins(x: np.ndarray, n_bins: int = N_BINS) -> np.ndarray:
    """The quantile bin of each value of ``x`` (rows, features); ties share a bin."""
    ranks = np.stack([np.searchsorted(np.sort(values), values) for values in x.T], axis=1)
    return np.minimum(ranks * n_bins // len(x), n_bins - 1)


def with_bins(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, row_id: str = "open_time", n_bins: int = N_BINS) -> DataFrame:
    """Add ``b``: per-feature quantile bins, computed per series over the given rows."""
    keys = list(keys)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys, row_id).schema)

    def bins(part: pd.DataFrame) -> pd.DataFrame:
        return part[[*keys, row_id]].assign(b=list(quantile_bins(np.stack(part["x"].to_numpy()), n_bins)))

    arrays = rows.select(*keys, row_id, "x").groupBy(*keys).applyInPandas(bins, f"{schema}, b array<int>")
    return rows.join(arrays, [*keys, row_id], "inner")


def with_group_id(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """A 64-bit id per group (hash of its key), so row-level tables carry one column, not strings."""
    return df.withColumn("gid", F.xxhash64(*group))
