"""Comparing model versions on the bars that both of them scored."""

from __future__ import annotations

from math import exp, lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.operators.evaluation import exact_auc

PAIR = ("symbol", "version_a", "version_b")


def uneven_split_chance(a: int, b: int) -> float:
    """Chance that ``a + b`` tosses of a fair coin split at least as unevenly as ``a`` to ``b``."""
    n, fewer = a + b, min(a, b)
    if a == b:
        return 1.0
    likeliest = exp(lgamma(n + 1) - lgamma(fewer + 1) - lgamma(n - fewer + 1) - n * log(2))
    k = np.arange(fewer, 0, -1)
    return min(1.0, 2 * likeliest * (1 + np.cumprod(k / (n - k + 1)).sum()))


def _split_chances(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([uneven_split_chance(int(x), int(y)) for x, y in zip(a, b)], dtype=float)


def compare_versions(scored: DataFrame) -> DataFrame:
    """Accuracy, AUC and a sign test for every two versions that scored bars of one symbol.

    ``scored`` holds ``prediction_id, symbol, timeframe, bar_time, model_version,
    scored_at, p, signal, label, next_return``.  Of several predictions of one version
    for a bar the last scored counts, then the largest id.  Rows whose ``p`` or
    ``next_return`` isn't finite are left out.
    """
    bar = [*SERIES_KEYS, "bar_time"]
    finite = scored.where((F.abs("p") < float("inf")) & (F.abs("next_return") < float("inf")))
    last = F.max_by(F.struct("p", "signal", "label"), F.struct("scored_at", "prediction_id"))
    # One row per bar with the few versions that scored it, so pairs form without a join.
    judged = finite.groupBy(*bar, "model_version").agg(last.alias("of")).groupBy(*bar).agg(
        F.array_sort(F.collect_list(F.struct("model_version", "of.p", "of.signal", "of.label"))).alias("versions")
    )
    first = judged.select("symbol", "versions", F.posexplode("versions").alias("at", "a"))
    pairs = first.select("symbol", "a", F.explode(F.expr("slice(versions, at + 2, size(versions))")).alias("b")).select(
        "symbol", F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b"), F.col("a.label").alias("label"),
        F.col("a.p").alias("p_a"), F.col("b.p").alias("p_b"),
        (F.col("a.signal") == F.col("a.label")).alias("right_a"), (F.col("b.signal") == F.col("b.label")).alias("right_b"),
    )
    counts = pairs.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.avg(F.col("right_a").cast("double")).alias("accuracy_a"),
        F.avg(F.col("right_b").cast("double")).alias("accuracy_b"),
        F.count_if(F.col("right_a") & ~F.col("right_b")).alias("only_a_right"),
        F.count_if(F.col("right_b") & ~F.col("right_a")).alias("only_b_right"),
    )
    auc_a, auc_b = (exact_auc(pairs, PAIR, score=f"p_{side}").withColumnRenamed("auc", f"auc_{side}") for side in "ab")
    chance = F.pandas_udf(_split_chances, "double")
    return counts.join(auc_a, list(PAIR)).join(auc_b, list(PAIR)).select(
        *PAIR, "n_bars", "accuracy_a", "accuracy_b", "auc_a", "auc_b", "only_a_right", "only_b_right",
        chance("only_a_right", "only_b_right").alias("p_value"),
    )
