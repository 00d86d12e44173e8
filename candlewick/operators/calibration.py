"""Turning scores into observed chances: the best never-falling step function per group.

Neighbouring scores whose shares of positives don't rise belong to one step.
They may be joined in any order, so slices of the score range are settled apart
and only their steps meet in the end; a group with most rows is many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slices of the score range that are settled apart: enough to spread a group with most
# rows, and few, as each costs a call however few scores it holds.
SLICES = 32
STEP_COLUMNS = ("p_from", "p_to", "n_rows", "positives")


def rising_steps(parts: pd.DataFrame) -> pd.DataFrame:
    """Join neighbours of ``parts`` (STEP_COLUMNS) until the share of positives rises at every step."""
    steps: list[tuple[float, float, int, int]] = []
    ordered = parts.sort_values("p_from")
    for low, high, rows, positives in zip(*(ordered[c].tolist() for c in STEP_COLUMNS)):
        while steps and steps[-1][3] * rows >= positives * steps[-1][2]:
            low, _, more_rows, more_positives = steps.pop()
            rows, positives = rows + more_rows, positives + more_positives
        steps.append((low, high, rows, positives))
    return pd.DataFrame(steps, columns=list(STEP_COLUMNS))


def calibration_steps(scored: DataFrame, group: Sequence[str], score: str = "p", label: str = "label") -> DataFrame:
    """Steps of the least-squares never-falling fit of ``label`` (0 or 1) to ``score`` per group.

    Equal scores share a step.  Rows whose score is null or not finite are left out.
    """
    group = list(group)
    s = F.col(score)
    counts = scored.where(F.abs(s) < float("inf")).groupBy(*group, s.alias("p_from")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("positives")
    )
    part = F.floor(F.least(F.greatest(F.col("p_from"), F.lit(0.0)), F.lit(1.0)) * SLICES).alias("part")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scored.select(*group).schema)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        return rising_steps(rows).assign(**{name: rows[name].iloc[0] for name in group})[[*group, *STEP_COLUMNS]]

    schema = f"{columns}, p_from double, p_to double, n_rows bigint, positives bigint"
    slices = counts.select(*group, part, "p_from", F.col("p_from").alias("p_to"), "n_rows", "positives").groupBy(*group, "part").applyInPandas(settle, schema)
    steps = slices.groupBy(*group).applyInPandas(settle, schema)
    return steps.select(
        *group,
        F.row_number().over(Window.partitionBy(*group).orderBy("p_from")).alias("step"),
        *STEP_COLUMNS,
        (F.col("positives") / F.col("n_rows")).alias("calibrated"),
    )
