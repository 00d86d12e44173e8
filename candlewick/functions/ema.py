"""Adjusted exponential moving average as Spark window expressions.

The adjusted EMA of ``x`` with span ``s`` at row ``i`` (0-based) is

    ema_i = sum_k beta^k x_(i-k) / sum_k beta^k,    beta = 1 - 2 / (s + 1),

summed over every earlier row of the series.  Spark has no scan primitive, so
the numerator is built from two window passes in O(1) work per row:

* rows are cut into blocks of ``B`` consecutive rows with ``beta^B < 1e-17``;
* inside a block a running sum of ``x_j * beta^-q_j`` (``q`` the position in
  the block) rescaled by ``beta^q`` gives the block-local weighted sum;
* the value at the end of the previous block, carried in with one range
  frame over the block number, adds the history; anything older is weighted
  by less than ``beta^B`` and is below double precision.

``beta^-q`` stays far below the double range for every span >= 2, and the
scaled terms keep one sign for positive inputs, so the result agrees with the
direct sum to about 1e-15 relative.

Both window passes sort by ``(series, block, row)``; other trailing windows
of the same series that order by ``(block, row)`` reuse that sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NEGLIGIBLE = 1e-17
_MAX_SCALE = 1e200


def ema_beta(span: float) -> float:
    if span < 1:
        raise ValueError("span must be >= 1")
    return 1.0 - 2.0 / (span + 1.0)


def ema_block_length(span: float) -> int:
    """Rows per block: enough that one block of decay is below double precision."""
    beta = ema_beta(span)
    if beta <= 0.0:
        return 1
    return max(1, math.ceil(math.log(_NEGLIGIBLE) / math.log(beta)))


def block_length_for(spans: Sequence[float]) -> int:
    """One block length valid for all ``spans`` (long enough, and no overflow)."""
    block = max(ema_block_length(s) for s in spans)
    for s in spans:
        beta = ema_beta(s)
        if beta > 0.0 and (block - 1) * -math.log(beta) > math.log(_MAX_SCALE):
            raise ValueError(f"spans {list(spans)} cannot share one block length")
    return block


def block_of(index: str | Column, block: int) -> Column:
    i = F.col(index) if isinstance(index, str) else index
    return F.floor(i / F.lit(block))


def _value(v: str | Column) -> Column:
    return F.col(v) if isinstance(v, str) else v


def with_adjusted_ema(
    df: DataFrame,
    specs: Sequence[tuple[str, str | Column, float]],
    keys: Sequence[str],
    index: str,
    block_col: str,
    block: int,
) -> DataFrame:
    """Add one adjusted-EMA column per ``(name, value, span)``.

    ``index`` is a 0-based, gap-free row number within each series of
    ``keys`` and ``block_col`` is ``floor(index / block)`` with ``block`` from
    ``block_length_for`` over (at least) these spans.  Values must be non-null.
    """
    i = F.col(index)
    pos = i - F.col(block_col) * F.lit(block)
    in_block = Window.partitionBy(*keys, block_col).orderBy(index).rowsBetween(Window.unboundedPreceding, 0)
    prev_block = Window.partitionBy(*keys).orderBy(block_col).rangeBetween(-1, -1)
    local = []
    for name, value, span in specs:
        beta = F.lit(ema_beta(span))
        local.append((F.sum(_value(value) * F.pow(beta, -pos)).over(in_block) * F.pow(beta, pos)).alias(f"__ema_local_{name}"))
    out = df.select("*", *local)
    carried = []
    for name, _, span in specs:
        beta = ema_beta(span)
        loc = F.col(f"__ema_local_{name}")
        prev_end = F.max(F.when(pos == F.lit(block - 1), loc)).over(prev_block)
        numerator = loc + F.coalesce(prev_end * F.pow(F.lit(beta), pos + 1), F.lit(0.0))
        weight = (F.lit(1.0) - F.pow(F.lit(beta), i + 1)) / F.lit(1.0 - beta) if beta > 0.0 else F.lit(1.0)
        carried.append((numerator / weight).alias(name))
    return out.select(*df.columns, *carried)
