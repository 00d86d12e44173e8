"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Blend weights of the three-model ensemble, in the order they are summed.
ENSEMBLE_WEIGHTS = (("p_random_forest", 0.40), ("p_extra_trees", 0.35), ("p_gradient_boost", 0.25))
# Round-trip trading fee subtracted from accuracy.
TRADING_FEE = 0.0012
# A bar is a positive example when its next return exceeds this.
LABEL_THRESHOLD = 0.005


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and +/-infinity, the value otherwise."""
    x = col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def is_finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, finite number."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor (no ANSI error)."""
    return F.try_divide(col(num), col(den))


def all_positive(names: Iterable[str]) -> Column:
    """Every value is > 0. NULL and NaN fail (Spark orders NaN above +inf)."""
    cond = F.lit(True)
    for name in names:
        x = F.col(name)
        cond = cond & F.coalesce((x > 0) & ~F.isnan(x), F.lit(False))
    return cond


def full_window(agg, x: str | Column, window: WindowSpec, n: int) -> Column:
    """``agg(x)`` over a trailing window, NULL until all ``n`` rows hold a value."""
    x = col(x)
    return F.when(F.count(x).over(window) == n, agg(x).over(window))


def blend(weights=ENSEMBLE_WEIGHTS, missing_as_zero: bool = True) -> Column:
    """Weighted sum of model probabilities; a missing term counts as 0."""
    total = None
    for name, weight in weights:
        term = F.coalesce(F.col(name), F.lit(0.0)) if missing_as_zero else F.col(name)
        term = term * F.lit(weight)
        total = term if total is None else total + term
    return total


def confidence(p: str | Column) -> Column:
    """Distance of the blended probability from 0.5."""
    return F.abs(col(p) - F.lit(0.5))


def threshold_label(next_return: str | Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """1 when the next return is strictly above the threshold, else 0."""
    return (col(next_return) > F.lit(threshold)).cast("int")


def symbol_slug(symbol: str | Column) -> Column:
    """Symbol without '/', as used in file names."""
    return F.translate(col(symbol), "/", "")
