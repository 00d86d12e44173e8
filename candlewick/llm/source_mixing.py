"""Mix a corpus to target shares of source, language and topic, then sample it.

Token counts per cell (source, language, topic) are raked: each marginal in
turn is scaled to its target until all agree.  Documents are then drawn with
probabilities proportional to the weight of their cell, calibrated so that the
sample holds the wanted number of tokens.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import free_name, stored

log = logging.getLogger(__name__)

AXES = ("source", "lang", "topic")
PATIENCE = 10  # sweeps without a smaller gap after which raking ends
WORD = r"[^\x20\x09-\x0D]+"
# Marks of a topic, tried in this order; a text without any is general prose.
TOPIC_MARKS = {
    "tables": (" | ",),
    "legal": ("license", "copyright", "all rights reserved"),
    "technical": ("http://", "https://", " = ", "();", "</"),
}


def marked_topic(text: Column, marks: Mapping[str, tuple[str, ...]] = TOPIC_MARKS) -> Column:
    """The first topic with one of its marks in the text, else ``general``."""
    lower, topic = F.lower(text), F.lit("general")
    for name, found in reversed(marks.items()):
        hit = F.lit(False)
        for mark in found:
            hit = hit | lower.contains(mark)
        topic = F.when(hit, F.lit(name)).otherwise(topic)
    return topic


def measured(docs: DataFrame, topic: Column | None = None) -> DataFrame:
    """``docs`` with a struct of each row's cell and tokens, as the last column."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cell = F.struct(
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(marked_topic(text) if topic is None else topic, F.lit("")).alias("topic"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
    )
    return docs.withColumn(free_name(docs, "cell"), cell)


def tempered_targets(cells: DataFrame, axis: str, power: float) -> DataFrame:
    """``(axis, target)``: token shares raised to ``power`` and scaled to sum to 1.

    1 keeps the shares as they are and 0 makes all values equal.
    """
    share = cells.groupBy(axis).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("mass")).where("mass > 0")
    total = share.agg(F.sum("mass")).first()[0] or 1.0
    return share.select(axis, (F.col("mass") / total).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 1e-3, most_combinations: int = 10_000) -> DataFrame:
    """``cells`` with a ``weight`` that brings every marginal of weighted tokens to its target share.

    ``cells`` holds a row for each combination of values with its ``tokens``;
    values without a target get weight 0.  Each sweep scales all marginals in
    turn, until none is off its target by more than a share ``tolerance`` of it.
    Where targets contradict each other the gap stops shrinking; what is left of
    it is logged as a warning.

    The axis with most values, such as the source, stays in Spark.  The others
    mostly have few values: if those form at most ``most_combinations``, a sweep
    is one small job that returns a number for each.  Otherwise every sweep writes
    the cells anew.
    """
    sizes = {axis: goal.count() for axis, goal in targets.items()}
    widest = max(sizes, key=sizes.get)
    if math.prod(n for axis, n in sizes.items() if axis != widest) > most_combinations:
        return rake_by_tables(cells, targets, tolerance)
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    goals = {axis: {r[0]: r[1] for r in goal.collect()} for axis, goal in targets.items() if axis != widest}
    within = reduce(lambda rows, axis: rows.where(F.col(axis).isin(list(goals[axis]))), goals, cells)
    parts = within.groupBy(widest).agg(F.collect_list(F.struct(*goals, "tokens")).alias("parts"))
    rows = stored(parts.join(targets[widest], widest), "cells-by-value")
    factors = {axis: dict.fromkeys(goal, 1.0) for axis, goal in goals.items()}

    def weighted() -> DataFrame:
        """The parts of each value with weights that meet the target of the value itself."""
        maps = {axis: F.map_from_arrays(F.lit(list(f)), F.lit(list(f.values()))) for axis, f in factors.items() if f}
        scale = lambda part: reduce(Column.__mul__, [F.element_at(m, part[axis]) for axis, m in maps.items()], F.lit(1.0))
        mass = F.aggregate("parts", F.lit(0.0), lambda s, part: s + part["tokens"] * scale(part))
        own = rows.select(widest, "parts", F.when(mass > 0, F.col("target") * total / mass).otherwise(0.0).alias("own"))
        return own.select(widest, F.inline(F.transform("parts", lambda part: F.struct(part.alias("part"), (F.col("own") * scale(part)).alias("weight")))))

    gaps: list[float] = []
    while total:
        now = weighted().groupBy(*[F.col("part")[axis].alias(axis) for axis in goals]).agg(F.sum(F.col("weight") * F.col("part.tokens")).alias("mass")).collect()
        mass = {tuple(r)[:-1]: r["mass"] for r in now}
        gaps.append(max((_scale_axis(mass, i, goals[axis], total)[1] for i, axis in enumerate(goals)), default=0.0))
        if _settled(gaps, tolerance):
            break
        for i, axis in enumerate(goals):
            scales, _ = _scale_axis(mass, i, goals[axis], total)
            mass = {key: m * scales[key[i]] for key, m in mass.items()}
            factors[axis] = {value: f * scales[value] for value, f in factors[axis].items()}
    found = weighted().select(widest, *[F.col("part")[c].alias(c) for c in (*goals, "tokens")], "weight")
    return cells.join(found.drop("tokens"), list(targets), "left").select(*cells.columns, F.coalesce("weight", F.lit(0.0)).alias("weight"))


def _scale_axis(mass: Mapping[tuple, float], place: int, goal: Mapping[str, float], total: float) -> tuple[dict[str, float], float]:
    """What each value of an axis must be multiplied with, and the largest share by which one is off."""
    now = dict.fromkeys(goal, 0.0)
    for key, m in mass.items():
        now[key[place]] += m
    scales = {value: goal[value] * total / m if m > 0 else 0.0 for value, m in now.items()}
    return scales, max((abs(now[value] / (g * total) - 1) for value, g in goal.items() if g > 0), default=0.0)


def _settled(gaps: list[float], tolerance: float) -> bool:
    """Whether the last gap is small enough, or has stopped shrinking."""
    if gaps[-1] <= tolerance:
        return True
    if len(gaps) > PATIENCE and min(gaps[-PATIENCE:]) > 0.999 * min(gaps[:-PATIENCE]):
        log.warning("The targets of the mix can't all be met: a share is off by %.2g of its target", gaps[-1])
        return True
    return False


def rake_by_tables(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float) -> DataFrame:
    """As ``rake``, for any number of values on every axis."""
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = cells.withColumn("weight", F.lit(1.0))
    goals = {axis: stored(goal, "targets") for axis, goal in targets.items()}
    gaps: list[float] = []
    while total:
        for axis, goal in goals.items():
            now = cells.groupBy(axis).agg(F.sum(F.col("weight") * F.col("tokens")).alias("now"))
            scale = now.join(goal, axis).select(axis, F.when(F.col("now") > 0, F.col("target") * total / F.col("now")).otherwise(0.0).alias("scale"))
            cells = cells.join(scale, axis, "left").withColumn("weight", F.col("weight") * F.coalesce("scale", F.lit(0.0))).drop("scale")
        cells = stored(cells, "raked")
        gaps.append(largest_gap(cells, goals, total))
        if _settled(gaps, tolerance):
            break
    return cells


def largest_gap(cells: DataFrame, goals: Mapping[str, DataFrame], total: float) -> float:
    """How far the weighted tokens of any value are from their target, as a share of it."""
    gaps = []
    for axis, goal in goals.items():
        now = cells.groupBy(axis).agg(F.sum(F.col("weight") * F.col("tokens")).alias("now"))
        gaps.append(goal.where("target > 0").join(now, axis, "left").select(F.abs(F.coalesce("now", F.lit(0.0)) / (F.col("target") * total) - 1).alias("gap")))
    return reduce(DataFrame.unionAll, gaps).agg(F.max("gap")).first()[0] or 0.0


def calibrate(cells: DataFrame, token_share: float) -> DataFrame:
    """``cells`` with a ``probability`` per document, so that the sample is expected to hold ``token_share`` of all tokens.

    Probabilities are proportional to weights.  A cell can't give more than it
    has: where that would take a probability over 1 the cell is taken whole,
    and the others make up for it.
    """
    factor, before = token_share, None
    while factor != before:
        full = F.col("weight") * factor >= 1
        r = cells.agg(
            F.sum("tokens").alias("all"),
            F.sum(F.when(full, F.col("tokens")).otherwise(0)).alias("whole"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight") * F.col("tokens"))).alias("open"),
        ).first()
        if not r["open"]:
            break
        before, factor = factor, max(factor, (token_share * r["all"] - r["whole"]) / r["open"])
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * factor))


def mix(docs: DataFrame, powers: Mapping[str, float] | None = None, token_share: float = 0.5, topic: Column | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with a last struct column ``mix (source, lang, topic, tokens, weight, probability, sampled)``.

    ``powers`` says how far each axis is evened out (default 0.7 for each).
    Null values form a value of their own.  A row without tokens is never
    drawn.  The draw depends on the id alone, so repeated rows share their fate
    and a rerun draws the same sample.
    """
    powers = powers or dict.fromkeys(AXES, 0.7)
    rows = measured(docs, topic)
    cell = rows.columns[-1]
    cells = stored(rows.groupBy(*[F.col(cell)[a].alias(a) for a in AXES]).agg(F.sum(F.col(cell)["tokens"]).alias("tokens")).where("tokens > 0"), "cells")
    # Written, so that Spark knows how small it is before it joins the documents.
    drawn = stored(calibrate(rake(cells, {a: tempered_targets(cells, a, powers[a]) for a in AXES}), token_share), "drawn")
    known, odds_at = free_name(rows, "known"), free_name(rows, "odds")
    odds = drawn.select(F.struct(*AXES).alias(known), F.struct("weight", "probability").alias(odds_at))
    key = F.struct(*[F.col(cell)[a].alias(a) for a in AXES])
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / float(1 << 53)
    odd = lambda name: F.coalesce(F.col(odds_at)[name], F.lit(0.0))
    sampled = (chance < odd("probability")) & (F.col(cell)["tokens"] > 0)
    result = F.struct(*[F.col(cell)[a].alias(a) for a in (*AXES, "tokens")], odd("weight").alias("weight"), odd("probability").alias("probability"), sampled.alias("sampled"))
    return rows.join(odds, key == F.col(known), "left").select(*docs.columns, result.alias(free_name(docs, "mix")))
