"""Classifier evaluation as grouped aggregates.

Every report is keyed by caller-chosen group columns (a series and fold, or a
symbol and model version).  Scores are first reduced to small per-group
tables (counts per distinct score, per threshold bucket or per class) and
only those are windowed or expanded, so no step replicates scored rows per
threshold and no group has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import TRADING_FEE

# Decision thresholds tried by the sweep: k / 100 for k = 35..65.
THRESHOLD_GRID = tuple(k / 100.0 for k in range(35, 66))
# Confidence levels of the accuracy-by-confidence report.
CONFIDENCE_LEVELS = (0.05, 0.10, 0.15, 0.20, 0.25)
HIGH_CONFIDENCE = 0.20
MIN_BAND_ROWS = 10
DEFAULT_THRESHOLD = 0.5
BALANCE_PENALTY = 0.2
# Order-preserving buckets that split one group's scores across tasks.
AUC_BUCKETS = 4096


def _lit_grid(values: Sequence[float]) -> Column:
    return F.array(*[F.struct(F.lit(k).alias("k"), F.lit(float(v)).alias("t")) for k, v in enumerate(values)])


def exact_auc(df: DataFrame, group: Sequence[str], score: str = "p", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group, ties counting half; 0.5 when one label is absent.

    Counts per distinct score feed a two-level prefix sum: within coarse,
    order-preserving score buckets, and across the buckets of a group.  A
    group with a third of all rows is still spread over many tasks.
    """
    group = list(group)
    s = F.col(score)
    per_score = df.filter(s.isNotNull()).groupBy(*group, s.alias("__s")).agg(
        F.count_if(F.col(label) == 1).alias("__pos"),
        F.count_if(F.col(label) == 0).alias("__neg"),
    )
    bucket = F.floor(F.least(F.greatest(F.col("__s"), F.lit(0.0)), F.lit(1.0)) * F.lit(AUC_BUCKETS - 1))
    per_score = per_score.withColumn("__b", bucket)
    within = Window.partitionBy(*group, "__b").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("__neg_below", F.coalesce(F.sum("__neg").over(within), F.lit(0)))
    per_bucket = per_score.groupBy(*group, "__b").agg(F.sum("__neg").alias("__bneg"))
    earlier = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__neg_before", F.coalesce(F.sum("__bneg").over(earlier), F.lit(0)))
    joined = per_score.join(per_bucket.select(*group, "__b", "__neg_before"), [*group, "__b"], "inner")
    contribution = F.col("__pos") * (
        F.col("__neg_before") + F.col("__neg_below") + F.lit(0.5) * F.col("__neg")
    ).cast("double")
    totals = joined.groupBy(*group).agg(
        F.sum(contribution).alias("__u"),
        F.sum("__pos").alias("__P"),
        F.sum("__neg").alias("__N"),
    )
    auc = F.when((F.col("__P") == 0) | (F.col("__N") == 0), F.lit(0.5)).otherwise(
        F.col("__u") / (F.col("__P").cast("double") * F.col("__N").cast("double"))
    )
    return totals.select(*group, auc.alias("auc"))


def approx_auc(df: DataFrame, group: Sequence[str], score: str = "p", label: str = "label", bins: int = 8192) -> DataFrame:
    """ROC AUC from a fixed histogram of scores in [0, 1].

    Rows collapse to at most ``bins`` counts per group and label in one
    partial aggregate; within-bin pairs count half.  With 8,192 bins the
    error is at most the share of positive-negative pairs that share a bin,
    well under 0.005 for spread-out probabilities.
    """
    group = list(group)
    s = F.col(score)
    b = F.floor(F.least(F.greatest(s, F.lit(0.0)), F.lit(1.0)) * F.lit(bins - 1e-9)).cast("int")
    hist = df.filter(s.isNotNull()).groupBy(*group, b.alias("__b")).agg(
        F.count_if(F.col(label) == 1).alias("__pos"),
        F.count_if(F.col(label) == 0).alias("__neg"),
    )
    earlier = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("__neg_below", F.coalesce(F.sum("__neg").over(earlier), F.lit(0)))
    totals = hist.groupBy(*group).agg(
        F.sum(F.col("__pos") * (F.col("__neg_below") + F.lit(0.5) * F.col("__neg"))).alias("__u"),
        F.sum("__pos").alias("__P"),
        F.sum("__neg").alias("__N"),
        F.sum(F.col("__pos") + F.col("__neg")).alias("n_rows"),
    )
    auc = F.when((F.col("__P") == 0) | (F.col("__N") == 0), F.lit(0.5)).otherwise(
        F.col("__u") / (F.col("__P").cast("double") * F.col("__N").cast("double"))
    )
    return totals.select(*group, F.col("n_rows").cast("bigint"), auc.alias("auc"))


def accuracy_at(df: DataFrame, group: Sequence[str], pred: Column, label: str = "label") -> DataFrame:
    """Rows and share of correct predictions per group."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((pred == F.col(label)).cast("double")).alias("accuracy"),
    )


def threshold_sweep(
    df: DataFrame,
    group: Sequence[str],
    score: str = "p",
    label: str = "label",
    thresholds: Sequence[float] = THRESHOLD_GRID,
) -> DataFrame:
    """Fee- and balance-adjusted score of every threshold predicting both classes.

    Each row is first reduced to the number of thresholds below its score,
    leaving at most ``2 * (len(thresholds) + 1)`` counts per group; the grid
    expands only those counts.
    """
    group = list(group)
    thresholds = sorted(float(t) for t in thresholds)
    s = F.col(score)
    above = sum((s > F.lit(t)).cast("int") for t in thresholds)
    counts = df.groupBy(*group, above.alias("__above"), F.col(label).alias("__y")).agg(F.count(F.lit(1)).alias("__n"))
    expanded = counts.select("*", F.explode(_lit_grid(thresholds)).alias("__g"))
    pred = (F.col("__above") > F.col("__g.k")).cast("int")
    per_t = expanded.groupBy(*group, F.col("__g.t").alias("threshold")).agg(
        F.sum("__n").alias("n_rows"),
        F.sum(F.when(pred != F.col("__y"), F.col("__n")).otherwise(F.lit(0))).alias("errors"),
        F.sum(F.when(pred == 1, F.col("__n")).otherwise(F.lit(0))).alias("__positives"),
    )
    per_t = per_t.filter((F.col("__positives") > 0) & (F.col("__positives") < F.col("n_rows")))
    n = F.col("n_rows").cast("double")
    accuracy = (F.col("n_rows") - F.col("errors")).cast("double") / n
    rate = F.col("__positives").cast("double") / n
    score_col = F.when(
        F.col("errors") > 0,
        accuracy - F.lit(TRADING_FEE) * n / F.col("errors").cast("double") - F.abs(rate - F.lit(0.5)) * F.lit(BALANCE_PENALTY),
    )
    return per_t.select(
        *group,
        "threshold",
        F.col("n_rows").cast("bigint"),
        F.col("errors").cast("bigint"),
        accuracy.alias("accuracy"),
        rate.alias("positive_rate"),
        score_col.alias("score"),
    )


def best_threshold(sweep: DataFrame, groups: DataFrame, group: Sequence[str]) -> DataFrame:
    """Highest score above 0, the lowest threshold on ties; else 0.5 with a NULL score.

    ``groups`` lists every group that must get a row.
    """
    group = list(group)
    w = Window.partitionBy(*group).orderBy(F.col("score").desc(), F.col("threshold").asc())
    best = (
        sweep.filter(F.col("score").isNotNull() & (F.col("score") > 0))
        .withColumn("__r", F.row_number().over(w))
        .filter(F.col("__r") == 1)
        .select(*group, F.col("threshold").alias("__t"), F.col("score").alias("best_score"))
    )
    return groups.select(*group).distinct().join(best, group, "left").select(
        *group,
        F.coalesce(F.col("__t"), F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        "best_score",
    )


def with_tuned_prediction(scored: DataFrame, thresholds: DataFrame, group: Sequence[str], score: str = "p") -> DataFrame:
    """Attach each group's tuned threshold and ``pred = score > threshold``.

    The threshold table has one row per group, so it is broadcast when small
    and shuffled on the group otherwise (adaptive execution decides at run time).
    """
    group = list(group)
    joined = scored.join(thresholds.select(*group, "threshold"), group, "inner")
    return joined.withColumn("pred", (F.col(score) > F.col("threshold")).cast("int"))


def prediction_distribution(pred: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count and percent per predicted class, both classes always present."""
    group = list(group)
    agg = pred.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__total"),
        F.count_if(F.col("pred") == 0).alias("__c0"),
        F.count_if(F.col("pred") == 1).alias("__c1"),
    )
    rows = agg.select(
        *group,
        "__total",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("pred_class"), F.col("__c0").alias("n_rows")),
                F.struct(F.lit(1).alias("pred_class"), F.col("__c1").alias("n_rows")),
            )
        ).alias("__r"),
    )
    return rows.select(
        *group,
        F.col("__r.pred_class").alias("pred_class"),
        F.col("__r.n_rows").cast("bigint").alias("n_rows"),
        (F.lit(100.0) * F.col("__r.n_rows") / F.col("__total")).alias("percent"),
    )


def confusion_counts(pred: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    y, p = F.col(label), F.col("pred")
    return pred.groupBy(*group).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def classification_report(pred: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means.

    A class appears when it occurs among labels or predictions; undefined
    ratios are 0.
    """
    group = list(group)
    cm = confusion_counts(pred, group, label)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")

    def cls(name: str, tp: Column, fp: Column, fn: Column) -> Column:
        precision = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
        recall = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(F.lit(2.0) * precision * recall, precision + recall), F.lit(0.0))
        present = (tp + fp + fn) > 0
        return F.when(
            present,
            F.struct(
                F.lit(name).alias("row_label"),
                precision.alias("precision"),
                recall.alias("recall"),
                f1.alias("f1"),
                (tp + fn).cast("bigint").alias("support"),
            ),
        )

    c0 = cls("0", F.col("tn"), F.col("fn"), F.col("fp"))
    c1 = cls("1", F.col("tp"), F.col("fp"), F.col("fn"))
    classes = cm.select(*group, n.alias("__n"), (F.col("tn") + F.col("tp")).alias("__correct"), F.filter(F.array(c0, c1), lambda x: x.isNotNull()).alias("__c"))
    k = F.size("__c").cast("double")

    def mean_of(field: str) -> Column:
        return F.aggregate("__c", F.lit(0.0), lambda acc, x: acc + x[field]) / k

    def weighted_of(field: str) -> Column:
        return F.aggregate("__c", F.lit(0.0), lambda acc, x: acc + x[field] * x["support"]) / F.col("__n").cast("double")

    accuracy = F.col("__correct").cast("double") / F.col("__n").cast("double")
    summary = F.array(
        F.struct(
            F.lit("accuracy").alias("row_label"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            accuracy.alias("f1"),
            F.col("__n").cast("bigint").alias("support"),
        ),
        F.struct(
            F.lit("macro avg").alias("row_label"),
            mean_of("precision").alias("precision"),
            mean_of("recall").alias("recall"),
            mean_of("f1").alias("f1"),
            F.col("__n").cast("bigint").alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("row_label"),
            weighted_of("precision").alias("precision"),
            weighted_of("recall").alias("recall"),
            weighted_of("f1").alias("f1"),
            F.col("__n").cast("bigint").alias("support"),
        ),
    )
    rows = classes.select(*group, F.explode(F.concat("__c", summary)).alias("__r"))
    return rows.select(*group, "__r.row_label", "__r.precision", "__r.recall", "__r.f1", "__r.support")


def accuracy_by_confidence(
    pred: DataFrame,
    group: Sequence[str],
    levels: Sequence[float] = CONFIDENCE_LEVELS,
    min_rows: int = MIN_BAND_ROWS,
    label: str = "label",
) -> DataFrame:
    """Rows, share and accuracy above each confidence level (bands overlap).

    Each row is reduced to the number of levels it exceeds before the level
    grid is expanded.
    """
    group = list(group)
    levels = sorted(float(x) for x in levels)
    conf = F.col("confidence")
    above = sum((conf > F.lit(x)).cast("int") for x in levels)
    counts = pred.groupBy(*group, above.alias("__above")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("pred") == F.col(label)).alias("__hit"),
    )
    total = F.sum("__n").over(Window.partitionBy(*group))
    counts = counts.withColumn("__total", total)
    expanded = counts.select("*", F.explode(_lit_grid(levels)).alias("__g")).filter(F.col("__above") > F.col("__g.k"))
    bands = expanded.groupBy(*group, F.col("__g.t").alias("min_confidence")).agg(
        F.sum("__n").alias("n_rows"),
        F.sum("__hit").alias("__hits"),
        F.first("__total").alias("__total"),
    )
    return bands.filter(F.col("n_rows") >= min_rows).select(
        *group,
        "min_confidence",
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows") / F.col("__total")).alias("share"),
        (F.col("__hits") / F.col("n_rows")).alias("accuracy"),
    )


def high_confidence_summary(pred: DataFrame, group: Sequence[str], level: float = HIGH_CONFIDENCE, label: str = "label") -> DataFrame:
    """Rows above the confidence level with share, accuracy and confusion counts.

    The four counts are NULL unless the subset predicts both classes.
    """
    group = list(group)
    conf, y, p = F.col("confidence"), F.col(label), F.col("pred")
    hi = conf > F.lit(level)
    agg = pred.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__total"),
        F.count_if(hi).alias("n_rows"),
        F.count_if(hi & (p == y)).alias("__hits"),
        F.count_if(hi & (y == 0) & (p == 0)).alias("tn"),
        F.count_if(hi & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(hi & (y == 1) & (p == 0)).alias("fn"),
        F.count_if(hi & (y == 1) & (p == 1)).alias("tp"),
    )
    both = ((F.col("tn") + F.col("fn")) > 0) & ((F.col("fp") + F.col("tp")) > 0)
    return agg.filter(F.col("n_rows") > 0).select(
        *group,
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows") / F.col("__total")).alias("share"),
        (F.col("__hits") / F.col("n_rows")).alias("accuracy"),
        *[F.when(both, F.col(c)).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
    )
