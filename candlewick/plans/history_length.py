"""How much history is worth training on: models of ever shorter histories, judged on the same later bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.operators import design as de
from candlewick.operators import evaluation as ev
from candlewick.operators import folds as fo
from candlewick.operators import labelling as lb
from candlewick.plans import models as md
from candlewick.plans.bar_jobs import clean_bars_of, persist_partitioned
from candlewick.session import scratch_path
from candlewick.sources.bar_feed import by_series

SERIES = list(SERIES_KEYS)
BY_LENGTH = [*SERIES, "max_bars"]
# Four years of hourly bars, and half as many five times over.
HISTORY_LENGTHS = (35_040, 17_520, 8_760, 4_380, 2_190, 1_095)


def histories(bars: DataFrame, starts: DataFrame, lengths: Sequence[int] = HISTORY_LENGTHS) -> DataFrame:
    """The latest bars before each series' ``start``, once for every length in ``max_bars``.

    Of the lengths that cover all earlier bars only the smallest is kept.
    """
    latest, whole = Window.partitionBy(*SERIES).orderBy(F.col("open_time").desc()), Window.partitionBy(*SERIES)
    earlier = bars.join(starts, SERIES).where("open_time < start").drop("start")
    ranked = earlier.withColumn("_rank", F.row_number().over(latest)).withColumn("_all", F.count(F.lit(1)).over(whole))
    # A length is of use if the next shorter one leaves out some bar.
    steps = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(shorter).alias("shorter")) for shorter, n in zip([0, *sorted(lengths)], sorted(lengths))])
    fitting = F.filter(steps, lambda s: (s["shorter"] < F.col("_all")) & (s["n"] >= F.col("_rank")))
    return ranked.withColumn("max_bars", F.explode(F.transform(fitting, lambda s: s["n"]))).drop("_rank", "_all")


def _as_series(rows: DataFrame) -> DataFrame:
    """Each series and length as a series of its own, so that all train side by side."""
    return rows.withColumn("symbol", F.concat_ws("|", "symbol", "max_bars")).drop("max_bars")


def history_length_comparison(spark: SparkSession, tables: str, lengths: Sequence[int] = HISTORY_LENGTHS) -> DataFrame:
    """Accuracy and AUC on the last walk-forward block for each length of training history."""
    bars = persist_partitioned(spark, clean_bars_of(spark, tables), "bars")
    labelled = persist_partitioned(spark, lb.trainable(lb.labelled_from_bars(by_series(bars))), "labelled")
    judged = fo.with_blocks(labelled).where(F.col("block") == fo.N_SPLITS)
    starts = judged.groupBy(*SERIES).agg(F.min("open_time").alias("start"))
    history = persist_partitioned(spark, histories(by_series(bars), starts, lengths), "histories")
    ens = md.fit_ensemble(by_series(_as_series(history)), scratch_path(spark, "length-models"), folds=(0,), min_rows=1)

    rows = judged.join(history.select(*BY_LENGTH).distinct(), SERIES).withColumn("own", F.struct(*BY_LENGTH))
    rows = de.with_feature_array(_as_series(rows), ens.layout).withColumn("fold", F.lit(0)).withColumn("rid", F.col("open_time"))
    sizes = ens.train.groupBy(*SERIES).agg(F.count("*").alias("n_train"))
    scored = md.score_rows(ens, de.with_group_id(rows, md.GROUP)).join(sizes, SERIES).select("own.*", "n_train", "label", "p")
    scored = persist_partitioned(spark, scored, "scored")
    accuracy = ev.accuracy_at(scored, [*BY_LENGTH, "n_train"], (F.col("p") > 0.5).cast("int"))
    return accuracy.join(ev.exact_auc(scored, BY_LENGTH), BY_LENGTH).select(*BY_LENGTH, "n_train", F.col("n_rows").alias("n_val"), "accuracy", "auc")
