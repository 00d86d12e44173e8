"""Live bar feed: keeping the clean bars, their features and live scores current.

Every micro-batch is merged into the stored bars table (``sources.bars_table``),
where the largest ``ingest_seq`` of a bar wins, so a batch replayed after a
restart changes nothing.  A corrected bar changes the indicators of later ones,
so the features of the symbols that a batch touches are computed again and
replace what was stored of them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick import BAR_VALUES, CANDIDATE_FEATURES, INDICATORS, SERIES_KEYS
from candlewick.functions.columns import all_positive
from candlewick.operators.indicators import with_indicators
from candlewick.sources.bars_table import merge_batch, of_symbols, read_arrivals, read_clean, replace_symbols

FEATURE_COLUMNS = (*SERIES_KEYS, "open_time", "close", *INDICATORS)


def _staging(checkpoint: str, batch_id: int) -> str:
    return posixpath.join(f"{checkpoint}-merges", str(batch_id))


def run_bar_ingest(feed: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Merge every batch of the feed into the bars at ``table``."""
    spark = feed.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table, batch, _staging(checkpoint, batch_id))

    return feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).start()


def update_features(spark: SparkSession, bars: str, features: str, symbols: list[str | None]) -> None:
    """Compute the features of ``symbols`` again from the stored bars.

    Invalid bars are stored without a close, so a symbol that lost all its bars is replaced too.
    """
    arrivals = of_symbols(read_arrivals(spark, bars), symbols)
    known = with_indicators(arrivals.where(all_positive(BAR_VALUES))).select(*FEATURE_COLUMNS)
    gone = arrivals.where(~all_positive(BAR_VALUES)).select(*SERIES_KEYS, "open_time")
    replace_symbols(known.unionByName(gone, allowMissingColumns=True), features)


def read_features(spark: SparkSession, features: str) -> DataFrame:
    values = ", ".join(f"{c} double" for c in ("close", *INDICATORS))
    table = spark.read.schema(f"symbol string, timeframe string, open_time timestamp, {values}").parquet(features)
    return table.where("close IS NOT NULL").select(*FEATURE_COLUMNS)


def run_feature_update(feed: DataFrame, bars: str, features: str, checkpoint: str) -> StreamingQuery:
    """Merge each batch into the stored bars, then bring the features of its symbols up to date."""
    spark = feed.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        symbols = merge_batch(spark, bars, batch, _staging(checkpoint, batch_id))
        if symbols:
            update_features(spark, bars, features, symbols)

    return feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).start()


def run_live_scores(feed: DataFrame, bars: str, models_root: str, signals: str, checkpoint: str) -> StreamingQuery:
    """Score every bar a batch closed or corrected in a trained series, appending signals.

    Each batch merges into the stored bars, recomputes the touched trained series'
    features and scores the batch's bars with the saved models; the signal
    rows of a batch go to their own folder, so a replay overwrites them.
    """
    from candlewick.plans.model_jobs import saved_models, score_saved

    spark = feed.sparkSession
    saved = saved_models(spark, models_root)
    trained = saved["features"].select(*SERIES_KEYS)

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_batch(spark, bars, batch, _staging(checkpoint, batch_id))
        keys = batch.select(*SERIES_KEYS, "open_time").distinct().join(trained, list(SERIES_KEYS), "left_semi")
        series = keys.select(*SERIES_KEYS).distinct()
        history = read_clean(spark, bars).join(series, list(SERIES_KEYS), "left_semi")
        feats = with_indicators(history).join(keys, [*SERIES_KEYS, "open_time"], "left_semi")
        names = saved["features"].select(*SERIES_KEYS, "names")
        values = F.create_map(*[x for c in CANDIDATE_FEATURES for x in (F.lit(c), F.col(c).cast("double"))])
        ready = feats.join(names, list(SERIES_KEYS)).filter(F.forall("names", lambda n: F.element_at(values, n).isNotNull())).drop("names")
        scored = score_saved(saved, ready).select(
            *SERIES_KEYS, "open_time", "close", "p", "confidence", "threshold", "signal", F.lit(batch_id).alias("batch_id")
        )
        scored.write.mode("overwrite").parquet(posixpath.join(signals, f"batch={batch_id:010d}"))
        batch.unpersist()

    return feed.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint).start()
