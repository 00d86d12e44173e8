"""Indicators as known when a prediction was scored, against recomputing each one's own history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candlewick import INDICATORS, SERIES_KEYS
from candlewick.operators.indicators import with_indicators
from candlewick.plans import signal_jobs
from candlewick.sources.bar_feed import clean_bars
from tests.conftest import assert_frames_match


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_equals_indicators_over_the_rows_received_by_then(spark, folder, request):
    folder = request.getfixturevalue(folder)
    every = signal_jobs.point_in_time_features(spark, folder)
    log = spark.read.parquet(f"{folder}/signal_log.parquet").dropDuplicates(["prediction_id"])
    found = every.toPandas()
    assert sorted(found["prediction_id"]) == sorted(r[0] for r in log.select("prediction_id").collect())

    feed = spark.read.parquet(f"{folder}/bar_feed.parquet")
    own = log.where("prediction_id % 9 = 0").select("prediction_id", *SERIES_KEYS, "bar_time", "scored_at")
    # Each prediction's history becomes a series of its own, named after it.
    history = feed.join(F.broadcast(own), list(SERIES_KEYS)).where("received_at <= scored_at").withColumn("symbol", F.col("prediction_id").cast("string"))
    plain = with_indicators(clean_bars(history)).select(F.col("symbol").cast("long").alias("prediction_id"), F.col("open_time").alias("bar_time"), "close", *INDICATORS)
    expected = own.join(plain, ["prediction_id", "bar_time"], "left").select(every.columns).toPandas()
    assert len(expected) > 100 and 0 < expected["close"].isna().sum() < len(expected)
    assert_frames_match(found[found["prediction_id"] % 9 == 0], expected, ["prediction_id"], rtol=1e-7, atol=1e-7)
