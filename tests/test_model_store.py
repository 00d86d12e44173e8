"""The model store: tied to the bars it was fitted on, committed once."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candlewick.plans import model_jobs, models


@pytest.fixture()
def bars(spark):
    rows = [(s, "1h", datetime(2024, 1, 1) + timedelta(hours=h), 1.0, 2.0, 0.5, 1.5, float(h + 1)) for s in ("A/B", "AB") for h in range(5)]
    return spark.createDataFrame(rows, "symbol string, timeframe string, open_time timestamp, open double, high double, low double, close double, volume double")


def test_digest_follows_the_bars_and_not_their_order(bars):
    before = models.series_digests(bars)
    assert before == models.series_digests(bars.orderBy(F.desc("volume")).repartition(3))
    corrected = bars.withColumn("close", F.when((F.col("symbol") == "AB") & (F.col("volume") == 3), 1.6).otherwise(F.col("close")))
    after = models.series_digests(corrected)
    assert after["A/B", "1h"] == before["A/B", "1h"]
    assert after["AB", "1h"] != before["AB", "1h"]


def test_committed_folder_is_written_once_and_survives_a_stop(spark, bars, tmp_path):
    written = []

    def stopped(folder):
        bars.write.parquet(folder)
        raise RuntimeError("stopped")

    def write(folder):
        written.append(folder)
        bars.write.parquet(folder)

    with pytest.raises(RuntimeError):
        models.committed_folder(spark, str(tmp_path), "t", stopped)
    first = models.committed_folder(spark, str(tmp_path), "t", write)
    assert models.committed_folder(spark, str(tmp_path), "t", write) == first
    assert written == [first]
    assert spark.read.parquet(first).count() == 10


def test_symbols_that_differ_by_a_slash_keep_their_own_commits(spark, tmp_path):
    for symbol in ("A/B", "AB"):
        model_jobs._commit_series(spark, str(tmp_path), symbol, "1h", f"run of {symbol}", "1:1")
    found = model_jobs.committed_series(spark, str(tmp_path))
    assert {k[0]: v["run"] for k, v in found.items()} == {"A/B": "run of A/B", "AB": "run of AB"}


def test_a_stopped_run_resumes_with_the_series_left(spark, bars, tmp_path, monkeypatch):
    from candlewick.operators import labelling
    from candlewick.plans import bar_jobs

    # Fitting is replaced, as only the order of commits matters here.
    fitted = []

    def fit(bars, _root):
        if len(fitted) == 1 and not resumed:
            raise RuntimeError("stopped")
        fitted.append({r.symbol for r in bars.collect()})

    monkeypatch.setattr(bar_jobs, "clean_bars_of", lambda *_: bars)
    monkeypatch.setattr(labelling, "sample_gate", lambda bars, _: bars.select("symbol", "timeframe").distinct().withColumn("kept", F.lit(True)))
    monkeypatch.setattr(models, "ensemble_for", fit)
    for name in ("_walk_forward_of", "run_config_of", "save_final_models"):
        monkeypatch.setattr(model_jobs, name, lambda *_: None)
    config = spark.createDataFrame([], "symbol string, timeframe string, optimal_threshold double, n_features int, n_samples long, fold_accuracies array<double>, fold_aucs array<double>")
    monkeypatch.setattr(model_jobs, "saved_models", lambda *_: {"config": config})
    resumed = False
    with pytest.raises(RuntimeError):
        model_jobs.training_run(spark, "", str(tmp_path), series_at_once=1)
    resumed = True
    model_jobs.training_run(spark, "", str(tmp_path), series_at_once=1)
    assert fitted == [{"A/B"}, {"AB"}]
