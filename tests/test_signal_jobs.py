"""Prediction-log evaluation jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from candlewick.plans import signal_jobs as sj
from candlewick.plans import signal_sql as sql
from tests.conftest import compare_with_sql

GROUP = ["symbol", "model_version"]

CASES = [
    ("signal_outcomes", sql.SIGNAL_OUTCOMES_SQL, ["prediction_id"]),
    ("threshold_sweep", sql.THRESHOLD_SWEEP_SQL, [*GROUP, "threshold"]),
    ("best_threshold", sql.BEST_THRESHOLD_SQL, GROUP),
    ("evaluate_signals", sql.EVALUATE_SIGNALS_SQL, GROUP),
    ("prediction_distribution", sql.PREDICTION_DISTRIBUTION_SQL, [*GROUP, "pred_class"]),
    ("classification_report", sql.CLASSIFICATION_REPORT_SQL, [*GROUP, "row_label"]),
    ("accuracy_by_confidence", sql.ACCURACY_BY_CONFIDENCE_SQL, [*GROUP, "min_confidence"]),
    ("high_confidence_summary", sql.HIGH_CONFIDENCE_SUMMARY_SQL, GROUP),
    ("monthly_signal_performance", sql.MONTHLY_SIGNAL_PERFORMANCE_SQL, [*GROUP, "month"]),
    ("model_validation_report", sql.MODEL_VALIDATION_REPORT_SQL, [*GROUP, "model"]),
    ("signal_backtest", sql.SIGNAL_BACKTEST_SQL, [*GROUP, "threshold"]),
    ("version_comparison", sql.VERSION_COMPARISON_SQL, ["symbol", "version_a", "version_b"]),
    ("probability_calibration", sql.PROBABILITY_CALIBRATION_SQL, [*GROUP, "step"]),
    ("model_store_versions", sql.MODEL_STORE_VERSIONS_SQL, ["run_id"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, query, key):
    compare_with_sql(getattr(sj, name)(spark, sf01), query, sf01, key)


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, query, key):
    compare_with_sql(getattr(sj, name)(spark, odd), query, odd, key)


def test_approx_auc_within_tolerance(spark, sf01):
    df = sj.approx_signal_auc(spark, sf01)
    compare_with_sql(df, sql.APPROX_SIGNAL_AUC_SQL, sf01, GROUP, rtol=0.0, atol=0.005)
