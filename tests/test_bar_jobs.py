"""Bar-feed jobs against their expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from candlewick.plans import bar_jobs as bj
from candlewick.plans import bar_sql as sql
from tests.conftest import compare_with_sql

SERIES = ["symbol", "timeframe"]
BAR = ["symbol", "timeframe", "open_time"]

CASES = [
    ("bar_feed_clean", sql.CLEAN_BARS_SQL, BAR),
    ("series_summary", sql.SERIES_SUMMARY_SQL, SERIES),
    ("cleaning_loss_report", sql.CLEANING_LOSS_SQL, SERIES),
    ("latest_n_bars", sql.LATEST_N_BARS_SQL, BAR),
    ("feature_table", sql.FEATURE_TABLE_SQL, BAR),
    ("labelled_table", sql.LABELLED_TABLE_SQL, BAR),
    ("class_balance", sql.CLASS_BALANCE_SQL, [*SERIES, "label"]),
    ("sample_gate", sql.SAMPLE_GATE_SQL, SERIES),
    ("label_balance_by_threshold", sql.LABEL_BALANCE_SQL, [*SERIES, "threshold"]),
    ("walk_forward_folds", sql.WALK_FORWARD_FOLDS_SQL, [*SERIES, "fold"]),
    ("balanced_class_weights", sql.BALANCED_CLASS_WEIGHTS_SQL, [*SERIES, "fold", "label"]),
    ("latest_indicator_snapshot", sql.LATEST_INDICATOR_SNAPSHOT_SQL, SERIES),
    ("feature_drift_report", sql.FEATURE_DRIFT_SQL, [*SERIES, "month", "feature"]),
    ("backfill_plan", sql.BACKFILL_PLAN_SQL, [*SERIES, "since_ms"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, query, key):
    df = getattr(bj, name)(spark, sf01)
    # Computed features may tie or not by rounding, which moves a share by single rows.
    tolerance = {"rtol": 0.05} if name == "feature_drift_report" else {}
    compare_with_sql(df, query, sf01, key, **tolerance)


@pytest.mark.parametrize("name,query,key", CASES[:6] + CASES[-1:], ids=[c[0] for c in CASES[:6] + CASES[-1:]])
def test_matches_sql_on_odd_rows(spark, odd, name, query, key):
    df = getattr(bj, name)(spark, odd)
    compare_with_sql(df, query, odd, key)


def test_class_balance_counts_the_written_labelled_table(spark, sf01, tmp_path):
    path = str(tmp_path / "labelled")
    written = bj.labelled_table(spark, sf01, path).toPandas()
    balance = spark.read.parquet(f"{path}-class-balance").toPandas().set_index([*SERIES, "label"])["n_rows"]
    assert balance.to_dict() == written.groupby([*SERIES, "label"]).size().to_dict()
