"""Trade, page, CSV and resampling jobs against their expected-result SQL, plus the bar store."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from candlewick.plans import bar_sql
from candlewick.plans import source_jobs as sj
from candlewick.plans import source_sql as sql
from candlewick.sources import bars_table
from candlewick.sources.bar_feed import clean_bars
from tests.conftest import assert_frames_match, compare_with_sql

BAR = ["symbol", "timeframe", "open_time"]

CASES = [
    ("trades_to_bars", sql.TRADES_TO_BARS_SQL, BAR),
    ("trades_to_labelled", sql.TRADES_TO_LABELLED_SQL, BAR),
    ("bars_resample", sql.BARS_RESAMPLE_SQL, BAR),
    ("multi_timeframe_features", sql.MULTI_TIMEFRAME_FEATURES_SQL, BAR),
    ("bar_pages_merge", sql.BAR_PAGES_MERGE_SQL, ["fetch_id", "open_time"]),
    ("pages_to_labelled", sql.PAGES_TO_LABELLED_SQL, BAR),
    ("csv_file_validation", sql.CSV_FILE_VALIDATION_SQL, ["file_name"]),
    ("csv_bars_ingest", sql.CSV_BARS_INGEST_SQL, BAR),
    ("csv_to_labelled", sql.CSV_TO_LABELLED_SQL, BAR),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, query, key):
    compare_with_sql(getattr(sj, name)(spark, sf01), query, sf01, key)


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, query, key):
    compare_with_sql(getattr(sj, name)(spark, odd), query, odd, key)


def _feed(spark, rows):
    schema = (
        "symbol string, timeframe string, open_time timestamp, open double, high double, low double, "
        "close double, volume double, received_at timestamp, ingest_seq bigint, source string"
    )
    return spark.createDataFrame(rows, schema)


def test_upsert_equals_cleaning_everything(spark):
    t0 = dt.datetime(2025, 1, 1)
    hour = dt.timedelta(hours=1)
    # Made-up bars for the test: key 2 gets a late invalid arrival, key 3 a late correction,
    # key 4 an early invalid arrival that a later valid one revives.
    early = [
        ("AAA/USDT", "1h", t0, 1.0, 2.0, 0.5, 1.5, 10.0, t0, 1, "ws_live"),
        ("AAA/USDT", "1h", t0 + hour, 1.0, 2.0, 0.5, 1.5, 10.0, t0, 2, "ws_live"),
        ("AAA/USDT", "1h", t0 + 2 * hour, 1.0, 2.0, 0.5, 1.5, 10.0, t0, 3, "ws_live"),
        ("AAA/USDT", "1h", t0 + 3 * hour, 1.0, 2.0, 0.5, 1.5, 0.0, t0, 4, "ws_live"),
    ]
    late = [
        ("AAA/USDT", "1h", t0 + hour, 1.0, 2.0, 0.5, 1.5, 0.0, t0, 5, "rest_backfill"),
        ("AAA/USDT", "1h", t0 + 2 * hour, 1.0, 2.0, 0.5, 1.7, 11.0, t0, 6, "rest_backfill"),
        ("AAA/USDT", "1h", t0 + 3 * hour, 1.0, 2.0, 0.5, 1.6, 12.0, t0, 7, "rest_backfill"),
        ("AAA/USDT", "1h", t0 + 2 * hour, 1.0, 2.0, 0.5, 1.7, 11.0, t0, 6, "rest_backfill"),
    ]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sj.upsert_bars(spark, root, _feed(spark, early), "early")
    once = sj.upsert_bars(spark, root, _feed(spark, late), "late").toPandas()
    twice = sj.upsert_bars(spark, root, _feed(spark, late), "late").toPandas()
    expected = clean_bars(_feed(spark, early + late)).toPandas()
    assert_frames_match(once, expected, ["symbol", "timeframe", "open_time"])
    assert_frames_match(twice, expected, ["symbol", "timeframe", "open_time"])
    assert bars_table.highest_applied(spark, root) == 7


def test_merge_leaves_files_of_other_symbols_alone(spark):
    t0 = dt.datetime(2025, 1, 1)
    # Made-up bars for the test, one of them without a symbol.
    rows = [(s, "1h", t0, 1.0, 2.0, 0.5, 1.5, 10.0, t0, i, "ws_live") for i, s in enumerate(("AAA/USDT", "AAAUSDT", None))]
    late = [("AAA/USDT", "1h", t0, 1.0, 2.0, 0.5, 1.7, 10.0, t0, 9, "rest_backfill")]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = lambda: {r.symbol: r.f for r in bars_table.read_arrivals(spark, root).select("symbol", F.input_file_name().alias("f")).collect()}
    sj.upsert_bars(spark, root, _feed(spark, rows), "first")
    before = files()
    merged = sj.upsert_bars(spark, root, _feed(spark, late), "late")
    after = files()
    assert {s for s in before if before[s] != after[s]} == {"AAA/USDT"} and len(after) == 3
    assert {r.symbol: r.close for r in merged.collect()} == {"AAA/USDT": 1.7, "AAAUSDT": 1.5, None: 1.5}
    assert sj.upsert_bars(spark, root, _feed(spark, []), "none").count() == 3


def test_a_rerun_brings_back_what_a_stop_cut_from_the_table(spark, monkeypatch):
    t0 = dt.datetime(2025, 1, 1)
    # Made-up bars for the test.
    rows = [("AAA/USDT", "1h", t0 + dt.timedelta(hours=i), 1.0, 2.0, 0.5, 1.5, 10.0, t0, i, "ws_live") for i in range(3)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sj.upsert_bars(spark, root, _feed(spark, rows[:2]), "first")

    def stop_half_way(staged, table):
        # The old partition is gone and the new one not yet there.
        spark.createDataFrame([rows[0][:8] + (0,)], bars_table.ARRIVAL_SCHEMA).write.mode("overwrite").partitionBy("symbol").parquet(table)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(bars_table, "replace_symbols", stop_half_way)
        sj.upsert_bars(spark, root, _feed(spark, rows[2:]), "second")
    assert bars_table.read_clean(spark, root).count() == 1
    assert sj.upsert_bars(spark, root, _feed(spark, rows[2:]), "second").count() == 3


def test_upsert_stand_in_matches_clean_bars(spark, sf01):
    from candlewick.plans.source_jobs import upsert_bars

    feed = spark.read.parquet(f"{sf01}/bar_feed.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cutoff = F.to_timestamp(F.lit("2025-12-15 00:00:00"))
    upsert_bars(spark, root, feed.filter(F.col("received_at") < cutoff), "early")
    merged = upsert_bars(spark, root, feed.filter(F.col("received_at") >= cutoff), "late")
    compare_with_sql(merged, bar_sql.CLEAN_BARS_SQL, sf01, BAR)
