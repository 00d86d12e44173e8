"""Physical plans: no Python in the table jobs, one shuffle for the indicator chain, pruned scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlewick.operators.indicators import with_indicators
from candlewick.plans import bar_jobs, signal_jobs
from candlewick.sources.bar_feed import clean_bars


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_chain_shuffles_once_on_the_series(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/bar_feed.parquet")
    plan = _plan(with_indicators(clean_bars(feed)))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1, exchanges
    assert "hashpartitioning(symbol" in exchanges[0] and "timeframe" in exchanges[0]
    assert "EvalPython" not in plan


def test_a_task_holds_few_series_however_many_there_are(spark):
    feed = spark.range(80).selectExpr(
        "concat('S', id) AS symbol", "if(id % 2 = 0, '1h', '4h') AS timeframe", "timestamp_seconds(id * 3600) AS open_time", "id AS ingest_seq",
        "1.0D AS open", "1.0D AS high", "1.0D AS low", "1.0D AS close", "1.0D AS volume",
    )
    rows = with_indicators(clean_bars(feed)).withColumn("part", F.spark_partition_id()).toPandas()
    assert len(rows) == 80 and rows["part"].value_counts().max() <= 8


def test_labelled_table_has_no_python_and_reads_only_needed_columns(spark, sf01):
    plan = _plan(bar_jobs.labelled_of(spark, sf01))
    assert "EvalPython" not in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "received_at" not in scan and "source" not in scan


def test_signal_evaluation_has_no_python(spark, sf01):
    assert "EvalPython" not in _plan(signal_jobs.evaluate_signals(spark, sf01))
