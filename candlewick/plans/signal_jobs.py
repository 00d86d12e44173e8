"""Jobs evaluating the live prediction log (``signal_log``) against the bar feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import INDICATORS, SERIES_KEYS
from candlewick.operators.backtest import backtest
from candlewick.operators.calibration import calibration_steps
from candlewick.operators.known_bars import values_when_scored
from candlewick.operators.version_match import compare_versions
from candlewick.plans import signals
from candlewick.session import use_utc
from candlewick.sources.model_runs import serving_periods
from candlewick.sources.tables import read_table


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, tables, "signal_log"), read_table(spark, tables, "bar_feed")


def signal_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return signals.outcomes_report(*_inputs(spark, tables))


def model_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    return signals.model_validation_report(*_inputs(spark, tables))


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    return signals.sweep(*_inputs(spark, tables))


def best_threshold(spark: SparkSession, tables: str) -> DataFrame:
    return signals.best_threshold(*_inputs(spark, tables))


def evaluate_signals(spark: SparkSession, tables: str) -> DataFrame:
    return signals.evaluate_signals(*_inputs(spark, tables))


def prediction_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return signals.prediction_distribution(*_inputs(spark, tables))


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    return signals.classification_report(*_inputs(spark, tables))


def accuracy_by_confidence(spark: SparkSession, tables: str) -> DataFrame:
    return signals.accuracy_by_confidence(*_inputs(spark, tables))


def high_confidence_summary(spark: SparkSession, tables: str) -> DataFrame:
    return signals.high_confidence_summary(*_inputs(spark, tables))


def monthly_signal_performance(spark: SparkSession, tables: str) -> DataFrame:
    return signals.monthly_signal_performance(*_inputs(spark, tables))


def approx_signal_auc(spark: SparkSession, tables: str) -> DataFrame:
    return signals.approx_signal_auc(*_inputs(spark, tables))


def point_in_time_features(spark: SparkSession, tables: str) -> DataFrame:
    """The indicators each logged prediction could see, from the bars that had arrived when it was scored."""
    use_utc(spark)
    logged = read_table(spark, tables, "signal_log").dropDuplicates(["prediction_id"]).select("prediction_id", *SERIES_KEYS, "bar_time", "scored_at")
    values = values_when_scored(logged, read_table(spark, tables, "bar_feed"))
    return logged.join(values, "prediction_id").select("prediction_id", *SERIES_KEYS, "bar_time", "scored_at", "close", *INDICATORS)


def signal_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """What trading on the logged predictions would have earned after fees at each threshold."""
    return backtest(signals.signal_outcomes(*_inputs(spark, tables)), signals.GROUP)


def version_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Whether one model version beats another on the bars that both scored."""
    return compare_versions(signals.signal_outcomes(*_inputs(spark, tables)))


def probability_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """The observed chance of a positive bar for each range of the blended score."""
    outcomes = signals.signal_outcomes(*_inputs(spark, tables))
    return calibration_steps(outcomes.where(F.abs("next_return") < float("inf")), signals.GROUP)


def model_store_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Which committed model served each series at which time."""
    use_utc(spark)
    return serving_periods(read_table(spark, tables, "model_runs"))
