"""Jobs over the other landed inputs: trades, history pages and CSV lines,
plus resampling and the stored bars table.

Every job takes a session and the folder of landed tables.  Persisted
outputs go under the session's checkpoint folder (or an explicit ``output``)
and are returned as read back.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import BAR_VALUES
from candlewick.functions.columns import all_positive
from candlewick.operators import labelling as lb
from candlewick.operators.indicators import with_indicators
from candlewick.operators.resample import resample_bars
from candlewick.plans.bar_jobs import FEATURE_COLUMNS, LABELLED_COLUMNS, clean_bars_of, persist_partitioned
from candlewick.session import checkpoint_root, scratch_path, use_utc
from candlewick.sources import bar_pages as bp
from candlewick.sources import bars_table
from candlewick.sources import csv_lines as cl
from candlewick.sources import trades as tr
from candlewick.sources.tables import read_table

def _trades(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "trades")


def trades_to_bars(spark: SparkSession, tables: str, width: str = "1h") -> DataFrame:
    return tr.trades_to_bars(_trades(spark, tables), width)


def trades_to_labelled(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trades -> hourly bars -> positive bars -> labelled feature rows."""
    bars = tr.trades_to_bars(_trades(spark, tables), "1h").drop("trade_count").filter(all_positive(BAR_VALUES))
    return lb.labelled_from_bars(bars).select(*LABELLED_COLUMNS)


def bars_resample(spark: SparkSession, tables: str) -> DataFrame:
    return resample_bars(clean_bars_of(spark, tables))


def multi_timeframe_features(spark: SparkSession, tables: str) -> DataFrame:
    bars = resample_bars(clean_bars_of(spark, tables)).drop("bar_count")
    return with_indicators(bars).select(*FEATURE_COLUMNS)


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "bar_pages")


def bar_pages_merge(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Merged history per download, written as a table and returned as read back."""
    merged = bp.merge_bar_pages(_pages(spark, tables))
    path = output or scratch_path(spark, "merged_pages")
    merged.repartition("fetch_id").sortWithinPartitions("fetch_id", "open_time").write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def pages_to_labelled(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """History pages -> merged bars (written) -> labelled table (written)."""
    root = output or scratch_path(spark, "pages_to_labelled")
    pages = _pages(spark, tables)
    merged = bar_pages_merge(spark, tables, posixpath.join(root, "merged_bars"))
    bars = bp.series_from_merged(merged, pages)
    labelled = lb.labelled_from_bars(bars).select(*LABELLED_COLUMNS)
    return persist_partitioned(spark, labelled, "labelled", posixpath.join(root, "labelled"))


def _csv_inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, tables, "bar_csv_lines"), read_table(spark, tables, "instruments")


def csv_file_validation(spark: SparkSession, tables: str) -> DataFrame:
    return cl.file_validation(*_csv_inputs(spark, tables))


def csv_ingest(spark: SparkSession, tables: str, root: str) -> dict[str, DataFrame]:
    """Write rejected files, quarantined lines and clean bars under ``root``; return all three."""
    lines, instruments = _csv_inputs(spark, tables)
    headers = cl.file_headers(lines, instruments)
    parsed, quarantine, rejected = cl.parse_lines(lines, headers)
    out = {}
    for name, df in (("rejected_files", rejected), ("quarantine", quarantine)):
        path = posixpath.join(root, name)
        df.write.parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    bars = cl.clean_csv_bars(parsed)
    out["bars"] = persist_partitioned(spark, bars, "csv_bars", posixpath.join(root, "bars"))
    return out


def csv_bars_ingest(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    return csv_ingest(spark, tables, output or scratch_path(spark, "csv_ingest"))["bars"]


def csv_to_labelled(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    root = output or scratch_path(spark, "csv_to_labelled")
    bars = csv_ingest(spark, tables, root)["bars"]
    labelled = lb.labelled_from_bars(bars).select(*LABELLED_COLUMNS)
    return persist_partitioned(spark, labelled, "labelled", posixpath.join(root, "labelled"))


def upsert_bars(spark: SparkSession, table: str, batch: DataFrame, batch_name: str) -> DataFrame:
    """Merge raw arrivals into the stored bars at ``table`` and return its clean bars.

    After a stop, run the batch again under the same name.
    """
    use_utc(spark)
    staging = posixpath.join(checkpoint_root(spark), "candlewick", "merges", hashlib.sha1(table.encode()).hexdigest(), batch_name)
    bars_table.merge_batch(spark, table, batch, staging)
    return bars_table.read_clean(spark, table)
