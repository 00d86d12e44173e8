"""A stored table of bars, partitioned by symbol, that raw arrivals are merged into.

The table keeps the latest arrival of every bar with its ``ingest_seq``, valid or
not; the clean bars are the valid ones.  An invalid last arrival so hides its
bar, and a merge equals cleaning all arrivals at once.

A merge rewrites the partitions of the symbols it touches.  Its result is staged
first, and later tries of the same batch read what earlier ones staged.  As the
largest ``ingest_seq`` wins, a rerun changes nothing, and brings back bars that a
stop in the middle of the rewrite cut from the table.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import BAR_VALUES, SERIES_KEYS
from candlewick.functions.columns import all_positive
from candlewick.sources.bar_feed import BAR_KEY, CLEAN_BAR_COLUMNS, last_arrival
from candlewick.sources.files import exists

ARRIVAL_COLUMNS = (*BAR_KEY, *BAR_VALUES, "ingest_seq")
ARRIVAL_SCHEMA = "symbol string, timeframe string, open_time timestamp, open double, high double, low double, close double, volume double, ingest_seq bigint"


def read_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """The latest arrival of every bar; none if nothing has been merged yet."""
    if not exists(spark, table):
        return spark.createDataFrame([], ARRIVAL_SCHEMA)
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(table).select(*ARRIVAL_COLUMNS)


def read_clean(spark: SparkSession, table: str) -> DataFrame:
    return read_arrivals(spark, table).where(all_positive(BAR_VALUES)).select(*CLEAN_BAR_COLUMNS)


def highest_applied(spark: SparkSession, table: str) -> int | None:
    """The largest ``ingest_seq`` merged so far."""
    return read_arrivals(spark, table).agg(F.max("ingest_seq")).first()[0]


def of_symbols(rows: DataFrame, symbols: list[str | None]) -> DataFrame:
    """Rows of some symbols; in a stored table only their folders are opened.  A folder can't tell an empty symbol from a missing one."""
    return rows.where(F.coalesce("symbol", F.lit("")).isin([s or "" for s in symbols]))


def replace_symbols(rows: DataFrame, table: str) -> None:
    """Put ``rows`` in place of all that ``table`` holds of their symbols."""
    tidy = rows.repartition(*SERIES_KEYS).sortWithinPartitions(*BAR_KEY)
    tidy.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("symbol").parquet(table)


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, staging: str) -> list[str | None]:
    """Merge raw arrivals into ``table`` and return the symbols they touch.

    ``staging`` is a folder for this batch alone, the same whenever it is rerun.
    """
    symbols = [r["symbol"] for r in batch.select("symbol").distinct().collect()]
    if symbols:
        known = of_symbols(read_arrivals(spark, table), symbols)
        if exists(spark, staging):
            known = known.unionByName(of_symbols(spark.read.schema(ARRIVAL_SCHEMA).option("recursiveFileLookup", "true").parquet(staging), symbols))
        staged = posixpath.join(staging, uuid.uuid4().hex)
        last_arrival(known.unionByName(batch.select(*ARRIVAL_COLUMNS))).write.parquet(staged)
        replace_symbols(spark.read.schema(ARRIVAL_SCHEMA).parquet(staged), table)
    return symbols
