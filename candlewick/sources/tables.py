"""Reading the landed tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
