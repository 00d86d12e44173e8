"""Small files beside a table, through the file system Spark itself uses."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _open(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if there is no such folder."""
    fs, p = _open(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def write_new_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` with ``text``; False if it is there already.

    Of several writers only one creates the file.
    """
    fs, p = _open(spark, path)
    try:
        out = fs.create(p, False)
    except Exception:
        if fs.exists(p):
            return False
        raise
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return True


def read_file(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def series_folder(symbol: str, timeframe: str) -> str:
    """A folder name that no other series has."""
    return quote(f"{symbol}_{timeframe}", safe="").replace("%", "=")
