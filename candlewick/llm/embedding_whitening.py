"""Whitening of embeddings through distributed block matrices.

Centred vectors are cut into blocks of an MLlib ``BlockMatrix``.  Its product
with its own transpose is the scatter matrix, the only thing that reaches the
driver: a square as wide as one vector.  A second product turns every vector
into uncorrelated components of unit variance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import all_finite, stored, vector_cells

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
STEPS, SHIFT = 64, 1_000_000  # a vector entry c counts as floor(64 c) + 1,000,000


@dataclass
class Centre:
    """The mean ``(whole * n + rest) / n`` of ``n`` integer vectors, without rounding."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def apart(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of squares of ``n * (x - mean)``; null where a long can't hold it."""
        away = x - self.whole
        size = np.square(away * float(self.n) - self.rest).sum(axis=1)
        return pa.array(np.square(away * self.n - self.rest).sum(axis=1), pa.int64(), mask=size > 9e18)


def find_centre(fit: DataFrame, width: int) -> Centre:
    """Count and exact mean of column ``x``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n += batch.num_rows
            total += vector_cells(batch.column(0), width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width + 1), pa.int32()), pa.array([*total, n], pa.int64())], names=["at", "total"])

    rows = fit.select("x").mapInArrow(run, "at int, total long").groupBy("at").agg(F.sum("total").alias("total")).collect()
    *total, n = (r["total"] for r in sorted(rows))
    return Centre(n, np.array([t // n for t in total]), np.array([t % n for t in total]))


def centred_blocks(rows: DataFrame, centre: Centre, block_rows: int) -> DataFrame:
    """Rows ``(vec_id, x)`` of a stored table as numbered blocks of exactly ``block_rows`` centred rows.

    Each task fills its own blocks, the last ones with zeros, so nothing is
    shuffled.  The k-th block of a task is number ``k * tasks + task``.
    """
    width, tasks = len(centre.whole), rows.rdd.getNumPartitions()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for batch in batches:
            for lo in range(0, batch.num_rows, block_rows):
                part = batch.slice(lo, block_rows)
                x = vector_cells(part.column(1), width)
                cells = np.zeros((width, block_rows))
                cells[:, : len(x)] = centre.apart(x).T
                listed = [pa.array([column.to_pylist()], pa.list_(pa.int64())) for column in (part.column(0), centre.deviation(x))]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *listed, pa.array([cells.tobytes()])], names=["number", "ids", "deviations", "cells"])
                number += tasks

    return rows.select("vec_id", "x").mapInArrow(run, "number long, ids array<long>, deviations array<long>, cells binary")


def as_matrix(blocks: DataFrame, block_rows: int, width: int) -> BlockMatrix:
    pairs = blocks.select("number", "cells").rdd.map(lambda r: ((r["number"], 0), DenseMatrix(block_rows, width, np.frombuffer(r["cells"]))))
    return BlockMatrix(pairs, block_rows, width)


def scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The product of a tall matrix with its own transpose, summed over ``tasks`` shares of the rows.

    Python's ``multiply`` would bring all blocks to the one task that holds the
    result; the JVM method it calls can also split the rows.
    """
    java = matrix._java_matrix_wrapper
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", java._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def identity_gap(fit: DataFrame, centre: Centre, turn: np.ndarray) -> float:
    """Largest entry by which the covariance of the whitened fit list differs from the identity, measured on its rows."""
    width, parts = turn.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, parts + 1))
        for batch in batches:
            z = centre.apart(vector_cells(batch.column(0), width)) @ turn
            total += np.column_stack([z.T @ z, z.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "total"])

    rows = fit.select("x").mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    total = np.array([r["total"] for r in sorted(rows)]).reshape(parts, parts + 1) / centre.n
    mean = total[:, -1]
    return float(np.abs(total[:, :-1] - np.outer(mean, mean) - np.eye(parts)).max())


def whiten(vectors: DataFrame, components: int = 16, block_rows: int = 1024) -> DataFrame:
    """The leading whitened components of every vector of ``(vec_id, embedding)``, one row each.

    Mean and covariance come from the distinct integer vectors, so copies don't
    pull them.  ``explained`` is the component's share of the total variance,
    ``deviation`` the exact squared distance from the mean times ``n`` squared,
    null beyond a long.

    Vectors that are null or hold null or non-finite entries are left out, and so
    are empty ones and those whose length isn't the most common one.  A component
    without variance has a null ``whitened``, and ``explained`` is null where
    nothing varies at all.  Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    x = F.transform("embedding", lambda c: F.floor(F.lit(STEPS) * c.cast("double")) + F.lit(SHIFT))
    rows = stored(vectors.where(all_finite(F.col("embedding")) & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), x.alias("x")), "integer-vectors")
    length = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if length is None:
        return spark.createDataFrame([], SCHEMA)
    width = length["width"]
    rows = rows.where(F.size("x") == width)
    fit = stored(rows.select("x").distinct(), "fit-list")
    centre = find_centre(fit, width)

    blocks = centred_blocks(fit.select(F.lit(None).cast("long").alias("vec_id"), "x"), centre, block_rows)
    covariance = scatter(as_matrix(blocks, block_rows, width), blocks.rdd.getNumPartitions()) / centre.n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    varied = int((values > total * width * np.finfo(float).eps).sum())
    turn = directions[:, :varied] / np.sqrt(values[:varied])
    gap = identity_gap(fit, centre, turn) if varied else None

    parts, n = len(values), centre.n
    blocks = centred_blocks(rows, centre, block_rows)
    if varied:
        by = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, varied, turn.ravel(order="F")))], 1), width, varied)
        projected = as_matrix(blocks, block_rows, width).multiply(by).blocks.map(lambda b: (b[0][0], bytearray(b[1].toArray().tobytes())))
        blocks = blocks.drop("cells").join(spark.createDataFrame(projected, "number long, cells binary"), "number")
    explained = [max(0.0, float(v)) / total if total > 0 else None for v in values]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, cells in zip(*(batch.column(i) for i in range(3))):
                ids, deviations = ids.values, deviations.values
                size = len(ids)
                z = np.full((size, parts), np.nan)
                if varied:
                    z[:, :varied] = np.frombuffer(cells.as_py()).reshape(-1, varied)[:size]
                each = pa.array(np.repeat(np.arange(size), parts))
                repeated = lambda values, kind: pa.array(list(values) * size, kind)
                yield pa.RecordBatch.from_arrays([
                    ids.take(each), repeated(range(1, parts + 1), pa.int32()), repeated([n] * parts, pa.int64()), deviations.take(each),
                    pa.array(z.ravel(), from_pandas=True), repeated(explained, pa.float64()), repeated([gap] * parts, pa.float64()),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("ids", "deviations", "cells").mapInArrow(run, SCHEMA)
