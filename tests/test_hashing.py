"""Hashes continued inside tasks must be those of Spark's columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from candlewick.functions.hashing import hash_long
from candlewick.operators import boosting as bo


def test_continued_hash_equals_the_column(spark):
    ids = [0, 1, -1, 1_767_225_600_000_000, 2**63 - 1, -(2**63)]
    rows = spark.createDataFrame([(i,) for i in ids], "id long").select("id", F.xxhash64(F.lit("A/B"), F.lit(3)).alias("before"), F.xxhash64(F.lit("A/B"), F.lit(3), "id").alias("whole")).toPandas()
    assert hash_long(rows["id"].to_numpy(), rows["before"].to_numpy()).tolist() == rows["whole"].tolist()


def test_stage_samples_can_be_found_again(spark):
    params = bo.BoostParams(n_stages=4)
    rows = spark.range(500).selectExpr("bigint(-7) AS gid", "timestamp_seconds(1700000000 + 3600 * id) AS rid")
    found = rows.select(bo.row_number_of("rid", rows).alias("id"), bo.stage_hashes(params).alias("stages"), bo.in_sample(params, 3).alias("sampled")).toPandas()
    again = bo._share(hash_long(found["id"].to_numpy(), np.int64(found["stages"].iloc[0][3]))) < params.subsample
    assert again.tolist() == found["sampled"].tolist()
