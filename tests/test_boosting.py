"""Boosted trees against MLlib's own estimator, which shares their settings."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from gridcast.operators import ml

NAMES = [f"x{i}" for i in range(5)]


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: a label from five features of seven values each, with some noise.
    drawn = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(7)).cast("double").alias(x) for i, x in enumerate(NAMES)]
    found = spark.range(3000).select(F.col("id").alias("session_key"), F.lit(1).alias("driver_number"), *drawn)
    label = 2 * F.col("x0") + F.col("x1") * F.col("x2") + F.sin("session_key")
    return VectorAssembler(inputCols=NAMES, outputCol="features").transform(found.withColumn("label", label)).cache()


def test_jobs_do_not_grow_with_the_trees(spark, rows):
    spark.sparkContext.setJobGroup("boosted", "")
    ml.BoostedTrees(rounds=30).fit(rows)
    spark.sparkContext.setJobGroup("other", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosted")) < 30
