"""How training spreads over a cluster."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from gridcast.operators import ml


def test_boosted_trees_share_their_rows_among_tasks(spark):
    rows = spark.range(100_000).select(F.col("id").alias("session_key"), F.lit(1).alias("driver_number"))
    assert ml.sized_for_training(rows, ml.BoostedTrees.rows_per_partition).rdd.getNumPartitions() == 3


def test_a_forest_grows_in_groups_and_predicts_their_mean(spark):
    # Made-up rows: the label follows from the one feature.
    rows = spark.range(200).select(F.col("id").alias("session_key"), F.lit(1).alias("driver_number"),
                                   (F.col("id") % 20).cast("double").alias("x"), (F.col("id") % 20 + 1).cast("double").alias("label"))
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    model = ml.RandomForest(trees=23).fit(data)
    groups = model.stages[:-1]
    assert len(groups) == 20 and sum(g.getNumTrees for g in groups) == 23
    scored = model.transform(data)
    assert scored.columns == [*data.columns, "predicted_position"]
    assert scored.agg(F.max(F.abs(F.col("label") - F.col("predicted_position")))).first()[0] < 1.5
