"""The stored batch pipeline end to end, and the checks the tree models must
pass on held-out rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir, spark_rows
from gridcast.operators import ml
from gridcast.plans import jobs
from gridcast.sources.tables import load

# Few rounds, for speed; the library's default is the full model.
FEW = ml.TrainSettings(model=ml.BoostedTrees(rounds=4))


@pytest.fixture(scope="module")
def scaled(spark):
    return jobs._scaled(load(spark, sf_dir("sf0.01")))


def test_random_forest_predicts_within_training_labels(spark, scaled):
    preds = jobs._fit_and_score_test(load(spark, sf_dir("sf0.01")), ml.RandomForest(trees=40))
    train = scaled.where("split = 'train'").agg(F.min("final_position").alias("lo"),
                                                F.max("final_position").alias("hi")).first()
    got = preds.agg(F.min("predicted_position").alias("lo"),
                    F.max("predicted_position").alias("hi"),
                    F.count(F.lit(1)).alias("n")).first()
    assert train.lo <= got.lo and got.hi <= train.hi
    assert got.n == scaled.where("split = 'test'").count()


def test_boosted_trees_repeat_with_the_same_seed(spark):
    t = load(spark, sf_dir("sf0.01"))
    a = spark_rows(jobs._fit_and_score_test(t, ml.BoostedTrees(rounds=5)))
    b = spark_rows(jobs._fit_and_score_test(t, ml.BoostedTrees(rounds=5)))
    assert a == b
