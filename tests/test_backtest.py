"""Forecasts from what is known before a race, and their backtest in time order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from gridcast.operators import backtest, ml
from gridcast.plans import jobs
from gridcast.schemas import PRE_RACE_FEATURES
from gridcast.sources.tables import load

FEW = ml.TrainSettings(model=ml.BoostedTrees(rounds=5, max_depth=4), features=PRE_RACE_FEATURES)


@pytest.fixture(scope="module")
def inputs(spark):
    t = load(spark, sf_dir("sf0.01"))
    return jobs.feature_matrix(spark, sf_dir("sf0.01")), t.sessions, t


def test_folds_grow_in_time_order(spark, inputs):
    rows, sessions, _ = inputs
    found = backtest.forecast_backtest(rows, sessions, FEW, folds=3).orderBy("fold").collect()
    starts = {r.session_key: r.date_start for r in sessions.collect()}
    labelled = [r.session_key for r in rows.where("final_position is not null").select("session_key").collect()]
    races = sorted(set(labelled), key=lambda s: (starts[s], s))
    size = len(races) // 4
    for fold, r in enumerate(found, 1):
        known = len(races) - (4 - fold) * size
        train, test = set(races[:known]), set(races[known : known + size])
        assert (r.fold, r.train_rows, r.test_rows) == (fold, sum(s in train for s in labelled), sum(s in test for s in labelled))
        assert 0 < r.mae <= r.rmse and 0 <= r.top3_accuracy <= 1
    assert sum(r.mae for r in found) < sum(r.baseline_mae for r in found)


def test_later_races_change_no_earlier_fold(spark, inputs):
    rows, sessions, _ = inputs
    ordered = backtest.in_time_order(ml.labelled(rows), sessions)
    last = ordered.agg(F.max("race_number")).first()[0]
    # Made up: results of the last race turned round.
    changed = ordered.withColumn("final_position", F.when(F.col("race_number") == last, 21 - F.col("final_position"))
                                 .otherwise(F.col("final_position"))).drop("race_number")
    first, second = (backtest.forecast_backtest(x, sessions, FEW, folds=2).orderBy("fold").collect() for x in (rows, changed))
    # Sums may add up in another order, which shows in the last digits.
    assert tuple(first[0]) == pytest.approx(tuple(second[0]), rel=1e-9)
    assert tuple(first[1]) != pytest.approx(tuple(second[1]), rel=1e-3)


def test_too_few_races_are_an_error(spark, inputs):
    rows, sessions, _ = inputs
    with pytest.raises(ValueError, match="at least"):
        backtest.forecast_backtest(rows.limit(0), sessions, FEW)


def test_chances_add_up_within_a_race(spark):
    # Made-up forecasts: an even field, one far ahead, and races of one, three and ten.
    fields = {1: [10.0] * 20, 2: [1.0] + [15.0] * 19, 3: [4.0], 4: [1.0, 2.0, 30.0], 5: [float(i) for i in range(10)]}
    rows = spark.createDataFrame([(s, d, p) for s, ps in fields.items() for d, p in enumerate(ps)],
                                 "session_key long, driver_number long, predicted double")
    found = {}
    for r in backtest.finish_chances(rows, F.lit(2.0)).collect():
        chances = r.win_probability, r.podium_probability, r.points_probability
        assert 0 <= chances[0] <= chances[1] <= chances[2] <= 1
        found.setdefault(r.session_key, {})[r.driver_number] = chances
    for s, field in found.items():
        assert [sum(x) for x in zip(*field.values())] == pytest.approx([min(k, len(field)) for k in (1, 3, 10)], abs=1e-9)
    assert found[1][0] == pytest.approx((1 / 20, 3 / 20, 10 / 20))
    assert found[2][0][0] > 0.8 and found[5][0][0] > found[5][1][0] > found[5][9][0]


def test_chances_of_the_latest_races(spark, inputs):
    rows, sessions, _ = inputs
    found = backtest.finish_probabilities(rows, sessions, FEW)
    races = backtest.in_time_order(rows, sessions).select("session_key", "driver_number", "race_number", "final_position")
    last = races.agg(F.max("race_number")).first()[0]
    due = races.where(F.col("race_number") > last - -(-last // 5))
    joined = found.join(due, ["session_key", "driver_number"]).collect()
    assert len(joined) == found.count() == due.count()
