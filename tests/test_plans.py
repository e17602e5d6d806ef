"""Plan shape of every batch job: built-in expressions only (no Python UDF
evaluation), no unbroadcast cartesian product, and filters and column
pruning reaching the Parquet scans."""

from __future__ import annotations

import inspect

import pytest

from conftest import sf_dir
from gridcast.plans import jobs

# Jobs that train a model while building their plan are covered elsewhere.
TRAINING = {"train_random_forest", "train_boosted_trees", "train_position_model",
            "feature_importance", "predict_races", "forecast_race", "forecast_backtest",
            "finish_probabilities"}

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and not name.startswith("_")
              and fn.__module__ == jobs.__name__ and name not in TRAINING
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def plan_text(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in text, f"{name} plans {bad}"


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(jobs.valid_laps(spark, sf_dir("sf0.001")))
    assert "GreaterThan(lap_duration,0.0)" in text and "LessThan(lap_duration,200.0)" in text
    text = plan_text(jobs.final_positions(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<session_key:bigint,driver_number:bigint,date:timestamp," \
           "position:int>" in text
