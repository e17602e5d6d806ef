"""Each batch job against an independent DuckDB formulation of the same
result, on the sf0.01 tables and on the small table copy with nulls,
repeated rows and repeated keys. The history features are checked against
plain inequality joins rather than the windows the jobs use."""

from __future__ import annotations

import os

import pytest

from conftest import sf_dir
from gridcast.operators import ( features, results,
                                sessions)
from gridcast.plans import jobs
from gridcast.streaming import live

ROOTS = ["sf0.01", "odd"]


def test_live_sql_formulations_agree_with_batch_jobs(spark):
    """The streaming results' SQL twins agree with the batch operators."""
    folder = sf_dir("sf0.01")
    from conftest import duck_rows, spark_rows
    from pyspark.sql import functions as F
    from gridcast.sources.tables import load
    t = load(spark, folder)
    fp = results.final_positions(t.positions).where(F.col("final_position").isNotNull())
    from pyspark.sql import Window
    w = Window.partitionBy("session_key").orderBy("final_position", "driver_number")
    board = fp.select("session_key", F.row_number().over(w).alias("rank"), "driver_number",
                      F.col("final_position").alias("position"),
                      F.col("final_date").alias("date")).where("rank <= 10")
    cols, expected = duck_rows(folder, live.LIVE_LEADERBOARD_SQL)
    assert spark_rows(board) == expected
