"""Stored changes of live queries: merged from time to time, also over a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.sources import store
from gridcast.streaming import live
from gridcast.streaming.live import ChangeLog


def log(path):
    """A log that keeps the greatest value of each key and merges every third batch."""
    return ChangeLog(str(path), "k long, v long", lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), every=3)


def values(spark, changes):
    return {r.k: r.v for r in changes.read(spark).groupBy("k").agg(F.max("v").alias("v")).collect()}


def test_folders_stay_few_and_nothing_is_lost(spark, tmp_path):
    assert values(spark, log(tmp_path)) == {}
    expected = {}
    for batch in range(11):
        rows = [(batch % 4, batch), (100 + batch, batch)] if batch != 5 else []
        for _ in range(2 if batch in (3, 4, 9) else 1):  # some batches run again after a failure
            log(tmp_path).write(spark.createDataFrame(rows, "k long, v long"), batch)
        expected.update(rows)
        assert values(spark, log(tmp_path)) == expected
    assert len(os.listdir(tmp_path)) <= 8
    assert log(tmp_path).read(spark).count() <= len(expected) + 4


def test_a_merge_that_fails_leaves_the_last_round_readable(spark, tmp_path):
    for batch in range(3):
        log(tmp_path).write(spark.createDataFrame([(batch, 1)], "k long, v long"), batch)
    broken = log(tmp_path)
    broken.merge = lambda rows: 1 / 0
    try:
        broken.write(spark.createDataFrame([(3, 1)], "k long, v long"), 3)
    except ZeroDivisionError:
        pass
    assert values(spark, log(tmp_path)) == {0: 1, 1: 1, 2: 1}
    log(tmp_path).write(spark.createDataFrame([(3, 1)], "k long, v long"), 3)
    assert values(spark, log(tmp_path)) == {0: 1, 1: 1, 2: 1, 3: 1}


def test_snapshots_do_not_read_back_what_is_stored(spark, tmp_path, monkeypatch):
    laps = [{"session_key": 1, "driver_number": 4, "lap_number": n} for n in (1, 2, 3)]
    spark.createDataFrame(laps, schemas.TABLES["laps"]).write.parquet(str(tmp_path / "landed"))
    folders = live.LiveFolders(str(tmp_path / "state"))
    with monkeypatch.context() as patch:
        patch.setattr(store, "read_landing", lambda *_: pytest.fail("read the store"))
        live.run_snapshots(live.source(spark, str(tmp_path / "landed"), "laps"), "laps", folders)
    assert store.read_landing(spark, folders.snapshot("laps"), "laps").count() == 3


def test_a_backlog_does_not_read_back_what_it_stores(spark, tmp_path, monkeypatch):
    held = {n: spark.createDataFrame([], schemas.TABLES[n]) for n in ("laps", "positions")}
    sessions = spark.createDataFrame([{"session_key": 1, "session_name": "Race", "location": "Port"}], schemas.TABLES["sessions"])
    laps = spark.createDataFrame([{"session_key": 1, "driver_number": 4, "lap_number": 1}], schemas.TABLES["laps"])
    stores = {n: str(tmp_path / n) for n in held}
    with monkeypatch.context() as patch:
        patch.setattr(store, "read_landing", lambda *_: pytest.fail("read the store"))
        status, _ = store.ingest_backlog(sessions, "port", held, held | {"laps": laps}, stores)
    assert [r.status for r in status.collect()] == ["loaded"]
    assert store.read_landing(spark, stores["laps"], "laps").count() == 1
