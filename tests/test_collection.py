"""Collection of damaged session files: what is stored, what is set aside, and reruns."""

from __future__ import annotations

import json

from gridcast.sources import payloads


def put(folder, table, session, text):
    path = folder / table / f"session_key={session}"
    path.mkdir(parents=True, exist_ok=True)
    (path / "part.txt").write_text(text)


def lap(session, number, time=90.5, **more):
    return {"session_key": session, "driver_number": 4, "lap_number": number, "lap_duration": time, **more}


def lines(report):
    return {(r.table_name, r.session_key): (r.status, r.stored, r.rejected) for r in report.collect()}


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for session in range(40):
        put(tmp_path, "laps", session, "[]")
    tracker, before = spark.sparkContext.statusTracker(), spark.conf.get(payloads.LISTING_TASKS)
    spark.sparkContext.setJobGroup("listing", "")
    try:
        with payloads.few_listing_tasks(spark):
            assert int(spark.conf.get(payloads.LISTING_TASKS)) == 4 * spark.sparkContext.defaultParallelism
        payloads.parse_records(spark, str(tmp_path / "laps"), "laps")
        tasks = [tracker.getStageInfo(s).numTasks for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
        assert max(tasks, default=0) <= 4 * spark.sparkContext.defaultParallelism
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert spark.conf.get(payloads.LISTING_TASKS) == before
