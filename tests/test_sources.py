"""Lap sources and meetings, on small made-up rows."""

from __future__ import annotations

import pytest

from gridcast.operators import scoring, sessions
from gridcast.sources import payloads, store
from test_cases import lap, session, table, ts


def test_merged_laps_drop_only_whole_copies(spark):
    a, b = lap(1, 1, 1, 90.0), lap(1, 1, 2, None)
    merged = store.merge_lap_sources(table(spark, "laps", [a, b, a]), table(spark, "laps", [b, dict(b, lap_duration=91.0)]))
    assert sorted((r.lap_number, r.lap_duration or 0) for r in merged.collect()) == [(1, 90.0), (2, 0), (2, 91.0)]


def test_a_meeting_with_session_laps_takes_no_season_laps(spark):
    own = table(spark, "laps", [lap(1, 1, 1, 90.0, m=1)])
    season = table(spark, "laps", [lap(1, 1, 1, 95.0, m=1), lap(2, 1, 2, 96.0, m=1), lap(3, 1, 1, 97.0, m=2)])
    assert sorted(r.lap_duration for r in store.prefer_session_laps(own, season).collect()) == [90.0, 97.0]


def test_a_weekend_slice_keeps_rows_and_columns(spark):
    laps = table(spark, "laps", [lap(1, 1, 1, 90.0, m=1), lap(1, 1, 1, 90.0, m=1), lap(3, 1, 1, 97.0, m=2)])
    chosen = spark.createDataFrame([(1,), (1,), (9,)], "meeting_key long")
    cut = sessions.weekend_slice({"laps": laps}, chosen)["laps"]
    assert cut.columns == laps.columns or set(cut.columns) == set(laps.columns)
    assert [r.meeting_key for r in cut.collect()] == [1, 1]


def test_a_calendar_of_two_seasons_keeps_them_apart(spark):
    found = sessions.match_calendar(
        table(spark, "race_calendar", [dict(location="Port X", country="X", date=ts(1).date().replace(year=y)) for y in (2023, 2024, 2025)]),
        table(spark, "sessions", [session(1, 11, 1, year=2023), session(2, 12, 2, year=2024)]))
    assert {r.date.year: r.meeting_key for r in found.collect()} == {2023: 11, 2024: 12, 2025: None}


def test_a_lap_counts_for_the_meeting_of_its_session(spark):
    best = scoring.best_valid_laps(table(spark, "sessions", [session(1, 1, 1), session(2, 2, 2)]),
                                   table(spark, "laps", [lap(1, 7, 1, 90.0, m=1), lap(2, 7, 1, 80.0, m=1)]))
    assert sorted(tuple(r) for r in best.collect()) == [(1, 7, 90.0), (2, 7, 80.0)]


def test_payloads_share_files(spark, tmp_path):
    # Made-up laps of forty sessions.
    laps = spark.createDataFrame([(s, 1, 4, n) for s in range(40) for n in (1, 2)],
                                 "session_key long, meeting_key long, driver_number long, lap_number int")
    payloads.land_records(laps.repartition(2), str(tmp_path))
    assert len(list(tmp_path.rglob("*.txt"))) <= 5
    rows, rejects = payloads.read_payloads(spark, str(tmp_path), "laps")
    assert sorted((r.session_key, r.lap_number) for r in rows.collect()) == [(s, n) for s in range(40) for n in (1, 2)]
    assert rejects.count() == 0
