"""Properties on generated tables: results do not depend on row order or
partitioning and agree with a brute force in plain Python, and a later race
never changes the history of an earlier one."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.operators import features, results
from gridcast.schemas import TABLES

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)

position_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 4), st.integers(0, 5),
              st.one_of(st.none(), st.integers(1, 6))),
    min_size=1, max_size=40)


def brute_final(rows):
    """Latest non-null position by minute (greater position on ties)."""
    best = {}
    for s, d, minute, p in rows:
        if p is None:
            continue
        key = (s, d)
        if key not in best or (minute, p) > best[key]:
            best[key] = (minute, p)
    return {k: v[1] for k, v in best.items()}


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=position_rows, parts=st.integers(1, 5))
def test_final_positions_match_brute_force_in_any_partitioning(spark, rows, parts):
    data = [(s, 1, d, BASE + dt.timedelta(minutes=m), p) for s, d, m, p in rows]
    df = spark.createDataFrame(data, TABLES["positions"]).repartition(parts)
    got = {(r.session_key, r.driver_number): r.final_position
           for r in results.final_positions(df).collect() if r.final_position is not None}
    assert got == brute_final(rows)


race_results = st.lists(st.one_of(st.none(), st.integers(1, 20)), min_size=2, max_size=8)


def _tables(spark, finishes):
    n = len(finishes)
    sessions = [(k, k, "Port X", BASE + dt.timedelta(days=k), BASE + dt.timedelta(days=k, hours=2),
                 "Race", "Race", None, None, None, 1, None, None, 2024) for k in range(1, n + 1)]
    drivers = [(k, k, 7, None, None, None, "X", None, None) for k in range(1, n + 1)]
    positions = [(k, k, 7, BASE + dt.timedelta(days=k, hours=1), p)
                 for k, p in enumerate(finishes, start=1)]
    return (spark.createDataFrame(sessions, TABLES["sessions"]),
            spark.createDataFrame(drivers, TABLES["drivers"]),
            spark.createDataFrame(positions, TABLES["positions"]))


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(finishes=race_results, later=st.one_of(st.none(), st.integers(1, 20)))
def test_a_later_race_never_changes_earlier_history(spark, finishes, later):
    before = _tables(spark, finishes)
    after = _tables(spark, finishes + [later])

    def history(tabs):
        out = features.driver_history(*tabs).join(
            features.rolling_form(*tabs), ["session_key", "driver_number"])
        return {r.session_key: tuple(r) for r in
                out.where(F.col("session_key") <= len(finishes)).collect()}

    assert history(before) == history(after)
    first = history(before)[1]
    assert first[6] == 0  # races_completed of the first race is 0


readings = st.lists(
    st.tuples(st.integers(1, 2), st.integers(0, 600),
              st.one_of(st.none(), st.floats(0, 50, allow_nan=False))),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings, parts=st.integers(1, 4))
def test_forward_fill_matches_brute_force_across_hours(spark, rows, parts):
    from gridcast.operators import clean
    # Readings up to ten hours apart, so gaps span empty and all-null hours.
    data = [(s, 1, BASE + dt.timedelta(minutes=m), v) for s, m, v in rows]
    df = spark.createDataFrame(
        data, "session_key long, meeting_key long, date timestamp, air_temperature double")
    got = {(r.session_key, r.date): r.air_temperature
           for r in clean.forward_fill(df.repartition(parts), ["air_temperature"]).collect()}
    want = {}
    for s in (1, 2):
        last = None
        for _, m, v in sorted((r for r in rows if r[0] == s), key=lambda r: r[1]):
            last = v if v is not None else last
            want[(s, (BASE + dt.timedelta(minutes=m)).replace(tzinfo=None))] = last
    got = {(k[0], k[1].replace(tzinfo=None)): v for k, v in got.items()}
    assert got == want


team_races = st.lists(
    st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["A", "B", None]),
                       st.one_of(st.none(), st.integers(1, 8))),
             min_size=1, max_size=4, unique_by=lambda e: e[0]),
    min_size=2, max_size=5)


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(races=team_races)
def test_team_history_matches_brute_force(spark, races):
    import math
    sessions, drivers, positions = [], [], []
    for k, entries in enumerate(races, start=1):
        # Races 1 and 2 start together, so neither may see the other.
        day = max(k, 2)
        sessions.append((k, k, "Port X", BASE + dt.timedelta(days=day),
                         BASE + dt.timedelta(days=day, hours=2), "Race", "Race", None, None,
                         None, 1, None, None, 2024))
        for d, team, p in entries:
            drivers.append((k, k, d, None, None, None, team, None, None))
            positions.append((k, k, d, BASE + dt.timedelta(days=day, hours=1), p))
    out = features.team_history(spark.createDataFrame(sessions, TABLES["sessions"]),
                                spark.createDataFrame(drivers, TABLES["drivers"]),
                                spark.createDataFrame(positions, TABLES["positions"]))
    start = {k: max(k, 2) for k in range(1, len(races) + 1)}
    results = [(k, d, team, p) for k, entries in enumerate(races, start=1)
               for d, team, p in entries if p is not None]

    def pstd(xs):
        m = sum(xs) / len(xs)
        return math.sqrt(sum((x - m) ** 2 for x in xs) / len(xs))

    for r in out.collect():
        team = r.team_name
        earlier = [(d, p) for k, d, t, p in results
                   if team is not None and t == team and start[k] < start[r.session_key]]
        ps = [p for _, p in earlier]
        mates = [p for d, p in earlier if d != r.driver_number]
        assert r.team_avg_position == (pytest.approx(sum(ps) / len(ps)) if ps else None)
        assert r.team_consistency == (pytest.approx(pstd(ps), abs=1e-9) if ps else None)
        assert r.teammate_avg_position == (pytest.approx(sum(mates) / len(mates))
                                           if mates else None)


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(finishes=st.lists(st.one_of(st.none(), st.integers(1, 20)), min_size=1, max_size=14),
       same=st.integers(1, 14))
def test_career_and_rolling_form_match_brute_force(spark, finishes, same):
    import statistics
    n = len(finishes)
    # Race ``same`` starts together with the race before it.
    day = {k: (k - 1 if k == same and k > 1 else k) for k in range(1, n + 1)}
    sessions = [(k, k, "Port X", BASE + dt.timedelta(days=day[k]),
                 BASE + dt.timedelta(days=day[k], hours=2), "Race", "Race", None, None, None, 1,
                 None, None, 2024) for k in range(1, n + 1)]
    drivers = [(k, k, 7, None, None, None, "X", None, None) for k in range(1, n + 1)]
    positions = [(k, k, 7, BASE + dt.timedelta(days=day[k], hours=1), p)
                 for k, p in enumerate(finishes, start=1)]
    tabs = (spark.createDataFrame(sessions, TABLES["sessions"]),
            spark.createDataFrame(drivers, TABLES["drivers"]),
            spark.createDataFrame(positions, TABLES["positions"]))
    hist = {r.session_key: r for r in features.driver_history(*tabs).collect()}
    roll = {r.session_key: r for r in features.rolling_form(*tabs).collect()}
    for k in range(1, n + 1):
        earlier = [(day[j], j, finishes[j - 1]) for j in range(1, n + 1)
                   if day[j] < day[k] and finishes[j - 1] is not None]
        ps = [p for *_, p in sorted(earlier)]
        h = hist[k]
        assert h.races_completed == len(ps)
        assert h.avg_finish_position == (pytest.approx(statistics.mean(ps)) if ps else None)
        assert h.worst_finish_position == (max(ps) if ps else None)
        for w in (3, 5, 10):
            last = ps[-w:]
            avg = getattr(roll[k], f"avg_finish_last_{w}")
            trend = getattr(roll[k], f"trend_last_{w}")
            if len(ps) >= w:
                assert avg == pytest.approx(statistics.mean(last))
                assert trend == last[-1] - last[0]
            else:
                assert avg is None and trend is None
