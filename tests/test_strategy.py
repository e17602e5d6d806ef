"""Stints, safety cars, standings and reliability on small races worked out by hand."""

from __future__ import annotations

import random

import pytest

from gridcast.operators import standings, strategy
from test_cases import lap, pos, session, table


def stop(s, d, lap_number, duration=22.0):
    from test_cases import ts
    return dict(session_key=s, meeting_key=1, driver_number=d, date=ts(1), lap_number=lap_number, pit_duration=duration)


def test_stints_of_one_driver(spark):
    laps = [lap(1, 7, n, t) for n, t in enumerate([90.0, 91.0, 99.0, 88.0, 89.5], 1)]
    laps += [laps[1], dict(lap(1, 7, 2, None))]  # an exact copy, and a re-poll without a time
    found = strategy.race_stints(table(spark, "sessions", [session(1, 1, 1), session(2, 1, 1, "Qualifying", "Qualifying")]),
                                 table(spark, "laps", laps + [lap(2, 7, 1, 80.0)]), table(spark, "pit_stops", [stop(1, 7, 3), stop(1, 7, 3)]))
    assert [tuple(r) for r in found.orderBy("stint").collect()] == [
        (1, 7, 1, 1, 3, 3, 90.5, 90.0, 1.0, 22.0), (1, 7, 2, 4, 5, 2, 88.75, 88.0, 1.5, None)]


def test_stints_keep_their_number_without_laps(spark):
    """Against a plain walk over made-up races with missing laps and stops on any lap."""
    rng = random.Random(2)
    laps, stops, expected = [], [], {}
    for driver in range(40):
        driven = sorted(rng.sample(range(1, 30), rng.randint(1, 25)))
        pits = sorted(rng.sample(range(1, 31), rng.randint(0, 6)))
        laps += [lap(1, driver, n, 90.0) for n in driven for _ in range(rng.randint(1, 2))]
        stops += [stop(1, driver, n, float(n)) for n in pits]
        for n in driven:
            stint = 1 + sum(p < n for p in pits)
            expected.setdefault((driver, stint), []).append(n)
            expected[driver, stint, "pit"] = float(pits[stint - 1]) if stint <= len(pits) else None
    found = strategy.race_stints(table(spark, "sessions", [session(1, 1, 1)]), table(spark, "laps", laps), table(spark, "pit_stops", stops))
    rows = found.collect()
    assert len(rows) == sum(len(k) == 2 for k in expected)
    for r in rows:
        n = expected[r.driver_number, r.stint]
        assert (r.first_lap, r.last_lap, r.laps) == (n[0], n[-1], len(n))
        assert r.pit_duration == expected[r.driver_number, r.stint, "pit"]


def test_one_safety_car_period(spark):
    laps = [lap(1, d, n, t + d) for n, t in enumerate([90.0, 90.0, 126.0, 117.0, 90.0], 1) for d in (-1, 0, 1)]
    stops = [stop(1, 0, 3), stop(1, 0, 3), stop(1, 1, 4), stop(1, 1, 5)]
    found = strategy.safety_car_periods(table(spark, "sessions", [session(1, 1, 1)]), table(spark, "laps", laps), table(spark, "pit_stops", stops))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 3, 4, pytest.approx(1.4), 2)]


def roster(s, d, team):
    return dict(session_key=s, meeting_key=1, driver_number=d, team_name=team)


def test_equal_points_share_a_place(spark):
    """A 25, B and C 18 each, D none; C changes teams, whose old points stay there."""
    sessions = [session(1, 1, 1), session(2, 2, 2), session(3, 3, 3), session(4, 4, 4, year=2025)]
    positions = [pos(1, 1, 1), pos(1, 2, 2), pos(1, 4, 11), pos(2, 3, 2, day=2)]
    teams = {1: "Red", 2: "Blue ", 3: "red", 4: None}
    drivers = [roster(s, d, t) for s in (1, 2) for d, t in teams.items()]
    drivers += [roster(s, d, "BLUE" if d == 3 else t) for s in (3, 4) for d, t in teams.items()] * 2
    tables = (table(spark, n, r) for n, r in (("sessions", sessions), ("drivers", drivers), ("positions", positions)))
    rows = {(r[0], r[1]): tuple(r)[2:] for r in standings.pre_race_standings(*tables).collect()}
    assert len(rows) == 16
    assert [rows[3, d] for d in (1, 2, 3, 4)] == [(25, 1, 43, 1), (18, 2, 18, 2), (18, 2, 18, 2), (0, 4, None, None)]
    assert rows[1, 1] == (0, 1, 0, 1) and rows[4, 1] == (0, 1, 0, 1)


def test_retirements_of_driver_and_team(spark):
    distance = {(1, 1): 57, (1, 2): 57, (2, 1): 30, (2, 2): 57, (3, 1): 52, (3, 2): 57}
    sessions = table(spark, "sessions", [session(s, s, s) for s in (1, 2, 3, 4)])
    drivers = table(spark, "drivers", [roster(s, d, "Red") for s in (1, 2, 3, 4) for d in (1, 2)])
    laps = table(spark, "laps", [lap(s, d, n, None) for (s, d), n in distance.items()])
    rows = {(r[0], r[1]): tuple(r)[2:] for r in standings.reliability_history(
        sessions, drivers, laps, table(spark, "positions", [])).collect()}
    assert rows[4, 1] == (3, pytest.approx(1 / 3), 6, pytest.approx(5 / 6))
    assert rows[4, 2] == (3, 0.0, 6, pytest.approx(5 / 6)) and rows[1, 1] == (0, None, 0, None)
