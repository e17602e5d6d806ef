"""Hand-worked cases on tiny tables built here, one per rule that is easy to
get wrong: cut-offs, null handling, ties, point-in-time history, rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.functions.quantiles import exact_quantiles
from gridcast.operators import (clean, evaluate, features, ml, profile, results, scoring,
                                season)
from gridcast.schemas import FEATURES, TABLES

UTC = dt.timezone.utc


def ts(day: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def table(spark, name, rows):
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def session(key, meeting, day, name="Race", stype="Race", year=2024, circuit=1, loc="Port X"):
    return dict(session_key=key, meeting_key=meeting, location=loc, date_start=ts(day),
                date_end=ts(day, 14), session_type=stype, session_name=name, year=year,
                circuit_key=circuit, country_name="Xland")


def lap(s, d, n, t, pit=False, m=1):
    return dict(session_key=s, meeting_key=m, driver_number=d, lap_number=n,
                lap_duration=t, is_pit_out_lap=pit)


def pos(s, d, p, day=1, minute=0, m=1):
    return dict(session_key=s, meeting_key=m, driver_number=d, date=ts(day, 13, minute),
                position=p)


def test_clean_laps_cut_and_flags(spark):
    laps = table(spark, "laps", [lap(1, 1, i, t, p) for i, (t, p) in enumerate(
        [(90.0, False), (120.0, False), (None, False), (91.0, True), (92.0, None),
         (-1.0, False)])])
    kept = sorted(r.lap_time_seconds for r in clean.clean_laps(laps).collect())
    assert kept == [-1.0, 90.0]


def test_forward_fill_stays_in_session_and_crosses_hours(spark):
    rows = [dict(session_key=1, meeting_key=1, date=ts(1, 10), air_temperature=None),
            dict(session_key=1, meeting_key=1, date=ts(1, 10, 5), air_temperature=20.0),
            dict(session_key=1, meeting_key=1, date=ts(1, 13, 30), air_temperature=None),
            dict(session_key=2, meeting_key=1, date=ts(1, 13, 40), air_temperature=None)]
    out = clean.forward_fill(table(spark, "weather", rows)).orderBy("session_key", "date")
    assert [r.air_temperature for r in out.collect()] == [None, 20.0, 20.0, None]


def test_final_positions_ties_and_nulls(spark):
    rows = [pos(1, 1, 5, minute=0), pos(1, 1, 3, minute=10), pos(1, 1, 4, minute=10),
            pos(1, 2, 2, minute=0), pos(1, 2, None, minute=20)]
    out = {r.driver_number: r for r in results.final_positions(table(spark, "positions", rows))
           .collect()}
    assert out[1].final_position == 4 and out[1].last_position == 4
    assert out[2].final_position == 2 and out[2].last_position is None


def test_lap_and_pit_features(spark):
    laps = table(spark, "laps", [lap(1, 1, i, t) for i, t in enumerate([90.0, 92.0, 94.0])])
    r = features.lap_features(laps).first()
    assert (r.avg_lap_time, r.lap_time_std, r.best_lap_time, r.total_laps) == (92.0, 2.0, 90.0, 3)
    assert r.consistency_score == pytest.approx(0.021739, abs=1e-6)
    pits = table(spark, "pit_stops", [
        dict(session_key=1, meeting_key=1, driver_number=1, date=ts(1), lap_number=1,
             pit_duration=22.0),
        dict(session_key=1, meeting_key=1, driver_number=1, date=ts(1, 13), lap_number=9,
             pit_duration=None)])
    p = features.pit_features(pits).first()
    assert (p.num_pit_stops, p.avg_pit_duration, p.total_pit_time) == (2, 22.0, 22.0)


def test_season_performance_example(spark):
    sess = table(spark, "sessions", [session(k, k, k) for k in (1, 2, 3)])
    posn = table(spark, "positions", [pos(1, 7, 1), pos(2, 7, 3), pos(3, 7, 11)])
    r = season.season_performance(sess, posn).first()
    assert r.races == 3 and r.avg_position == 5.0
    assert r.position_std == pytest.approx(4.320494, abs=1e-6)
    assert (r.points_finishes, r.podiums, r.wins) == (2, 2, 1)
    assert r.quality_consistency == pytest.approx(3.007240, abs=1e-6)


def _history_tables(spark):
    # Four earlier races with results 5, null, 3, 1 and a fifth race now;
    # race 6 starts at the same moment as race 5 and must not see it.
    sess = [session(k, k, k) for k in range(1, 6)] + [dict(session(6, 6, 5))]
    finishes = {1: 5, 2: None, 3: 3, 4: 1}
    posn = [pos(k, 7, p, day=k) for k, p in finishes.items()] + [pos(5, 7, 2, day=5)]
    drivers = [dict(session_key=k, meeting_key=k, driver_number=7, team_name="X")
               for k in range(1, 7)]
    return (table(spark, "sessions", sess), table(spark, "drivers", drivers),
            table(spark, "positions", posn))


def test_driver_history_is_point_in_time(spark):
    sess, drv, posn = _history_tables(spark)
    out = {r.session_key: r for r in features.driver_history(sess, drv, posn).collect()}
    r = out[5]
    assert r.races_completed == 3 and r.avg_finish_position == 3.0
    assert r.finish_position_std == pytest.approx(1.632993, abs=1e-6)
    assert r.podium_rate == pytest.approx(2 / 3) and r.win_rate == pytest.approx(1 / 3)
    assert out[6].races_completed == 3
    assert out[1].races_completed == 0 and out[1].avg_finish_position is None
    assert out[1].podium_rate == 0.0


def test_rolling_form_skips_missing_results(spark):
    sess, drv, posn = _history_tables(spark)
    r = [x for x in features.rolling_form(sess, drv, posn).collect() if x.session_key == 5][0]
    assert r.avg_finish_last_3 == 3.0 and r.trend_last_3 == -4
    assert r.avg_finish_last_5 is None and r.trend_last_5 is None


def test_team_history_excludes_own_results_for_teammates(spark):
    sess = table(spark, "sessions", [session(1, 1, 1), session(2, 2, 2)])
    drv = table(spark, "drivers", [
        dict(session_key=1, meeting_key=1, driver_number=d, team_name="X") for d in (1, 2)] + [
        dict(session_key=2, meeting_key=2, driver_number=d, team_name="X") for d in (1, 3)])
    posn = table(spark, "positions", [pos(1, 1, 1, day=1), pos(1, 2, 5, day=1),
                                      pos(2, 1, 2, day=2), pos(2, 3, 3, day=2)])
    out = {r.driver_number: r for r in features.team_history(sess, drv, posn).collect()
           if r.session_key == 2}
    assert (out[1].team_avg_position, out[1].team_consistency,
            out[1].teammate_avg_position) == (3.0, 2.0, 5.0)
    assert (out[3].team_avg_position, out[3].team_consistency,
            out[3].teammate_avg_position) == (3.0, 2.0, 3.0)


def test_weekend_score_example(spark):
    sess = table(spark, "sessions", [session(1, 1, 1, "Qualifying", "Qualifying"),
                                     session(2, 1, 2)])
    laps = table(spark, "laps", [lap(1, 1, 1, 90.0), lap(1, 2, 1, 92.0)])
    posn = table(spark, "positions", [pos(1, 1, 1)] + [pos(k, 1, 1, day=k, m=k)
                                                        for k in (10, 11, 12)])
    extra = table(spark, "sessions", [session(k, k, k) for k in (10, 11, 12)])
    drivers = table(spark, "drivers", [])
    out = {r.driver_number: r for r in
           scoring.weekend_score(sess.unionByName(extra), laps, posn, drivers).collect()}
    assert out[1].score == pytest.approx(0.0, abs=1e-9) and out[1].predicted_rank == 1
    assert out[2].score == pytest.approx(0.947368, abs=1e-6) and out[2].grid == 20


def test_podium_confidence_example(spark):
    scored = spark.createDataFrame([(1, 1, 1.5), (1, 2, 2.0), (1, 3, 4.0), (1, 4, None)],
                                   "session_key long, driver_number long, score double")
    out = [r.confidence for r in scoring.podium_confidence(scored).orderBy("predicted_rank")
           .collect()]
    assert out == pytest.approx([1.0, 0.666667, 0.333333], abs=1e-6)


def test_ranking_metrics_example(spark):
    # Actual order A, B, C, D; predicted order B, A, D, C.
    pred = spark.createDataFrame([(1, 1, 1.0, 2.0), (1, 2, 2.0, 1.0), (1, 3, 3.0, 4.0),
                                  (1, 4, 4.0, 3.0)],
                                 "session_key long, driver_number long, actual double, "
                                 "predicted double")
    get = {f: {r.session_key: r.value for r in fn(pred).collect()} for f, fn in
           (("top", evaluate.top_k_accuracy), ("win", evaluate.winner_accuracy),
            ("pod", evaluate.podium_precision))}
    assert get["top"][1] == pytest.approx(2 / 3) and get["top"][None] == pytest.approx(2 / 3)
    assert get["win"][1] == 0.0
    assert get["pod"][1] == pytest.approx(2 / 3)


def test_regression_metrics_constant_labels(spark):
    pred = spark.createDataFrame([(1, 1, 3.0, 3.0), (1, 2, 3.0, 3.0)],
                                 "session_key long, driver_number long, actual double, "
                                 "predicted double")
    r = evaluate.regression_metrics(pred).first()
    assert (r.rows, r.mae, r.rmse, r.r2) == (2, 0.0, 0.0, 1.0)


def _feature_rows(spark, n, value=None):
    cols = ["session_key", "driver_number", "final_position", *FEATURES]
    rows = [(i + 1, 1, 1 + i % 20, *[value(i) if value else float(i) for _ in FEATURES])
            for i in range(n)]
    schema = ", ".join(["session_key long", "driver_number long", "final_position int"]
                       + [f"{f} double" for f in FEATURES])
    return spark.createDataFrame(rows, schema).select(*cols)


def test_prepare_training_median(spark):
    vals = [1.0, 2.0, 3.0, 4.0, None]
    fm = _feature_rows(spark, 5, lambda i: vals[i])
    out = ml.prepare_training(fm).orderBy("session_key").collect()
    assert [r.avg_lap_time for r in out] == [1.0, 2.0, 3.0, 4.0, 2.5]


def test_holdout_split_sizes(spark):
    fm = _feature_rows(spark, 11)
    sess = table(spark, "sessions", [session(k, k, 1 + (k % 28)) for k in range(1, 12)])
    split = ml.holdout_split(fm, sess).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in split} == {"train": 8, "test": 3}
    shuffled = ml.holdout_split(fm, sess, shuffle=True).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in shuffled} == {"train": 8, "test": 3}


@pytest.mark.parametrize("scaler,expected", [("standard", 1.341641), ("minmax", 1.0),
                                             ("robust", 1.0), ("bogus", 1.341641)])
def test_scalers_fit_on_train_only(spark, scaler, expected):
    vals = [1.0, 2.0, 3.0, 4.0, 4.0]
    fm = _feature_rows(spark, 5, lambda i: vals[i]).withColumn(
        "split", F.when(F.col("session_key") <= 4, "train").otherwise("test"))
    out = ml.scale_features(fm, scaler).where("split = 'test'").first()
    assert out.avg_lap_time == pytest.approx(expected, abs=1e-6)


def test_predicted_positions_rounding_and_clipping(spark):
    rows = spark.createDataFrame([(1, 1, 0.2, 1), (1, 2, 2.5, 2), (1, 3, 3.5, None),
                                  (1, 4, 23.0, 4), (1, 5, None, 5)],
                                 "session_key long, driver_number long, "
                                 "predicted_position double, final_position int")
    out = {r.driver_number: r for r in ml.predicted_positions(rows).collect()}
    assert [out[d].predicted_position_int for d in (1, 2, 3, 4, 5)] == [1, 2, 4, 20, None]
    assert out[3].error is None and out[2].error == -0.5


def test_histogram_constant_column(spark):
    laps = table(spark, "laps", [lap(1, 1, i, 90.0) for i in range(3)])
    out = profile.histogram(laps, "lap_duration", 5).orderBy("bin").collect()
    assert out[0].lower == 89.5 and out[-1].upper == 90.5
    assert sum(r["count"] for r in out) == 3 and len(out) == 5


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(90, 5, 5000), rng.exponential(2, 3000), [90.0] * 500])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)
    got = exact_quantiles(df.select(F.lit("a").alias("k"), "v"), ["k"], "v", probs,
                          bins=16, collect_limit=64).first()
    want = np.quantile(values, probs)
    assert [got[f"q{i}"] for i in range(len(probs))] == pytest.approx(list(want), abs=1e-9)


def test_grouped_quantile_narrows_hot_groups(spark):
    import numpy as np
    from gridcast.functions.quantiles import grouped_quantile
    rng = np.random.default_rng(11)
    groups = {"hot": np.concatenate([rng.normal(90, 3, 3000), [88.0] * 400]),
              "small": np.array([3.0, 1.0, 2.0]), "one": np.array([7.0]),
              "ties": np.array([5.0] * 50 + [6.0] * 51)}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for p in (0.5, 0.25, 0.9):
        got = {r.g: r.q for r in grouped_quantile(df, ["g"], "v", p, "q", bins=4,
                                                  collect_limit=8).collect()}
        want = {g: float(np.quantile(vs, p)) for g, vs in groups.items()}
        assert got == pytest.approx(want, abs=1e-9)


def test_text_durations_are_read_as_seconds(spark):
    laps = spark.createDataFrame(
        [(1, 1, 1, "1:30.500", False), (1, 1, 2, "00:01:31.25", False), (1, 1, 3, "95.0", False),
         (1, 1, 4, "2:00.0", False), (1, 1, 5, "junk", False)],
        "session_key long, driver_number long, lap_number int, lap_duration string, "
        "is_pit_out_lap boolean")
    kept = sorted(r.lap_time_seconds for r in clean.clean_laps(laps).collect())
    assert kept == [90.5, 91.25, 95.0]


def test_exact_quantiles_of_several_groups(spark):
    import numpy as np
    from gridcast.functions import quantiles
    rng = np.random.default_rng(5)
    groups = {g: rng.normal(50, 10, 40 + 7 * g) for g in range(5)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs],
                               "g int, v double")
    got = {r.g: (r.n, r.q0, r.q1) for r in
           quantiles.exact_quantiles(df, ["g"], "v", (0.25, 0.5)).collect()}
    want = {g: (len(vs), *np.quantile(vs, (0.25, 0.5))) for g, vs in groups.items()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g], abs=1e-9)


def test_exact_quantiles_of_values_over_hundreds_of_orders_of_magnitude(spark):
    import numpy as np
    from gridcast.functions import quantiles
    values = [s * 10.0**k for k in range(-300, 308, 8) for s in (-1.0, 1.0)]
    df = spark.createDataFrame([(1, v) for v in values], "g int, v double")
    want = np.sort(values)
    got = quantiles.order_statistics(df, "v", [3, 60, 100], collect_limit=140)
    assert got == {k: want[k] for k in (3, 60, 100)}
    one = quantiles.grouped_quantile(df, ["g"], "v", 1 / 3, "q", collect_limit=140).first().q
    assert one == pytest.approx(np.quantile(values, 1 / 3), rel=1e-9)


SEASON = "year int, driver_number long, avg_position double, quality_consistency double"


def test_estimated_grid_blends_season_and_venue(spark):
    sess = table(spark, "sessions", [session(1, 1, 1, year=2022), session(2, 2, 2, year=2023),
                                     session(3, 3, 3, year=2024)])
    posn = table(spark, "positions", [pos(1, 7, 2), pos(2, 7, 4, day=2, m=2), pos(3, 7, 20, day=3, m=3)])
    form = spark.createDataFrame([(2024, 7, 6.0, 1.0), (2024, 8, 3.5, 1.0)], SEASON)
    out = {r.driver_number: (r.w, r.estimated_grid)
           for r in scoring.estimated_grid(sess, posn, form).collect()}
    # 0.6 * 6 + 0.4 * mean(2, 4) = 4.8; a driver new to the venue keeps the season mean.
    assert out == {7: (0.4, 4), 8: (0.0, 3)}


def test_adaptive_score_with_and_without_laps(spark):
    sess = table(spark, "sessions", [session(1, 1, 1), session(2, 2, 2)])
    laps = table(spark, "laps", [lap(1, 1, 1, 90.0), lap(1, 2, 1, 92.0)])
    form = spark.createDataFrame([(2024, 1, 2.0, 4.0), (2024, 2, 6.0, 2.0)], SEASON)
    out = {(r.meeting_key, r.driver_number): r for r in
           scoring.adaptive_score(sess, laps, table(spark, "positions", []), form).collect()}
    # No session named 'Qualifying': everyone starts tenth.
    assert [out[1, d].branch for d in (1, 2)] == ["weekend"] * 2 and out[1, 1].grid == out[1, 2].grid == 10
    assert out[1, 1].score == pytest.approx(0.35 * 9 / 19 + 0.2 * 1 / 19)
    assert out[1, 2].score == pytest.approx(0.35 * 9 / 19 + 0.25 + 0.2 * 5 / 19 + 0.2 * 0.5)
    assert [(out[2, d].branch, out[2, d].grid, out[2, d].predicted_rank) for d in (1, 2)] == [
        ("history", 2, 1), ("history", 6, 2)]
    assert out[2, 1].score == pytest.approx(0.75 * 1 / 19)
    assert out[2, 2].score == pytest.approx(0.75 * 5 / 19 + 0.25 * 0.5)


def test_season_fallback_modes(spark):
    sess = table(spark, "sessions", [session(1, 1, 1, year=2025), session(3, 3, 3, year=2024),
                                     session(2, 1, 2, "Practice 1", "Practice", year=2025)])
    rows = [(2, 1, 10), (1, 2, 10), (1, 3, 9), (3, 4, 10)]  # session, driver, laps
    laps = table(spark, "laps", [lap(s, d, n, 90.0) for s, d, many in rows for n in range(many)])
    posn = table(spark, "positions", [pos(3, 4, 1, day=3, m=3)])
    found = {mode: {(r.year, r.driver_number): r.quality_consistency
                    for r in season.season_fallback(sess, laps, posn, mode).collect()}
             for mode in ("all_laps", "race_laps")}
    assert found == {"all_laps": {(2025, 1): 0.5, (2025, 2): 0.5}, "race_laps": {(2025, 2): 3.0}}


def test_a_cluster_without_a_shared_folder_is_refused():
    from types import SimpleNamespace
    from gridcast.session import shared_root
    context = SimpleNamespace(master="spark://head:7077", getConf=dict, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context))


def test_venue_lookup_by_key_or_name_and_empty_latest(spark):
    from gridcast.operators import sessions as sess
    rows = table(spark, "sessions", [
        session(1, 10, 1, "Qualifying", "Qualifying", loc="Port Alba"),
        session(2, 10, 2, loc="Port Alba"),
        session(3, 20, 3, "Sprint Qualifying", "Qualifying", loc="Inland"),
        session(4, 30, 4, loc="Inland")])
    out = {r.session_key: r.is_grid_session for r in
           sess.find_venue_sessions(rows, "PORT", meeting_key=20).collect()}
    assert out == {1: True, 2: False, 3: True}
    assert sess.latest_session(rows, "2030-01-01 00:00:00").count() == 0
    assert sess.latest_session(rows, "2024-03-05 00:00:00").first().session_key == 4


def test_main_race_session_prefers_a_race_that_is_not_a_sprint(spark):
    from gridcast.operators import sessions as sess
    rows = table(spark, "sessions", [
        session(1, 10, 1, "Sprint", "Race"), session(2, 10, 2, "Race"),
        session(3, 20, 3, "Sprint Race", "Race"), session(4, 20, 4, "Qualifying", "Qualifying"),
        session(5, 30, 5, "Practice 1", "Practice"), session(6, 30, 6, "Day 1", "Practice")])
    out = {r.meeting_key: r.session_key for r in sess.main_race_session(rows).collect()}
    assert out == {10: 2, 20: 3, 30: 6}
