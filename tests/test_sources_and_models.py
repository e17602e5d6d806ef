"""Round trips through stored stages and landed files, streams against their
batch twins, and the checks a fitted model must pass. Every run writes into
a fresh temporary folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir, spark_rows
from gridcast.operators import features, ml, results
from gridcast.plans import jobs
from gridcast.schemas import FEATURES
from gridcast.sources import payloads, store
from gridcast.sources.tables import load
from gridcast.streaming import live


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gridcast-test-")


@pytest.fixture(scope="module")
def tables(spark):
    return load(spark, sf_dir("sf0.001"))


def test_payload_round_trip_and_filters(spark, tables, scratch):
    laps = tables.laps
    # Spread every session over several input splits, so one session lands
    # as several arrays.
    payloads.land_records(laps.repartition(7, "lap_number"), f"{scratch}/laps")
    rows, rejects = payloads.read_payloads(spark, f"{scratch}/laps", "laps")
    assert spark_rows(rows) == spark_rows(laps)
    assert rejects.collect() == []
    key = laps.select("session_key").first()[0]
    filtered, _ = payloads.read_payloads(spark, f"{scratch}/laps", "laps", session_key=key)
    assert spark_rows(filtered) == spark_rows(laps.where(F.col("session_key") == key))
    with pytest.raises(ValueError):
        payloads.read_payloads(spark, f"{scratch}/laps", "positions")


def test_payload_rejects_keep_their_file(spark, scratch):
    os.makedirs(f"{scratch}/weather")
    # Made-up payloads: a bad record between good ones, and a file that is not JSON.
    with open(f"{scratch}/weather/good.json", "w") as fh:
        good = ('{"session_key": 1, "meeting_key": 1, "date": '
                '"2024-03-01T12:00:00.000000+00:00", "air_temperature": %s, "extra": 1}')
        fh.write(f"[{good % 20.5}, {good % '"warm"'}, {good % 21.5}]")
    with open(f"{scratch}/weather/bad.json", "w") as fh:
        fh.write('[{"session_key": 1, "date": ')
    rows, rejects = payloads.read_payloads(spark, f"{scratch}/weather", "weather", session_key=1)
    assert sorted(r.air_temperature for r in rows.collect()) == [20.5, 21.5]
    assert sorted(r.file_name for r in rejects.select("file_name").collect()) == ["bad.json", "good.json"]


def test_an_upsert_writes_one_file_for_a_small_session(spark, tables, scratch):
    # Small sessions share files: neither files nor folders grow with the number of sessions.
    store.upsert_sessions(tables.laps.repartition(8), scratch, "laps")
    folders = [files for _, _, files in os.walk(scratch)]
    written = sum(f.endswith(".parquet") for files in folders for f in files)
    assert tables.laps.select("session_key").distinct().count() > 5
    assert written == 2  # the rows, and the number of the batch
    assert len(folders) <= 5


def test_season_store_round_trip_and_rerun(spark, tables, scratch):
    tabs = {n: getattr(tables, n) for n in store.STORED_TABLES}
    first = spark_rows(store.collect_seasons(tabs, scratch))
    again = spark_rows(store.collect_seasons(tabs, scratch))
    assert first == again
    laps = store.read_store(spark, scratch, "laps", [2023, 2024, 2025, 2030])
    races = tables.sessions.where("session_type = 'Race'").select("session_key", "year")
    assert spark_rows(laps) == spark_rows(tables.laps.join(races, "session_key")
                                          .select(*laps.columns))
    assert store.read_store(spark, scratch, "laps", [2030]).count() == 0
    counts = {r.table_name: r.rows for r in
              store.preprocess_store(spark, scratch, f"{scratch}/processed").collect()}
    assert counts["sessions"] == tables.sessions.count()


def test_upsert_replaces_only_fetched_sessions(spark, tables, scratch):
    laps = tables.laps
    store.upsert_sessions(laps, scratch, "laps")
    keys = [r[0] for r in laps.select("session_key").distinct().orderBy("session_key").collect()]
    batch = laps.where((F.col("session_key") == keys[0]) & (F.col("lap_number") <= 2))
    once = spark_rows(store.upsert_sessions(batch, scratch, "laps"))
    twice = spark_rows(store.upsert_sessions(batch, scratch, "laps"))
    assert once == twice
    expected = laps.where(F.col("session_key") != keys[0]).unionByName(batch)
    assert twice == spark_rows(expected)


def test_streams_equal_batch_and_survive_restart(spark, tables, scratch):
    positions, laps = tables.positions, tables.laps
    landing = {"positions": f"{scratch}/landing/positions", "laps": f"{scratch}/landing/laps"}
    folders = live.LiveFolders(f"{scratch}/state")
    halves = positions.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.mode("append").parquet(landing["positions"])
    laps.write.mode("append").parquet(landing["laps"])
    live.run_leaderboard(live.source(spark, landing["positions"], "positions", 1), folders)
    # More rows land after a stop; the restarted query resumes from its checkpoint.
    halves[1].write.mode("append").parquet(landing["positions"])
    live.run_leaderboard(live.source(spark, landing["positions"], "positions", 1), folders)
    live.run_lap_sets(live.source(spark, landing["laps"], "laps", 1), folders)
    live.run_lap_sets(live.source(spark, landing["laps"], "laps", 1), folders)
    fp = results.final_positions(positions).where(F.col("final_position").isNotNull())
    got = {(r.session_key, r.driver_number): r.position
           for r in live.leaderboard(spark, folders, top=1000).collect()}
    want = {(r.session_key, r.driver_number): r.final_position for r in fp.collect()}
    assert got == want
    counts = {r.session_key: (r.laps, r.drivers) for r in live.lap_counts(spark, folders).collect()}
    batch = laps.groupBy("session_key").agg(
        F.count_distinct("driver_number", "lap_number").alias("laps"),
        F.count_distinct("driver_number").alias("drivers")).collect()
    assert counts == {r.session_key: (r.laps, r.drivers) for r in batch}


def test_monitor_keeps_snapshots_and_summary_over_a_restart(spark, tables, scratch):
    landing = {n: f"{scratch}/landing/{n}" for n in ("laps", "positions", "weather")}
    folders = live.LiveFolders(f"{scratch}/state")
    one, two = (r[0] for r in tables.laps.select("session_key").distinct().orderBy("session_key").limit(2).collect())
    both = F.col("session_key").isin(one, two)

    def land(name, rows):
        rows.write.mode("append").parquet(landing[name])

    land("laps", tables.laps.where((F.col("session_key") == one) & (F.col("lap_number") <= 3)))
    for name in ("positions", "weather"):
        land(name, getattr(tables, name).where(F.col("session_key") == one))
    assert not any(q.isActive for q in live.monitor(spark, landing, folders))
    # Later the first session is fetched again as a whole, and the second arrives.
    for name in landing:
        land(name, getattr(tables, name).where(both))
    live.monitor(spark, landing, folders)
    for name in landing:
        stored = store.read_landing(spark, folders.snapshot(name), name)
        assert spark_rows(stored) == spark_rows(getattr(tables, name).where(both))
    got = {r.session_key: (r.laps, r.readings) for r in live.session_summary(spark, folders).collect()}
    laps, readings = (
        {r[0]: r[1] for r in getattr(tables, name).where(both).groupBy("session_key").agg(F.count_distinct(*keys)).collect()}
        for name, keys in (("laps", ["driver_number", "lap_number"]), ("weather", ["date"])))
    assert got == {k: (laps[k], readings.get(k, 0)) for k in (one, two)}


def test_a_new_feature_version_builds_the_table_anew(spark, monkeypatch):
    def folder():
        return os.path.dirname(jobs._features(load(spark, sf_dir("sf0.001"))).inputFiles()[0])

    old = folder()
    assert folder() == old
    monkeypatch.setattr(features, "VERSION", "next")
    assert folder() != old


@pytest.fixture(scope="module")
def feature_rows(spark):
    t = load(spark, sf_dir("sf0.01"))
    fm = features.feature_matrix(t.sessions, t.drivers, t.laps, t.positions, t.weather,
                                 t.pit_stops)
    path = tempfile.mkdtemp(prefix="gridcast-test-fm-")
    fm.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), t.sessions


def test_model_beats_mean_and_reloads_identically(spark, feature_rows, scratch):
    fm, sessions = feature_rows
    trained = ml.train_bundle(fm, sessions, ml.TrainSettings(model=ml.BoostedTrees(rounds=8)))
    metrics = {(r.split, r.metric): r.value for r in trained.metrics.collect()}
    rows = ml.labelled(fm).join(trained.split, ["session_key", "driver_number"])
    mean = rows.where("split = 'train'").agg(F.avg("final_position")).first()[0]
    base = rows.where("split = 'test'").agg(F.avg(F.abs(F.col("final_position") - mean))).first()[0]
    assert metrics[("test", "mae")] < base
    path = ml.save_bundle(trained.pipeline, f"{scratch}/bundle")
    a = spark_rows(ml.score(trained.pipeline, fm).select("session_key", "driver_number",
                                                         "predicted_position"))
    b = spark_rows(ml.score(ml.load_bundle(path), fm).select("session_key", "driver_number",
                                                            "predicted_position"))
    assert a == b
    imp = ml.importances(trained.pipeline, top_n=len(FEATURES))
    assert sum(v for _, _, v in imp) == pytest.approx(1.0)
    assert all(v >= 0 for _, _, v in imp)


def test_unknown_model_type_is_an_error():
    with pytest.raises(ValueError):
        ml.TrainSettings(model_type="linear").resolved_model()


def test_forecast_ranks_every_meeting_field(spark):
    from gridcast.plans import jobs
    out = jobs.forecast_race(spark, sf_dir("sf0.001"), settings=ml.TrainSettings(model=ml.BoostedTrees(rounds=4)))
    per = out.groupBy("meeting_key").agg(F.count(F.lit(1)).alias("n"),
                                         F.max("predicted_rank").alias("top"),
                                         F.count_distinct("predicted_rank").alias("d")).collect()
    assert per and all(r.n == r.top == r.d for r in per)
    assert out.where(F.col("predicted_position").isNull()).count() == 0


def test_approx_quartiles_are_column_values_within_rank_error(spark):
    import numpy as np
    from gridcast.operators import profile
    t = load(spark, sf_dir("sf0.01"))
    tabs = {"laps": t.laps, "weather": t.weather, "pit_stops": t.pit_stops}
    approx = {(r.table_name, r.column_name): r for r in
              profile.approx_describe_columns(tabs).collect()}
    for tname, cols in profile.DESCRIBED.items():
        pdf = tabs[tname].select(*cols).toPandas()
        for c in cols:
            vals = np.sort(pdf[c].dropna().to_numpy(dtype=float))
            r = approx[(tname, c)]
            assert r["count"] == len(vals)
            for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
                assert q in set(vals)
                lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
                target = p * len(vals)
                assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_union_seasons_aligns_columns(spark):
    a = spark.createDataFrame([(1, 10, 2023)], "session_key long, meeting_key long, year int")
    b = spark.createDataFrame([(2024, 2, "Race")], "year int, session_key long, session_type string")
    out = store.union_seasons([a, b], "sessions").orderBy("session_key").collect()
    assert [(r.session_key, r.meeting_key, r.session_type, r.year) for r in out] == [
        (1, 10, None, 2023), (2, None, "Race", 2024)]


@pytest.mark.parametrize("form", ["recent_means", "pooled"])
def test_other_forecast_forms_rank_every_field(spark, form):
    from gridcast.plans import jobs
    out = jobs.forecast_race(spark, sf_dir("sf0.001"), form=form, settings=ml.TrainSettings(model=ml.BoostedTrees(rounds=4)))
    per = out.groupBy("meeting_key").agg(F.count(F.lit(1)).alias("n"),
                                         F.max("predicted_rank").alias("top")).collect()
    assert per and all(r.n == r.top for r in per)


def test_backlog_loads_only_missing_sessions(spark, tables, scratch):
    laps, positions, sessions = tables.laps, tables.positions, tables.sessions
    both = laps.select("session_key").distinct().join(
        positions.select("session_key").distinct(), "session_key")
    first = both.orderBy("session_key").first()[0]
    others = [r[0] for r in laps.select("session_key").distinct()
              .where(F.col("session_key") != first).orderBy("session_key").limit(2).collect()]
    keys = [first, *others]
    venue = sessions.where(F.col("session_key").isin(keys)).withColumn("location",
                                                                        F.lit("Port Test"))
    stores = {"laps": f"{scratch}/laps", "positions": f"{scratch}/positions"}
    store.upsert_sessions(laps.where(F.col("session_key") == keys[0]), stores["laps"], "laps")
    store.upsert_sessions(positions.where(F.col("session_key") == keys[0]),
                          stores["positions"], "positions")
    stored = {n: store.read_landing(spark, p, n) for n, p in stores.items()}
    fetched = {"laps": laps.where(F.col("session_key").isin(keys[0], keys[1])),
               "positions": positions.where(F.lit(False))}
    status, counts = store.ingest_backlog(venue, "port test", stored, fetched, stores)
    got = {r.session_key: r.status for r in status.collect()}
    assert got == {keys[0]: "present", keys[1]: "loaded", keys[2]: "unavailable"}
    assert {r.status: r.sessions for r in counts.collect()} == {
        "present": 1, "loaded": 1, "unavailable": 1}
    after = store.read_landing(spark, stores["laps"], "laps")
    assert {r[0] for r in after.select("session_key").distinct().collect()} == set(keys[:2])
    assert spark_rows(after.where(F.col("session_key") == keys[0])) == \
        spark_rows(laps.where(F.col("session_key") == keys[0]))


def test_empty_fetch_leaves_the_store_alone(spark, tables, scratch):
    laps = tables.laps
    store.upsert_sessions(laps, scratch, "laps")
    before = spark_rows(store.read_landing(spark, scratch, "laps"))
    after = spark_rows(store.upsert_sessions(laps.where(F.lit(False)), scratch, "laps"))
    assert after == before == spark_rows(laps)


def test_a_model_is_trained_once_and_keeps_its_settings(spark, monkeypatch):
    few = ml.TrainSettings(model=ml.BoostedTrees(rounds=3))
    root = sf_dir("sf0.001")
    metrics = spark_rows(jobs.train_position_model(spark, root, few))
    monkeypatch.setattr(ml, "train_bundle", None)  # from here on, training would fail
    assert spark_rows(jobs.train_position_model(spark, root, few)) == metrics
    assert jobs.predict_races(spark, root, settings=few).count() > 0
    assert jobs.feature_importance(spark, root, settings=few).count() > 0


def test_a_collected_year_is_replaced_whole(spark, tables, scratch):
    from gridcast.sources import store
    facts = {n: getattr(tables, n) for n in store.STORED_TABLES}
    store.collect_seasons(facts, f"{scratch}/seasons", [2024], ["Race"])
    after = store.collect_seasons(facts, f"{scratch}/seasons", [2024], ["Practice"]).collect()
    assert "pit_stops" not in {r.table_name for r in after}
