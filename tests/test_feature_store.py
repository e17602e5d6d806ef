"""The stored feature table after races arrive, change and disappear."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir, spark_rows
from gridcast.operators.features import feature_matrix
from gridcast.sources import feature_store
from gridcast.sources.tables import load

S = "session_key"


@pytest.fixture(scope="module")
def tables(spark):
    t = load(spark, sf_dir("sf0.001"))
    return {n: getattr(t, n) for n in ("sessions", *feature_store.INPUTS)}


def anew(tables):
    return spark_rows(feature_matrix(*[tables[n] for n in ("sessions", *feature_store.INPUTS)]))


def files(store):
    return {os.path.join(at, f) for at, _, names in os.walk(store) for f in names if f.endswith(".parquet")}


def test_only_affected_races_are_written(spark, tables, tmp_path):
    store = str(tmp_path / "features")
    races = tables["sessions"].where("session_type = 'Race'").orderBy("date_start", S).collect()
    late = races[-3]
    withheld = {n: df.where(F.col(S) != late.session_key) for n, df in tables.items()}
    first = feature_store.refresh_features(withheld, store)
    assert spark_rows(first.table) == anew(withheld) and first.layer == 1
    old = files(store)

    second = feature_store.refresh_features(tables, store)
    assert spark_rows(second.table) == anew(tables)
    expected = {r.session_key for r in races if r.date_start > late.date_start or r.meeting_key == late.meeting_key}
    assert {r[0] for r in second.computed.collect()} == expected and len(expected) < len(races)
    assert old < files(store)
    written = spark.read.parquet(f"{store}/rows/layer=2").select(S).distinct().collect()
    assert {r[0] for r in written} <= expected

    # Nothing new, also not in another order of the rows: nothing is written.
    held = files(store)
    again = feature_store.refresh_features({n: df.orderBy(F.rand(1)) for n, df in tables.items()}, store)
    assert again.layer is None and again.computed.count() == 0 and files(store) == held
    assert spark_rows(again.table) == anew(tables)


def test_changed_and_vanished_sessions_and_a_broken_update(spark, tables, tmp_path, monkeypatch):
    store = str(tmp_path / "features")
    feature_store.refresh_features(tables, store)
    races = tables["sessions"].where("session_type = 'Race'").orderBy("date_start", S).collect()
    gone, practice = races[-1].session_key, tables["sessions"].where("session_type = 'Practice'").first()
    # A practice lap more: only that meeting's races are due.
    more = tables | {"laps": tables["laps"].union(tables["laps"].where(F.col(S) == practice.session_key).limit(1))}
    done = feature_store.refresh_features(more, store)
    assert {r[0] for r in done.computed.collect()} == {r.session_key for r in races if r.meeting_key == practice.meeting_key}
    left = {n: df.where(F.col(S) != gone) for n, df in tables.items()}

    def fail(*args, **kwargs):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(feature_store.features, "feature_matrix", fail)
        with pytest.raises(RuntimeError):
            feature_store.refresh_features(left, store)
    assert spark_rows(feature_store.read_features(spark, store)) == anew(tables)
    monkeypatch.setattr(feature_store, "LAYERS", 1)
    assert spark_rows(feature_store.refresh_features(left, store).table) == anew(left)
    assert spark.read.parquet(f"{store}/rows/layer=3").select(S).distinct().count() == len(races) - 1


def test_no_table_stored(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        feature_store.read_features(spark, str(tmp_path))
