"""A stored feature table that is kept up to date race by race.

Every update that finds something new writes one layer: the rows of the races that can
have changed. A manifest written last says which layer holds each session, with a
digest of the session's input rows that tells the next update what is new. So readers
see either the old table or the new one, races that nothing affects are never
rewritten, and an update that fails half-way leaves the table as it was. One update
runs at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import micros
from gridcast.operators import features
from gridcast.schemas import FEATURES, LABEL
from gridcast.session import materialize
from gridcast.sources.store import path_exists

S, D, M = "session_key", "driver_number", "meeting_key"
INPUTS = ("drivers", "laps", "positions", "weather", "pit_stops")
#: From this many layers on, an update also gathers the untouched rows in its own.
LAYERS = 30


@dataclass
class Refresh:
    """What an update did: the table it left, the races it computed anew (session keys)
    and its layer, or None if it wrote nothing."""

    table: DataFrame
    computed: DataFrame
    layer: int | None


def session_digests(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per session with its meeting, start, whether it is a race, and a digest
    of all its input rows. The digest depends on no order and counts repeated rows."""
    def total(rows: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(F.lit(name), *rows.columns).cast("decimal(38,0)")
        return rows.groupBy(S).agg(F.sum(row).alias("sum"), F.count("*").alias("n"))

    found = total(tables["sessions"], "sessions")
    for name in INPUTS:
        found = found.unionByName(total(tables[name], name))
    digest = found.groupBy(S).agg(F.concat_ws(":", F.sum("sum"), F.sum("n")).alias("digest"))
    return tables["sessions"].groupBy(S).agg(
        F.min(M).alias(M), F.min(micros("date_start")).alias("t"), F.bool_or(F.col("session_type") == "Race").alias("is_race"),
    ).join(digest, S)


def _latest(spark: SparkSession, store: str) -> int:
    """The number of the newest complete layer; 0 without any."""
    if not path_exists(spark, f"{store}/manifest"):
        return 0
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{store}/manifest")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    numbers = [int(f.getPath().getName().split("=")[1]) for f in found if "=" in f.getPath().getName()]
    return max((n for n in numbers if path_exists(spark, f"{store}/manifest/layer={n}/_SUCCESS")), default=0)


def _manifest(spark: SparkSession, store: str, layer: int) -> DataFrame:
    schema = f"{S} long, {M} long, t long, is_race boolean, digest string, held_in int"
    return spark.read.schema(schema).parquet(f"{store}/manifest/layer={layer}") if layer else spark.createDataFrame([], schema)


def _held(spark: SparkSession, store: str, manifest: DataFrame) -> DataFrame:
    layers = [r.held_in for r in manifest.where(F.col("held_in").isNotNull()).select("held_in").distinct().collect()]
    parts = [spark.read.parquet(f"{store}/rows/layer={n}").join(manifest.where(F.col("held_in") == n).select(S), S, "left_semi")
             for n in sorted(layers)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(S, D, LABEL, *FEATURES)


def read_features(spark: SparkSession, store: str) -> DataFrame:
    """The stored feature table as the last complete update left it."""
    layer = _latest(spark, store)
    if not layer:
        raise FileNotFoundError(f"no feature table is stored in {store}")
    return _held(spark, store, _manifest(spark, store, layer))


def refresh_features(tables: dict[str, DataFrame], store: str) -> Refresh:
    """Bring the feature table in ``store`` up to date with ``tables``, or build it.

    A race is computed anew if any session of its meeting is new, changed or gone, or if
    it starts after the first such race, as its history then can differ. All others
    keep their stored rows. Without any change nothing is written.
    """
    spark = tables["sessions"].sparkSession
    last = _latest(spark, store)
    before = _manifest(spark, store, last)
    now = materialize(session_digests(tables), "session-digests")
    was = before.select(S, F.col(M).alias("old_meeting"), F.col("t").alias("old_t"), F.col("is_race").alias("was_race"),
                        F.col("digest").alias("old_digest"))
    changed = now.join(was, S, "full").where(~F.col("digest").eqNullSafe(F.col("old_digest")))
    first = changed.agg(F.count("*"), F.least(F.min(F.when(F.col("is_race"), F.col("t"))),
                                              F.min(F.when(F.col("was_race"), F.col("old_t"))))).first()
    if not first[0] and last:
        return Refresh(_held(spark, store, before), now.select(S).limit(0), None)
    meetings = changed.select(F.explode(F.array(M, "old_meeting")).alias(M)).distinct()
    races = now.where("is_race")
    due = races.join(meetings, M, "left_semi").select(S)
    if first[1] is not None:
        due = due.union(races.where(F.col("t") > first[1]).select(S)).distinct()
    due = materialize(due, "races-due")

    layer = last + 1
    rows = features.feature_matrix(*[tables[n] for n in ("sessions", *INPUTS)], only=due)
    stays = before.select(S, "held_in").where(F.col("held_in").isNotNull()).join(due, S, "left_anti").join(races.select(S), S, "left_semi")
    if stays.select("held_in").distinct().count() >= LAYERS:
        rows = rows.unionByName(_held(spark, store, before).join(stays.select(S), S, "left_semi"))
        stays = stays.withColumn("held_in", F.lit(layer))
    rows.write.mode("overwrite").parquet(f"{store}/rows/layer={layer}")
    held = stays.unionByName(due.withColumn("held_in", F.lit(layer)))
    now.join(held, S, "left").coalesce(1).write.mode("overwrite").parquet(f"{store}/manifest/layer={layer}")
    return Refresh(read_features(spark, store), due, layer)
