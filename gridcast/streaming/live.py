"""Live sessions with Structured Streaming.

Laps, positions and weather arrive as files in landing folders, in any
order, late and repeated. Three kinds of streaming query keep up with them:

* snapshots: each micro-batch's rows replace the stored rows of the sessions
  it contains (``store.store_sessions``), as a poller that refetches whole
  sessions would;
* leaderboard: per (session, driver) the latest non-null position by event
  time, a ``max`` of (date, position) structs, which is order-independent;
* counters: each (session, driver, lap number) and each (session, reading
  time) once, so repeats and re-polls do not count. Every such key has a state
  row of its own, so a busy session spreads over all tasks.

Results must equal their batch twins whatever the arrival order, so there
is no watermark and no state expiry: a leader may have a single position
row for a whole race. State is bounded by running one query per set of live
sessions. A micro-batch stores only the keys that it changed, and from time to time
the changes are merged (``ChangeLog``); ranking and totals are read from there in batch.
Every query checkpoints, so a restart resumes without loss or double counting.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast import schemas
from gridcast.functions.columns import latest_non_null
from gridcast.sources import store
from gridcast.sources.store import ChangeLog

S, D = "session_key", "driver_number"


def source(spark: SparkSession, folder: str, table: str,
           files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a landing folder of Parquet files with the table's
    declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str, once: bool, sink) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime="30 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


@dataclass
class LiveFolders:
    """Where a live job keeps its checkpoints, result tables and snapshots."""
    base: str

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/checkpoints/{name}"

    def result(self, name: str) -> str:
        return f"{self.base}/results/{name}"

    def leaderboard(self) -> ChangeLog:
        return ChangeLog(self.result("leaderboard"), f"{S} long, {D} long, latest struct<date:timestamp,position:int>",
                         lambda rows: rows.groupBy(S, D).agg(F.max("latest").alias("latest")))

    def lap_sets(self) -> ChangeLog:
        return ChangeLog(self.result("lap_sets"), f"{S} long, {D} long, lap_number int")

    def reading_sets(self) -> ChangeLog:
        return ChangeLog(self.result("reading_sets"), f"{S} long, date timestamp")

    def snapshot(self, table: str) -> str:
        return f"{self.base}/snapshots/{table}"


def run_leaderboard(positions: DataFrame, folders: LiveFolders, once: bool = True) -> StreamingQuery:
    """Latest non-null position per (session, driver), stored when it changes."""
    agg = positions.groupBy(S, D).agg(latest_non_null().alias("latest"))
    return _run(agg.writeStream.outputMode("update"), folders.checkpoint("leaderboard"), once,
                folders.leaderboard().write)


def run_lap_sets(laps: DataFrame, folders: LiveFolders, once: bool = True) -> StreamingQuery:
    """Every (session, driver, lap number), stored when first seen."""
    new = laps.select(S, D, "lap_number").dropDuplicates()
    return _run(new.writeStream.outputMode("append"), folders.checkpoint("lap_sets"), once,
                folders.lap_sets().write)


def run_reading_sets(weather: DataFrame, folders: LiveFolders, once: bool = True) -> StreamingQuery:
    """Every (session, reading time), stored when first seen."""
    new = weather.select(S, "date").dropDuplicates()
    return _run(new.writeStream.outputMode("append"), folders.checkpoint("reading_sets"), once,
                folders.reading_sets().write)


def run_snapshots(stream: DataFrame, table: str, folders: LiveFolders,
                  once: bool = True) -> StreamingQuery:
    """Each micro-batch replaces the stored rows of the sessions it holds."""
    path = folders.snapshot(table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.store_sessions(batch, path, table)

    return _run(stream.writeStream.outputMode("append"), folders.checkpoint(f"snapshot_{table}"),
                once, upsert)


def latest_positions(spark: SparkSession, folders: LiveFolders) -> DataFrame:
    """(session, driver, latest) over all changes stored so far."""
    changes = folders.leaderboard().read(spark)
    return changes.groupBy(S, D).agg(F.max("latest").alias("latest"))


def leaderboard(spark: SparkSession, folders: LiveFolders, top: int = 10) -> DataFrame:
    """(session, rank, driver, position, date): drivers ranked by their
    latest position, ties by driver, first ``top`` per session."""
    latest = latest_positions(spark, folders).where(F.col("latest").isNotNull())
    w = Window.partitionBy(S).orderBy(F.col("latest.position"), D)
    ranked = latest.select(S, F.row_number().over(w).alias("rank"), D,
                           F.col("latest.position").cast("int").alias("position"),
                           F.col("latest.date").alias("date"))
    return ranked.where(F.col("rank") <= top)


def lap_counts(spark: SparkSession, folders: LiveFolders) -> DataFrame:
    """(session, laps, drivers): distinct (driver, lap) and distinct drivers."""
    drivers = folders.lap_sets().read(spark).groupBy(S, D).agg(
        F.count("lap_number").alias("laps"))
    return drivers.groupBy(S).agg(F.sum("laps").alias("laps"), F.count(F.lit(1)).alias("drivers"))


def session_summary(spark: SparkSession, folders: LiveFolders) -> DataFrame:
    """(session, laps, drivers, leader, readings) for every session seen in
    laps or positions; the leader is the driver whose latest position is 1
    (smallest number if several)."""
    counts = lap_counts(spark, folders)
    board = latest_positions(spark, folders)
    leaders = board.groupBy(S).agg(
        F.min(F.when(F.col("latest.position") == 1, F.col(D))).alias("leader"))
    readings = folders.reading_sets().read(spark).groupBy(S).agg(
        F.count("date").alias("readings"))
    keys = counts.select(S).unionByName(board.select(S)).distinct()
    out = (keys.join(counts, S, "left").join(leaders, S, "left").join(readings, S, "left"))
    return out.select(S, F.coalesce("laps", F.lit(0)).cast("long").alias("laps"),
                      F.coalesce("drivers", F.lit(0)).cast("long").alias("drivers"),
                      "leader", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"))


def monitor(spark: SparkSession, landing: dict[str, str], folders: LiveFolders,
            once: bool = True, files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start (or, with ``once``, run to the end of what has landed) every live
    query over the landing folders of laps, positions and weather. They run side by
    side, as each waits for its own checkpoints and small jobs most of the time.
    Returns the queries, to watch or stop them."""
    laps = source(spark, landing["laps"], "laps", files_per_trigger)
    positions = source(spark, landing["positions"], "positions", files_per_trigger)
    weather = source(spark, landing["weather"], "weather", files_per_trigger)
    streams = {"laps": laps, "positions": positions, "weather": weather}
    runs = [*(partial(run_snapshots, stream, table, folders, once) for table, stream in streams.items()),
            partial(run_lap_sets, laps, folders, once), partial(run_leaderboard, positions, folders, once),
            partial(run_reading_sets, weather, folders, once)]
    with ThreadPool(len(runs)) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda run: run()), runs)


LIVE_LEADERBOARD_SQL = """
WITH fin AS (
  SELECT session_key, driver_number,
         arg_max(position, epoch_us(date) * 1000 + position) AS position, max(date) AS date
  FROM positions WHERE position IS NOT NULL GROUP BY ALL),
r AS (SELECT session_key, CAST(row_number() OVER (PARTITION BY session_key
             ORDER BY position, driver_number) AS INTEGER) AS rank, driver_number,
             CAST(position AS INTEGER) AS position, date FROM fin)
SELECT * FROM r WHERE rank <= 10
"""

LIVE_LAP_COUNTS_SQL = """
SELECT session_key, count(DISTINCT (driver_number, lap_number)) AS laps,
       count(DISTINCT driver_number) AS drivers
FROM laps GROUP BY session_key
"""

LIVE_SESSION_MONITOR_SQL = """
WITH lc AS (SELECT session_key, count(DISTINCT (driver_number, lap_number)) AS laps,
                   count(DISTINCT driver_number) AS drivers FROM laps GROUP BY ALL),
fin AS (SELECT session_key, driver_number,
               arg_max(position, epoch_us(date) * 1000 + position) AS position
        FROM positions WHERE position IS NOT NULL GROUP BY ALL),
ld AS (SELECT session_key, min(driver_number) FILTER (WHERE position = 1) AS leader
       FROM fin GROUP BY ALL),
rd AS (SELECT session_key, count(DISTINCT date) AS readings FROM weather GROUP BY ALL),
k AS (SELECT session_key FROM laps UNION SELECT session_key FROM positions)
SELECT k.session_key, coalesce(lc.laps, 0) AS laps, coalesce(lc.drivers, 0) AS drivers,
       ld.leader, coalesce(rd.readings, 0) AS readings
FROM k LEFT JOIN lc USING (session_key) LEFT JOIN ld USING (session_key)
LEFT JOIN rd USING (session_key)
"""
