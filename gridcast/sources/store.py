"""Stored stages: the season store, the processed tables and per-session
replacement of stored rows.

* The season store keeps one Parquet table per name, partitioned by the
  session's year; writing uses dynamic partition overwrite, so a collection
  replaces only the years it collected.
* The processed stage keeps one Parquet table per name, replaced whole.
* Live landing tables keep each upsert as one batch, whatever its number of sessions.
  A session's rows are those of the last batch that has any, so a session with an
  empty fetch keeps its rows, and rerunning the same upsert changes nothing. From
  time to time the batches are merged and replaced rows dropped (``ChangeLog``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import schemas
from gridcast.functions.columns import icontains
from gridcast.operators import clean
from gridcast.session import materialize
from gridcast.sources.tables import empty_table

S, D = "session_key", "driver_number"
STORED_TABLES = ("sessions",) + schemas.FACT_TABLES
PROCESSED_TABLES = ("laps", "positions", "weather", "pit_stops", "sessions", "drivers",
                    "intervals")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _dynamic_overwrite(df: DataFrame, path: str, partition: str) -> None:
    # Rows of one partition meet in one task, and only large ones are divided again.
    (df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


# --- tables stored as changes ---------------------------------------------------------

#: Batches after which stored changes are merged into one table.
MERGE_EVERY = 50


@dataclass
class ChangeLog:
    """Changes of a stored table, in a number of folders that does not grow.

    Batches come in rounds of ``every``. The first batch of a round merges the table and
    the changes of the round before into a new table. There are folders for two
    rounds, used in turn, so what is overwritten is never what readers of the last
    round see. A batch that runs again writes the same folders with the same rows.
    """

    path: str
    schema: str | T.StructType
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    every: int = MERGE_EVERY

    def _table(self, round_: int) -> str:
        return f"{self.path}/merged={round_ % 2}"

    def _changes(self, batch: int) -> str:
        return f"{self.path}/changes={batch % (2 * self.every)}"

    def write(self, changes: DataFrame, batch: int) -> None:
        """Store the rows of batch number ``batch``."""
        spark, round_ = changes.sparkSession, batch // self.every
        if batch % self.every == 0 and batch:
            self._mark(spark, round_, None)
            self.merge(self._read(spark, round_ - 1, batch - 1)).write.mode("overwrite").parquet(f"{self._table(round_)}/rows")
        changes.write.mode("overwrite").parquet(self._changes(batch))
        self._mark(spark, round_, batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """All changes stored so far; keys that changed again may occur repeatedly."""
        last = self.last(spark)
        if last is None:
            return spark.createDataFrame([], self.schema)
        return self._read(spark, last // self.every, last)

    def last(self, spark: SparkSession) -> int | None:
        """The number of the last complete batch; none before the first."""
        return max((m for m in (self._marked(spark, r) for r in (0, 1)) if m is not None), default=None)

    def _read(self, spark: SparkSession, round_: int, last: int) -> DataFrame:
        paths = [self._changes(b) for b in range(round_ * self.every, last + 1)]
        if round_:
            paths.append(f"{self._table(round_)}/rows")
        return spark.read.schema(self.schema).parquet(*[p for p in paths if path_exists(spark, p)])

    def _mark(self, spark: SparkSession, round_: int, batch: int | None) -> None:
        """Note the last complete batch of a round; none while its table is rewritten."""
        spark.createDataFrame([(batch,)], "batch long").coalesce(1).write.mode("overwrite").parquet(f"{self._table(round_)}/last")

    def _marked(self, spark: SparkSession, round_: int) -> int | None:
        path = f"{self._table(round_)}/last"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            return None
        return spark.read.schema("batch long").parquet(path).first().batch


# --- the season store ---------------------------------------------------------------

def collect_seasons(tables: dict[str, DataFrame], store: str,
                    years: Sequence[int] | None = None,
                    session_types: Sequence[str] = ("Race",)) -> DataFrame:
    """Store every session of the chosen years, and the fact rows of those
    sessions whose type is one of ``session_types`` (exact match), each
    table partitioned by the session's year under ``store/<table>``. Only
    the collected years are replaced, also by nothing where a table has no rows
    for one. Returns (table_name, year, rows) for
    the rows stored now."""
    sessions = tables["sessions"]
    spark = sessions.sparkSession
    kept = sessions if years is None else sessions.where(F.col("year").isin(list(years)))
    keys = kept.where(F.col("session_type").isin(list(session_types))).select(S, "year")
    collected = {r.year for r in kept.select("year").distinct().collect()} | set(years or ())
    counts = []
    for name in STORED_TABLES:
        if name == "sessions":
            rows = kept
        else:
            rows = tables[name].join(keys, S)
        path = f"{store}/{name}"
        _dynamic_overwrite(rows, path, "year")
        # A dynamic overwrite leaves years without rows as they were.
        filled = {r.year for r in rows.select("year").distinct().collect()}
        for year in collected - filled:
            if path_exists(spark, f"{path}/year={year}"):
                rows.limit(0).drop("year").write.mode("overwrite").parquet(f"{path}/year={year}")
        stored = read_store(spark, store, name, years)
        counts.append(stored.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), F.col("year").cast("int"),
                              "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def store_schema(name: str) -> T.StructType:
    fields = [f for f in schemas.TABLES[name].fields if f.name != "year"]
    return T.StructType(fields + [T.StructField("year", T.IntegerType(), True)])


def read_store(spark: SparkSession, store: str, name: str,
               years: Sequence[int] | None = None) -> DataFrame:
    """A stored table with ``year`` taken from its partition folders; a year
    with nothing stored adds no rows, an absent table is empty but typed."""
    base = f"{store}/{name}"
    schema = store_schema(name)
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    if years is None:
        return spark.read.schema(schema).parquet(base)
    paths = [f"{base}/year={y}" for y in years if path_exists(spark, f"{base}/year={y}")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths)


def union_seasons(frames: Sequence[DataFrame], name: str) -> DataFrame:
    """Seasons stacked by column name: a column absent from a season is null
    there, and the result has the table's declared columns (and year)."""
    schema = store_schema(name)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    for fld in schema.fields:
        if fld.name not in out.columns:
            out = out.withColumn(fld.name, F.lit(None).cast(fld.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def preprocess_store(spark: SparkSession, store: str, processed: str,
                     years: Sequence[int] | None = None) -> DataFrame:
    """Read the stored years, clean laps, positions, weather and pit stops,
    pass sessions, drivers and intervals through, and store each as its own
    processed table (replacing the earlier one). An empty input still stores
    a typed empty table. Returns (table_name, rows) of what was stored."""
    cleaners = {"laps": clean.clean_laps, "positions": clean.clean_positions,
                "weather": clean.clean_weather, "pit_stops": clean.clean_pit_stops}
    counts = []
    for name in PROCESSED_TABLES:
        raw = read_store(spark, store, name, years)
        out = cleaners[name](raw) if name in cleaners else raw
        path = f"{processed}/{name}"
        out.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_processed(spark: SparkSession, processed: str, name: str) -> DataFrame:
    path = f"{processed}/{name}"
    if not path_exists(spark, path):
        return empty_table(spark, name)
    return spark.read.parquet(path)


# --- per-session landing tables -----------------------------------------------------------

#: Up to so many sessions, a table of one row per session is sent to all tasks.
FEW_SESSIONS = 1_000_000


def newest_rows(rows: DataFrame) -> DataFrame:
    """Each session's rows of the last ``batch`` that has any of it."""
    last = rows.groupBy(F.col(S).alias("_session")).agg(F.max("batch").alias("_last"))
    if last.count() <= FEW_SESSIONS:
        last = F.broadcast(last)
    return rows.join(last, F.col(S).eqNullSafe(F.col("_session")) & (F.col("batch") == F.col("_last")), "left_semi")


def session_log(path: str, schema: T.StructType) -> ChangeLog:
    """A table in which a new batch replaces the rows of its sessions."""
    return ChangeLog(path, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]), newest_rows)


def replace_sessions(batch: DataFrame, log: ChangeLog) -> None:
    """Store ``batch`` as the next one of a ``session_log``."""
    last = log.last(batch.sparkSession)
    number = 0 if last is None else last + 1
    # Small sessions share files, and only large ones are divided.
    log.write(batch.withColumn("batch", F.lit(number).cast("long")).hint("rebalance", S), number)


def upsert_sessions(batch: DataFrame, store: str, name: str) -> DataFrame:
    """Replace the stored rows of every session present in ``batch`` with
    exactly its batch rows; other sessions keep theirs. Returns the store."""
    store_sessions(batch, store, name)
    return read_landing(batch.sparkSession, store, name)


def store_sessions(batch: DataFrame, store: str, name: str) -> None:
    """``upsert_sessions`` for callers that do not go on with the store: nothing stored
    earlier is read, so the time follows from the batch alone."""
    replace_sessions(batch, session_log(store, schemas.TABLES[name]))


def read_landing(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A landing table, columns in declared order."""
    schema = schemas.TABLES[name]
    return newest_rows(session_log(store, schema).read(spark)).select(*schema.fieldNames())


def backlog_status(sessions: DataFrame, venue: str, stored: dict[str, DataFrame],
                   fetched: dict[str, DataFrame]) -> DataFrame:
    """(session_key, session_name, status) for the venue's sessions (location
    or country name contains ``venue``, case-blind): 'present' if the store
    has both laps and positions of it; else 'loaded' if the fetch has laps
    or positions of it; else 'unavailable'."""
    found = sessions.where(icontains("location", venue) | icontains("country_name", venue))

    def keys(df: DataFrame, flag: str) -> DataFrame:
        return df.select(S).distinct().withColumn(flag, F.lit(True))

    out = (found.select(S, "session_name")
           .join(keys(stored["laps"], "_sl"), S, "left")
           .join(keys(stored["positions"], "_sp"), S, "left")
           .join(keys(fetched["laps"], "_fl"), S, "left")
           .join(keys(fetched["positions"], "_fp"), S, "left"))
    status = (F.when(F.col("_sl") & F.col("_sp"), "present")
              .when(F.coalesce(F.col("_fl"), F.lit(False)) | F.coalesce(F.col("_fp"), F.lit(False)),
                    "loaded")
              .otherwise("unavailable"))
    return out.select(S, "session_name", status.alias("status"))


def ingest_backlog(sessions: DataFrame, venue: str, stored: dict[str, DataFrame],
                   fetched: dict[str, DataFrame],
                   stores: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Status of each venue session, then the fetched rows of the 'loaded'
    ones upserted into their landing stores (present sessions are skipped).
    Returns (status per session, counts per status)."""
    # The report describes the store before this load, so it is stored first;
    # a lazy status would re-read the store after the load changed it.
    status = materialize(backlog_status(sessions, venue, stored, fetched), "backlog-status")
    loaded = status.where(F.col("status") == "loaded").select(S)
    for name, path in stores.items():
        rows = fetched[name].join(loaded, S, "left_semi")
        store_sessions(rows, path, name)
    counts = status.groupBy("status").agg(F.count(F.lit(1)).alias("sessions"))
    return status, counts


# --- lap sources ----------------------------------------------------------------------------

def merge_lap_sources(per_session: DataFrame, season: DataFrame) -> DataFrame:
    """Both sources unioned by column name, rows equal in every column
    (nulls equal) kept once."""
    return per_session.unionByName(season, allowMissingColumns=True).dropDuplicates()


def prefer_session_laps(per_session: DataFrame, season: DataFrame) -> DataFrame:
    """Each meeting's laps from ``per_session`` when it has any rows of the
    meeting, otherwise from ``season``."""
    covered = per_session.select("meeting_key").distinct()
    rest = season.join(covered, "meeting_key", "left_anti")
    return per_session.unionByName(rest.select(*per_session.columns))
