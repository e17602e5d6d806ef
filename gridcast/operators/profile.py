"""Data profiling: the figures behind the exploration charts, as tables.

Column summaries, histograms, box-plot figures, null counts, table counts,
session-type counts and the busiest drivers. Every figure is a grouped
aggregate with a partial phase; exact quantiles use distributed selection
(``gridcast.functions.quantiles``), approximate ones Spark's
``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.quantiles import exact_quantiles
from gridcast.schemas import TABLES

S, D = "session_key", "driver_number"

# The measures the summaries cover, per table.
DESCRIBED = {
    "laps": ("lap_duration", "duration_sector_1", "duration_sector_2", "duration_sector_3"),
    "weather": ("air_temperature", "track_temperature", "humidity", "pressure", "wind_speed"),
    "pit_stops": ("pit_duration",),
}

QUARTILES = (0.25, 0.5, 0.75)
APPROX_ACCURACY = 10_000   # rank error at most 1/10000 of the count


def _long(tables: dict[str, DataFrame], described: dict[str, Sequence[str]]) -> DataFrame:
    """(table_name, column_name, v) for every described value, nulls kept."""
    parts = []
    for tname, cols in described.items():
        df = tables[tname]
        parts.append(df.select(F.explode(F.array(*[
            F.struct(F.lit(tname).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("double").alias("v")) for c in cols])).alias("x"))
            .select("x.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_columns(spark, described: dict[str, Sequence[str]]) -> DataFrame:
    rows = [(t, c) for t, cols in described.items() for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def describe_columns(tables: dict[str, DataFrame],
                     described: dict[str, Sequence[str]] = DESCRIBED) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of
    each described column; a column without values has count 0 and nulls."""
    long = _long(tables, described)
    spark = long.sparkSession
    # Count, extremes and moments come from the selection's first pass.
    q = exact_quantiles(long, ["table_name", "column_name"], "v", QUARTILES,
                        moments=True).select(
        "table_name", "column_name", F.col("n").alias("count"), "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")
    out = _all_columns(spark, described).join(q, ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name",
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_describe_columns(tables: dict[str, DataFrame],
                            described: dict[str, Sequence[str]] = DESCRIBED,
                            accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """describe_columns with quartiles from percentile_approx: each is a
    value of the column whose rank is within count / accuracy of the exact
    rank. One pass, bounded memory per group, for very large inputs."""
    long = _long(tables, described)
    spark = long.sparkSession
    v = F.col("v")
    agg = long.groupBy("table_name", "column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile_approx(v, list(QUARTILES), accuracy).alias("qs"),
        F.max(v).alias("max"))
    out = _all_columns(spark, described).join(agg, ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name",
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", F.col("qs")[0].alias("q25"),
                      F.col("qs")[1].alias("q50"), F.col("qs")[2].alias("q75"), "max")


def value_counts(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows per non-null value, most frequent first (ties by value), ranked."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    w = Window.orderBy(F.col(count_name).desc(), F.col(column))
    return counts.withColumn("rank", F.row_number().over(w))


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max of the non-null values (last bin
    closed); a constant column spans value +- 0.5. Empty bins count 0."""
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx")).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    rng = rng.select("lo", "hi", ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("width"))
    # The one-row range is broadcast to the scan.
    b = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int") + 1,
                F.lit(bins))
    counts = vals.crossJoin(F.broadcast(rng)).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(
        F.broadcast(rng))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def box_summary(columns: dict[str, DataFrame]) -> DataFrame:
    """Per named column: exact quartiles (interpolated), IQR, whiskers at the
    farthest values within 1.5 IQR of the box, and the count outside them."""
    parts = [df.select(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("v"))
             for name, df in columns.items()]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.where(F.col("v").isNotNull())
    q = exact_quantiles(long, ["column_name"], "v", QUARTILES).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"),
        F.col("q2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fenced = long.join(F.broadcast(q), "column_name")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = fenced.groupBy("column_name").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"))
    w = F.broadcast(q.join(whiskers, "column_name"))
    outliers = long.join(w, "column_name").groupBy("column_name").agg(F.count_if(
        (F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker")))
        .alias("outliers"))
    return q.join(whiskers, "column_name").join(outliers, "column_name").select(
        "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("long"))


def missing_values(tables: dict[str, DataFrame], worst: int = 5) -> DataFrame:
    """Null count and share per column of each table (complete columns left
    out), with each table's ``worst`` columns by null count (ties by name)."""
    parts = []
    for tname, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        parts.append(agg.select(
            F.lit(tname).alias("table_name"), "_rows",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).alias("null_count")) for c in df.columns]))
            .alias("x")).select("table_name", "_rows", "x.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.where(F.col("null_count") > 0).select(
        "table_name", "column_name", F.col("null_count").cast("long"),
        (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_pct"))
    w = Window.partitionBy("table_name").orderBy(F.col("null_count").desc(), "column_name")
    return out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= worst)


def dataset_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct sessions and drivers per table; labelled rows (non-null
    position) for positions."""
    parts = []
    for tname, df in tables.items():
        cols = df.columns
        parts.append(df.agg(
            F.lit(tname).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            (F.count_distinct(S) if S in cols else F.lit(None)).cast("long").alias("sessions"),
            (F.count_distinct(D) if D in cols else F.lit(None)).cast("long").alias("drivers"),
            (F.count("position") if tname == "positions" else F.lit(None)).cast("long")
            .alias("labelled")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def busiest_drivers(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Per metric (table name): the k drivers with the most rows, ties by driver."""
    parts = [df.groupBy(D).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(metric).alias("metric"), D, "rows")
             for metric, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("metric").orderBy(F.col("rows").desc(), D)
    return (out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("metric", "rank", D, "rows"))


_DESCRIBE_UNION = """
long AS (
  SELECT 'laps' AS table_name, 'lap_duration' AS column_name, lap_duration AS v FROM laps
  UNION ALL SELECT 'laps', 'duration_sector_1', duration_sector_1 FROM laps
  UNION ALL SELECT 'laps', 'duration_sector_2', duration_sector_2 FROM laps
  UNION ALL SELECT 'laps', 'duration_sector_3', duration_sector_3 FROM laps
  UNION ALL SELECT 'weather', 'air_temperature', air_temperature FROM weather
  UNION ALL SELECT 'weather', 'track_temperature', track_temperature FROM weather
  UNION ALL SELECT 'weather', 'humidity', humidity FROM weather
  UNION ALL SELECT 'weather', 'pressure', pressure FROM weather
  UNION ALL SELECT 'weather', 'wind_speed', wind_speed FROM weather
  UNION ALL SELECT 'pit_stops', 'pit_duration', pit_duration FROM pit_stops)"""

DESCRIBE_COLUMNS_SQL = f"""
WITH {_DESCRIBE_UNION.strip()}
SELECT table_name, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY table_name, column_name
"""

VALUE_COUNTS_SQL = """
SELECT session_type, count(*) AS sessions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, session_type) AS INTEGER) AS rank
FROM sessions WHERE session_type IS NOT NULL GROUP BY session_type
"""

HISTOGRAM_SQL = """
WITH r AS (
  SELECT CASE WHEN min(lap_duration) = max(lap_duration) THEN min(lap_duration) - 0.5
              ELSE min(lap_duration) END AS lo,
         CASE WHEN min(lap_duration) = max(lap_duration) THEN max(lap_duration) + 0.5
              ELSE max(lap_duration) END AS hi
  FROM laps WHERE lap_duration IS NOT NULL),
rw AS (SELECT lo, hi, (hi - lo) / 50.0 AS width FROM r),
c AS (
  SELECT least(CAST(floor((l.lap_duration - rw.lo) / rw.width) AS INTEGER) + 1, 50) AS bin,
         count(*) AS n
  FROM laps l, rw WHERE l.lap_duration IS NOT NULL GROUP BY ALL),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i))
SELECT g.bin, rw.lo + (g.bin - 1) * rw.width AS lower, rw.lo + g.bin * rw.width AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g CROSS JOIN rw LEFT JOIN c ON c.bin = g.bin
"""

BOX_SUMMARY_SQL = """
WITH long AS (
  SELECT 'lap_duration' AS column_name, lap_duration AS v FROM laps WHERE lap_duration IS NOT NULL
  UNION ALL
  SELECT 'pit_duration', pit_duration FROM pit_stops WHERE pit_duration IS NOT NULL),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long GROUP BY ALL),
w AS (SELECT q.column_name,
             min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM long JOIN q USING (column_name) GROUP BY ALL),
o AS (SELECT w.column_name, count(*) FILTER (WHERE v < lower_whisker OR v > upper_whisker) AS outliers
      FROM long JOIN w USING (column_name) GROUP BY ALL)
SELECT q.column_name, q1, median, q3, q3 - q1 AS iqr, lower_whisker, upper_whisker,
       CAST(outliers AS BIGINT) AS outliers
FROM q JOIN w USING (column_name) JOIN o USING (column_name)
"""

DATASET_COUNTS_SQL = """
SELECT 'sessions' AS table_name, count(*) AS rows, count(DISTINCT session_key) AS sessions,
       CAST(NULL AS BIGINT) AS drivers, CAST(NULL AS BIGINT) AS labelled FROM sessions
UNION ALL SELECT 'drivers', count(*), count(DISTINCT session_key), count(DISTINCT driver_number), NULL FROM drivers
UNION ALL SELECT 'laps', count(*), count(DISTINCT session_key), count(DISTINCT driver_number), NULL FROM laps
UNION ALL SELECT 'positions', count(*), count(DISTINCT session_key), count(DISTINCT driver_number), count(position) FROM positions
UNION ALL SELECT 'weather', count(*), count(DISTINCT session_key), NULL, NULL FROM weather
UNION ALL SELECT 'pit_stops', count(*), count(DISTINCT session_key), count(DISTINCT driver_number), NULL FROM pit_stops
UNION ALL SELECT 'intervals', count(*), count(DISTINCT session_key), count(DISTINCT driver_number), NULL FROM intervals
"""

BUSIEST_DRIVERS_SQL = """
WITH c AS (
  SELECT 'laps' AS metric, driver_number, count(*) AS rows FROM laps GROUP BY driver_number
  UNION ALL
  SELECT 'pit_stops', driver_number, count(*) FROM pit_stops GROUP BY driver_number),
r AS (SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY rows DESC, driver_number)
             AS INTEGER) AS rank, driver_number, rows FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def _missing_sql() -> str:
    parts = []
    for t in ("sessions", "drivers", "laps", "positions", "weather", "pit_stops", "intervals"):
        cols = TABLES[t].fieldNames()
        names = ", ".join(f"'{c}'" for c in cols)
        nulls = ", ".join(f"count(*) - count({c})" for c in cols)
        parts.append(f"SELECT '{t}' AS table_name, unnest([{names}]) AS column_name, "
                     f"unnest([{nulls}]) AS null_count, count(*) AS n FROM {t}")
    union = "\n  UNION ALL ".join(parts)
    return f"""
WITH c AS (
  {union}),
nz AS (SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
              100.0 * null_count / n AS null_pct FROM c WHERE null_count > 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY table_name
                                        ORDER BY null_count DESC, column_name) AS INTEGER) AS rank
      FROM nz)
SELECT * FROM r WHERE rank <= 5
"""


MISSING_VALUES_SQL = _missing_sql()


def lap_time_series(laps: DataFrame, k: int = 5) -> DataFrame:
    """Every lap of the ``k`` drivers with the most lap rows (ties by
    driver), with the driver's rank: the series behind a lap-time chart of
    the busiest drivers. The top k come from a grouped count; the laps are
    then a semi-join, so no driver's laps are gathered anywhere."""
    top = busiest_drivers({"laps": laps}, k).select(D, "rank")
    return laps.join(F.broadcast(top), D).select(
        "rank", D, S, "lap_number", "date_start", "lap_duration")


LAP_TIME_SERIES_SQL = """
WITH c AS (SELECT driver_number, count(*) AS n FROM laps GROUP BY driver_number),
t AS (SELECT driver_number, CAST(row_number() OVER (ORDER BY n DESC, driver_number) AS INTEGER)
             AS rank FROM c)
SELECT t.rank, l.driver_number, l.session_key, l.lap_number, l.date_start, l.lap_duration
FROM laps l JOIN t USING (driver_number) WHERE t.rank <= 5
"""
