"""How races unfolded: stints between pit stops, and safety-car periods.

Both group laps by session and driver, or by session and lap. Such groups are bounded
by the length of a race and the size of its field, so exact medians and short arrays
per group are safe whatever the number of races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.clean import clean_laps
from gridcast.operators.results import race_sessions

S, D = "session_key", "driver_number"
# A lap is slow for the whole field from this multiple of the race's normal lap time.
SLOW_FIELD = 1.2
# Means and slopes are rounded to nanoseconds, so they don't depend on the order of rows.
DIGITS = 9


def distinct_stops(pit_stops: DataFrame) -> DataFrame:
    """One row per stop (session, driver, lap) with its duration, if any row has it."""
    return pit_stops.groupBy(S, D, "lap_number").agg(F.max("pit_duration").alias("pit_duration"))


def race_stints(sessions: DataFrame, laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Each driver's race divided at pit stops; the lap of a stop ends its stint.

    Length counts every lap; pace leaves out laps that ``clean_laps`` drops and those
    that end in the pits. ``pace_trend`` is the slope of the lap time over the lap
    number: seconds gained or lost per lap. ``pit_duration`` is that of the stop that ended the
    stint. Rows equal in every column count once; a stint without laps has no row
    but keeps its number.
    """
    races = race_sessions(sessions).select(S)
    stops = (distinct_stops(pit_stops.join(races, S, "left_semi")).groupBy(S, D)
             .agg(F.array_sort(F.collect_list(F.struct("lap_number", "pit_duration"))).alias("stops")))
    driven = laps.join(races, S, "left_semi").dropDuplicates().join(stops, [S, D], "left")
    before = F.size(F.filter("stops", lambda x: x["lap_number"] < F.col("lap_number")))
    driven = driven.select(
        "*", F.when(F.col("stops").isNull(), 0).otherwise(before).alias("passed"),
        F.coalesce(F.exists("stops", lambda x: x["lap_number"] == F.col("lap_number")), F.lit(False)).alias("stopped"))
    paced = clean_laps(driven.where(~F.col("stopped")).select(S, D, "passed", "lap_number", "lap_duration", "is_pit_out_lap"))
    pace = paced.groupBy(S, D, "passed").agg(
        F.round(F.avg("lap_time_seconds"), DIGITS).alias("avg_lap_time"), F.min("lap_time_seconds").alias("best_lap_time"),
        F.when(F.min("lap_number") < F.max("lap_number"), F.round(F.regr_slope("lap_time_seconds", "lap_number"), DIGITS))
        .alias("pace_trend"))
    length = driven.groupBy(S, D, "passed").agg(
        F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"),
        F.size(F.collect_set("lap_number")).cast("long").alias("laps"), F.first("stops").alias("stops"))
    return length.join(pace, [S, D, "passed"], "left").select(
        S, D, (F.col("passed") + 1).alias("stint"), "first_lap", "last_lap", "laps", "avg_lap_time", "best_lap_time",
        "pace_trend", F.get("stops", F.col("passed"))["pit_duration"].alias("pit_duration"))


def safety_car_periods(sessions: DataFrame, laps: DataFrame, pit_stops: DataFrame,
                       slow_field: float = SLOW_FIELD) -> DataFrame:
    """Unbroken runs of laps in which the whole field was slow: safety cars and stoppages.

    A lap's field time is the median of the drivers' times; it is slow from
    ``slow_field`` times the race's median field time. Each run has its number, first
    and last lap, greatest slowdown, and the pit stops made under it. Races without
    slow laps have no row.
    """
    races = race_sessions(sessions).select(S)
    timed = laps.join(races, S, "left_semi").where(F.col("lap_duration") > 0).dropDuplicates()
    field = timed.groupBy(S, "lap_number").agg(F.median("lap_duration").alias("field_time"))
    normal = field.groupBy(S).agg(F.median("field_time").alias("normal_time"))
    stops = distinct_stops(pit_stops).groupBy(S, "lap_number").agg(F.count("*").alias("stops"))
    order = Window.partitionBy(S).orderBy("lap_number")
    slow = (field.join(normal, S).where(F.col("field_time") >= F.lit(slow_field) * F.col("normal_time"))
            .withColumn("run", F.col("lap_number") - F.row_number().over(order))
            .join(stops, [S, "lap_number"], "left"))
    runs = slow.groupBy(S, "run").agg(
        F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"),
        F.max(F.col("field_time") / F.col("normal_time")).alias("slowdown"),
        F.coalesce(F.sum("stops"), F.lit(0)).alias("pit_stops"))
    return runs.select(S, F.row_number().over(Window.partitionBy(S).orderBy("first_lap")).alias("period"),
                       "first_lap", "last_lap", "slowdown", "pit_stops")


RACE_STINTS_SQL = """
WITH r AS (SELECT session_key FROM sessions WHERE session_type = 'Race'),
l AS (SELECT DISTINCT * FROM laps WHERE session_key IN (FROM r)),
p AS (SELECT session_key, driver_number, lap_number, max(pit_duration) AS pit_duration
      FROM pit_stops GROUP BY ALL),
n AS (SELECT l.*, 1 + (SELECT count(*) FROM p WHERE p.session_key = l.session_key
                       AND p.driver_number = l.driver_number AND p.lap_number < l.lap_number) AS stint,
             EXISTS (FROM p WHERE p.session_key = l.session_key AND p.driver_number = l.driver_number
                     AND p.lap_number = l.lap_number) AS stopped
      FROM l),
o AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_number) AS stint FROM p)
SELECT n.session_key, n.driver_number, CAST(n.stint AS INTEGER) AS stint, min(lap_number) AS first_lap,
       max(lap_number) AS last_lap, count(DISTINCT lap_number) AS laps,
       round(avg(lap_duration) FILTER (pace), 9) AS avg_lap_time, min(lap_duration) FILTER (pace) AS best_lap_time,
       CASE WHEN count(DISTINCT lap_number) FILTER (pace) > 1
            THEN round(regr_slope(lap_duration, lap_number) FILTER (pace), 9) END AS pace_trend,
       any_value(pit_duration) AS pit_duration
FROM (SELECT *, is_pit_out_lap = false AND lap_duration < 120 AND NOT stopped AS pace FROM n) n
LEFT JOIN (SELECT session_key, driver_number, stint, pit_duration FROM o) o
  ON o.session_key = n.session_key AND o.driver_number = n.driver_number AND o.stint = n.stint
GROUP BY ALL
"""

SAFETY_CAR_PERIODS_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps WHERE lap_duration > 0
           AND session_key IN (SELECT session_key FROM sessions WHERE session_type = 'Race')),
f AS (SELECT session_key, lap_number, median(lap_duration) AS t FROM l GROUP BY ALL),
n AS (SELECT session_key, median(t) AS n FROM f GROUP BY ALL),
slow AS (SELECT f.*, t / n AS ratio FROM f JOIN n USING (session_key) WHERE t >= 1.2 * n),
heads AS (SELECT s.*, NOT EXISTS (FROM slow b WHERE b.session_key = s.session_key AND b.lap_number = s.lap_number - 1) AS head
          FROM slow s),
runs AS (SELECT *, count(*) FILTER (head) OVER (PARTITION BY session_key ORDER BY lap_number) AS period FROM heads),
p AS (SELECT DISTINCT session_key, driver_number, lap_number FROM pit_stops),
g AS (SELECT session_key, CAST(period AS INTEGER) AS period, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
             max(ratio) AS slowdown FROM runs GROUP BY ALL)
SELECT g.*, (SELECT count(*) FROM p WHERE p.session_key = g.session_key
             AND p.lap_number BETWEEN g.first_lap AND g.last_lap) AS pit_stops
FROM g
"""
