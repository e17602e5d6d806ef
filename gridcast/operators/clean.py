"""Cleaning of the raw timing tables.

* laps: timed laps under a cut (120 s) that are not pit-out laps, with lap
  and sector times in seconds;
* positions, pit stops: typed values, nothing dropped;
* weather: typed measures, then each session's gaps filled forward in time.

Forward filling is written so that no session has to fit in one task: rows
are filled within (session, hour) slices, and the last known value of each
earlier slice is carried in from a small per-slice table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import micros, to_double, to_seconds, to_whole_number
from gridcast.schemas import WEATHER_MEASURES

# Laps at or above this many seconds are not racing laps (out, in, safety car).
LAP_CUT_SECONDS = 120.0
SLICE_MICROS = 3_600_000_000  # forward-fill slice: one hour


def clean_laps(laps: DataFrame, max_seconds: float = LAP_CUT_SECONDS) -> DataFrame:
    """Keep laps with is_pit_out_lap false (a null flag drops the row) and a
    non-null duration below ``max_seconds`` (no lower bound); add
    lap_time_seconds and sector_{1,2,3}_seconds. Steps whose input column is
    absent are skipped; an absent pit-out flag counts as false."""
    df = laps
    cond = F.lit(True)
    if "is_pit_out_lap" in df.columns:
        cond = cond & (F.col("is_pit_out_lap") == F.lit(False))
    if "lap_duration" in df.columns:
        df = df.withColumn("lap_time_seconds", to_seconds(df, "lap_duration"))
        cond = (cond & F.col("lap_time_seconds").isNotNull()
                & (F.col("lap_time_seconds") < F.lit(max_seconds)))
    for i in (1, 2, 3):
        src = f"duration_sector_{i}"
        if src in df.columns:
            df = df.withColumn(f"sector_{i}_seconds", to_seconds(df, src))
    return df.where(F.coalesce(cond, F.lit(False)))


def valid_laps(laps: DataFrame, lower: float | None = 0.0,
               upper: float | None = 200.0) -> DataFrame:
    """The forecasts' looser lap rule: a non-null duration strictly between
    the optional bounds; pit-out laps stay."""
    d = F.col("lap_duration")
    cond = d.isNotNull()
    if lower is not None:
        cond = cond & (d > F.lit(lower))
    if upper is not None:
        cond = cond & (d < F.lit(upper))
    return laps.where(cond)


def clean_positions(positions: DataFrame) -> DataFrame:
    """Typed date and whole-number position; unreadable values become null,
    no row is dropped."""
    return positions.select(
        "session_key", "meeting_key", "driver_number",
        F.col("date").cast("timestamp").alias("date"),
        to_whole_number(positions, "position").alias("position"))


def clean_pit_stops(pit_stops: DataFrame) -> DataFrame:
    """Add pit_duration_seconds; every row is kept."""
    return pit_stops.withColumn("pit_duration_seconds", to_seconds(pit_stops, "pit_duration"))


def forward_fill(weather: DataFrame, columns: tuple[str, ...] | list[str] = WEATHER_MEASURES,
                 partition: str = "session_key", order: str = "date",
                 slice_micros: int = SLICE_MICROS) -> DataFrame:
    """Each null in ``columns`` takes the latest earlier non-null value of
    that column in the same partition, ordered by ``order``; leading nulls
    stay. Rows with equal (partition, order) must be copies.

    Two levels keep a hot partition from landing in one task: a window fills
    within (partition, slice); a per-slice table of last known values is
    filled across slices (one row per slice, so it stays small) and joined
    back for the rows still null at the head of each slice.
    """
    columns = [c for c in columns if c in weather.columns]
    if not columns:
        return weather
    sl = "_slice"
    df = weather.withColumn(sl, F.floor(micros(order) / F.lit(slice_micros)))
    inside = Window.partitionBy(partition, sl).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns({c: F.last(c, ignorenulls=True).over(inside) for c in columns})

    # Last non-null value of each column per slice, then carried across slices.
    tails = df.groupBy(partition, sl).agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order), F.col(c))))
        .getField(c).alias(c) for c in columns])
    before = Window.partitionBy(partition).orderBy(sl).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = tails.select(partition, sl, *[
        F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns])

    out = df.join(carry, [partition, sl], "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in columns})
    return out.select(*weather.columns)


def clean_weather(weather: DataFrame) -> DataFrame:
    """Typed measures, then forward filling within each session by date."""
    typed = weather
    for c in ("air_temperature", "track_temperature", "humidity", "pressure", "wind_speed"):
        if c in typed.columns:
            typed = typed.withColumn(c, to_double(typed, c))
    for c in ("rainfall", "wind_direction"):
        if c in typed.columns:
            typed = typed.withColumn(c, to_whole_number(typed, c))
    return forward_fill(typed)


CLEAN_LAPS_SQL = """
SELECT *, lap_duration AS lap_time_seconds, duration_sector_1 AS sector_1_seconds,
       duration_sector_2 AS sector_2_seconds, duration_sector_3 AS sector_3_seconds
FROM laps
WHERE is_pit_out_lap = false AND lap_duration IS NOT NULL AND lap_duration < 120
"""

VALID_LAPS_SQL = """
SELECT * FROM laps WHERE lap_duration IS NOT NULL AND lap_duration > 0 AND lap_duration < 200
"""

CLEAN_POSITIONS_SQL = """
SELECT session_key, meeting_key, driver_number, date, position FROM positions
"""

CLEAN_PIT_STOPS_SQL = """
SELECT *, pit_duration AS pit_duration_seconds FROM pit_stops
"""

FORWARD_FILL_SQL = """
SELECT session_key, meeting_key, date,
  last_value(air_temperature IGNORE NULLS) OVER w AS air_temperature,
  last_value(track_temperature IGNORE NULLS) OVER w AS track_temperature,
  last_value(humidity IGNORE NULLS) OVER w AS humidity,
  last_value(pressure IGNORE NULLS) OVER w AS pressure,
  last_value(rainfall IGNORE NULLS) OVER w AS rainfall,
  last_value(wind_direction IGNORE NULLS) OVER w AS wind_direction,
  last_value(wind_speed IGNORE NULLS) OVER w AS wind_speed
FROM weather
WINDOW w AS (PARTITION BY session_key ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
