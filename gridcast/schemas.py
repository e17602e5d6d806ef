"""Declared schemas of the race-timing tables.

Every read uses one of these; nothing is inferred. Keys are BIGINT, times are
UTC timestamps, durations are seconds as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B, TS = (T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SESSIONS = _struct(
    ("session_key", L), ("meeting_key", L), ("location", S), ("date_start", TS),
    ("date_end", TS), ("session_type", S), ("session_name", S), ("country_key", L),
    ("country_code", S), ("country_name", S), ("circuit_key", L),
    ("circuit_short_name", S), ("gmt_offset", S), ("year", I))

DRIVERS = _struct(
    ("session_key", L), ("meeting_key", L), ("driver_number", L), ("broadcast_name", S),
    ("full_name", S), ("name_acronym", S), ("team_name", S), ("team_colour", S),
    ("country_code", S))

LAPS = _struct(
    ("session_key", L), ("meeting_key", L), ("driver_number", L), ("lap_number", I),
    ("date_start", TS), ("lap_duration", D), ("duration_sector_1", D),
    ("duration_sector_2", D), ("duration_sector_3", D), ("is_pit_out_lap", B),
    ("i1_speed", D), ("i2_speed", D), ("st_speed", D))

POSITIONS = _struct(
    ("session_key", L), ("meeting_key", L), ("driver_number", L), ("date", TS),
    ("position", I))

WEATHER = _struct(
    ("session_key", L), ("meeting_key", L), ("date", TS), ("air_temperature", D),
    ("track_temperature", D), ("humidity", D), ("pressure", D), ("rainfall", I),
    ("wind_direction", I), ("wind_speed", D))

PIT_STOPS = _struct(
    ("session_key", L), ("meeting_key", L), ("driver_number", L), ("date", TS),
    ("lap_number", I), ("pit_duration", D))

INTERVALS = _struct(
    ("session_key", L), ("meeting_key", L), ("driver_number", L), ("date", TS),
    ("gap_to_leader", S), ("interval", S))

RACE_CALENDAR = _struct(("location", S), ("country", S), ("date", T.DateType()))

TABLES: dict[str, T.StructType] = {
    "sessions": SESSIONS, "drivers": DRIVERS, "laps": LAPS, "positions": POSITIONS,
    "weather": WEATHER, "pit_stops": PIT_STOPS, "intervals": INTERVALS,
    "race_calendar": RACE_CALENDAR,
}

# Tables keyed by session that the collection and processing stages carry.
FACT_TABLES = ("drivers", "laps", "positions", "weather", "pit_stops", "intervals")

# Weather measures that forward filling carries within a session.
WEATHER_MEASURES = ("air_temperature", "track_temperature", "humidity", "pressure",
                    "rainfall", "wind_direction", "wind_speed")

# The 31 model features, in the order of the feature table.
FEATURES = (
    "avg_lap_time", "lap_time_std", "best_lap_time", "consistency_score", "total_laps",
    "qualifying_position", "qualifying_best_lap",
    "avg_finish_position", "best_finish_position", "worst_finish_position",
    "finish_position_std", "races_completed", "podium_rate", "win_rate",
    "avg_finish_last_3", "trend_last_3", "avg_finish_last_5", "trend_last_5",
    "avg_finish_last_10", "trend_last_10",
    "team_avg_position", "team_consistency", "teammate_avg_position",
    "avg_air_temp", "avg_track_temp", "avg_humidity", "rainfall", "weather_variability",
    "num_pit_stops", "avg_pit_duration", "total_pit_time",
)

# Those known before the race starts: qualifying, and the form of driver and team.
PRE_RACE_FEATURES = FEATURES[FEATURES.index("qualifying_position"):FEATURES.index("avg_air_temp")]

KEYS = ("session_key", "driver_number")
LABEL = "final_position"
