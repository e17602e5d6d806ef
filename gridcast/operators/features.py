"""The per-race feature table: one row per entrant of each race-type session
with the finishing label and 31 point-in-time features.

Session-level parts (laps, weather, pit stops, qualifying) are grouped
aggregates with a partial phase. The career parts (driver, rolling and team
history) are windows over the small per-race results table, never a join of
every race with every earlier race: entrants and results are unioned into
one frame per driver (or team), ordered by start time, and a range frame
ending one microsecond before the current start sums the strictly earlier
results, so races that start at the same moment never see each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import micros, pop_std_from_sums
from gridcast.operators.clean import clean_laps, clean_weather
from gridcast.operators.results import final_positions, race_entrants, race_sessions
from gridcast.operators.sessions import link_qualifying
from gridcast.schemas import FEATURES

S, D, M = "session_key", "driver_number", "meeting_key"
# Raise this whenever a feature changes: stored feature tables and models of
# another version are not used again.
VERSION = 1
# Sizes of the rolling windows of recent results.
ROLLING_WINDOWS = (3, 5, 10)


def lap_features(laps: DataFrame) -> DataFrame:
    """Pace per (session, driver) over cleaned laps: mean, sample std, best,
    std / mean and count."""
    kept = clean_laps(laps)
    t = F.col("lap_time_seconds")
    agg = kept.groupBy(S, D).agg(
        F.avg(t).alias("avg_lap_time"), F.stddev_samp(t).alias("lap_time_std"),
        F.min(t).alias("best_lap_time"), F.count(F.lit(1)).alias("total_laps"))
    return agg.select(
        S, D, "avg_lap_time", "lap_time_std", "best_lap_time",
        F.when(F.col("avg_lap_time") > 0, F.col("lap_time_std") / F.col("avg_lap_time"))
        .alias("consistency_score"), "total_laps")


def weather_features(weather: DataFrame, filled: bool = False) -> DataFrame:
    """Per session over forward-filled readings: mean air and track
    temperature and humidity, rain readings summed (0 if none) and the
    sample std of the track temperature."""
    w = weather if filled else clean_weather(weather)
    return w.groupBy(S).agg(
        F.avg("air_temperature").alias("avg_air_temp"),
        F.avg("track_temperature").alias("avg_track_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.coalesce(F.sum("rainfall").cast("double"), F.lit(0.0)).alias("rainfall"),
        F.stddev_samp("track_temperature").alias("weather_variability"))


def pit_features(pit_stops: DataFrame) -> DataFrame:
    """Per (session, driver): stops (rows, null durations included), mean
    and total pit-lane time (total 0 if no duration is known)."""
    return pit_stops.groupBy(S, D).agg(
        F.count(F.lit(1)).alias("num_pit_stops"),
        F.avg("pit_duration").alias("avg_pit_duration"),
        F.coalesce(F.sum("pit_duration"), F.lit(0.0)).alias("total_pit_time"))


def qualifying_rank(sessions: DataFrame, laps: DataFrame) -> DataFrame:
    """Best clean lap of each driver in each 'Qualifying'-type session and
    the rank by it (ties by driver)."""
    quals = sessions.where(F.col("session_type") == "Qualifying").select(S)
    kept = clean_laps(laps.join(quals, S, "left_semi"))
    best = kept.groupBy(S, D).agg(F.min("lap_time_seconds").alias("qualifying_best_lap"))
    w = Window.partitionBy(S).orderBy("qualifying_best_lap", D)
    return best.select(S, D, "qualifying_best_lap",
                       F.row_number().over(w).alias("qualifying_position"))


def race_final_positions(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """final_positions of the race-type sessions only."""
    races = race_sessions(sessions).select(S)
    return final_positions(positions.join(races, S, "left_semi"))


def career_results(sessions: DataFrame, positions: DataFrame,
                   race_finals: DataFrame | None = None) -> DataFrame:
    """(session, driver, start micros, position) of every race-type result:
    the position of the driver's latest row, when it is not null."""
    races = race_sessions(sessions).select(S, micros("date_start").alias("t"))
    fp = race_finals if race_finals is not None else race_final_positions(sessions, positions)
    return (fp.where(F.col("last_position").isNotNull()).join(races, S)
            .select(S, D, "t", F.col("last_position").alias("pos")))


def _entrant_times(entrants: DataFrame, sessions: DataFrame) -> DataFrame:
    return entrants.select(S, D).join(
        sessions.select(S, micros("date_start").alias("t")), S)


def _timeline(entrants: DataFrame, results: DataFrame, keys: list[str]) -> DataFrame:
    """Entrant rows (pos null, flag true) and result rows in one frame."""
    e = entrants.select(*keys, S, "t", F.lit(None).cast("int").alias("pos"),
                        F.lit(True).alias("is_entrant"))
    r = results.select(*keys, S, "t", "pos", F.lit(False).alias("is_entrant"))
    return e.unionByName(r)


def driver_history(sessions: DataFrame, drivers: DataFrame, positions: DataFrame,
                   entrants: DataFrame | None = None,
                   results: DataFrame | None = None) -> DataFrame:
    """Career form of each race entrant over strictly earlier results: mean,
    best, worst, population std, count, podium and win rates (count and
    rates 0 without history)."""
    if entrants is None:
        entrants = race_entrants(sessions, drivers, positions)
    ent = _entrant_times(entrants, sessions)
    res = results if results is not None else career_results(sessions, positions)
    u = _timeline(ent, res, [D])
    w = Window.partitionBy(D).orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    p = F.col("pos")
    n = F.count(p).over(w)
    s1 = F.sum(p).over(w)
    s2 = F.sum(p * p).over(w)
    out = u.select(
        S, D, "is_entrant", n.alias("n"), s1.alias("s1"), s2.alias("s2"),
        F.min(p).over(w).alias("best_finish_position"),
        F.max(p).over(w).alias("worst_finish_position"),
        F.sum(F.when(p <= 3, 1).otherwise(0)).over(w).alias("podiums"),
        F.sum(F.when(p == 1, 1).otherwise(0)).over(w).alias("wins"),
    ).where("is_entrant")
    return out.select(
        S, D,
        (F.col("s1") / F.col("n")).alias("avg_finish_position"),
        F.col("best_finish_position").cast("int"), F.col("worst_finish_position").cast("int"),
        pop_std_from_sums(F.col("s1").cast("double"), F.col("s2").cast("double"),
                          F.col("n")).alias("finish_position_std"),
        F.col("n").cast("long").alias("races_completed"),
        F.when(F.col("n") > 0, F.col("podiums") / F.col("n")).otherwise(0.0).alias("podium_rate"),
        F.when(F.col("n") > 0, F.col("wins") / F.col("n")).otherwise(0.0).alias("win_rate"))


def rolling_form(sessions: DataFrame, drivers: DataFrame, positions: DataFrame,
                 entrants: DataFrame | None = None, results: DataFrame | None = None,
                 windows: tuple[int, ...] = ROLLING_WINDOWS) -> DataFrame:
    """Mean and trend (newest minus oldest) of each entrant's last N earlier
    results, for each N; null unless N exist.

    The N-row figures are computed once per result row, ordered by
    (start, session); each entrant then carries in the figures of its latest
    strictly earlier result with a max over a range frame.
    """
    if entrants is None:
        entrants = race_entrants(sessions, drivers, positions)
    ent = _entrant_times(entrants, sessions)
    res = results if results is not None else career_results(sessions, positions)
    by_row = Window.partitionBy(D).orderBy("t", S)
    figs = []
    for n in windows:
        frame = by_row.rowsBetween(1 - n, 0)
        full = F.count("pos").over(frame) == n
        figs += [F.when(full, F.avg("pos").over(frame)).alias(f"avg_finish_last_{n}"),
                 F.when(full, F.col("pos") - F.lag("pos", n - 1).over(by_row))
                 .cast("int").alias(f"trend_last_{n}")]
    rolled = res.select(D, S, "t", *figs)
    names = [f for n in windows for f in (f"avg_finish_last_{n}", f"trend_last_{n}")]
    e = ent.select(D, S, "t", F.lit(True).alias("is_entrant"),
                   F.lit(None).cast("struct<t:bigint,s:bigint," + ",".join(
                       f"{c}:{'double' if c.startswith('avg') else 'int'}" for c in names)
                       + ">").alias("fig"))
    r = rolled.select(D, S, "t", F.lit(False).alias("is_entrant"),
                      F.struct(F.col("t").alias("t"), F.col(S).alias("s"),
                               *[F.col(c) for c in names]).alias("fig"))
    w = Window.partitionBy(D).orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    carried = e.unionByName(r).select(S, D, "is_entrant", F.max("fig").over(w).alias("fig"))
    return carried.where("is_entrant").select(S, D, *[F.col(f"fig.{c}").alias(c) for c in names])


def team_history(sessions: DataFrame, drivers: DataFrame, positions: DataFrame,
                 entrants: DataFrame | None = None,
                 results: DataFrame | None = None) -> DataFrame:
    """Form of each entrant's current team over strictly earlier results of
    whoever then drove for it: mean, population std, and the teammates' mean
    without the driver's own results. Unknown teams give nulls.

    Teammates' mean = (team sum - own sum) / (team count - own count), from
    one window per team and one per (team, driver); null teams are left out
    so they never pool together.
    """
    if entrants is None:
        entrants = race_entrants(sessions, drivers, positions)
    roster = drivers.select(S, D, "team_name").dropDuplicates([S, D])
    ent = _entrant_times(entrants, sessions).join(roster, [S, D], "left")
    res = results if results is not None else career_results(sessions, positions)
    res = res.join(roster, [S, D]).where(
        F.col("team_name").isNotNull())
    u = _timeline(ent.where(F.col("team_name").isNotNull()), res, ["team_name", D])
    wt = Window.partitionBy("team_name").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    wo = Window.partitionBy("team_name", D).orderBy("t").rangeBetween(
        Window.unboundedPreceding, -1)
    p = F.col("pos")
    stats = u.select(
        S, D, "is_entrant",
        F.count(p).over(wt).alias("tn"), F.sum(p).over(wt).cast("double").alias("ts"),
        F.sum(p * p).over(wt).cast("double").alias("ts2"),
        F.count(p).over(wo).alias("on"), F.sum(p).over(wo).cast("double").alias("os"),
    ).where("is_entrant")
    mates = F.col("tn") - F.col("on")
    team = stats.select(
        S, D,
        F.when(F.col("tn") > 0, F.col("ts") / F.col("tn")).alias("team_avg_position"),
        pop_std_from_sums(F.col("ts"), F.col("ts2"), F.col("tn")).alias("team_consistency"),
        F.when(mates > 0, (F.col("ts") - F.coalesce(F.col("os"), F.lit(0.0))) / mates)
        .alias("teammate_avg_position"))
    return ent.select(S, D, "team_name").join(team, [S, D], "left")


# Features that default to 0 where their part has no value; all others stay null.
ZERO_DEFAULTS = ("total_laps", "races_completed", "podium_rate", "win_rate", "rainfall",
                 "num_pit_stops", "total_pit_time")


def pre_race_features(sessions: DataFrame, drivers: DataFrame, laps: DataFrame, positions: DataFrame,
                      entrants: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """``entrants`` (session, driver) with what is known of them before the start:
    qualifying, and the form of the driver, the team and the teammates. Features
    without a value are null."""
    res = results if results is not None else career_results(sessions, positions)
    quali = (link_qualifying(sessions)
             .join(qualifying_rank(sessions, laps).withColumnRenamed(S, "qualifying_session_key"),
                   "qualifying_session_key")
             .select(S, D, "qualifying_position", "qualifying_best_lap"))
    return (entrants
            .join(quali, [S, D], "left")
            .join(driver_history(sessions, drivers, positions, entrants, res), [S, D], "left")
            .join(rolling_form(sessions, drivers, positions, entrants, res), [S, D], "left")
            .join(team_history(sessions, drivers, positions, entrants, res).drop("team_name"),
                  [S, D], "left"))


def feature_matrix(sessions: DataFrame, drivers: DataFrame, laps: DataFrame,
                   positions: DataFrame, weather: DataFrame, pit_stops: DataFrame,
                   only: DataFrame | None = None) -> DataFrame:
    """Race entrants left-joined with the label and every feature part. With ``only``
    (session keys) just the rows of those races are built, from the history of all."""
    entrants = race_entrants(sessions, drivers, positions).select(S, D)
    races = race_sessions(sessions).select(S)
    if only is not None:
        races = races.join(only.select(S).distinct(), S, "left_semi")
        entrants = entrants.join(races, S, "left_semi")
    # One aggregate of the position log serves the label and all history parts.
    finals = race_final_positions(sessions, positions)
    label = finals.select(S, D, F.col("last_position").alias("final_position"))
    res = career_results(sessions, positions, finals)
    laps_r = laps.join(races, S, "left_semi")
    out = (pre_race_features(sessions, drivers, laps, positions, entrants, res)
           .join(label, [S, D], "left")
           .join(lap_features(laps_r), [S, D], "left")
           .join(weather_features(weather.join(races, S, "left_semi")), S, "left")
           .join(pit_features(pit_stops.join(races, S, "left_semi")), [S, D], "left"))
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast(out.schema[c].dataType)) for c in ZERO_DEFAULTS}
    out = out.withColumns(zero)
    return out.select(S, D, "final_position", *FEATURES)


LAP_FEATURES_SQL = """
SELECT session_key, driver_number, avg(lap_duration) AS avg_lap_time,
       stddev_samp(lap_duration) AS lap_time_std, min(lap_duration) AS best_lap_time,
       CASE WHEN avg(lap_duration) > 0 THEN stddev_samp(lap_duration) / avg(lap_duration) END
         AS consistency_score,
       count(*) AS total_laps
FROM laps
WHERE is_pit_out_lap = false AND lap_duration IS NOT NULL AND lap_duration < 120
GROUP BY session_key, driver_number
"""

_FILLED_WEATHER = """
filled AS (
  SELECT session_key,
    last_value(air_temperature IGNORE NULLS) OVER w AS air_temperature,
    last_value(track_temperature IGNORE NULLS) OVER w AS track_temperature,
    last_value(humidity IGNORE NULLS) OVER w AS humidity,
    last_value(rainfall IGNORE NULLS) OVER w AS rainfall
  FROM weather
  WINDOW w AS (PARTITION BY session_key ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

WEATHER_FEATURES_SQL = f"""
WITH {_FILLED_WEATHER.strip()}
SELECT session_key, avg(air_temperature) AS avg_air_temp, avg(track_temperature) AS avg_track_temp,
       avg(humidity) AS avg_humidity, CAST(coalesce(sum(rainfall), 0) AS DOUBLE) AS rainfall,
       stddev_samp(track_temperature) AS weather_variability
FROM filled GROUP BY session_key
"""

PIT_FEATURES_SQL = """
SELECT session_key, driver_number, count(*) AS num_pit_stops,
       avg(pit_duration) AS avg_pit_duration,
       coalesce(sum(pit_duration), 0) AS total_pit_time
FROM pit_stops GROUP BY session_key, driver_number
"""

QUALIFYING_RANK_SQL = """
WITH b AS (
  SELECT l.session_key, l.driver_number, min(l.lap_duration) AS qualifying_best_lap
  FROM laps l JOIN sessions s ON s.session_key = l.session_key
  WHERE s.session_type = 'Qualifying' AND l.is_pit_out_lap = false
    AND l.lap_duration IS NOT NULL AND l.lap_duration < 120
  GROUP BY ALL)
SELECT session_key, driver_number, qualifying_best_lap,
       CAST(row_number() OVER (PARTITION BY session_key
                               ORDER BY qualifying_best_lap, driver_number) AS INTEGER)
         AS qualifying_position
FROM b
"""

# Race entrants, per-race results and their start times, shared by the
# history formulations below (written as plain inequality joins).
_HISTORY_CTES = """
races AS (SELECT session_key, date_start FROM sessions WHERE session_type = 'Race'),
roster AS (SELECT DISTINCT session_key, driver_number FROM drivers
           WHERE session_key IN (SELECT session_key FROM races)),
entrants AS (
  SELECT session_key, driver_number FROM roster
  UNION
  SELECT DISTINCT session_key, driver_number FROM positions
  WHERE session_key IN (SELECT session_key FROM races)
    AND session_key NOT IN (SELECT session_key FROM roster)),
lastrow AS (
  SELECT p.session_key, p.driver_number, p.position,
         row_number() OVER (PARTITION BY p.session_key, p.driver_number
                            ORDER BY p.date DESC, p.position DESC NULLS LAST) AS rn
  FROM positions p WHERE p.session_key IN (SELECT session_key FROM races)),
results AS (
  SELECT l.session_key, l.driver_number, l.position AS pos, r.date_start
  FROM lastrow l JOIN races r ON r.session_key = l.session_key
  WHERE l.rn = 1 AND l.position IS NOT NULL),
ent AS (SELECT e.session_key, e.driver_number, r.date_start
        FROM entrants e JOIN races r ON r.session_key = e.session_key)"""

DRIVER_HISTORY_SQL = f"""
WITH {_HISTORY_CTES.strip()}
SELECT e.session_key, e.driver_number,
  avg(h.pos) AS avg_finish_position, min(h.pos) AS best_finish_position,
  max(h.pos) AS worst_finish_position, stddev_pop(h.pos) AS finish_position_std,
  count(h.pos) AS races_completed,
  coalesce(CAST(count(*) FILTER (WHERE h.pos <= 3) AS DOUBLE) / nullif(count(h.pos), 0), 0)
    AS podium_rate,
  coalesce(CAST(count(*) FILTER (WHERE h.pos = 1) AS DOUBLE) / nullif(count(h.pos), 0), 0)
    AS win_rate
FROM ent e LEFT JOIN results h
  ON h.driver_number = e.driver_number AND h.date_start < e.date_start
GROUP BY e.session_key, e.driver_number
"""

ROLLING_FORM_SQL = f"""
WITH {_HISTORY_CTES.strip()},
ordered AS (
  SELECT e.session_key, e.driver_number, h.pos,
         row_number() OVER (PARTITION BY e.session_key, e.driver_number
                            ORDER BY h.date_start DESC, h.session_key DESC) AS back
  FROM ent e JOIN results h
    ON h.driver_number = e.driver_number AND h.date_start < e.date_start),
agg AS (
  SELECT session_key, driver_number,
    CASE WHEN count(*) FILTER (WHERE back <= 3) = 3 THEN avg(pos) FILTER (WHERE back <= 3) END AS a3,
    CASE WHEN count(*) FILTER (WHERE back <= 3) = 3 THEN
      max(pos) FILTER (WHERE back = 1) - max(pos) FILTER (WHERE back = 3) END AS t3,
    CASE WHEN count(*) FILTER (WHERE back <= 5) = 5 THEN avg(pos) FILTER (WHERE back <= 5) END AS a5,
    CASE WHEN count(*) FILTER (WHERE back <= 5) = 5 THEN
      max(pos) FILTER (WHERE back = 1) - max(pos) FILTER (WHERE back = 5) END AS t5,
    CASE WHEN count(*) FILTER (WHERE back <= 10) = 10 THEN avg(pos) FILTER (WHERE back <= 10) END AS a10,
    CASE WHEN count(*) FILTER (WHERE back <= 10) = 10 THEN
      max(pos) FILTER (WHERE back = 1) - max(pos) FILTER (WHERE back = 10) END AS t10
  FROM ordered GROUP BY ALL)
SELECT e.session_key, e.driver_number,
  a.a3 AS avg_finish_last_3, CAST(a.t3 AS INTEGER) AS trend_last_3,
  a.a5 AS avg_finish_last_5, CAST(a.t5 AS INTEGER) AS trend_last_5,
  a.a10 AS avg_finish_last_10, CAST(a.t10 AS INTEGER) AS trend_last_10
FROM ent e LEFT JOIN agg a ON a.session_key = e.session_key AND a.driver_number = e.driver_number
"""

TEAM_HISTORY_SQL = f"""
WITH {_HISTORY_CTES.strip()},
teams AS (SELECT session_key, driver_number, any_value(team_name) AS team_name
          FROM drivers GROUP BY ALL),
et AS (SELECT e.*, t.team_name FROM ent e LEFT JOIN teams t
       ON t.session_key = e.session_key AND t.driver_number = e.driver_number),
rt AS (SELECT h.*, t.team_name FROM results h JOIN teams t
       ON t.session_key = h.session_key AND t.driver_number = h.driver_number
       WHERE t.team_name IS NOT NULL)
SELECT et.session_key, et.driver_number, et.team_name,
  avg(rt.pos) AS team_avg_position, stddev_pop(rt.pos) AS team_consistency,
  avg(rt.pos) FILTER (WHERE rt.driver_number <> et.driver_number) AS teammate_avg_position
FROM et LEFT JOIN rt ON rt.team_name = et.team_name AND rt.date_start < et.date_start
GROUP BY et.session_key, et.driver_number, et.team_name
"""

FEATURE_MATRIX_SQL = f"""
WITH dh AS ({DRIVER_HISTORY_SQL}),
rf AS ({ROLLING_FORM_SQL}),
th AS ({TEAM_HISTORY_SQL}),
qr AS ({QUALIFYING_RANK_SQL}),
lf AS ({LAP_FEATURES_SQL}),
wf AS ({WEATHER_FEATURES_SQL}),
pf AS ({PIT_FEATURES_SQL}),
{_HISTORY_CTES.strip()},
lq AS (
  SELECT r.session_key, arg_min(q.session_key, (q.date_start, q.session_key)) AS qk
  FROM sessions r JOIN sessions q ON q.meeting_key = r.meeting_key
   AND ((r.session_name = 'Race' AND q.session_name = 'Qualifying')
     OR (r.session_name = 'Sprint' AND q.session_name IN ('Sprint Qualifying', 'Sprint Shootout')))
  WHERE r.session_type = 'Race' GROUP BY r.session_key)
SELECT e.session_key, e.driver_number, lr.position AS final_position,
  lf.avg_lap_time, lf.lap_time_std, lf.best_lap_time, lf.consistency_score,
  coalesce(lf.total_laps, 0) AS total_laps,
  qr.qualifying_position, qr.qualifying_best_lap,
  dh.avg_finish_position, dh.best_finish_position, dh.worst_finish_position,
  dh.finish_position_std, dh.races_completed, dh.podium_rate, dh.win_rate,
  rf.avg_finish_last_3, rf.trend_last_3, rf.avg_finish_last_5, rf.trend_last_5,
  rf.avg_finish_last_10, rf.trend_last_10,
  th.team_avg_position, th.team_consistency, th.teammate_avg_position,
  wf.avg_air_temp, wf.avg_track_temp, wf.avg_humidity, coalesce(wf.rainfall, 0) AS rainfall,
  wf.weather_variability,
  coalesce(pf.num_pit_stops, 0) AS num_pit_stops, pf.avg_pit_duration,
  coalesce(pf.total_pit_time, 0) AS total_pit_time
FROM entrants e
LEFT JOIN lastrow lr ON lr.session_key = e.session_key AND lr.driver_number = e.driver_number AND lr.rn = 1
LEFT JOIN lf ON lf.session_key = e.session_key AND lf.driver_number = e.driver_number
LEFT JOIN lq ON lq.session_key = e.session_key
LEFT JOIN qr ON qr.session_key = lq.qk AND qr.driver_number = e.driver_number
LEFT JOIN dh ON dh.session_key = e.session_key AND dh.driver_number = e.driver_number
LEFT JOIN rf ON rf.session_key = e.session_key AND rf.driver_number = e.driver_number
LEFT JOIN th ON th.session_key = e.session_key AND th.driver_number = e.driver_number
LEFT JOIN wf ON wf.session_key = e.session_key
LEFT JOIN pf ON pf.session_key = e.session_key AND pf.driver_number = e.driver_number
"""
