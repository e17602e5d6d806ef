"""Session catalogue: classes, venue lookup, meetings, calendar matching and
descriptions. Sessions are a dimension (a few rows per meeting), so these
aggregate or window by meeting without pressure on any one task; the fact
tables are only ever joined to their results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import icontains, session_kind, utc_day_start

S, M = "session_key", "meeting_key"


def classify_sessions(sessions: DataFrame) -> DataFrame:
    """session_kind per session: practice, qualifying, sprint, race or other."""
    return sessions.select(S, M, session_kind().alias("session_kind"))


def venue_sessions(sessions: DataFrame, venue: str, meeting_key: int | None = None) -> DataFrame:
    """Sessions at a venue: by meeting key, or a case-blind substring of the
    location or country name."""
    cond = icontains("location", venue) | icontains("country_name", venue)
    if meeting_key is not None:
        cond = cond | (F.col(M) == F.lit(meeting_key))
    return sessions.where(cond)


def grid_sessions(sessions: DataFrame) -> DataFrame:
    """Per meeting, the session that sets the grid: 'Qualifying', else
    'Sprint Qualifying'; earliest start, then smallest key, if several."""
    prio = (F.when(F.col("session_name") == "Qualifying", 0)
            .when(F.col("session_name") == "Sprint Qualifying", 1))
    return (sessions.where(prio.isNotNull())
            .groupBy(M).agg(F.min(F.struct(prio.alias("p"), "date_start", S)).getField(S)
                            .alias("grid_session_key")))


def find_venue_sessions(sessions: DataFrame, venue: str = "port",
                        meeting_key: int | None = None) -> DataFrame:
    """Matching sessions with is_grid_session marking each meeting's grid session."""
    found = venue_sessions(sessions, venue, meeting_key)
    grid = grid_sessions(found)
    out = found.join(grid, M, "left")
    return out.select(S, M, "location", "session_name", "date_start",
                      F.coalesce(F.col(S) == F.col("grid_session_key"), F.lit(False))
                      .alias("is_grid_session"))


def latest_session(sessions: DataFrame, as_of: dt.datetime | str = "2025-03-08 12:00:00",
                   lookback_days: int = 3) -> DataFrame:
    """The session with the latest start on or after the start of the UTC
    day ``lookback_days`` before ``as_of``; no upper bound, keys unused for order."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    day = (as_of - dt.timedelta(days=lookback_days)).astimezone(dt.timezone.utc)
    micros = int(day.timestamp() * 1_000_000)
    since = utc_day_start(F.timestamp_micros(F.lit(micros)))
    return (sessions.where(F.col("date_start") >= since)
            .orderBy(F.col("date_start").desc(), F.col(S).desc()).limit(1)
            .select(S, M, "session_name", "date_start"))


def main_race_session(sessions: DataFrame) -> DataFrame:
    """Per meeting: the first session named like 'race' but not 'sprint',
    else the first like 'race', else the last session, by (date_start, key)."""
    race = icontains("session_name", "race")
    sprint = icontains("session_name", "sprint")
    order = F.struct("date_start", S)
    agg = sessions.groupBy(M).agg(
        F.min(F.when(race & ~sprint, order)).getField(S).alias("a"),
        F.min(F.when(race, order)).getField(S).alias("b"),
        F.max(order).getField(S).alias("c"))
    return agg.select(M, F.coalesce("a", "b", "c").alias(S))


def meetings(sessions: DataFrame) -> DataFrame:
    """Per (year, meeting, location): first start, session count and the
    country of the earliest session that names one."""
    keyed = sessions.where(F.col("year").isNotNull() & F.col(M).isNotNull()
                           & F.col("location").isNotNull())
    agg = keyed.groupBy("year", M, "location").agg(
        F.min("date_start").alias("date_start"),
        F.count(F.lit(1)).alias("session_count"),
        F.min(F.when(F.col("country_name").isNotNull(),
                     F.struct("date_start", S, "country_name"))).alias("c"))
    return agg.select("year", M, "location", "date_start", "session_count",
                      F.col("c.country_name").alias("country_name"))


def match_calendar(calendar: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each calendar row with the year's earliest meeting whose location holds
    the row's first word, case-blind (then the smaller key); has_data says
    whether one matched. Each meeting probes only the rows of its own year, so a
    calendar may hold several seasons."""
    mt = sessions.groupBy(M, "location", "year").agg(F.min("date_start").alias("start"))
    cal = calendar.select("location", "country", "date",
                          F.year("date").alias("year"),
                          F.lower(F.split("location", " ").getItem(0)).alias("word"))
    pairs = mt.join(cal.withColumnRenamed("location", "cal_location"), "year")
    pairs = pairs.where(F.lower(F.col("location")).contains(F.col("word")))
    best = pairs.groupBy("cal_location", "date").agg(F.min(F.struct("start", M)).getField(M).alias(M))
    out = calendar.join(best.withColumnRenamed("cal_location", "location"), ["location", "date"], "left")
    return out.select("location", "country", "date", M,
                      F.col(M).isNotNull().alias("has_data"))


def session_info(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """Venue, country, year, start, race name and title of each session seen
    in positions; an unknown key keeps only the key."""
    keys = positions.select(S).distinct()
    out = keys.join(sessions, S, "left")
    return out.select(
        S, "location", "country_name", "year", "date_start",
        F.coalesce(F.concat("country_name", F.lit(" GP")), F.col("location")).alias("race_name"),
        F.concat(F.col("year").cast("string"), F.lit(" "), F.col("session_name")).alias("title"))


def link_qualifying(sessions: DataFrame) -> DataFrame:
    """Each race-type session with the qualifying session of its meeting that
    sets its grid: 'Race' takes 'Qualifying'; 'Sprint' takes 'Sprint
    Qualifying' or 'Sprint Shootout'; earliest, then smaller key."""
    name = F.col("session_name")
    races = sessions.where(F.col("session_type") == "Race").select(
        S, M, F.when(name == "Race", "main").when(name == "Sprint", "sprint").alias("grid_for"))
    quals = sessions.select(
        M, F.when(name == "Qualifying", "main")
        .when(name.isin("Sprint Qualifying", "Sprint Shootout"), "sprint").alias("grid_for"),
        F.struct("date_start", S).alias("o")).where(F.col("grid_for").isNotNull())
    best = quals.groupBy(M, "grid_for").agg(F.min("o").getField(S).alias("qualifying_session_key"))
    return races.join(best, [M, "grid_for"], "left").select(S, "qualifying_session_key")


def weekend_slice(tables: dict[str, DataFrame], meeting_keys: DataFrame) -> dict[str, DataFrame]:
    """Each table cut to the chosen meetings (a one-column frame of
    meeting_key) by a semi join, rows and columns unchanged."""
    keys = meeting_keys.select(M).distinct()
    return {name: df.join(keys, M, "left_semi") for name, df in tables.items()}


def slice_counts(sliced: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table_name, meeting_key) of a slice."""
    parts = [df.groupBy(M).count().select(F.lit(name).alias("table_name"), M,
                                          F.col("count").alias("rows"))
             for name, df in sliced.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CLASSIFY_SESSIONS_SQL = """
SELECT session_key, meeting_key,
  CASE WHEN lower(session_type) LIKE '%practice%' OR lower(session_name) LIKE '%practice%' THEN 'practice'
       WHEN lower(session_type) LIKE '%qualifying%' OR lower(session_name) LIKE '%qualifying%' THEN 'qualifying'
       WHEN lower(session_type) LIKE '%sprint%' OR lower(session_name) LIKE '%sprint%' THEN 'sprint'
       WHEN lower(session_type) LIKE '%race%' THEN 'race'
       ELSE 'other' END AS session_kind
FROM sessions
"""

FIND_VENUE_SESSIONS_SQL = """
WITH found AS (
  SELECT * FROM sessions
  WHERE coalesce(lower(location) LIKE '%port%', false) OR coalesce(lower(country_name) LIKE '%port%', false)),
grid AS (
  SELECT meeting_key, session_key,
         row_number() OVER (PARTITION BY meeting_key ORDER BY
           CASE session_name WHEN 'Qualifying' THEN 0 ELSE 1 END, date_start, session_key) AS rn
  FROM found WHERE session_name IN ('Qualifying', 'Sprint Qualifying'))
SELECT f.session_key, f.meeting_key, f.location, f.session_name, f.date_start,
       (g.session_key IS NOT NULL) AS is_grid_session
FROM found f LEFT JOIN grid g ON g.session_key = f.session_key AND g.rn = 1
"""

LATEST_SESSION_SQL = """
SELECT session_key, meeting_key, session_name, date_start FROM sessions
WHERE date_start >= TIMESTAMPTZ '2025-03-05 00:00:00+00'
ORDER BY date_start DESC, session_key DESC LIMIT 1
"""

MAIN_RACE_SESSION_SQL = """
WITH o AS (SELECT meeting_key, session_key, date_start, lower(session_name) AS n FROM sessions),
a AS (
  SELECT meeting_key,
    arg_min(session_key, (date_start, session_key))
      FILTER (WHERE n LIKE '%race%' AND n NOT LIKE '%sprint%') AS a,
    arg_min(session_key, (date_start, session_key)) FILTER (WHERE n LIKE '%race%') AS b,
    arg_max(session_key, (date_start, session_key)) AS c
  FROM o GROUP BY meeting_key)
SELECT meeting_key, coalesce(a, b, c) AS session_key FROM a
"""

MEETINGS_SQL = """
SELECT year, meeting_key, location, min(date_start) AS date_start, count(*) AS session_count,
       arg_min(country_name, (date_start, session_key)) FILTER (WHERE country_name IS NOT NULL) AS country_name
FROM sessions
WHERE year IS NOT NULL AND meeting_key IS NOT NULL AND location IS NOT NULL
GROUP BY year, meeting_key, location
"""

MATCH_CALENDAR_SQL = """
WITH mt AS (SELECT meeting_key, location, year, min(date_start) AS start FROM sessions GROUP BY ALL),
m AS (
  SELECT c.location AS cal_location, mt.meeting_key,
         row_number() OVER (PARTITION BY c.location ORDER BY mt.start, mt.meeting_key) AS rn
  FROM race_calendar c JOIN mt ON mt.year = year(c.date)
   AND contains(lower(mt.location), lower(split_part(c.location, ' ', 1))))
SELECT c.location, c.country, c.date, m.meeting_key, (m.meeting_key IS NOT NULL) AS has_data
FROM race_calendar c LEFT JOIN m ON m.cal_location = c.location AND m.rn = 1
"""

SESSION_INFO_SQL = """
SELECT k.session_key, s.location, s.country_name, s.year, s.date_start,
       coalesce(s.country_name || ' GP', s.location) AS race_name,
       CAST(s.year AS VARCHAR) || ' ' || s.session_name AS title
FROM (SELECT DISTINCT session_key FROM positions) k
LEFT JOIN sessions s ON s.session_key = k.session_key
"""

LINK_QUALIFYING_SQL = """
WITH r AS (
  SELECT session_key, meeting_key,
         CASE session_name WHEN 'Race' THEN 'main' WHEN 'Sprint' THEN 'sprint' END AS g
  FROM sessions WHERE session_type = 'Race'),
q AS (
  SELECT meeting_key, session_key, date_start,
         CASE WHEN session_name = 'Qualifying' THEN 'main'
              WHEN session_name IN ('Sprint Qualifying', 'Sprint Shootout') THEN 'sprint' END AS g
  FROM sessions),
m AS (
  SELECT r.session_key, q.session_key AS qk,
         row_number() OVER (PARTITION BY r.session_key ORDER BY q.date_start, q.session_key) AS rn
  FROM r JOIN q ON q.meeting_key = r.meeting_key AND q.g = r.g)
SELECT r.session_key, m.qk AS qualifying_session_key
FROM r LEFT JOIN m ON m.session_key = r.session_key AND m.rn = 1
"""
