"""Race results from the position change log, and the reports built on them.

The position log holds a full snapshot at the start of a session and then a
row whenever a driver's place changes, so a driver's result is the latest
row by date. Every operator here is a grouped aggregate on (session, driver)
with a map-side partial phase, so a hot session never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import driver_label, latest_non_null, latest_row, points_for

S, D, M = "session_key", "driver_number", "meeting_key"


def final_positions(positions: DataFrame) -> DataFrame:
    """Per (session, driver): final_position and final_date of the latest row
    with a position (equal dates: greater position), and last_position of
    the latest row of all (a position beats none at equal dates)."""
    agg = positions.groupBy(S, D).agg(latest_non_null().alias("f"), latest_row().alias("l"))
    return agg.select(
        S, D,
        F.col("f.position").cast("int").alias("final_position"),
        F.col("f.date").alias("final_date"),
        F.col("l.position").cast("int").alias("last_position"))


def race_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions of type 'Race' (main races and sprints)."""
    return sessions.where(F.col("session_type") == "Race")


def race_results(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """final_positions of every race-type session with its start and year."""
    races = race_sessions(sessions).select(S, M, "date_start", "year", "session_name")
    fp = final_positions(positions.join(races.select(S), S, "left_semi"))
    return fp.join(races, S)


def ranked_finishers(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """Race finishers ranked 1..n by final (non-null) position, ties by driver."""
    res = race_results(sessions, positions).where(F.col("final_position").isNotNull())
    w = Window.partitionBy(S).orderBy("final_position", D)
    return res.select(S, D, F.col("final_position").cast("double").alias("score"),
                      F.row_number().over(w).alias("rank"))


def top_k(sessions: DataFrame, positions: DataFrame, k: int = 10) -> DataFrame:
    """The first k drivers of each race by final position, ties by driver."""
    return (ranked_finishers(sessions, positions).where(F.col("rank") <= k)
            .select(S, "rank", D, "score"))


def race_entrants(sessions: DataFrame, drivers: DataFrame, positions: DataFrame) -> DataFrame:
    """Drivers of each race-type session: its roster, or its positions when
    the session has no roster row at all."""
    races = race_sessions(sessions).select(S)
    roster = drivers.select(S, D).join(races, S, "left_semi").distinct()
    from_positions = (positions.select(S, D).join(races, S, "left_semi")
                      .join(roster.select(S).distinct(), S, "left_anti").distinct())
    return (roster.withColumn("source", F.lit("roster"))
            .unionByName(from_positions.withColumn("source", F.lit("positions"))))


def driver_names(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """One roster row per driver: the earliest by the session's
    (date_start, session_key); values kept exactly as stored."""
    rows = drivers.join(sessions.select(S, "date_start"), S)
    first = rows.groupBy(D).agg(F.min(F.struct(
        "date_start", S, "full_name", "name_acronym", "team_name")).alias("r"))
    return first.select(D, "r.full_name", "r.name_acronym", "r.team_name")


def attach_drivers(positions: DataFrame, drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every driver seen in positions with one name, acronym, team and labels."""
    seen = positions.select(D).distinct()
    out = seen.join(driver_names(drivers, sessions), D, "left")
    return out.select(D, "full_name", "name_acronym", "team_name",
                      driver_label("full_name", D).alias("label"),
                      driver_label("name_acronym", D).alias("short_label"))


def award_points(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """Points for each driver of each race by final position (0 outside the
    top ten or without a position)."""
    res = race_results(sessions, positions)
    return res.select(S, D, F.col("final_position").alias("position"),
                      points_for("final_position").cast("int").alias("points"))


def podium(sessions: DataFrame, positions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Winner, second and third of each race with number, name, acronym and team."""
    ranked = ranked_finishers(sessions, positions).where(F.col("rank") <= 3)
    named = ranked.join(driver_names(drivers, sessions), D, "left")
    place = F.struct(D, "full_name", "name_acronym", "team_name")
    agg = named.groupBy(S).agg(*[F.max(F.when(F.col("rank") == i, place)).alias(f"p{i}")
                                 for i in (1, 2, 3)])
    return agg.select(S, *[F.col(f"p{i}.{c}").alias(f"p{i}_{c}") for i in (1, 2, 3)
                           for c in (D, "full_name", "name_acronym", "team_name")])


def leader_traces(sessions: DataFrame, positions: DataFrame, k: int = 5) -> DataFrame:
    """Every position row of each race's k best finishers, with their rank."""
    best = (ranked_finishers(sessions, positions).where(F.col("rank") <= k)
            .select(S, D, F.col("rank").alias("finish_rank")))
    return positions.join(best, [S, D]).select(S, D, "finish_rank", "date", "position")


FINAL_POSITIONS_SQL = """
WITH nn AS (
  SELECT session_key, driver_number, date, position,
         row_number() OVER (PARTITION BY session_key, driver_number
                            ORDER BY date DESC, position DESC) AS rn
  FROM positions WHERE position IS NOT NULL),
al AS (
  SELECT session_key, driver_number, position,
         row_number() OVER (PARTITION BY session_key, driver_number
                            ORDER BY date DESC, position DESC NULLS LAST) AS rn
  FROM positions),
k AS (SELECT DISTINCT session_key, driver_number FROM positions)
SELECT k.session_key, k.driver_number, nn.position AS final_position,
       nn.date AS final_date, al.position AS last_position
FROM k
LEFT JOIN nn ON nn.session_key = k.session_key AND nn.driver_number = k.driver_number AND nn.rn = 1
LEFT JOIN al ON al.session_key = k.session_key AND al.driver_number = k.driver_number AND al.rn = 1
"""

# Latest non-null position per driver in each race-type session.
_RACE_FINAL_CTE = """
race_final AS (
  SELECT p.session_key, p.driver_number,
         arg_max(p.position, epoch_us(p.date) * 1000 + p.position) AS final_position
  FROM positions p JOIN sessions s ON s.session_key = p.session_key
  WHERE s.session_type = 'Race' AND p.position IS NOT NULL
  GROUP BY p.session_key, p.driver_number),
ranked AS (
  SELECT session_key, driver_number, final_position,
         row_number() OVER (PARTITION BY session_key ORDER BY final_position, driver_number) AS rnk
  FROM race_final)"""

_NAMES_CTE = """
names AS (
  SELECT driver_number, full_name, name_acronym, team_name FROM (
    SELECT d.driver_number, d.full_name, d.name_acronym, d.team_name,
           row_number() OVER (PARTITION BY d.driver_number
                              ORDER BY s.date_start, d.session_key) AS rn
    FROM drivers d JOIN sessions s ON s.session_key = d.session_key)
  WHERE rn = 1)"""

TOP_K_SQL = f"""
WITH {_RACE_FINAL_CTE}
SELECT session_key, CAST(rnk AS INTEGER) AS rank, driver_number,
       CAST(final_position AS DOUBLE) AS score
FROM ranked WHERE rnk <= 10
"""

RACE_ENTRANTS_SQL = """
WITH races AS (SELECT session_key FROM sessions WHERE session_type = 'Race'),
roster AS (SELECT DISTINCT d.session_key, d.driver_number FROM drivers d
           WHERE d.session_key IN (SELECT session_key FROM races))
SELECT session_key, driver_number, 'roster' AS source FROM roster
UNION ALL
SELECT DISTINCT p.session_key, p.driver_number, 'positions' AS source
FROM positions p
WHERE p.session_key IN (SELECT session_key FROM races)
  AND p.session_key NOT IN (SELECT session_key FROM roster)
"""

ATTACH_DRIVERS_SQL = f"""
WITH {_NAMES_CTE.strip()},
seen AS (SELECT DISTINCT driver_number FROM positions)
SELECT seen.driver_number, n.full_name, n.name_acronym, n.team_name,
       coalesce(n.full_name || ' (#' || CAST(seen.driver_number AS VARCHAR) || ')',
                'Driver #' || CAST(seen.driver_number AS VARCHAR)) AS label,
       coalesce(n.name_acronym || ' (#' || CAST(seen.driver_number AS VARCHAR) || ')',
                'Driver #' || CAST(seen.driver_number AS VARCHAR)) AS short_label
FROM seen LEFT JOIN names n ON n.driver_number = seen.driver_number
"""

AWARD_POINTS_SQL = """
WITH keys AS (
  SELECT DISTINCT p.session_key, p.driver_number
  FROM positions p JOIN sessions s ON s.session_key = p.session_key
  WHERE s.session_type = 'Race'),
fin AS (
  SELECT session_key, driver_number,
         arg_max(position, epoch_us(date) * 1000 + position) AS position
  FROM positions WHERE position IS NOT NULL GROUP BY ALL)
SELECT k.session_key, k.driver_number, f.position,
       CAST(CASE f.position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12
            WHEN 5 THEN 10 WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2
            WHEN 10 THEN 1 ELSE 0 END AS INTEGER) AS points
FROM keys k LEFT JOIN fin f ON f.session_key = k.session_key AND f.driver_number = k.driver_number
"""

PODIUM_SQL = f"""
WITH {_RACE_FINAL_CTE.strip()},
{_NAMES_CTE.strip()},
r AS (SELECT ranked.session_key, ranked.rnk, ranked.driver_number, n.full_name,
             n.name_acronym, n.team_name
      FROM ranked LEFT JOIN names n ON n.driver_number = ranked.driver_number
      WHERE ranked.rnk <= 3)
SELECT session_key,
  max(driver_number) FILTER (WHERE rnk = 1) AS p1_driver_number,
  max(full_name) FILTER (WHERE rnk = 1) AS p1_full_name,
  max(name_acronym) FILTER (WHERE rnk = 1) AS p1_name_acronym,
  max(team_name) FILTER (WHERE rnk = 1) AS p1_team_name,
  max(driver_number) FILTER (WHERE rnk = 2) AS p2_driver_number,
  max(full_name) FILTER (WHERE rnk = 2) AS p2_full_name,
  max(name_acronym) FILTER (WHERE rnk = 2) AS p2_name_acronym,
  max(team_name) FILTER (WHERE rnk = 2) AS p2_team_name,
  max(driver_number) FILTER (WHERE rnk = 3) AS p3_driver_number,
  max(full_name) FILTER (WHERE rnk = 3) AS p3_full_name,
  max(name_acronym) FILTER (WHERE rnk = 3) AS p3_name_acronym,
  max(team_name) FILTER (WHERE rnk = 3) AS p3_team_name
FROM r GROUP BY session_key
"""

LEADER_TRACES_SQL = f"""
WITH {_RACE_FINAL_CTE}
SELECT p.session_key, p.driver_number, CAST(r.rnk AS INTEGER) AS finish_rank, p.date, p.position
FROM positions p JOIN ranked r ON r.session_key = p.session_key AND r.driver_number = p.driver_number
WHERE r.rnk <= 5
"""
