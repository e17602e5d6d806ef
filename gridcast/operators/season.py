"""Season and venue form per driver, from main-race results.

A main race is a session whose name contains 'race' (so sprints are left
out); a driver's result is their latest non-null position in it. All three
jobs are grouped aggregates over the per-race results table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import icontains
from gridcast.operators.clean import valid_laps
from gridcast.operators.results import final_positions

S, D, M = "session_key", "driver_number", "meeting_key"
FIELD_SIZE = 20


def main_race_results(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """(session, driver, year, position) for sessions named like 'race'."""
    races = sessions.where(icontains("session_name", "race")).select(S, "year")
    fp = final_positions(positions.join(races.select(S), S, "left_semi"))
    return (fp.where(F.col("final_position").isNotNull()).join(races, S)
            .select(S, D, "year", F.col("final_position").alias("position")))


def season_performance(sessions: DataFrame, positions: DataFrame,
                       field_size: int = FIELD_SIZE, min_races: int = 3) -> DataFrame:
    """Per (year, driver) with at least ``min_races`` main-race results:
    count, mean, best, worst, population std, points finishes, podiums,
    wins and quality = (field_size + 1 - mean) / (1 + std)."""
    res = main_race_results(sessions, positions)
    p = F.col("position")
    agg = res.groupBy("year", D).agg(
        F.count(p).alias("races"), F.avg(p).alias("avg_position"),
        F.min(p).alias("best_position"), F.max(p).alias("worst_position"),
        F.stddev_pop(p).alias("position_std"),
        F.count_if(p <= 10).alias("points_finishes"), F.count_if(p <= 3).alias("podiums"),
        F.count_if(p == 1).alias("wins"))
    agg = agg.where(F.col("races") >= min_races)
    return agg.withColumn(
        "quality_consistency",
        (F.lit(field_size + 1) - F.col("avg_position")) / (F.lit(1.0) + F.col("position_std")))


def venue_race_results(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """Per (circuit, year): the earliest session named exactly 'Race' (then
    the smaller key), with each driver's latest non-null position in it."""
    first = (sessions.where(F.col("session_name") == "Race")
             .groupBy("circuit_key", "year")
             .agg(F.min(F.struct("date_start", S)).getField(S).alias(S)))
    fp = final_positions(positions.join(first.select(S), S, "left_semi"))
    return (fp.where(F.col("final_position").isNotNull()).join(first, S)
            .select("circuit_key", "year", D, F.col("final_position").alias("position")))


def circuit_history(sessions: DataFrame, positions: DataFrame, target_year: int = 2025) -> DataFrame:
    """Per (circuit, driver): mean, best and count of venue-race results in
    the years before ``target_year``."""
    res = venue_race_results(sessions, positions).where(F.col("year") < target_year)
    return res.groupBy("circuit_key", D).agg(
        F.avg("position").alias("venue_avg_position"),
        F.min("position").alias("venue_best_position"),
        F.count(F.lit(1)).alias("venue_races"))


def season_fallback(sessions: DataFrame, laps: DataFrame, positions: DataFrame,
                    mode: str = "all_laps", min_laps: int = 10) -> DataFrame:
    """Stand-in season form for years whose main races have no position at
    all: drivers with at least ``min_laps`` laps in (0, 200) that year (in
    mode 'race_laps' only laps of main races) get fixed middling figures."""
    if mode not in ("all_laps", "race_laps"):
        raise ValueError(f"unknown mode {mode!r}")
    with_results = main_race_results(sessions, positions).select("year").distinct()
    years = sessions.select("year").distinct().join(with_results, "year", "left_anti")
    scope = sessions.join(years, "year", "left_semi")
    if mode == "race_laps":
        scope = scope.where(icontains("session_name", "race"))
    counted = (valid_laps(laps).join(scope.select(S, "year"), S)
               .groupBy("year", D).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_laps))
    quality = 0.5 if mode == "all_laps" else 3.0
    return counted.select(
        "year", D, F.lit(0).cast("long").alias("races"),
        F.lit(10.0).alias("avg_position"), F.lit(10).alias("best_position"),
        F.lit(10).alias("worst_position"), F.lit(3.0).alias("position_std"),
        F.lit(0).cast("long").alias("points_finishes"), F.lit(0).cast("long").alias("podiums"),
        F.lit(0).cast("long").alias("wins"), F.lit(quality).alias("quality_consistency"))


_MAIN_RESULTS = """
main_results AS (
  SELECT p.session_key, p.driver_number, s.year,
         arg_max(p.position, epoch_us(p.date) * 1000 + p.position) AS position
  FROM positions p JOIN sessions s ON s.session_key = p.session_key
  WHERE lower(s.session_name) LIKE '%race%' AND p.position IS NOT NULL
  GROUP BY p.session_key, p.driver_number, s.year)"""

SEASON_PERFORMANCE_SQL = f"""
WITH {_MAIN_RESULTS.strip()}
SELECT year, driver_number, count(*) AS races, avg(position) AS avg_position,
       min(position) AS best_position, max(position) AS worst_position,
       stddev_pop(position) AS position_std,
       count(*) FILTER (WHERE position <= 10) AS points_finishes,
       count(*) FILTER (WHERE position <= 3) AS podiums,
       count(*) FILTER (WHERE position = 1) AS wins,
       (21 - avg(position)) / (1 + stddev_pop(position)) AS quality_consistency
FROM main_results GROUP BY year, driver_number HAVING count(*) >= 3
"""

CIRCUIT_HISTORY_SQL = """
WITH vr AS (
  SELECT circuit_key, year, arg_min(session_key, (date_start, session_key)) AS session_key
  FROM sessions WHERE session_name = 'Race' GROUP BY circuit_key, year),
res AS (
  SELECT v.circuit_key, p.driver_number,
         arg_max(p.position, epoch_us(p.date) * 1000 + p.position) AS position
  FROM positions p JOIN vr v ON v.session_key = p.session_key
  WHERE p.position IS NOT NULL AND v.year < 2025
  GROUP BY v.circuit_key, v.year, p.driver_number)
SELECT circuit_key, driver_number, avg(position) AS venue_avg_position,
       min(position) AS venue_best_position, count(*) AS venue_races
FROM res GROUP BY circuit_key, driver_number
"""
