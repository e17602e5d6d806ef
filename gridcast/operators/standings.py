"""What is known of drivers and teams before each race: championship standing and
reliability.

Both sum up earlier races with a window that ends just before the race's start, over
one row per race and driver. Races that start together never see each other, and no
race is joined with all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import micros, points_for
from gridcast.operators.features import race_final_positions
from gridcast.operators.results import race_entrants, race_sessions

S, D = "session_key", "driver_number"
# A driver who covered less than this share of the longest distance did not finish.
FINISHED_SHARE = 0.9


def team_key(name: str | Column = "team_name") -> Column:
    """A team's name without outer spaces and case; a blank one is no team."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def session_teams(drivers: DataFrame) -> DataFrame:
    """(session, driver, team): each driver's team in each session that has one."""
    return drivers.groupBy(S, D).agg(F.max(team_key()).alias("team")).where(F.col("team").isNotNull())


def _before(rows: DataFrame, events: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Session and driver of each of ``rows`` with sums of the columns ``names`` over the
    ``events`` that share its ``keys`` and came strictly earlier; 0 without any."""
    nobody = F.lit(None).cast(f"struct<{S}:bigint,{D}:bigint>").alias("entrant")
    both = rows.select(F.struct(S, D).alias("entrant"), "t", *keys, *[F.lit(0).cast("long").alias(n) for n in names]).unionByName(
        events.select(nobody, "t", *keys, *names))
    frame = Window.partitionBy(*keys).orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    sums = both.select("entrant", *[F.coalesce(F.sum(n).over(frame), F.lit(0)).alias(n) for n in names])
    return sums.where(F.col("entrant").isNotNull()).select("entrant.*", *names)


def _entrants(sessions: DataFrame, drivers: DataFrame, positions: DataFrame) -> DataFrame:
    """Entrants of every race with its start, year and the driver's team there."""
    races = race_sessions(sessions).select(S, "year", micros("date_start").alias("t"))
    return race_entrants(sessions, drivers, positions).select(S, D).join(races, S).join(session_teams(drivers), [S, D], "left")


def pre_race_standings(sessions: DataFrame, drivers: DataFrame, positions: DataFrame) -> DataFrame:
    """The championship as each race's field saw it before the start.

    Points of a season's earlier races and sprints, for the driver wherever they then
    drove, and for the team whoever then drove for it. Places count within the field
    of the race, and equal points share one. Drivers without a team have no place there.
    """
    races = race_sessions(sessions).select(S, "year", micros("date_start").alias("t"))
    scored = (race_final_positions(sessions, positions).select(S, D, points_for("final_position").cast("long").alias("points"))
              .where(F.col("points") > 0).join(races, S).join(session_teams(drivers), [S, D], "left"))
    field = _entrants(sessions, drivers, positions)
    own = _before(field, scored, ["year", D], ["points"]).withColumnRenamed("points", "points_before_race")
    has_team = F.col("team").isNotNull()
    team = _before(field.where(has_team), scored.where(has_team), ["year", "team"], ["points"])
    joined = (field.select(S, D, "team").join(own, [S, D])
              .join(team.withColumnRenamed("points", "team_points_before_race"), [S, D], "left"))
    by_team = joined.where(has_team).groupBy(S, "team").agg(
        F.max("team_points_before_race").alias("team_points"))
    places = by_team.select(S, "team", F.rank().over(Window.partitionBy(S).orderBy(F.desc("team_points")))
                            .alias("constructor_position"))
    return joined.join(places, [S, "team"], "left").select(
        S, D, "points_before_race",
        F.rank().over(Window.partitionBy(S).orderBy(F.desc("points_before_race"))).alias("championship_position"),
        "team_points_before_race", "constructor_position")


def reliability_history(sessions: DataFrame, drivers: DataFrame, laps: DataFrame, positions: DataFrame,
                        finished_share: float = FINISHED_SHARE) -> DataFrame:
    """How often each race entrant, and whoever drove for their present team, failed
    to finish earlier races of any season.

    A start is a driver with laps in a race. It is a retirement if the driver's last lap
    comes before ``finished_share`` of the longest distance of that race. Shares are
    null without earlier starts, the team's columns also without a team.
    """
    races = race_sessions(sessions).select(S, micros("date_start").alias("t"))
    distance = laps.join(races.select(S), S, "left_semi").groupBy(S, D).agg(F.max("lap_number").alias("distance"))
    longest = F.max("distance").over(Window.partitionBy(S))
    starts = distance.select(
        S, D, F.lit(1).cast("long").alias("starts"), (F.col("distance") < F.lit(finished_share) * longest).cast("long").alias("retired"),
    ).join(races, S).join(session_teams(drivers), [S, D], "left")
    field, has_team = _entrants(sessions, drivers, positions), F.col("team").isNotNull()
    own = _before(field, starts, [D], ["starts", "retired"])
    team = _before(field.where(has_team), starts.where(has_team), ["team"], ["starts", "retired"]).select(
        S, D, F.col("starts").alias("team_starts"), F.col("retired").alias("team_retired"))
    return own.join(team, [S, D], "left").select(
        S, D, "starts", F.when(F.col("starts") > 0, F.col("retired") / F.col("starts")).alias("dnf_rate"), "team_starts",
        F.when(F.col("team_starts") > 0, 1 - F.col("team_retired") / F.col("team_starts")).alias("team_reliability"))


# Entrants with their start and team, shared by the formulations below, which join
# each race with all earlier ones.
_FIELD = """
race AS (SELECT session_key, year, date_start FROM sessions WHERE session_type = 'Race'),
team AS (SELECT DISTINCT session_key, driver_number, upper(trim(team_name)) AS team FROM drivers WHERE trim(team_name) <> ''),
roster AS (SELECT DISTINCT session_key, driver_number FROM drivers WHERE session_key IN (SELECT session_key FROM race)),
field AS (
  SELECT e.*, r.year, r.date_start, t.team
  FROM (FROM roster UNION SELECT session_key, driver_number FROM positions
        WHERE session_key IN (SELECT session_key FROM race) AND session_key NOT IN (SELECT session_key FROM roster)) e
  JOIN race r USING (session_key) LEFT JOIN team t USING (session_key, driver_number))"""

PRE_RACE_STANDINGS_SQL = f"""
WITH {_FIELD.strip()},
last AS (SELECT session_key, driver_number, arg_max(position, (date, position)) AS p FROM positions
         WHERE position IS NOT NULL GROUP BY ALL),
pts AS (SELECT l.session_key, l.driver_number, r.year, r.date_start, t.team,
               coalesce([25, 18, 15, 12, 10, 8, 6, 4, 2, 1][l.p], 0) AS points
        FROM last l JOIN race r USING (session_key) LEFT JOIN team t USING (session_key, driver_number)),
s AS (SELECT f.*,
        (SELECT coalesce(sum(points), 0) FROM pts p WHERE p.driver_number = f.driver_number AND p.year = f.year
           AND p.date_start < f.date_start) AS own,
        CASE WHEN f.team IS NOT NULL THEN
          (SELECT coalesce(sum(points), 0) FROM pts p WHERE p.team = f.team AND p.year = f.year
             AND p.date_start < f.date_start) END AS teams
      FROM field f)
SELECT session_key, driver_number, CAST(own AS BIGINT) AS points_before_race,
  CAST(1 + (SELECT count(*) FROM s b WHERE b.session_key = s.session_key AND b.own > s.own) AS INTEGER) AS championship_position,
  CAST(teams AS BIGINT) AS team_points_before_race,
  CASE WHEN team IS NOT NULL THEN CAST(1 + (SELECT count(DISTINCT b.team) FROM s b WHERE b.session_key = s.session_key
    AND b.teams > s.teams) AS INTEGER) END AS constructor_position
FROM s
"""

RELIABILITY_HISTORY_SQL = f"""
WITH {_FIELD.strip()},
dist AS (SELECT session_key, driver_number, max(lap_number) AS d FROM laps GROUP BY ALL),
start AS (SELECT a.driver_number, r.date_start, t.team, a.d < 0.9 * (SELECT max(d) FROM dist b WHERE b.session_key = a.session_key) AS out
          FROM dist a JOIN race r USING (session_key) LEFT JOIN team t USING (session_key, driver_number)),
own AS (SELECT f.session_key, f.driver_number, count(s.out) AS starts, avg(CAST(s.out AS INTEGER)) AS dnf_rate
        FROM field f LEFT JOIN start s ON s.driver_number = f.driver_number AND s.date_start < f.date_start GROUP BY ALL),
crew AS (SELECT f.session_key, f.driver_number, count(s.out) AS team_starts, 1 - avg(CAST(s.out AS INTEGER)) AS team_reliability
         FROM field f LEFT JOIN start s ON s.team = f.team AND s.date_start < f.date_start WHERE f.team IS NOT NULL GROUP BY ALL)
SELECT o.*, c.team_starts, c.team_reliability FROM own o LEFT JOIN crew c USING (session_key, driver_number)
"""
