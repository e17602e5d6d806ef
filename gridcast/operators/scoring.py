"""Hand-weighted forecasts: a blend of grid slot, best lap, season mean and
season quality, normalised within each meeting (lower is better in every
part) and ranked.

The field-size constants of the blend (19 and 20 for a field of 20) come
from ``field_size``. Normalisation uses min and max over each meeting's
scored drivers, a grouped aggregate joined back on meeting_key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.clean import valid_laps
from gridcast.operators.evaluate import race_accuracy
from gridcast.operators.features import qualifying_rank
from gridcast.operators.results import attach_drivers, final_positions
from gridcast.operators.season import season_performance, venue_race_results
from gridcast.operators.sessions import MAIN_RACE_SESSION_SQL, main_race_session

S, D, M = "session_key", "driver_number", "meeting_key"
# Cars in a field; the normalising constants 19 (= field - 1) and the grid
# slot of a driver without one come from it.
FIELD_SIZE = 20
# Blend weights of the four components, in the order grid, best lap, season
# mean, season quality: with weekend laps, and from history alone.
WEEKEND_WEIGHTS = (0.35, 0.25, 0.20, 0.20)
HISTORY_WEIGHTS = (0.30, 0.15, 0.30, 0.25)
# Season mean and quality of a driver without season form.
DEFAULT_SEASON_MEAN = 15.0
DEFAULT_QUALITY = 0.0


def meeting_years(sessions: DataFrame) -> DataFrame:
    """meeting_key, year, circuit_key and first start of each meeting."""
    return sessions.groupBy(M).agg(F.min("year").alias("year"),
                                   F.min("circuit_key").alias("circuit_key"),
                                   F.min("date_start").alias("meeting_start"))


def qualifying_session(sessions: DataFrame) -> DataFrame:
    """Each meeting's session named 'Qualifying' (earliest, then smaller key)."""
    return (sessions.where(F.col("session_name") == "Qualifying").groupBy(M)
            .agg(F.min(F.struct("date_start", S)).getField(S).alias("qualifying_key")))


def best_valid_laps(sessions: DataFrame, laps: DataFrame) -> DataFrame:
    """Per (meeting, driver): the best lap in (0, 200) in one of the meeting's sessions.
    A lap belongs to its session's meeting, whatever its own row says."""
    best = valid_laps(laps).groupBy(S, D).agg(F.min("lap_duration").alias("lap_duration"))
    return best.join(sessions.select(S, M), S).groupBy(M, D).agg(F.min("lap_duration").alias("best_lap"))


def rank_by_score(df: DataFrame, part: str = M, score: str = "score") -> Column:
    """predicted_rank 1..n per ``part`` by the score rounded to 9 places,
    null scores last, ties by driver."""
    w = Window.partitionBy(part).orderBy(F.round(F.col(score), 9).asc_nulls_last(), D)
    return F.row_number().over(w)


def normalise(df: DataFrame, field_size: int = FIELD_SIZE) -> DataFrame:
    """Add norm_quali, norm_lap, norm_avg_pos and norm_quality within each
    meeting; needs grid, best_lap, season_mean and quality."""
    span = field_size - 1
    stats = df.groupBy(M).agg(F.min("best_lap").alias("_lo"), F.max("best_lap").alias("_hi"),
                              F.max("quality").alias("_qmax"))
    out = df.join(stats, M)
    return out.withColumns({
        "norm_quali": (F.col("grid") - 1) / F.lit(float(span)),
        "norm_lap": F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
        .otherwise((F.col("best_lap") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))),
        "norm_avg_pos": (F.col("season_mean") - 1) / F.lit(float(span)),
        "norm_quality": F.when(F.col("_qmax") <= 0, F.lit(0.5))
        .otherwise(F.lit(1.0) - F.col("quality") / F.col("_qmax")),
    }).drop("_lo", "_hi", "_qmax")


def blend(weights: tuple[float, float, float, float]) -> Column:
    a, b, c, d = weights
    return (F.lit(a) * F.col("norm_quali") + F.lit(b) * F.col("norm_lap")
            + F.lit(c) * F.col("norm_avg_pos") + F.lit(d) * F.col("norm_quality"))


def weekend_inputs(sessions: DataFrame, laps: DataFrame, positions: DataFrame,
                   field_size: int = FIELD_SIZE) -> DataFrame:
    """Per (meeting, scored driver): grid (last row of the meeting's
    qualifying, field_size without one), best lap, season mean and quality
    (defaults 15 and 0 without season form)."""
    mt = meeting_years(sessions)
    scored = best_valid_laps(sessions, laps)
    q = qualifying_session(sessions)
    qpos = (final_positions(positions.join(q.select(F.col("qualifying_key").alias(S)), S,
                                           "left_semi"))
            .select(F.col(S).alias("qualifying_key"), D, "last_position"))
    grid = q.join(qpos, "qualifying_key").select(M, D, F.lit(True).alias("_has"),
                                                 "last_position")
    season = season_performance(sessions, positions, field_size).select(
        "year", D, F.col("avg_position").alias("season_mean"),
        F.col("quality_consistency").alias("quality"))
    out = (scored.join(mt.select(M, "year"), M, "left")
           .join(grid, [M, D], "left")
           .join(season, ["year", D], "left"))
    return out.select(
        M, D,
        F.when(F.col("_has"), F.col("last_position")).otherwise(F.lit(field_size))
        .cast("int").alias("grid"),
        "best_lap",
        F.coalesce("season_mean", F.lit(DEFAULT_SEASON_MEAN)).alias("season_mean"),
        F.coalesce("quality", F.lit(DEFAULT_QUALITY)).alias("quality"))


def score_components(sessions: DataFrame, laps: DataFrame, positions: DataFrame,
                     field_size: int = FIELD_SIZE) -> DataFrame:
    """The four normalised parts of the weekend score per meeting and driver."""
    norm = normalise(weekend_inputs(sessions, laps, positions, field_size), field_size)
    return norm.select(M, D, "norm_quali", "norm_lap", "norm_avg_pos", "norm_quality")


def weekend_score(sessions: DataFrame, laps: DataFrame, positions: DataFrame,
                  drivers: DataFrame, field_size: int = FIELD_SIZE,
                  weights: tuple[float, float, float, float] = WEEKEND_WEIGHTS) -> DataFrame:
    """Hand-weighted forecast for every meeting, ranked, with names."""
    norm = normalise(weekend_inputs(sessions, laps, positions, field_size), field_size)
    scored = norm.withColumn("score", blend(weights))
    ranked = scored.withColumn("predicted_rank", rank_by_score(scored))
    names = attach_drivers(positions, drivers, sessions).select(D, "full_name", "team_name")
    return ranked.join(names, D, "left").select(
        M, D, "grid", "best_lap", "season_mean", "quality", "score", "predicted_rank",
        "full_name", "team_name")


def weekend_score_accuracy(sessions: DataFrame, laps: DataFrame, positions: DataFrame,
                           drivers: DataFrame) -> DataFrame:
    """How well the weekend score ranked the main race that followed: each
    scored driver's predicted rank against their final position in the
    meeting's main race, evaluated per race (rows, MAE of ranks, top-3,
    winner and podium figures) with a final row of means."""
    score = weekend_score(sessions, laps, positions, drivers).where(F.col("score").isNotNull())
    race = main_race_session(sessions)
    finals = final_positions(positions.join(race.select(S), S, "left_semi")).where(
        F.col("final_position").isNotNull())
    pred = (score.join(race, M).join(finals, [S, D])
            .select(S, D, F.col("final_position").cast("double").alias("actual"),
                    F.col("predicted_rank").cast("double").alias("predicted")))
    return race_accuracy(pred)


def estimated_grid(sessions: DataFrame, positions: DataFrame,
                   season: DataFrame | None = None) -> DataFrame:
    """Per (meeting, driver with season form that year): w = min(0.4, 0.2 n)
    over n earlier venue races, grid = floor((1 - w) season mean + w venue
    mean), rounded to 9 places before the floor."""
    if season is None:
        season = season_performance(sessions, positions)
    mt = meeting_years(sessions)
    pairs = mt.join(season.select("year", D, F.col("avg_position").alias("season_mean")), "year")
    venue = venue_race_results(sessions, positions).select(
        "circuit_key", F.col("year").alias("venue_year"), D, "position")
    hist = (pairs.select(M, D, "circuit_key", "year")
            .join(venue, ["circuit_key", D])
            .where(F.col("venue_year") < F.col("year"))
            .groupBy(M, D).agg(F.count(F.lit(1)).alias("n"), F.avg("position").alias("venue_mean")))
    out = pairs.join(hist, [M, D], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = F.least(F.lit(0.4), F.lit(0.2) * F.col("n"))
    blended = F.when(F.col("n") > 0, (F.lit(1.0) - w) * F.col("season_mean")
                     + w * F.col("venue_mean")).otherwise(F.col("season_mean"))
    return out.select(M, D, w.cast("double").alias("w"),
                      F.floor(F.round(blended, 9)).cast("int").alias("estimated_grid"))


def adaptive_score(sessions: DataFrame, laps: DataFrame, positions: DataFrame,
                   season: DataFrame, field_size: int = FIELD_SIZE) -> DataFrame:
    """Weekend forecast that switches on whether the meeting has laps.

    ``season`` is the season form to use (season_performance, completed by
    season_fallback for years without race positions); its drivers of the
    meeting's year are the candidates. With laps ('weekend'): grid from
    qualifying_rank on the meeting's 'Qualifying' session (field_size if
    absent, 10 for all without that session), drivers without a valid lap
    dropped, weekend weights. Without laps ('history'): grid from
    estimated_grid, norm_lap = norm_avg_pos, history weights.
    """
    mt = meeting_years(sessions)
    has_laps = laps.select(M).distinct().withColumn("_laps", F.lit(True))
    form = season.select("year", D, F.col("avg_position").alias("season_mean"),
                         F.col("quality_consistency").alias("quality"))
    cand = (mt.join(has_laps, M, "left")
            .withColumn("branch", F.when(F.col("_laps"), "weekend").otherwise("history"))
            .join(form, "year"))

    # Weekend branch.
    q = qualifying_session(sessions)
    qr = qualifying_rank(sessions, laps).select(F.col(S).alias("qualifying_key"), D,
                                                "qualifying_position")
    wk = (cand.where(F.col("branch") == "weekend")
          .join(best_valid_laps(sessions, laps), [M, D])
          .join(q, M, "left")
          .join(qr, ["qualifying_key", D], "left"))
    wk = wk.withColumn("grid", F.when(F.col("qualifying_key").isNull(), F.lit(10))
                       .otherwise(F.coalesce("qualifying_position", F.lit(field_size)))
                       .cast("int"))
    wk = normalise(wk.select(M, D, "branch", "grid", "best_lap", "season_mean", "quality"),
                   field_size).withColumn("score", blend(WEEKEND_WEIGHTS))

    # History branch.
    eg = estimated_grid(sessions, positions, season)
    hs = (cand.where(F.col("branch") == "history").join(eg, [M, D], "left")
          .withColumn("grid", F.col("estimated_grid"))
          .withColumn("best_lap", F.lit(None).cast("double")))
    hs = normalise(hs.select(M, D, "branch", "grid", "best_lap", "season_mean", "quality"),
                   field_size).withColumn("norm_lap", F.col("norm_avg_pos"))
    hs = hs.withColumn("score", blend(HISTORY_WEIGHTS))

    cols = [M, D, "branch", "grid", "score"]
    both = wk.select(*cols).unionByName(hs.select(*cols))
    return both.withColumn("predicted_rank", rank_by_score(both))


def rank_field(scored: DataFrame, part: str = S) -> DataFrame:
    """predicted_rank 1..n per ``part`` by ascending score, null scores last,
    ties by driver."""
    w = Window.partitionBy(part).orderBy(F.col("score").asc_nulls_last(), D)
    return scored.withColumn("predicted_rank", F.row_number().over(w))


def podium_confidence(scored: DataFrame, part: str = S) -> DataFrame:
    """For ranks 1-3 among non-null scores: 1 for the first, else
    1 / (1 + |score - score one place ahead|). Not a probability."""
    ranked = rank_field(scored.where(F.col("score").isNotNull()), part)
    top = ranked.where(F.col("predicted_rank") <= 3)
    w = Window.partitionBy(part).orderBy("predicted_rank")
    gap = F.abs(F.col("score") - F.lag("score").over(w))
    return top.select(part, "predicted_rank", D, "score",
                      F.when(F.col("predicted_rank") == 1, F.lit(1.0))
                      .otherwise(F.lit(1.0) / (F.lit(1.0) + gap)).alias("confidence"))


# Shared inputs of the weekend score: best valid lap, grid from the
# meeting's 'Qualifying' session, season form.
_WEEKEND_CTES = """
mt AS (SELECT meeting_key, min(year) AS year FROM sessions GROUP BY meeting_key),
scored AS (SELECT s.meeting_key, l.driver_number, min(l.lap_duration) AS best_lap
           FROM laps l JOIN sessions s ON s.session_key = l.session_key
           WHERE lap_duration > 0 AND lap_duration < 200 GROUP BY ALL),
q AS (SELECT meeting_key, arg_min(session_key, (date_start, session_key)) AS qk
      FROM sessions WHERE session_name = 'Qualifying' GROUP BY meeting_key),
qlast AS (
  SELECT session_key, driver_number, position,
         row_number() OVER (PARTITION BY session_key, driver_number
                            ORDER BY date DESC, position DESC NULLS LAST) AS rn
  FROM positions WHERE session_key IN (SELECT qk FROM q)),
grid AS (SELECT q.meeting_key, l.driver_number, l.position
         FROM q JOIN qlast l ON l.session_key = q.qk AND l.rn = 1),
main_results AS (
  SELECT p.session_key, p.driver_number, s.year,
         arg_max(p.position, epoch_us(p.date) * 1000 + p.position) AS position
  FROM positions p JOIN sessions s ON s.session_key = p.session_key
  WHERE lower(s.session_name) LIKE '%race%' AND p.position IS NOT NULL
  GROUP BY ALL),
season AS (
  SELECT year, driver_number, avg(position) AS season_mean,
         (21 - avg(position)) / (1 + stddev_pop(position)) AS quality
  FROM main_results GROUP BY ALL HAVING count(*) >= 3),
inp AS (
  SELECT s.meeting_key, s.driver_number,
         CAST(CASE WHEN g.driver_number IS NULL THEN 20 ELSE g.position END AS INTEGER) AS grid,
         s.best_lap, coalesce(se.season_mean, 15.0) AS season_mean,
         coalesce(se.quality, 0.0) AS quality
  FROM scored s LEFT JOIN mt ON mt.meeting_key = s.meeting_key
  LEFT JOIN grid g ON g.meeting_key = s.meeting_key AND g.driver_number = s.driver_number
  LEFT JOIN season se ON se.year = mt.year AND se.driver_number = s.driver_number),
comp AS (
  SELECT *, (grid - 1) / 19.0 AS norm_quali,
    CASE WHEN max(best_lap) OVER m = min(best_lap) OVER m THEN 0.0
         ELSE (best_lap - min(best_lap) OVER m) / (max(best_lap) OVER m - min(best_lap) OVER m) END
      AS norm_lap,
    (season_mean - 1) / 19.0 AS norm_avg_pos,
    CASE WHEN max(quality) OVER m <= 0 THEN 0.5 ELSE 1 - quality / max(quality) OVER m END
      AS norm_quality
  FROM inp WINDOW m AS (PARTITION BY meeting_key))"""

SCORE_COMPONENTS_SQL = f"""
WITH {_WEEKEND_CTES.strip()}
SELECT meeting_key, driver_number, norm_quali, norm_lap, norm_avg_pos, norm_quality FROM comp
"""

WEEKEND_SCORE_SQL = f"""
WITH {_WEEKEND_CTES.strip()},
sc AS (SELECT *, 0.35 * norm_quali + 0.25 * norm_lap + 0.20 * norm_avg_pos
                 + 0.20 * norm_quality AS score FROM comp),
names AS (
  SELECT driver_number, full_name, team_name FROM (
    SELECT d.driver_number, d.full_name, d.team_name,
           row_number() OVER (PARTITION BY d.driver_number
                              ORDER BY s.date_start, d.session_key) AS rn
    FROM drivers d JOIN sessions s ON s.session_key = d.session_key
    WHERE d.driver_number IN (SELECT driver_number FROM positions))
  WHERE rn = 1)
SELECT sc.meeting_key, sc.driver_number, sc.grid, sc.best_lap, sc.season_mean, sc.quality,
       sc.score,
       CAST(row_number() OVER (PARTITION BY sc.meeting_key
            ORDER BY round(sc.score, 9) ASC NULLS LAST, sc.driver_number) AS INTEGER)
         AS predicted_rank,
       n.full_name, n.team_name
FROM sc LEFT JOIN names n ON n.driver_number = sc.driver_number
"""

ESTIMATED_GRID_SQL = """
WITH mt AS (SELECT meeting_key, min(year) AS year, min(circuit_key) AS circuit_key
            FROM sessions GROUP BY meeting_key),
main_results AS (
  SELECT p.session_key, p.driver_number, s.year,
         arg_max(p.position, epoch_us(p.date) * 1000 + p.position) AS position
  FROM positions p JOIN sessions s ON s.session_key = p.session_key
  WHERE lower(s.session_name) LIKE '%race%' AND p.position IS NOT NULL
  GROUP BY ALL),
season AS (SELECT year, driver_number, avg(position) AS season_mean
           FROM main_results GROUP BY ALL HAVING count(*) >= 3),
vr AS (SELECT circuit_key, year, arg_min(session_key, (date_start, session_key)) AS session_key
       FROM sessions WHERE session_name = 'Race' GROUP BY ALL),
vres AS (
  SELECT v.circuit_key, v.year, p.driver_number,
         arg_max(p.position, epoch_us(p.date) * 1000 + p.position) AS position
  FROM positions p JOIN vr v ON v.session_key = p.session_key
  WHERE p.position IS NOT NULL GROUP BY ALL),
pairs AS (SELECT mt.meeting_key, mt.circuit_key, mt.year, se.driver_number, se.season_mean
          FROM mt JOIN season se ON se.year = mt.year),
h AS (SELECT pr.meeting_key, pr.driver_number, count(v.position) AS n, avg(v.position) AS vm
      FROM pairs pr LEFT JOIN vres v ON v.circuit_key = pr.circuit_key
        AND v.driver_number = pr.driver_number AND v.year < pr.year
      GROUP BY ALL)
SELECT pr.meeting_key, pr.driver_number, least(CAST(0.4 AS DOUBLE), CAST(0.2 AS DOUBLE) * h.n) AS w,
       CAST(floor(round(CASE WHEN h.n > 0
         THEN (1 - least(CAST(0.4 AS DOUBLE), CAST(0.2 AS DOUBLE) * h.n)) * pr.season_mean + least(CAST(0.4 AS DOUBLE), CAST(0.2 AS DOUBLE) * h.n) * h.vm
         ELSE pr.season_mean END, 9)) AS INTEGER) AS estimated_grid
FROM pairs pr JOIN h ON h.meeting_key = pr.meeting_key AND h.driver_number = pr.driver_number
"""

_ENTRANT_PACE = """
races AS (SELECT session_key FROM sessions WHERE session_type = 'Race'),
roster AS (SELECT DISTINCT session_key, driver_number FROM drivers
           WHERE session_key IN (SELECT session_key FROM races)),
entrants AS (
  SELECT session_key, driver_number FROM roster
  UNION
  SELECT DISTINCT session_key, driver_number FROM positions
  WHERE session_key IN (SELECT session_key FROM races)
    AND session_key NOT IN (SELECT session_key FROM roster)),
pace AS (SELECT session_key, driver_number, avg(lap_duration) AS score FROM laps
         WHERE is_pit_out_lap = false AND lap_duration IS NOT NULL AND lap_duration < 120
         GROUP BY ALL),
scored AS (SELECT e.session_key, e.driver_number, p.score FROM entrants e
           LEFT JOIN pace p ON p.session_key = e.session_key AND p.driver_number = e.driver_number)"""

RANK_FIELD_SQL = f"""
WITH {_ENTRANT_PACE.strip()}
SELECT session_key, driver_number, score,
       CAST(row_number() OVER (PARTITION BY session_key ORDER BY score ASC NULLS LAST,
                               driver_number) AS INTEGER) AS predicted_rank
FROM scored
"""

PODIUM_CONFIDENCE_SQL = f"""
WITH {_ENTRANT_PACE.strip()},
r AS (SELECT session_key, driver_number, score,
             row_number() OVER (PARTITION BY session_key ORDER BY score, driver_number) AS rk
      FROM scored WHERE score IS NOT NULL)
SELECT a.session_key, CAST(a.rk AS INTEGER) AS predicted_rank, a.driver_number, a.score,
       CASE WHEN a.rk = 1 THEN 1.0 ELSE 1.0 / (1.0 + abs(a.score - b.score)) END AS confidence
FROM r a LEFT JOIN r b ON b.session_key = a.session_key AND b.rk = a.rk - 1
WHERE a.rk <= 3
"""


WEEKEND_SCORE_ACCURACY_SQL = f"""
WITH ws AS ({WEEKEND_SCORE_SQL}),
mr AS ({MAIN_RACE_SESSION_SQL}),
fin AS (SELECT session_key, driver_number,
               arg_max(position, epoch_us(date) * 1000 + position) AS actual
        FROM positions WHERE position IS NOT NULL
          AND session_key IN (SELECT session_key FROM mr) GROUP BY ALL),
pred AS (SELECT mr.session_key, ws.driver_number, CAST(f.actual AS DOUBLE) AS actual,
                CAST(ws.predicted_rank AS DOUBLE) AS predicted
         FROM ws JOIN mr USING (meeting_key)
         JOIN fin f ON f.session_key = mr.session_key AND f.driver_number = ws.driver_number
         WHERE ws.score IS NOT NULL),
rk AS (SELECT session_key, driver_number, actual, predicted,
              row_number() OVER (PARTITION BY session_key ORDER BY actual, driver_number) AS ra,
              row_number() OVER (PARTITION BY session_key ORDER BY predicted, driver_number) AS rp
       FROM pred),
per AS (SELECT session_key, count(*) AS rows, avg(abs(actual - predicted)) AS mae,
               count(*) FILTER (WHERE ra <= 3 AND rp <= 3) / 3.0 AS top3_accuracy,
               CASE WHEN count(*) FILTER (WHERE ra = 1 AND rp = 1) > 0 THEN 1.0 ELSE 0.0 END
                 AS winner_accuracy,
               CAST(count(*) FILTER (WHERE ra <= 3 AND rp <= 3) AS DOUBLE) / least(3, count(*))
                 AS podium_precision
        FROM rk GROUP BY session_key)
SELECT * FROM per
UNION ALL
SELECT NULL, CAST(sum(rows) AS BIGINT), avg(mae), avg(top3_accuracy), avg(winner_accuracy),
       avg(podium_precision) FROM per
"""
