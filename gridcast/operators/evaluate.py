"""Forecast evaluation over any table of (session_key, driver_number,
actual, predicted).

Every metric is a grouped aggregate per race, or one global aggregate; the
top-k sets come from a ``row_number`` filter, which Spark plans as a
per-partition group limit before the shuffle. A race's mean appears as a
final row whose session_key is null.

``grid_baseline`` is the forecast "finish where you qualified": predicted
is the driver's rank in the qualifying session that sets the race's grid.
It is a useful yardstick for any model and a prediction table with no
training behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.quantiles import exact_quantiles
from gridcast.operators.features import qualifying_rank
from gridcast.operators.results import final_positions, race_entrants, race_sessions
from gridcast.operators.sessions import link_qualifying

S, D = "session_key", "driver_number"


def grid_baseline(sessions: DataFrame, drivers: DataFrame, positions: DataFrame,
                  laps: DataFrame) -> DataFrame:
    """(session, driver, actual, predicted) for race entrants with both a
    final position and a qualifying rank in the linked session."""
    races = race_sessions(sessions).select(S)
    entrants = race_entrants(sessions, drivers, positions).select(S, D)
    actual = final_positions(positions.join(races, S, "left_semi")).select(
        S, D, F.col("final_position").cast("double").alias("actual"))
    quali = (link_qualifying(sessions)
             .join(qualifying_rank(sessions, laps).withColumnRenamed(S, "qualifying_session_key"),
                   "qualifying_session_key")
             .select(S, D, F.col("qualifying_position").cast("double").alias("predicted")))
    return (entrants.join(actual, [S, D]).join(quali, [S, D])
            .where(F.col("actual").isNotNull() & F.col("predicted").isNotNull()))


def regression_metrics(pred: DataFrame, actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """rows, MAE, RMSE and R^2 (1 - SSE/SST; with SST = 0, 1 for a perfect
    fit and otherwise 0)."""
    e = F.col(actual) - F.col(predicted)
    agg = pred.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"),
                   F.avg(e * e).alias("mse"), F.sum(e * e).alias("sse"),
                   (F.var_pop(actual) * F.count(F.lit(1))).alias("sst"))
    sst_zero = F.abs(F.col("sst")) < F.lit(1e-12)
    return agg.select(
        "rows", "mae", F.sqrt("mse").alias("rmse"),
        F.when(F.col("rows") == 0, F.lit(None).cast("double"))
        .when(sst_zero, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"))


def _ranked(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    wa = Window.partitionBy(S).orderBy(F.col(actual), D)
    wp = Window.partitionBy(S).orderBy(F.col(predicted), D)
    return pred.select(S, D, F.row_number().over(wa).alias("ra"),
                       F.row_number().over(wp).alias("rp"))


def _with_mean(per_race: DataFrame) -> DataFrame:
    mean = per_race.agg(F.avg("value").alias("value")).select(
        F.lit(None).cast("long").alias(S), "value")
    return per_race.unionByName(mean)


def top_k_accuracy(pred: DataFrame, k: int = 3, actual: str = "actual",
                   predicted: str = "predicted") -> DataFrame:
    """|actual top k & predicted top k| / k per race, plus the mean row."""
    r = _ranked(pred, actual, predicted)
    per = r.groupBy(S).agg((F.count_if((F.col("ra") <= k) & (F.col("rp") <= k))
                            / F.lit(float(k))).alias("value"))
    return _with_mean(per)


def winner_accuracy(pred: DataFrame, actual: str = "actual",
                    predicted: str = "predicted") -> DataFrame:
    """1 if the lowest predicted row is the lowest actual row, per race, plus
    the mean row."""
    r = _ranked(pred, actual, predicted)
    per = r.groupBy(S).agg(F.max(F.when((F.col("ra") == 1) & (F.col("rp") == 1), 1.0)
                                 .otherwise(0.0)).alias("value"))
    return _with_mean(per)


def podium_precision(pred: DataFrame, actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """|actual top 3 & predicted top 3| / min(3, n) per race, plus the mean row."""
    r = _ranked(pred, actual, predicted)
    per = r.groupBy(S).agg((F.count_if((F.col("ra") <= 3) & (F.col("rp") <= 3))
                            / F.least(F.lit(3), F.count(F.lit(1)))).alias("value"))
    return _with_mean(per)


def compare_predictions(pred: DataFrame, actual: str = "actual",
                        predicted: str = "predicted") -> DataFrame:
    """Per race: rows, MAE and drivers with actual <= 3 and rounded
    (half to even) prediction <= 3."""
    a, p = F.col(actual), F.col(predicted)
    return pred.groupBy(S).agg(
        F.count(F.lit(1)).alias("drivers"), F.avg(F.abs(a - p)).alias("race_mae"),
        F.count_if((a <= 3) & (F.bround(p, 0) <= 3)).alias("podium_hits"))


def prediction_summary(pred: DataFrame, actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """One row: count, mean, sample std, min, exact quartiles and max of the
    predictions; MAE, RMSE, largest absolute error and |error| < 0.5 count."""
    a, p = F.col(actual), F.col(predicted)
    e = a - p
    agg = pred.agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(p).alias("mean"),
        F.stddev_samp(p).alias("std"), F.min(p).alias("min"), F.max(p).alias("max"),
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.max(F.abs(e)).alias("max_error"),
        F.count_if(F.abs(e) < 0.5).alias("correct_predictions"))
    q = exact_quantiles(pred.select(F.lit(1).alias("_g"), p.alias("_p")), ["_g"], "_p",
                        (0.25, 0.5, 0.75))
    # A global aggregate has exactly one row, also when there are no predictions.
    qrow = q.agg(F.max("q0").alias("q25"), F.max("q1").alias("median"),
                 F.max("q2").alias("q75"))
    out = agg.crossJoin(qrow)
    return out.select("predictions", "mean", "std", "min", "q25", "median", "q75", "max",
                      "mae", "rmse", "max_error", F.col("correct_predictions").cast("long"))


_BASELINE = """
races AS (SELECT session_key, meeting_key, session_name, date_start FROM sessions
          WHERE session_type = 'Race'),
roster AS (SELECT DISTINCT session_key, driver_number FROM drivers
           WHERE session_key IN (SELECT session_key FROM races)),
entrants AS (
  SELECT session_key, driver_number FROM roster
  UNION
  SELECT DISTINCT session_key, driver_number FROM positions
  WHERE session_key IN (SELECT session_key FROM races)
    AND session_key NOT IN (SELECT session_key FROM roster)),
fin AS (SELECT session_key, driver_number,
               arg_max(position, epoch_us(date) * 1000 + position) AS actual
        FROM positions WHERE position IS NOT NULL GROUP BY ALL),
lq AS (
  SELECT r.session_key, arg_min(q.session_key, (q.date_start, q.session_key)) AS qk
  FROM races r JOIN sessions q ON q.meeting_key = r.meeting_key
   AND ((r.session_name = 'Race' AND q.session_name = 'Qualifying')
     OR (r.session_name = 'Sprint' AND q.session_name IN ('Sprint Qualifying', 'Sprint Shootout')))
  GROUP BY r.session_key),
qb AS (
  SELECT l.session_key, l.driver_number, min(l.lap_duration) AS best
  FROM laps l JOIN sessions s ON s.session_key = l.session_key
  WHERE s.session_type = 'Qualifying' AND l.is_pit_out_lap = false
    AND l.lap_duration IS NOT NULL AND l.lap_duration < 120
  GROUP BY ALL),
qr AS (SELECT session_key, driver_number,
              row_number() OVER (PARTITION BY session_key ORDER BY best, driver_number) AS qpos
       FROM qb),
pred AS (
  SELECT e.session_key, e.driver_number, CAST(f.actual AS DOUBLE) AS actual,
         CAST(qr.qpos AS DOUBLE) AS predicted
  FROM entrants e JOIN fin f ON f.session_key = e.session_key AND f.driver_number = e.driver_number
  JOIN lq ON lq.session_key = e.session_key
  JOIN qr ON qr.session_key = lq.qk AND qr.driver_number = e.driver_number)"""

REGRESSION_METRICS_SQL = f"""
WITH {_BASELINE.strip()}
SELECT count(*) AS rows, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual) * count(*) = 0
            THEN CASE WHEN sum((actual - predicted) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM pred
"""

_RANKS = """
rk AS (SELECT session_key, driver_number,
              row_number() OVER (PARTITION BY session_key ORDER BY actual, driver_number) AS ra,
              row_number() OVER (PARTITION BY session_key ORDER BY predicted, driver_number) AS rp
       FROM pred)"""

TOP_K_ACCURACY_SQL = f"""
WITH {_BASELINE.strip()}, {_RANKS.strip()},
per AS (SELECT session_key, count(*) FILTER (WHERE ra <= 3 AND rp <= 3) / 3.0 AS value
        FROM rk GROUP BY session_key)
SELECT session_key, value FROM per
UNION ALL SELECT NULL, avg(value) FROM per
"""

WINNER_ACCURACY_SQL = f"""
WITH {_BASELINE.strip()}, {_RANKS.strip()},
per AS (SELECT session_key, CASE WHEN count(*) FILTER (WHERE ra = 1 AND rp = 1) > 0
                                 THEN 1.0 ELSE 0.0 END AS value
        FROM rk GROUP BY session_key)
SELECT session_key, value FROM per
UNION ALL SELECT NULL, avg(value) FROM per
"""

PODIUM_PRECISION_SQL = f"""
WITH {_BASELINE.strip()}, {_RANKS.strip()},
per AS (SELECT session_key, count(*) FILTER (WHERE ra <= 3 AND rp <= 3) / least(3, count(*)) AS value
        FROM rk GROUP BY session_key)
SELECT session_key, CAST(value AS DOUBLE) AS value FROM per
UNION ALL SELECT NULL, avg(value) FROM per
"""

COMPARE_PREDICTIONS_SQL = f"""
WITH {_BASELINE.strip()}
SELECT session_key, count(*) AS drivers, avg(abs(actual - predicted)) AS race_mae,
       count(*) FILTER (WHERE actual <= 3 AND round_even(predicted, 0) <= 3) AS podium_hits
FROM pred GROUP BY session_key
"""

PREDICTION_SUMMARY_SQL = f"""
WITH {_BASELINE.strip()}
SELECT count(*) AS predictions, avg(predicted) AS mean, stddev_samp(predicted) AS std,
       min(predicted) AS min, quantile_cont(predicted, 0.25) AS q25,
       quantile_cont(predicted, 0.5) AS median, quantile_cont(predicted, 0.75) AS q75,
       max(predicted) AS max, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) ^ 2)) AS rmse, max(abs(actual - predicted)) AS max_error,
       count(*) FILTER (WHERE abs(actual - predicted) < 0.5) AS correct_predictions
FROM pred
"""


def race_accuracy(pred: DataFrame, actual: str = "actual",
                  predicted: str = "predicted") -> DataFrame:
    """Per race: rows, MAE, top-3 accuracy, winner accuracy and podium
    precision of one prediction table, plus a final row (session_key null)
    with each figure's mean over races."""
    per = compare_predictions(pred, actual, predicted).select(
        S, F.col("drivers").alias("rows"), F.col("race_mae").alias("mae"))
    for name, fn in (("top3_accuracy", top_k_accuracy), ("winner_accuracy", winner_accuracy),
                     ("podium_precision", podium_precision)):
        per = per.join(fn(pred, actual=actual, predicted=predicted)
                       .where(F.col(S).isNotNull()).withColumnRenamed("value", name), S)
    mean = per.agg(F.lit(None).cast("long").alias(S), F.sum("rows").alias("rows"),
                   *[F.avg(c).alias(c) for c in ("mae", "top3_accuracy", "winner_accuracy",
                                                  "podium_precision")])
    return per.unionByName(mean)
