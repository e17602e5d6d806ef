"""How good forecasts would have been: models tried on races later than those they
learned from, with nothing but what was known before each start."""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators import ml
from gridcast.schemas import LABEL, PRE_RACE_FEATURES
from gridcast.session import materialize

S, D = "session_key", "driver_number"
# What chances are given for: the first so many places.
PLACES = {"win_probability": 1, "podium_probability": 3, "points_probability": 10}
# Spreads of the race result around a forecast that are tried, in places.
SPREADS = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0, 10.0, 20.0, 50.0)
HALVINGS = 60
METRICS = ("mae", "rmse", "r2", "top3_accuracy", "winner_accuracy", "podium_precision")


def in_time_order(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """``rows`` with ``race_number``: 1 for the earliest race among them, and so on. Only
    one row per race passes through the one task that numbers them."""
    races = rows.select(S).distinct().join(sessions.select(S, "date_start"), S)
    number = F.row_number().over(Window.orderBy("date_start", S))
    return rows.join(races.select(S, number.alias("race_number")), S)


def forecast_backtest(feature_rows: DataFrame, sessions: DataFrame, settings: ml.TrainSettings | None = None,
                      folds: int = 5) -> DataFrame:
    """Cross-validation in time order: one row per fold with its sizes, the test rows'
    metrics, and the error of always predicting the training rows' mean.

    The latest races form ``folds`` consecutive test blocks of equal length, the earliest
    first. Each fold prepares and trains anew on all races before its block, so what
    it learns from grows. Fewer races than ``folds + 1`` are an error.

    Folds are trained side by side, as each keeps only part of a cluster busy.
    """
    settings = settings or ml.TrainSettings(features=PRE_RACE_FEATURES)
    rows = materialize(in_time_order(ml.labelled(feature_rows), sessions), "backtest-rows")
    races = rows.agg(F.max("race_number")).first()[0] or 0
    if races <= folds:
        raise ValueError(f"{folds} folds need at least {folds + 1} races with results; there are {races}")
    size = races // (folds + 1)

    def run(fold: int) -> DataFrame:
        known = races - (folds - fold + 1) * size
        train = rows.where(F.col("race_number") <= known)
        test = rows.where((F.col("race_number") > known) & (F.col("race_number") <= known + size))
        bundle = ml.build_bundle(train, settings.resolved_model(), settings.scaler, settings.features)
        n, mean = train.agg(F.count("*"), F.avg(LABEL)).first()
        scored = materialize(ml.score(bundle, test).select(
            S, D, F.col(LABEL).cast("double").alias("actual"), F.col("predicted_position").alias("predicted")), f"fold-{fold}")
        baseline = scored.agg(F.avg(F.abs(F.col("actual") - F.lit(mean))).alias("value")).select(
            F.lit(str(fold)).alias("split"), F.lit("baseline_mae").alias("metric"), "value")
        learned = rows.sparkSession.createDataFrame([(str(fold), "train_rows", float(n))], "split string, metric string, value double")
        return ml.metric_rows(scored, str(fold)).unionByName(baseline).unionByName(learned)

    with ThreadPool(folds) as pool:
        found = pool.map(inheritable_thread_target(rows.sparkSession)(run), range(1, folds + 1))
    long = found[0]
    for more in found[1:]:
        long = long.unionByName(more)

    def metric(name: str) -> Column:
        return F.max(F.when(F.col("metric") == name, F.col("value")))

    return long.groupBy(F.col("split").cast("int").alias("fold")).agg(
        metric("train_rows").cast("long").alias("train_rows"), metric("rows").cast("long").alias("test_rows"),
        *[metric(m).alias(m) for m in METRICS], metric("baseline_mae").alias("baseline_mae"))


def finish_chances(scores: DataFrame, spread: Column) -> DataFrame:
    """``scores`` (session, driver, predicted position, further columns) with each driver's
    chances of the places in ``PLACES``.

    A chance falls with the predicted position along a logistic curve of the given
    spread. The curve is shifted for each race and number of places until the field's
    chances add up to those places, so they are consistent within the race, and those of
    more places are never smaller. A field has a few dozen drivers, so a race fits one row.
    """
    others = [c for c in scores.columns if c not in (S, D, "predicted")]
    races = scores.withColumn("spread", spread).groupBy(S, "spread").agg(
        F.collect_list(F.struct(D, F.col("predicted").alias("p"), *others)).alias("field"))
    lowest, highest = F.array_min(F.transform("field", lambda x: x["p"])), F.array_max(F.transform("field", lambda x: x["p"]))

    def chance(shift: Column, p: Column) -> Column:
        return 1 / (1 + F.exp((p - shift) / F.col("spread")))

    def shift(places: int) -> Column:
        def halve(range_: Column, _: Column) -> Column:
            middle = (range_["low"] + range_["high"]) / 2
            few = F.aggregate("field", F.lit(0.0), lambda total, x: total + chance(middle, x["p"])) < places
            return F.struct(F.when(few, middle).otherwise(range_["low"]).alias("low"),
                            F.when(few, range_["high"]).otherwise(middle).alias("high"))
        start = F.struct((lowest - 40 * F.col("spread")).alias("low"), (highest + 40 * F.col("spread")).alias("high"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve)["low"]

    shifted = races.select("*", F.size("field").alias("n"), *[shift(k).alias(f"{name}_shift") for name, k in PLACES.items()])
    return shifted.select(S, "spread", "n", F.explode("field").alias("x"), *[f"{name}_shift" for name in PLACES]).select(
        S, "spread", "n", F.col(f"x.{D}"), *[F.col(f"x.{c}") for c in others],
        *[F.when(F.col("n") <= k, 1.0).otherwise(chance(F.col(f"{name}_shift"), F.col("x.p"))).alias(name)
          for name, k in PLACES.items()])


def finish_probabilities(feature_rows: DataFrame, sessions: DataFrame, settings: ml.TrainSettings | None = None,
                         share: float = 0.2) -> DataFrame:
    """Chances of a win, a podium and points for every driver of the latest ``share`` of
    races, by a model of the earlier ones that sees nothing of a race itself.

    How far results stray from forecasts is not read off the rows that a model
    learned from: a second model, of the earlier training races, forecasts the later
    ones, and the spread whose chances came closest to those results is taken.
    """
    settings = settings or ml.TrainSettings(features=PRE_RACE_FEATURES)
    rows = materialize(in_time_order(feature_rows, sessions), "forecast-rows")
    races = rows.agg(F.max("race_number")).first()[0] or 0
    known = races - math.ceil(share * races)
    tried = known - math.ceil(share * known)
    if tried < 1:
        raise ValueError(f"{races} races are too few to learn from")

    def forecast(last: int, until: int) -> DataFrame:
        number = F.col("race_number")
        bundle = ml.build_bundle(ml.labelled(rows.where(number <= last)), settings.resolved_model(), settings.scaler, settings.features)
        return materialize(ml.score(bundle, rows.where((number > last) & (number <= until))).select(
            S, D, F.col("predicted_position").alias("predicted"), LABEL), "forecast")

    with ThreadPool(2) as pool:
        trial, final = pool.starmap(inheritable_thread_target(rows.sparkSession)(forecast), [(tried, known), (known, races)])
    chances = finish_chances(trial, F.explode(F.array(*map(F.lit, SPREADS))))
    errors = [F.pow(F.col(name) - F.coalesce((F.col(LABEL) <= k).cast("double"), F.lit(0.0)), 2) for name, k in PLACES.items()]
    spread = chances.groupBy("spread").agg(F.avg(sum(errors[1:], errors[0])).alias("error")).orderBy("error", "spread").first().spread
    return finish_chances(final.drop(LABEL), F.lit(spread)).select(S, D, *PLACES)
