"""Batch jobs over a folder of race-timing tables.

Each job takes a Spark session and the folder that holds the Parquet tables
(``<root>/<table>.parquet``), reads only the tables it needs with their
declared schemas, and returns the result as a DataFrame; the caller decides where it
goes. Most jobs are lazy. Those that take exact quantiles, train a model or store a
stage run that part of their work at once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import (backtest, clean, evaluate, features, ml, profile, results, scoring,
                                season, sessions, standings, strategy, weekend)
from gridcast.schemas import FEATURES, PRE_RACE_FEATURES
from gridcast.session import input_signature, shared_root, stored_stage
from gridcast.sources.store import path_exists
from gridcast.sources.tables import load


# --- cleaning ---------------------------------------------------------------

def clean_laps(spark: SparkSession, root: str) -> DataFrame:
    """Timed laps under 120 s that are not pit-out laps, with seconds columns."""
    return clean.clean_laps(load(spark, root).laps)


def valid_laps(spark: SparkSession, root: str) -> DataFrame:
    """Laps with 0 < lap_duration < 200, pit-out laps included."""
    return clean.valid_laps(load(spark, root).laps)


def clean_positions(spark: SparkSession, root: str) -> DataFrame:
    """Typed position log, every row kept."""
    return clean.clean_positions(load(spark, root).positions)


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    """Typed weather, each session's gaps filled forward in time."""
    return clean.clean_weather(load(spark, root).weather)


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Weather measures carried forward within each session."""
    return clean.forward_fill(load(spark, root).weather)


def clean_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Pit stops with the pit-lane duration in seconds."""
    return clean.clean_pit_stops(load(spark, root).pit_stops)


# --- results ----------------------------------------------------------------

def final_positions(spark: SparkSession, root: str) -> DataFrame:
    """Final and last position of every driver in every session."""
    return results.final_positions(load(spark, root).positions)


def top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """First k finishers of each race."""
    t = load(spark, root)
    return results.top_k(t.sessions, t.positions, k)


def podium(spark: SparkSession, root: str) -> DataFrame:
    """Winner, second and third of each race with names."""
    t = load(spark, root)
    return results.podium(t.sessions, t.positions, t.drivers)


def race_entrants(spark: SparkSession, root: str) -> DataFrame:
    """Drivers of each race-type session, from roster or positions."""
    t = load(spark, root)
    return results.race_entrants(t.sessions, t.drivers, t.positions)


def attach_drivers(spark: SparkSession, root: str) -> DataFrame:
    """One name, acronym, team and label per driver seen in positions."""
    t = load(spark, root)
    return results.attach_drivers(t.positions, t.drivers, t.sessions)


def award_points(spark: SparkSession, root: str) -> DataFrame:
    """Championship points per driver of each race."""
    t = load(spark, root)
    return results.award_points(t.sessions, t.positions)


def leader_traces(spark: SparkSession, root: str) -> DataFrame:
    """Position rows of each race's five best finishers."""
    t = load(spark, root)
    return results.leader_traces(t.sessions, t.positions)


# --- session catalogue --------------------------------------------------------

def classify_sessions(spark: SparkSession, root: str) -> DataFrame:
    """practice / qualifying / sprint / race / other per session."""
    return sessions.classify_sessions(load(spark, root).sessions)


def find_venue_sessions(spark: SparkSession, root: str, venue: str = "port",
                        meeting_key: int | None = None) -> DataFrame:
    """A venue's sessions with each meeting's grid session marked."""
    return sessions.find_venue_sessions(load(spark, root).sessions, venue, meeting_key)


def latest_session(spark: SparkSession, root: str,
                   as_of: str = "2025-03-08 12:00:00", lookback_days: int = 3) -> DataFrame:
    """The latest-starting session on or after a day some days back."""
    return sessions.latest_session(load(spark, root).sessions, as_of, lookback_days)


def main_race_session(spark: SparkSession, root: str) -> DataFrame:
    """The main race session of each meeting."""
    return sessions.main_race_session(load(spark, root).sessions)


def meetings(spark: SparkSession, root: str) -> DataFrame:
    """One row per meeting with first start, session count and country."""
    return sessions.meetings(load(spark, root).sessions)


def match_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar venues matched to the year's earliest meeting at them."""
    t = load(spark, root)
    return sessions.match_calendar(t.race_calendar, t.sessions)


def session_info(spark: SparkSession, root: str) -> DataFrame:
    """Venue, country, year, start, race name and title per session."""
    t = load(spark, root)
    return sessions.session_info(t.sessions, t.positions)


def link_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """Each race-type session with the qualifying session that sets its grid."""
    return sessions.link_qualifying(load(spark, root).sessions)


# --- feature parts -------------------------------------------------------------

def lap_features(spark: SparkSession, root: str) -> DataFrame:
    """Pace per driver and session over cleaned laps."""
    return features.lap_features(load(spark, root).laps)


def weather_features(spark: SparkSession, root: str) -> DataFrame:
    """Weather per session over forward-filled readings."""
    return features.weather_features(load(spark, root).weather)


def pit_features(spark: SparkSession, root: str) -> DataFrame:
    """Stops, mean and total pit-lane time per driver and session."""
    return features.pit_features(load(spark, root).pit_stops)


def qualifying_rank(spark: SparkSession, root: str) -> DataFrame:
    """Best clean lap and rank of each driver in each qualifying session."""
    t = load(spark, root)
    return features.qualifying_rank(t.sessions, t.laps)


def driver_history(spark: SparkSession, root: str) -> DataFrame:
    """Career form of each race entrant over strictly earlier results."""
    t = load(spark, root)
    return features.driver_history(t.sessions, t.drivers, t.positions)


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Mean and trend of each entrant's last 3, 5 and 10 earlier results."""
    t = load(spark, root)
    return features.rolling_form(t.sessions, t.drivers, t.positions)


def team_history(spark: SparkSession, root: str) -> DataFrame:
    """Form of each entrant's current team and teammates."""
    t = load(spark, root)
    return features.team_history(t.sessions, t.drivers, t.positions)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 34-column feature table (keys, label, 31 features), unstored."""
    t = load(spark, root)
    return features.feature_matrix(t.sessions, t.drivers, t.laps, t.positions, t.weather,
                                   t.pit_stops)


# --- how races unfolded, and what was known before them ----------------------------

def race_stints(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's race divided into stints at pit stops, with length and pace."""
    t = load(spark, root)
    return strategy.race_stints(t.sessions, t.laps, t.pit_stops)


def safety_car_periods(spark: SparkSession, root: str) -> DataFrame:
    """Runs of laps in which a race's whole field was slow, with the stops under them."""
    t = load(spark, root)
    return strategy.safety_car_periods(t.sessions, t.laps, t.pit_stops)


def pre_race_standings(spark: SparkSession, root: str) -> DataFrame:
    """Championship points and places of each race's drivers and teams before the start."""
    t = load(spark, root)
    return standings.pre_race_standings(t.sessions, t.drivers, t.positions)


def reliability_history(spark: SparkSession, root: str) -> DataFrame:
    """How often each entrant and their team failed to finish earlier races."""
    t = load(spark, root)
    return standings.reliability_history(t.sessions, t.drivers, t.laps, t.positions)


# --- season form -----------------------------------------------------------------

def season_performance(spark: SparkSession, root: str) -> DataFrame:
    """Season form per driver over main races."""
    t = load(spark, root)
    return season.season_performance(t.sessions, t.positions)


def circuit_history(spark: SparkSession, root: str, target_year: int = 2025) -> DataFrame:
    """Each driver's earlier venue-race results per circuit."""
    t = load(spark, root)
    return season.circuit_history(t.sessions, t.positions, target_year)


# --- hand-weighted forecasts ----------------------------------------------------------

def score_components(spark: SparkSession, root: str) -> DataFrame:
    """The four normalised parts of the weekend score."""
    t = load(spark, root)
    return scoring.score_components(t.sessions, t.laps, t.positions)


def weekend_score(spark: SparkSession, root: str) -> DataFrame:
    """Hand-weighted weekend forecast for every meeting, ranked."""
    t = load(spark, root)
    return scoring.weekend_score(t.sessions, t.laps, t.positions, t.drivers)


def weekend_score_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well the weekend score ranked each meeting's main race."""
    t = load(spark, root)
    return scoring.weekend_score_accuracy(t.sessions, t.laps, t.positions, t.drivers)


def estimated_grid(spark: SparkSession, root: str) -> DataFrame:
    """Grid estimate from season mean and venue history."""
    t = load(spark, root)
    return scoring.estimated_grid(t.sessions, t.positions)


def rank_field(spark: SparkSession, root: str) -> DataFrame:
    """Each race's entrants ranked by mean clean lap time."""
    t = load(spark, root)
    return scoring.rank_field(_pace_scores(t))


def podium_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Closeness score of the first three places by mean clean lap time."""
    t = load(spark, root)
    return scoring.podium_confidence(_pace_scores(t))


def _pace_scores(t) -> DataFrame:
    """Race entrants scored by their mean clean lap time in the race."""
    entrants = results.race_entrants(t.sessions, t.drivers, t.positions).select(
        "session_key", "driver_number")
    pace = features.lap_features(t.laps).select(
        "session_key", "driver_number", F.col("avg_lap_time").alias("score"))
    return entrants.join(pace, ["session_key", "driver_number"], "left")


# --- weekend inputs -------------------------------------------------------------------

def weekend_entrants(spark: SparkSession, root: str) -> DataFrame:
    """Drivers taking part in each meeting."""
    t = load(spark, root)
    return weekend.weekend_entrants(t.sessions, t.laps, t.positions)


def weekend_pace(spark: SparkSession, root: str) -> DataFrame:
    """Practice, qualifying and sprint pace per driver and meeting."""
    t = load(spark, root)
    return weekend.weekend_pace(t.sessions, t.laps)


def practice_quali_pace(spark: SparkSession, root: str) -> DataFrame:
    """Practice and qualifying pace by exact session type."""
    t = load(spark, root)
    return weekend.practice_quali_pace(t.sessions, t.laps)


def best_grid_position(spark: SparkSession, root: str) -> DataFrame:
    """Best position held in any qualifying session of the meeting."""
    t = load(spark, root)
    return weekend.best_grid_position(t.sessions, t.positions)


def weekend_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather per meeting."""
    return weekend.weekend_weather(load(spark, root).weather)


def pooled_weekend_features(spark: SparkSession, root: str) -> DataFrame:
    """One pooled forecast row per driver of every meeting."""
    t = load(spark, root)
    return weekend.pooled_weekend_features(t.sessions, t.laps, t.positions, t.weather,
                                           t.pit_stops)


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Recent form of each weekend entrant before the meeting."""
    t = load(spark, root)
    fm = _features(t)
    entrants = weekend.weekend_entrants(t.sessions, t.laps, t.positions)
    return weekend.recent_form(fm, t.sessions, entrants)


def recent_feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every feature over each driver's five latest feature rows."""
    t = load(spark, root)
    return weekend.recent_feature_means(_features(t), t.sessions)


def forecast_inputs(spark: SparkSession, root: str) -> DataFrame:
    """One forecast row per weekend entrant of every meeting."""
    t = load(spark, root)
    return weekend.forecast_inputs(t.sessions, t.drivers, t.laps, t.positions, t.weather,
                                   _features(t))


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows projected onto the 31 model features."""
    return weekend.align_features(forecast_inputs(spark, root))


FEATURE_INPUTS = ("sessions", "drivers", "laps", "positions", "weather", "pit_stops")


def _features(t, rebuild: bool = False) -> DataFrame:
    """The feature table of these inputs, stored in the shared folder under a
    signature of the input files and the version of the feature definitions, and
    read back: jobs that start from the feature table build it once, and any
    change to an input or a definition builds anew."""
    if rebuild or "features" not in t.stored:
        sig = input_signature(t.spark, [f"{t.root.rstrip('/')}/{n}.parquet"
                                        for n in FEATURE_INPUTS])

        def build() -> DataFrame:
            return features.feature_matrix(t.sessions, t.drivers, t.laps, t.positions,
                                           t.weather, t.pit_stops)

        t.stored["features"] = stored_stage(build, t.spark, f"features-{features.VERSION}", sig, rebuild)
    return t.stored["features"]


# --- evaluation of the grid baseline ------------------------------------------------------

def _baseline(t) -> DataFrame:
    return evaluate.grid_baseline(t.sessions, t.drivers, t.positions, t.laps)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and R^2 of the grid baseline."""
    return evaluate.regression_metrics(_baseline(load(spark, root)))


def top_k_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Top-3 overlap of the grid baseline per race and on average."""
    return evaluate.top_k_accuracy(_baseline(load(spark, root)))


def winner_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Whether the pole sitter won, per race and on average."""
    return evaluate.winner_accuracy(_baseline(load(spark, root)))


def podium_precision(spark: SparkSession, root: str) -> DataFrame:
    """Podium overlap of the grid baseline per race and on average."""
    return evaluate.podium_precision(_baseline(load(spark, root)))


def compare_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per race: rows, MAE and podium hits of the grid baseline."""
    return evaluate.compare_predictions(_baseline(load(spark, root)))


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the grid baseline's predictions and errors."""
    return evaluate.prediction_summary(_baseline(load(spark, root)))


# --- profiling ------------------------------------------------------------------------------

def _described(t) -> dict:
    return {"laps": t.laps, "weather": t.weather, "pit_stops": t.pit_stops}


def _all_tables(t) -> dict:
    return {n: getattr(t, n) for n in ("sessions", "drivers", "laps", "positions", "weather",
                                       "pit_stops", "intervals")}


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Exact summaries of lap, sector, weather and pit measures."""
    return profile.describe_columns(_described(load(spark, root)))


def approx_describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """The same summaries with approximate quartiles, for very large inputs."""
    return profile.approx_describe_columns(_described(load(spark, root)))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per session type, most frequent first."""
    return profile.value_counts(load(spark, root).sessions, "session_type", "sessions")


def histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of lap times."""
    return profile.histogram(load(spark, root).laps, "lap_duration", bins)


def box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of lap and pit durations."""
    t = load(spark, root)
    return profile.box_summary({"lap_duration": t.laps, "pit_duration": t.pit_stops})


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Null counts and shares per column, five worst per table."""
    return profile.missing_values(_all_tables(load(spark, root)))


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct sessions and drivers per table."""
    return profile.dataset_counts(_all_tables(load(spark, root)))


def busiest_drivers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The drivers with the most laps and the most pit stops."""
    t = load(spark, root)
    return profile.busiest_drivers({"laps": t.laps, "pit_stops": t.pit_stops}, k)


# --- models -----------------------------------------------------------------------------------

def trained(t, settings: ml.TrainSettings | None = None) -> ml.TrainedBundle:
    """The model of these inputs and settings. It is trained once and stored in the
    shared folder with its metrics and settings; later jobs load it from there."""
    settings = settings or ml.TrainSettings()
    sig = input_signature(t.spark, [f"{t.root.rstrip('/')}/{n}.parquet" for n in FEATURE_INPUTS])
    path = f"{shared_root(t.spark)}/gridcast-bundle-{features.VERSION}-{sig}-{ml.settings_key(settings)}"
    if not path_exists(t.spark, f"{path}/settings/_SUCCESS"):
        ml.store_trained(ml.train_bundle(_features(t), t.sessions, settings), settings, path)
    return ml.load_trained(t.spark, path)


def _split_rows(t) -> DataFrame:
    """Labelled feature rows with their holdout split."""
    rows = ml.labelled(_features(t))
    split = ml.holdout_split(rows, t.sessions)
    return rows.join(split, ["session_key", "driver_number"])


def _scaled(t, scaler: str = "standard") -> DataFrame:
    """Labelled rows filled with training medians and scaled with training
    statistics, with their split."""
    rows = _split_rows(t)
    filled = ml.prepare_training(rows.drop("split"),
                                 fit_rows=rows.where(F.col("split") == "train"))
    filled = filled.join(rows.select("session_key", "driver_number", "split"),
                         ["session_key", "driver_number"])
    return ml.scale_features(filled, scaler)


def prepare_training(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature rows with nulls set to exact feature medians."""
    return ml.prepare_training(_features(load(spark, root)))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/test split of the labelled feature rows, latest rows as test."""
    t = load(spark, root)
    return ml.holdout_split(ml.labelled(_features(t)), t.sessions)


def scale_features(spark: SparkSession, root: str, scaler: str = "standard") -> DataFrame:
    """The 31 features scaled with training-split statistics."""
    scaled = _scaled(load(spark, root), scaler)
    return scaled.select("session_key", "driver_number", "split", *FEATURES)


def _fit_and_score_test(t, model) -> DataFrame:
    scaled = _scaled(t)
    train = scaled.where(F.col("split") == "train")
    data = ml.raw_assembler().transform(train).withColumn(
        "label", F.col("final_position").cast("double"))
    fitted = model.fit(data)
    test = ml.raw_assembler().transform(scaled.where(F.col("split") == "test"))
    return fitted.transform(test).select("session_key", "driver_number", "predicted_position")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest predictions for the test rows."""
    return _fit_and_score_test(load(spark, root), ml.RandomForest())


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree predictions for the test rows."""
    return _fit_and_score_test(load(spark, root), ml.BoostedTrees())


def train_position_model(spark: SparkSession, root: str,
                         settings: ml.TrainSettings | None = None,
                         bundle_path: str | None = None) -> DataFrame:
    """Train on the feature table, save the bundle, report split metrics."""
    found = trained(load(spark, root), settings)
    if bundle_path:
        ml.save_bundle(found.pipeline, bundle_path)
    return found.metrics


def feature_importance(spark: SparkSession, root: str, top_n: int = 20,
                       settings: ml.TrainSettings | None = None) -> DataFrame:
    """Feature importances of the trained model, largest first."""
    found = trained(load(spark, root), settings)
    return spark.createDataFrame(ml.importances(found.pipeline, top_n),
                                 "rank int, feature string, importance double")


def predict_races(spark: SparkSession, root: str, bundle_path: str | None = None,
                  settings: ml.TrainSettings | None = None) -> DataFrame:
    """Every race of the feature table scored by the bundle (the stored one of
    these inputs when none is given), ranked, with errors and names."""
    t = load(spark, root)
    fm = _features(t)
    if bundle_path is None:
        pipeline = trained(t, settings).pipeline
    else:
        pipeline = ml.load_bundle(bundle_path)
    return _positions_report(t, ml.score(pipeline, fm))


def predict_positions(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows scored by career mean finish, as positions with errors."""
    t = load(spark, root)
    fm = _features(t).withColumn("predicted_position", F.col("avg_finish_position"))
    out = _positions_report(t, fm)
    return out.drop("predicted_rank")


def _positions_report(t, scored: DataFrame) -> DataFrame:
    names = results.attach_drivers(t.positions, t.drivers, t.sessions).select(
        "driver_number", "full_name", "name_acronym", "team_name")
    pos = ml.rank_in_field(ml.predicted_positions(scored))
    return pos.join(names, "driver_number", "left").select(
        "session_key", "driver_number", "predicted_position", "predicted_position_int",
        "predicted_rank", "actual_position", "error", "full_name", "name_acronym", "team_name")


FORECAST_FORMS = ("pre_race", "weekend", "recent_means", "pooled")


def forecast_rows(t, form: str = "pre_race") -> DataFrame:
    """Forecast rows of every meeting in one of four forms: what is known before
    the race ('pre_race'); weekend pace,
    best grid, weather and recent form ('weekend'); practice and qualifying
    pace with recent feature means ('recent_means'); or pooled weekend
    features ('pooled')."""
    names = results.attach_drivers(t.positions, t.drivers, t.sessions).select(
        "driver_number", "full_name", "team_name")
    if form == "pre_race":
        return weekend.pre_race_inputs(t.sessions, t.drivers, t.laps, t.positions).join(names, "driver_number", "left")
    if form == "weekend":
        return weekend.forecast_inputs(t.sessions, t.drivers, t.laps, t.positions, t.weather,
                                       _features(t))
    if form == "recent_means":
        return weekend.recent_means_inputs(t.sessions, t.drivers, t.laps, t.positions,
                                           _features(t))
    if form == "pooled":
        pooled = weekend.pooled_weekend_features(t.sessions, t.laps, t.positions, t.weather,
                                                 t.pit_stops)
        return pooled.join(names, "driver_number", "left")
    raise ValueError(f"unknown forecast form {form!r}; expected one of {FORECAST_FORMS}")


def forecast_backtest(spark: SparkSession, root: str, settings: ml.TrainSettings | None = None,
                      folds: int = 5) -> DataFrame:
    """Errors of forecasts in five later and later blocks of races, against the mean."""
    t = load(spark, root)
    return backtest.forecast_backtest(_features(t), t.sessions, settings, folds)


def finish_probabilities(spark: SparkSession, root: str, settings: ml.TrainSettings | None = None) -> DataFrame:
    """Chances of a win, a podium and points for the drivers of the latest fifth of races."""
    t = load(spark, root)
    return backtest.finish_probabilities(_features(t), t.sessions, settings)


def forecast_race(spark: SparkSession, root: str, bundle_path: str | None = None,
                  form: str = "pre_race", settings: ml.TrainSettings | None = None) -> DataFrame:
    """Every meeting's field ranked from its forecast rows (``form``) by a trained
    bundle. By default both rows and model use only what is known before the race; the
    other forms are aligned to all features of the full model (absent ones 0, nulls
    the meeting median) and say which ones they lack."""
    t = load(spark, root)
    rows = forecast_rows(t, form)
    if bundle_path is None:
        settings = settings or ml.TrainSettings()
        if form == "pre_race":
            settings = replace(settings, features=PRE_RACE_FEATURES)
        pipeline = trained(t, settings).pipeline
    else:
        pipeline = ml.load_bundle(bundle_path)
    if form == "pre_race":
        aligned = rows.drop("full_name", "team_name").withColumn("zero_filled", F.array().cast("array<string>"))
    else:
        aligned = weekend.align_features(rows)
    scored = ml.score(pipeline, aligned)
    ranked = ml.rank_in_field(scored, part="meeting_key")
    names = rows.select("meeting_key", "driver_number", "full_name", "team_name")
    p = F.col("predicted_position")
    return ranked.join(names, ["meeting_key", "driver_number"], "left").select(
        "meeting_key", "driver_number", "predicted_position",
        F.least(F.greatest(F.bround(p, 0), F.lit(1.0)), F.lit(20.0)).cast("int")
        .alias("predicted_position_int"),
        "predicted_rank", "full_name", "team_name", "zero_filled")


def feature_matrix(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build the feature table, store it (``out_path``, or the shared root
    under the signature of its inputs, replacing what is there) and return
    the stored table."""
    t = load(spark, root)
    if out_path is None:
        return _features(t, rebuild=True)
    fm = features.feature_matrix(t.sessions, t.drivers, t.laps, t.positions, t.weather,
                                 t.pit_stops)
    fm.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def lap_time_series(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Lap-time series of the drivers with the most laps."""
    return profile.lap_time_series(load(spark, root).laps, k)
