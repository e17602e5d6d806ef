"""Finishing-position models on the feature table, with Spark MLlib.

The preparation steps are fitted on training rows only and then frozen into
SQL: null filling with exact medians and scaling with fitted statistics
become two ``SQLTransformer`` stages whose statements hold the fitted values
as literals. With a ``VectorAssembler`` and the fitted regressor they form
one ``PipelineModel``, the saved bundle: model, scaler statistics, feature
names and settings in one folder, reloaded and applied as a whole.

Medians and quartiles are exact (distributed selection), unlike MLlib's
``Imputer`` and ``RobustScaler``, which approximate; standard scaling uses
the population standard deviation and centres, and a zero spread divides by
1, which MLlib's scalers do differently.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import asdict, dataclass, field
from multiprocessing.pool import ThreadPool
from typing import ClassVar

from pyspark import inheritable_thread_target
from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.quantiles import exact_quantiles, order_statistics
from gridcast.operators import boosting, evaluate
from gridcast.operators.features import FEATURE_MATRIX_SQL
from gridcast.schemas import FEATURES, LABEL
from gridcast.session import materialize

S, D = "session_key", "driver_number"
SCALERS = ("standard", "minmax", "robust", "none")
# Predicted positions are clipped to 1..MAX_POSITION (a field of 20 cars).
MAX_POSITION = 20


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees: squared error, 300 rounds, depth 8, rate
    0.05, row and feature sampling 0.8, seed 42."""
    rounds: int = 300
    max_depth: int = 8
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42

    # A level of a tree is one pass over all rows, so many tasks share it where there are many.
    rows_per_partition: ClassVar[int] = 40_000

    def fit(self, data: DataFrame) -> Model:
        return boosting.fit(data, [S, D], self.estimator(), self)

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            featuresCol="features", labelCol="label", predictionCol="predicted_position",
            lossType="squared", maxIter=self.rounds, maxDepth=self.max_depth,
            stepSize=self.learning_rate, subsamplingRate=self.row_sampling,
            featureSubsetStrategy=str(self.feature_sampling), seed=self.seed)


@dataclass(frozen=True)
class RandomForest:
    """Random forest: 200 trees, depth 15, at least 2 rows per leaf, every
    feature considered at each split, seed 42."""
    trees: int = 200
    max_depth: int = 15
    min_rows_per_leaf: int = 2
    seed: int = 42

    # Deep trees have more nodes than rows fit a task, and every task counts for all of
    # them, so few tasks see the rows of a tree and groups of trees grow side by side.
    rows_per_partition: ClassVar[int] = 200_000
    groups: ClassVar[int] = 20

    def fit(self, data: DataFrame) -> PipelineModel:
        """The groups of trees, and the mean over all trees as predicted_position."""
        data = sized_for_training(data, self.rows_per_partition)
        n = min(self.groups, self.trees)
        sizes = [self.trees // n + (i < self.trees % n) for i in range(n)]

        def grow(i: int) -> Model:
            return RandomForestRegressor(
                featuresCol="features", labelCol="label", predictionCol=f"trees__{i}",
                numTrees=sizes[i], maxDepth=self.max_depth,
                minInstancesPerNode=self.min_rows_per_leaf, featureSubsetStrategy="all",
                seed=self.seed + i).fit(data)

        with ThreadPool(n) as pool:
            grown = pool.map(inheritable_thread_target(data.sparkSession)(grow), range(n))
        total = " + ".join(f"{size} * trees__{i}" for i, size in enumerate(sizes))
        names = ", ".join(f"trees__{i}" for i in range(n))
        mean = f"SELECT * EXCEPT ({names}), ({total}) / {self.trees} AS predicted_position FROM __THIS__"
        return PipelineModel(stages=[*grown, SQLTransformer(statement=mean)])


MODELS = {"boosted_trees": BoostedTrees, "random_forest": RandomForest}


@dataclass
class TrainSettings:
    model_type: str = "boosted_trees"
    test_size: float = 0.2
    scaler: str = "standard"
    shuffle: bool = False
    seed: int = 42
    model: object = field(default=None)
    features: tuple[str, ...] = FEATURES

    def resolved_model(self):
        if self.model is not None:
            return self.model
        if self.model_type not in MODELS:
            raise ValueError(f"unknown model type {self.model_type!r}; "
                             f"expected one of {sorted(MODELS)}")
        return MODELS[self.model_type]()


def _lit(v: float) -> str:
    """An exact double literal for Spark SQL."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


# --- null filling -------------------------------------------------------------------

def feature_medians(fit_rows: DataFrame, feature_names=FEATURES) -> dict[str, float]:
    """Exact median of each feature's non-null values over the fit rows; 0
    for a feature with none."""
    long = fit_rows.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
        for f in feature_names])).alias("x")).select("x.*")
    q = {r["feature"]: r["q0"] for r in
         exact_quantiles(long, ["feature"], "v", (0.5,)).collect()}
    return {f: (q.get(f) if q.get(f) is not None else 0.0) for f in feature_names}


# Suffixes of the bundle's working columns: filled, then scaled features.
FILLED, SCALED = "__filled", "__scaled"


def fill_statement(medians: dict[str, float], keep: tuple[str, ...], out_suffix: str = "") -> str:
    cols = [*keep] + [f"coalesce(CAST({f} AS DOUBLE), {_lit(m)}) AS {f}{out_suffix}"
                      for f, m in medians.items()]
    return "SELECT " + ", ".join(cols) + " FROM __THIS__"


def labelled(feature_rows: DataFrame) -> DataFrame:
    return feature_rows.where(F.col(LABEL).isNotNull())


def prepare_training(feature_rows: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """Labelled feature rows with every feature null set to its exact median
    over ``fit_rows`` (default: all labelled rows); features become double."""
    rows = labelled(feature_rows)
    medians = feature_medians(rows if fit_rows is None else fit_rows)
    return SQLTransformer(statement=fill_statement(medians, (S, D, LABEL))).transform(rows)


# --- holdout split --------------------------------------------------------------------

def holdout_split(rows: DataFrame, sessions: DataFrame, test_size: float = 0.2,
                  shuffle: bool = False, seed: int = 42) -> DataFrame:
    """(session, driver, split): the last ceil(test_size x n) rows in time
    order are 'test'. Rows are ordered by their session's (date_start,
    session_key), then driver; with ``shuffle`` by a seeded hash of the keys.

    The time order never numbers all rows in one task: per-race row counts
    (one row per race) are turned into offsets, and rows are numbered within
    their race. The shuffled order takes its cut value by exact selection.
    """
    keys = rows.select(S, D)
    if shuffle:
        h = F.xxhash64(F.lit(seed), F.col(S), F.col(D)).cast("double")
        hashed = keys.withColumn("_h", h)
        n = hashed.count()
        n_test = math.ceil(test_size * n) if n else 0
        if n_test == 0:
            return keys.withColumn("split", F.lit("train"))
        cut = order_statistics(hashed, "_h", [n - n_test])[n - n_test]
        return hashed.select(S, D, F.when(F.col("_h") >= F.lit(cut), "test")
                             .otherwise("train").alias("split"))
    per_race = (keys.groupBy(S).agg(F.count(F.lit(1)).alias("_c"))
                .join(sessions.select(S, "date_start"), S, "left"))
    order = Window.orderBy(F.col("date_start").asc_nulls_last(), S)
    offsets = per_race.select(
        S, (F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_c").over(Window.partitionBy()).alias("_n"))
    within = Window.partitionBy(S).orderBy(D)
    numbered = keys.join(offsets, S).select(
        S, D, (F.coalesce("_off", F.lit(0)) + F.row_number().over(within)).alias("_i"), "_n")
    n_test = F.ceil(F.lit(test_size) * F.col("_n"))
    return numbered.select(S, D, F.when(F.col("_i") > F.col("_n") - n_test, "test")
                           .otherwise("train").alias("split"))


# --- scaling ------------------------------------------------------------------------------

def scaler_statistics(train_rows: DataFrame, scaler: str = "standard",
                      feature_names=FEATURES) -> dict[str, tuple[float, float]]:
    """(centre, spread) per feature fitted on the training rows; a zero or
    unknown spread becomes 1. 'standard': mean and population std;
    'minmax': min and range; 'robust': median and IQR; 'none': (0, 1).
    Any other name means standard."""
    if scaler not in SCALERS:
        scaler = "standard"
    if scaler == "none":
        return {f: (0.0, 1.0) for f in feature_names}
    if scaler == "robust":
        long = train_rows.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
            for f in feature_names])).alias("x")).select("x.*")
        q = {r["feature"]: (r["q1"], r["q2"] - r["q0"]) for r in
             exact_quantiles(long, ["feature"], "v", (0.25, 0.5, 0.75)).collect()}
        stats = {f: q.get(f, (0.0, 1.0)) for f in feature_names}
    else:
        aggs = []
        for f in feature_names:
            c = F.col(f).cast("double")
            if scaler == "standard":
                aggs += [F.avg(c).alias(f"{f}__c"), F.stddev_pop(c).alias(f"{f}__s")]
            else:
                aggs += [F.min(c).alias(f"{f}__c"), (F.max(c) - F.min(c)).alias(f"{f}__s")]
        row = train_rows.agg(*aggs).first()
        stats = {f: (row[f"{f}__c"], row[f"{f}__s"]) for f in feature_names}
    out = {}
    for f, (c, s) in stats.items():
        c = 0.0 if c is None else float(c)
        s = 1.0 if (s is None or s == 0 or math.isnan(s)) else float(s)
        out[f] = (c, s)
    return out


def scale_statement(stats: dict[str, tuple[float, float]], keep: tuple[str, ...],
                    in_suffix: str = "", out_suffix: str = "") -> str:
    cols = [*keep] + [f"(CAST({f}{in_suffix} AS DOUBLE) - {_lit(c)}) / {_lit(s)} AS {f}{out_suffix}"
                      for f, (c, s) in stats.items()]
    return "SELECT " + ", ".join(cols) + " FROM __THIS__"


def scale_features(rows_with_split: DataFrame, scaler: str = "standard") -> DataFrame:
    """Scale the 31 features with statistics fitted on the 'train' rows,
    applied to all rows; other columns pass through in front."""
    stats = scaler_statistics(rows_with_split.where(F.col("split") == "train"), scaler)
    keep = tuple(c for c in rows_with_split.columns if c not in FEATURES)
    return SQLTransformer(statement=scale_statement(stats, keep)).transform(rows_with_split)


# --- training and the bundle ----------------------------------------------------------------

def sized_for_training(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in partitions of about ``rows`` rows. They are placed and sorted by their
    keys, so sampling with a seed draws the same rows each time."""
    n = max(1, math.ceil(df.count() / rows))
    return df.repartition(n, S, D).sortWithinPartitions(S, D)


def raw_assembler() -> VectorAssembler:
    """Features vector straight from the 31 feature columns (already filled
    and scaled by the caller)."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")


def assembler(feature_names=FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=[f + SCALED for f in feature_names], outputCol="features",
                           handleInvalid="keep")


@dataclass
class TrainedBundle:
    pipeline: PipelineModel
    split: DataFrame
    metrics: DataFrame


def build_bundle(train_rows: DataFrame, model, scaler: str = "standard", feature_names=FEATURES) -> PipelineModel:
    """Fit medians, scaler statistics and the regressor on the training rows
    (raw features, label final_position) and freeze them into one pipeline."""
    medians = feature_medians(train_rows, feature_names)
    fill = SQLTransformer(statement=fill_statement(medians, ("*",), FILLED))
    filled = fill.transform(train_rows)
    stats = scaler_statistics(filled.select(*[F.col(f + FILLED).alias(f) for f in feature_names]),
                              scaler, feature_names)
    scale = SQLTransformer(statement=scale_statement(stats, ("*",), FILLED, SCALED))
    data = assembler(feature_names).transform(scale.transform(filled)).withColumn(
        "label", F.col(LABEL).cast("double"))
    fitted = model.fit(data)
    return PipelineModel(stages=[fill, scale, assembler(feature_names), fitted])


def train_bundle(feature_rows: DataFrame, sessions: DataFrame,
                 settings: TrainSettings | None = None) -> TrainedBundle:
    """Prepare, split, scale and fit; every fitted step sees the training
    split only. Metrics compare both splits with their labels."""
    settings = settings or TrainSettings()
    model = settings.resolved_model()
    rows = labelled(feature_rows)
    split = holdout_split(rows, sessions, settings.test_size, settings.shuffle, settings.seed)
    # The split rows feed medians, scaler statistics, every tree level and
    # the metrics; they are stored once so none of those passes redoes the
    # split, and the scored rows likewise for the metrics.
    with_split = materialize(rows.join(split, [S, D]), "train-rows")
    pipeline = build_bundle(with_split.where(F.col("split") == "train"), model, settings.scaler, settings.features)
    scored = materialize(score(pipeline, with_split).select(
        S, D, "split", F.col(LABEL).cast("double").alias("actual"),
        F.col("predicted_position").alias("predicted")), "scored")
    return TrainedBundle(pipeline, with_split.select(S, D, "split"), split_metrics(scored))


def split_metrics(scored: DataFrame) -> DataFrame:
    """(split, metric, value): rows, mae, rmse, r2, top3_accuracy,
    winner_accuracy, podium_precision per split."""
    return metric_rows(scored.where("split = 'train'"), "train").unionByName(metric_rows(scored.where("split = 'test'"), "test"))


def metric_rows(part: DataFrame, name: str) -> DataFrame:
    """The metrics of one set of scored rows, named in the column ``split``."""
    ranks = [("top3_accuracy", evaluate.top_k_accuracy(part, 3)),
             ("winner_accuracy", evaluate.winner_accuracy(part)),
             ("podium_precision", evaluate.podium_precision(part))]
    long = evaluate.regression_metrics(part).select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("rows", "mae", "rmse", "r2")])).alias("x")).select("x.*")
    for metric, df in ranks:
        long = long.unionByName(df.where(F.col(S).isNull()).select(
            F.lit(metric).alias("metric"), F.col("value").cast("double")))
    return long.select(F.lit(name).alias("split"), "metric", "value")


def save_bundle(pipeline: PipelineModel, path: str) -> str:
    pipeline.write().overwrite().save(path)
    return path


def load_bundle(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def _described(settings: TrainSettings) -> str:
    model = settings.resolved_model()
    return json.dumps(asdict(settings) | {"model": {"kind": type(model).__name__, **asdict(model)}}, sort_keys=True)


def settings_key(settings: TrainSettings) -> str:
    """A short digest that differs whenever any setting does."""
    return hashlib.sha256(_described(settings).encode()).hexdigest()[:12]


def store_trained(trained: TrainedBundle, settings: TrainSettings, path: str) -> None:
    """Write the pipeline, split and metrics, and last the settings, below ``path``."""
    trained.pipeline.write().overwrite().save(f"{path}/pipeline")
    trained.split.write.mode("overwrite").parquet(f"{path}/split")
    trained.metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    trained.metrics.sparkSession.createDataFrame([(_described(settings),)], "value string").write.mode("overwrite").text(f"{path}/settings")


def load_trained(spark: SparkSession, path: str) -> TrainedBundle:
    return TrainedBundle(load_bundle(f"{path}/pipeline"), spark.read.parquet(f"{path}/split"), spark.read.parquet(f"{path}/metrics"))


def stored_settings(spark: SparkSession, path: str) -> dict:
    """The settings that a stored model was trained with."""
    return json.loads(spark.read.text(f"{path}/settings").first().value)


def score(pipeline: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with predicted_position from the whole bundle (fill, scale,
    assemble, model); the input columns come back unchanged."""
    out = pipeline.transform(rows)
    return out.drop("features", *[f + FILLED for f in FEATURES], *[f + SCALED for f in FEATURES])


def importances(pipeline: PipelineModel, top_n: int = 20) -> list[tuple[int, str, float]]:
    """(rank, feature, importance) by importance descending, ties by name."""
    model = pipeline.stages[-1]
    parts = model.stages[:-1] if isinstance(model, PipelineModel) else [model]
    trees = [part.getNumTrees for part in parts]
    vec = sum(n * part.featureImportances.toArray() for n, part in zip(trees, parts)) / sum(trees)
    names = [c.removesuffix(SCALED) for c in pipeline.stages[-2].getInputCols()]
    pairs = sorted(zip(names, (float(v) for v in vec)), key=lambda p: (-p[1], p[0]))
    return [(i + 1, f, v) for i, (f, v) in enumerate(pairs[:top_n])]


# --- turning scores into positions -----------------------------------------------------------

def predicted_positions(rows: DataFrame, score_col: str = "predicted_position",
                        max_position: int = MAX_POSITION) -> DataFrame:
    """predicted_position_int = score rounded half to even and clipped to
    1..max_position (null stays null); actual_position and error from the
    label."""
    p = F.col(score_col).cast("double")
    clipped = F.when(p.isNotNull(), F.least(F.greatest(F.bround(p, 0), F.lit(1.0)),
                                           F.lit(float(max_position))).cast("int"))
    return rows.select(
        "*", clipped.alias("predicted_position_int"),
        F.col(LABEL).cast("int").alias("actual_position"),
        (F.col(LABEL).cast("double") - p).alias("error"))


def rank_in_field(rows: DataFrame, part: str = S,
                  score_col: str = "predicted_position") -> DataFrame:
    w = Window.partitionBy(part).orderBy(F.col(score_col).asc_nulls_last(), D)
    return rows.withColumn("predicted_rank", F.row_number().over(w))


def _feature_cte() -> str:
    return f"fm AS ({FEATURE_MATRIX_SQL})"


def _filled(fit_filter: str) -> str:
    """Labelled rows with features filled by medians over the fit rows."""
    meds = ", ".join(f"quantile_cont(CAST({f} AS DOUBLE), 0.5) AS m_{f}" for f in FEATURES)
    cols = ", ".join(f"coalesce(CAST(l.{f} AS DOUBLE), m.m_{f}, 0.0) AS {f}" for f in FEATURES)
    return f"""
lab AS (SELECT * FROM fm WHERE final_position IS NOT NULL),
m AS (SELECT {meds} FROM lab {fit_filter}),
filled AS (SELECT l.session_key, l.driver_number, l.final_position, {cols}
           FROM lab l CROSS JOIN m)"""


PREPARE_TRAINING_SQL = f"""
WITH {_feature_cte()},
{_filled("").strip()}
SELECT * FROM filled
"""

_SPLIT = """
ordered AS (
  SELECT l.session_key, l.driver_number,
         row_number() OVER (ORDER BY s.date_start, l.session_key, l.driver_number) AS i,
         count(*) OVER () AS n
  FROM lab l JOIN sessions s USING (session_key)),
split AS (SELECT session_key, driver_number,
                 CASE WHEN i > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
          FROM ordered)"""

HOLDOUT_SPLIT_SQL = f"""
WITH {_feature_cte()},
lab AS (SELECT * FROM fm WHERE final_position IS NOT NULL),
{_SPLIT.strip()}
SELECT * FROM split
"""


def _scale_sql() -> str:
    fill = _filled("WHERE (session_key, driver_number) IN "
                   "(SELECT (session_key, driver_number) FROM split WHERE split = 'train')")
    stats = ", ".join(f"avg({f}) AS c_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES)
    cols = ", ".join(f"(f.{f} - st.c_{f}) / (CASE WHEN st.s_{f} IS NULL OR st.s_{f} = 0 "
                     f"THEN 1.0 ELSE st.s_{f} END) AS {f}" for f in FEATURES)
    return f"""
WITH {_feature_cte()},
lab0 AS (SELECT * FROM fm WHERE final_position IS NOT NULL),
{_SPLIT.strip().replace("FROM lab l", "FROM lab0 l")},
{fill.strip()},
fs AS (SELECT f.*, sp.split FROM filled f JOIN split sp USING (session_key, driver_number)),
st AS (SELECT {stats} FROM fs WHERE split = 'train')
SELECT f.session_key, f.driver_number, f.split, {cols}
FROM fs f CROSS JOIN st
"""


SCALE_FEATURES_SQL = _scale_sql()

PREDICT_POSITIONS_SQL = f"""
WITH {_feature_cte()},
names AS (
  SELECT driver_number, full_name, name_acronym, team_name FROM (
    SELECT d.driver_number, d.full_name, d.name_acronym, d.team_name,
           row_number() OVER (PARTITION BY d.driver_number
                              ORDER BY s.date_start, d.session_key) AS rn
    FROM drivers d JOIN sessions s ON s.session_key = d.session_key
    WHERE d.driver_number IN (SELECT driver_number FROM positions))
  WHERE rn = 1)
SELECT fm.session_key, fm.driver_number, fm.avg_finish_position AS predicted_position,
       CASE WHEN fm.avg_finish_position IS NOT NULL THEN
         CAST(least(greatest(round_even(fm.avg_finish_position, 0), 1), 20) AS INTEGER) END
         AS predicted_position_int,
       fm.final_position AS actual_position,
       fm.final_position - fm.avg_finish_position AS error,
       n.full_name, n.name_acronym, n.team_name
FROM fm LEFT JOIN names n USING (driver_number)
"""
