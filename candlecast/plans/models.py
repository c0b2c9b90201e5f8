"""Model jobs: training matrices, fits, cross-validation, tuning, and the training run.

The training matrix of every product is one lazy plan: split, fill each
split, label, 18 features, complete rows.  Boosted trees and searches fit and
score each product in one pass over it (:mod:`candlecast.operators.product_fits`);
the L1 regression with a given penalty comes from one aggregate.  Reports are
written before they are returned, so reading one twice does not fit twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.operators import linear
from candlecast.operators import models as mops
from candlecast.operators import product_fits, registry
from candlecast.operators import series as ops
from candlecast.operators.boosting import TreeSettings, random_settings
from candlecast.operators.candle_table import current_candles
from candlecast.operators.features import FEATURE_ORDER, with_features
from candlecast.session import work_dir
from candlecast.sources.tables import read_table

SPLIT_KEYS = ["product_id", "split"]


def build_matrix(candles: DataFrame, window_sec: int = 60, prediction_window_sec: int = 300,
                 last_n_days_to_test: int = 7, periods: dict | None = None) -> DataFrame:
    """Training matrix of current candles: per product, split, each split filled and labelled, 18 features.

    The split comes first, so each split has its own grid, warm-up and OBV
    origin, as the original trainer had.  Only rows where every feature and
    the label are defined are kept.  Columns: ``product_id, split,
    timestamp, block, close``, the features in model order and ``target``.
    """
    h = ops.check_horizon(window_sec, prediction_window_sec)
    own = with_features(ops.time_split(candles, last_n_days_to_test), h, periods, window_sec * 1000,
                        SPLIT_KEYS).dropna(subset=[*FEATURE_ORDER, "target"])
    return own.select(*SPLIT_KEYS, "timestamp", "block", "close", *FEATURE_ORDER, "target")


def materialize(spark: SparkSession, df: DataFrame, label: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder (or ``out_dir``) and read it back."""
    path = out_dir or work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def training_matrix(spark: SparkSession, tables_dir: str, window_sec: int = 60, prediction_window_sec: int = 300,
                    last_n_days_to_test: int = 7, with_blocks: bool = False) -> DataFrame:
    """Training set per product: split, filled, labelled, 18 features, complete rows only."""
    candles = current_candles(read_table(spark, tables_dir, "candle_log"), window_sec)
    matrix = build_matrix(candles, window_sec, prediction_window_sec, last_n_days_to_test)
    return matrix if with_blocks else matrix.drop("block")


def _matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(spark, training_matrix(spark, tables_dir, with_blocks=True), "training-matrix")


# Linear models ---------------------------------------------------------------------------------

def _score_linear(rows: DataFrame, fitted: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Rows joined to their group's model with a ``prediction`` column.

    The model table has one row per group (and alpha), a few hundred bytes
    each, so it is broadcast when its measured size is under the adaptive
    broadcast threshold and shuffled otherwise.
    """
    return rows.join(fitted, keys).withColumn("prediction", linear.linear_prediction(features))


def fit_lasso(spark: SparkSession, tables_dir: str, alpha: float = 0.1, features: list[str] | None = None) -> DataFrame:
    """Standardised L1 regression with ``alpha`` per product, fitted on the train split and scored on both.

    One row per product: rows and MAE per split, the baseline's test MAE on
    the same rows, and the weights of the standardised features.
    """
    features = features or FEATURE_ORDER
    matrix = _matrix(spark, tables_dir)
    train = matrix.filter(F.col("split") == "train")
    fitted = linear.fit_lasso_groups(linear.gram_statistics(train, ["product_id"], features, "target"),
                                     ["product_id"], [alpha])
    errors = mops.absolute_errors(_score_linear(matrix, fitted.drop("n"), ["product_id"], features), SPLIT_KEYS)
    return _per_product_report(errors, fitted.select("product_id", "alpha", "intercept", "weight"))


def _per_product_report(errors: DataFrame, extra: DataFrame) -> DataFrame:
    e = errors.groupBy("product_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("n"))).alias("train_rows"),
        F.max(F.when(F.col("split") == "test", F.col("n"))).alias("test_rows"),
        F.max(F.when(F.col("split") == "train", F.col("mae"))).alias("train_mae"),
        F.max(F.when(F.col("split") == "test", F.col("mae"))).alias("test_mae"),
        F.max(F.when(F.col("split") == "test", F.col("baseline_mae"))).alias("baseline_test_mae"))
    promoted = F.coalesce(F.col("test_mae") < F.col("baseline_test_mae"), F.lit(False))
    return e.join(extra, "product_id").withColumn("promoted", promoted)


def _lasso_fold_errors(matrix: DataFrame, alphas: list[float], features: list[str], k: int,
                       gap: int = 0) -> DataFrame:
    """MAE per product, fold and alpha of expanding folds over each product's training rows.

    One aggregate of Gram statistics keyed by each row's first training fold
    gives every fold's model (cumulative sums on the driver, bounded by
    products x folds); one pass scores each test row with its fold's models.
    """
    keys = ["product_id", "fold"]
    train = matrix.filter(F.col("split") == "train")
    marked = mops.fold_marks(mops.positions(train, ["product_id"]), k, gap)
    stats = linear.gram_statistics(marked.filter(F.col("first_train_fold").isNotNull()),
                                   ["product_id", "first_train_fold"], features, "target")
    fitted = linear.fit_lasso_expanding(stats, ["product_id"], "first_train_fold", k, alphas).drop("n")
    tests = marked.filter(F.col("test_fold").isNotNull()).withColumnRenamed("test_fold", "fold")
    return mops.absolute_errors(_score_linear(tests, fitted, keys, features), [*keys, "alpha"])


def cross_validate(spark: SparkSession, tables_dir: str, estimator: str = "lasso", k: int | None = None,
                   gap: int = 0, alpha: float = 0.1, trees: TreeSettings | None = None,
                   features: list[str] | None = None) -> DataFrame:
    """Mean MAE of an estimator over expanding time-series folds of each product's training rows.

    ``estimator`` is ``'lasso'`` (4 folds by default) or ``'gbt'`` (3 folds, each fit stopping when its test
    block no longer gains).  ``gap`` leaves rows out between a fold's training rows and its test
    block; pass the label horizon to keep labels from looking into the test
    block.  One row per product: folds scored, mean MAE and per-fold MAEs.
    """
    features = features or FEATURE_ORDER
    k = k or (4 if estimator == "lasso" else 3)
    if estimator == "gbt":
        matrix = training_matrix(spark, tables_dir)
        errors = product_fits.boosted_fold_errors(matrix, features, trees or TreeSettings(), k, gap)
        errs = errors.select("product_id", F.posexplode("fold_mae").alias("fold", "mae"))
    elif estimator == "lasso":
        errs = _lasso_fold_errors(_matrix(spark, tables_dir), [alpha], features, k, gap).drop("alpha")
    else:
        raise ValueError(f"unknown estimator {estimator!r}")
    return materialize(spark, errs.groupBy("product_id").agg(
        F.lit(estimator).alias("estimator"), F.count(F.lit(1)).alias("folds"), F.avg("mae").alias("cv_mae"),
        F.sort_array(F.collect_list(F.struct("fold", "mae"))).alias("fold_mae")), "folds")


def _with_promotion(spark: SparkSession, report: DataFrame) -> DataFrame:
    promoted = F.coalesce(F.col("test_mae") < F.col("baseline_test_mae"), F.lit(False))
    return materialize(spark, report.withColumn("promoted", promoted), "models")


def tune_lasso(spark: SparkSession, tables_dir: str, trials: int = 20, k: int = 4, gap: int = 0, seed: int = 42,
               features: list[str] | None = None) -> DataFrame:
    """Search ``alpha`` (log-uniform 1e-4 to 10) minimising fold MAE per product, then refit on all rows.

    One row per product: ``alpha``, its fold error ``cv_mae``, the refitted model and its errors on both splits.
    """
    fitted = product_fits.tuned_lasso_products(training_matrix(spark, tables_dir), features or FEATURE_ORDER,
                                               mops.sample_alphas(trials, seed), k, gap)
    return _with_promotion(spark, fitted.withColumn("trials", F.lit(trials)))


# Boosted trees ---------------------------------------------------------------------------------

def fit_gbt(spark: SparkSession, tables_dir: str, settings: TreeSettings | None = None,
            features: list[str] | None = None) -> DataFrame:
    """Boosted regression trees per product on its training split, scored on both splits.

    By default 100 trees of depth 6.  The trees are in ``nodes``, in the form of saved models.
    """
    matrix = training_matrix(spark, tables_dir)
    return _with_promotion(spark, product_fits.boosted_products(matrix, features or FEATURE_ORDER, settings or TreeSettings()))


def tune_gbt(spark: SparkSession, tables_dir: str, trials: int = 8, k: int = 3, gap: int = 0, seed: int = 42,
             search_rows: int = 20_000, features: list[str] | None = None) -> DataFrame:
    """Random search over boosted-tree settings minimising fold MAE per product; the best is refitted on all rows.

    See :func:`candlecast.operators.product_fits.tuned_products`; ``trial`` is the place of the winning settings.
    """
    matrix = training_matrix(spark, tables_dir)
    return _with_promotion(spark, product_fits.tuned_products(
        matrix, features or FEATURE_ORDER, random_settings(trials, seed), k, gap, search_rows))


# The training run ------------------------------------------------------------------

def train(spark: SparkSession, tables_dir: str, window_sec: int = 60, prediction_window_sec: int = 300,
          last_n_days_to_test: int = 7, trials: int = 0, settings: TreeSettings | None = None,
          models_dir: str | None = None) -> DataFrame:
    """The whole training job for every product; returns all run records of the model store.

    Read current candles, split, fill each split, label, compute the 18 features, keep complete rows, fit boosted
    trees on train (after a search over ``trials`` settings, if any) and score model and zero-change baseline on
    the same test rows.  A run is ``production`` only when its test MAE is strictly below the baseline's, else
    ``none``.  ``models_dir`` holds the tables ``model_runs`` and ``model_files``, which the forecast jobs read.
    Each training adds a version per product and leaves the earlier ones as they are.
    """
    matrix = training_matrix(spark, tables_dir, window_sec, prediction_window_sec, last_n_days_to_test)
    if trials:
        fitted = product_fits.tuned_products(matrix, FEATURE_ORDER, random_settings(trials, 42), 3, 0, 20_000)
    else:
        fitted = product_fits.boosted_products(matrix, FEATURE_ORDER, settings or TreeSettings())
    return add_models(fitted, models_dir or work_dir(spark, "models"), window_sec, prediction_window_sec)


def add_models(fitted: DataFrame, models_dir: str, window_sec: int, prediction_window_sec: int) -> DataFrame:
    """Save fitted trees and one run record each under ``models_dir``, and return all records there.

    The trees are written first, under paths of their own.  The records (one row per product) follow as a single
    file, which appears at once: a training that fails on the way adds no run, and readers never see half of one.
    """
    spark, created = fitted.sparkSession, _dt.datetime.now(_dt.timezone.utc)
    runs_path, training = f"{models_dir}/model_runs.parquet", created.strftime("%Y%m%dT%H%M%S%f")
    path = F.concat(registry.model_name(F.col("product_id")), F.lit(f"/{training}"))
    fitted = materialize(spark, fitted.withColumn("model_path", path), "trained")
    fitted.select("model_path", "base_score", "nodes").write.mode("append").parquet(f"{models_dir}/model_files.parquet")
    previous = _read_if_exists(spark, runs_path)
    if previous is None:
        versions = spark.createDataFrame([], "product_id string, last int")
    else:
        versions = previous.groupBy("product_id").agg(F.max("version").alias("last"))
    promoted = F.coalesce(F.col("test_mae") < F.col("baseline_test_mae"), F.lit(False))
    runs = fitted.join(versions, "product_id", "left").select(
        F.xxhash64("model_path").alias("run_id"), "product_id", registry.model_name(F.col("product_id")).alias("model_name"),
        (F.coalesce("last", F.lit(0)) + 1).cast("int").alias("version"),
        F.when(promoted, "production").otherwise("none").alias("status"), F.lit(window_sec).alias("ohlc_window_sec"),
        F.lit(prediction_window_sec).alias("prediction_window_sec"),
        F.array(*map(F.lit, FEATURE_ORDER)).alias("features_to_use"), "baseline_test_mae", "test_mae", "model_path",
        F.lit(created).alias("created_at"), "train_rows", "test_rows", "train_mae")
    runs.coalesce(1).write.mode("append").parquet(runs_path)
    return spark.read.parquet(runs_path)


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.parquet(path)
