"""Rules over the table of training runs: promotion, selection and feature lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODEL_SUFFIX = "_price_change_predictor"


def model_name(product_id: Column) -> Column:
    """Registry name of a product's model: ``/`` replaced by ``_`` plus the model suffix."""
    return F.concat(F.regexp_replace(product_id, "/", "_"), F.lit(MODEL_SUFFIX))


def promotion(runs: DataFrame) -> DataFrame:
    """``promoted`` iff test MAE is strictly below the baseline's (a tie or a failed run is not);
    ``horizon_ok`` iff the horizon is a whole number of candles."""
    promoted = F.coalesce(F.col("test_mae") < F.col("baseline_test_mae"), F.lit(False))
    horizon_ok = F.coalesce((F.col("ohlc_window_sec") > 0) &
                            (F.pmod(F.col("prediction_window_sec"), F.col("ohlc_window_sec")) == 0), F.lit(False))
    return runs.select("run_id", "product_id", promoted.alias("promoted"), horizon_ok.alias("horizon_ok"))


def select_models(runs: DataFrame, status: str = "production") -> DataFrame:
    """Per product, the newest run with ``status``: highest version, then latest creation, then run id.

    Rows whose model name does not follow the registry naming rule are ignored.
    """
    cand = runs.filter((F.col("status") == status) & (F.col("model_name") == model_name(F.col("product_id"))))
    newest = Window.partitionBy("product_id").orderBy(
        F.col("version").desc(), F.col("created_at").desc(), F.col("run_id").desc())
    return (cand.withColumn("__rn", F.row_number().over(newest)).filter(F.col("__rn") == 1)
            .select("product_id", "run_id", "version", "ohlc_window_sec", "prediction_window_sec",
                    "features_to_use", "model_path"))


def feature_positions(runs: DataFrame) -> DataFrame:
    """One row per run and feature in recorded order; a repeated name keeps its first position."""
    exploded = runs.select("run_id", "features_to_use",
                           F.posexplode("features_to_use").alias("position", "feature_name"))
    first = F.array_position("features_to_use", F.col("feature_name")) - 1 == F.col("position")
    return exploded.filter(first).select("run_id", F.col("position").cast("int"), "feature_name")


def validate_requests(requests: DataFrame, markets: DataFrame, runs: DataFrame) -> DataFrame:
    """Accept a request when its product is a served market with a production model.

    The product text must equal a market id exactly.  ``reason`` is the first
    failing check: ``unknown_product``, ``not_served``, ``no_model``.  Both
    lookups are joins on the product (one row per product on the right), so
    the adaptive planner broadcasts them when their measured size allows.
    """
    m = markets.select("product_id", F.col("served").alias("__served"))
    with_model = (runs.filter(F.col("status") == "production").select("product_id").distinct()
                  .withColumn("__has_model", F.lit(True)))
    df = requests.select("request_id", "product_id").join(m, "product_id", "left") \
        .join(with_model, "product_id", "left")
    reason = (F.when(F.col("__served").isNull(), "unknown_product")
              .when(~F.col("__served"), "not_served")
              .when(F.col("__has_model").isNull(), "no_model"))
    return df.select("request_id", "product_id", reason.isNull().alias("accepted"), reason.alias("reason"))
