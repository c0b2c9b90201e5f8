"""Serving-side jobs over the runs table, markets and forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlecast.operators import registry
from candlecast.sources.tables import read_table


def promotion_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run beat its baseline strictly, and whether its horizon is whole candles."""
    return registry.promotion(read_table(spark, tables_dir, "model_runs"))


def select_model(spark: SparkSession, tables_dir: str, status: str = "production") -> DataFrame:
    """Newest run with the given status per product, with its window, horizon and features."""
    return registry.select_models(read_table(spark, tables_dir, "model_runs"), status)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature names of every run in recorded model order."""
    return registry.feature_positions(read_table(spark, tables_dir, "model_runs"))


def validate_forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast requests accepted or rejected by market and production model."""
    return registry.validate_requests(read_table(spark, tables_dir, "forecast_requests"),
                                      read_table(spark, tables_dir, "markets"),
                                      read_table(spark, tables_dir, "model_runs"))
