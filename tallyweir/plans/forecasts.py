"""Queries for forecasting monthly spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs import forecast
from tallyweir.models import forecasting
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY
from tallyweir.plans.books import Books, job_inputs


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag, rolling and seasonal features for the spend forecast, per account and month."""
    monthly_features = forecasting.add_history_features(Books(spark, data_dir).profile)
    return monthly_features.select(
        *ACCOUNT_MONTH_KEY, "is_test", "spend", *forecasting.HISTORY_FEATURES
    )


def select_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate features by F-score against spend and select those for the linear model."""
    return (
        Books(spark, data_dir)
        .forecast_examples.ranking()
        .select("feature", "f_score", "feature_rank", "selected")
    )


def ridge_spend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ridge regression forecast against actual spend in each account's last eight months."""
    return forecasting.backtest_ridge(Books(spark, data_dir).forecast_examples)


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-account errors for the naive baseline, which uses the previous month's spend as its forecast."""
    return forecasting.compute_naive_errors(Books(spark, data_dir).cleaned_amounts)


def forecast_cashflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and backtest four regressors, and forecast each account's spend for its next month."""
    with job_inputs(spark, data_dir, output_dir) as (views, warehouse):
        return forecast.forecast(views.forecast_examples, warehouse)
