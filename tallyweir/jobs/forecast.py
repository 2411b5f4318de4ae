"""Train, backtest and apply the regression models that forecast next month's spend."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.concurrency import run_together
from tallyweir.functions.dates import add_to_year_month
from tallyweir.models import forecasting
from tallyweir.models.classifier import importance_table
from tallyweir.models.forecasting import ForecastDataset, Forecaster
from tallyweir.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    RidgeLearner,
    RegressionLearners,
)
from tallyweir.models.metrics import regression_errors
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY, compute_table_fingerprint
from tallyweir.sources.model_store import ModelStore
from tallyweir.sources.scratch import frees_scratch
from tallyweir.sources.tables import create_small_df
from tallyweir.sources.warehouse import Warehouse

FORECAST_TABLE = "cashflow_forecast"
LEARNERS = {
    "ridge": RidgeLearner(),
    "forest": RandomForestLearner(trees=300, depth=8, min_leaf=2),
    "boosted": GradientBoostingLearner(trees=300, depth=4, rate=0.05),
    "boosted_columns": GradientBoostingLearner(
        trees=300, depth=4, rate=0.05, input_share=0.8
    ),
}
BASELINE_MODEL = "last_value"

log = logging.getLogger(__name__)


def _run_backtest(
    models: Mapping[str, Forecaster], examples: ForecastDataset
) -> DataFrame:
    """Return the test months with actual spend, the last-value baseline and one prediction column per model."""
    test_df = examples.test.withColumn(
        BASELINE_MODEL, F.col("inputs")[examples.names.index("spend_lag1")]
    )
    for name, model in models.items():
        test_df = model.predict(test_df, name)
    return test_df.select(
        *ACCOUNT_MONTH_KEY,
        "recency_rank",
        F.col("label").alias("actual"),
        BASELINE_MODEL,
        *models,
    )


def _write_error_metrics(
    backtest_df: DataFrame, model_names: Iterable[str], warehouse: Warehouse
) -> dict[str, float]:
    """Write error metrics for each model and the baseline, flagging the model with the lowest MAE; return the MAEs."""
    predictions_df = backtest_df.unpivot(
        "actual", [BASELINE_MODEL, *model_names], "model", "predicted"
    )
    metrics = sorted(
        predictions_df.groupBy("model")
        .agg(*regression_errors("actual", "predicted"))
        .collect()
    )
    _, best_model = min(
        (row["mae"], row["model"]) for row in metrics if row["model"] != BASELINE_MODEL
    )
    schema = (
        "model string, mae double, rmse double, r2 double, mape double, is_best boolean"
    )
    rows = [(*row, row["model"] == best_model) for row in metrics]
    warehouse.write(
        "forecast_comparison", create_small_df(warehouse.spark, rows, schema)
    )
    return {f"{row['model']}_mae": row["mae"] for row in metrics}


@frees_scratch
def forecast(
    examples: ForecastDataset,
    warehouse: Warehouse,
    learners: RegressionLearners = LEARNERS,
) -> DataFrame:
    """Fit the regressors (four by default) across all accounts, backtest them, and overwrite the forecasts."""
    if examples.train.isEmpty():
        log.warning("no account has enough months to train on; there are no forecasts")
        amount_fields = ", ".join(f"{name} double" for name in (*learners, "ensemble"))
        empty_df = create_small_df(
            warehouse.spark,
            [],
            f"account_id bigint, forecast_month string, {amount_fields}",
        )
        return warehouse.write(FORECAST_TABLE, empty_df)

    warehouse.write("forecast_inputs", examples.ranking())
    train_df = examples.train
    selected_features = examples.selected_inputs()
    all_features = examples.all_inputs()
    features = {
        name: selected_features if isinstance(learner, RidgeLearner) else all_features
        for name, learner in learners.items()
    }
    fit_tasks = {
        name: partial(Forecaster.fit, learner, train_df, features[name])
        for name, learner in learners.items()
    }
    models = run_together(
        {
            "models": partial(run_together, fit_tasks),
            "folds": lambda: warehouse.write(
                "forecast_folds",
                forecasting.walk_forward_validate(learners, features, train_df),
            ),
        }
    )["models"]

    feature_names = all_features.names(examples.names)
    importances_df = importance_table(
        warehouse.spark, {"forest": models["forest"].model}, feature_names
    )
    tables = {
        "forecast_backtest": _run_backtest(models, examples),
        "forecast_importances": importances_df,
    }
    backtest_df = warehouse.write_all(tables)["forecast_backtest"]
    artifacts = {
        name: model.to_artifact(examples.names) for name, model in models.items()
    }
    data_hash = compute_table_fingerprint(
        train_df.select("label", all_features.values().alias("inputs"))
    )
    ModelStore(warehouse).save(
        "cashflow_models",
        artifacts,
        data_hash,
        _write_error_metrics(backtest_df, models, warehouse),
    )

    # An account's latest month is always in the test set, so its predictions are already in the backtest.
    forecasts_df = backtest_df.filter(F.col("recency_rank") == 1).select(
        "account_id",
        add_to_year_month("year_month", 1).alias("forecast_month"),
        *models,
        (sum(F.col(name) for name in models) / len(models)).alias("ensemble"),
    )
    return warehouse.write(FORECAST_TABLE, forecasts_df)
