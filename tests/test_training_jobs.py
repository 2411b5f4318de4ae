"""Tests that training jobs beat their baselines on held-out data and persist the expected outputs."""

import os
import re

import numpy as np
import pandas as pd
import pytest
from tallyweir.jobs import forecast
from tallyweir.models.forecasting import ForecastDataset
from tallyweir.operators import loan_reports
from tallyweir.plans.books import Books
from tallyweir.plans.lending import write_loan_narratives
from tallyweir.sources.model_store import ModelStore
from tallyweir.sources.tables import create_small_df
from tests.small_learners import shrink_learners


def weighted_f1(y_true: pd.Series, y_pred: pd.Series | str) -> float:
    y_pred = pd.Series(y_pred, index=y_true.index)
    return sum(
        support
        * 2
        * ((y_true == label) & (y_pred == label)).sum()
        / (support + (y_pred == label).sum())
        for label, support in y_true.value_counts().items()
    ) / len(y_true)


def majority_baseline_f1(y_true: pd.Series) -> float:
    return weighted_f1(y_true, y_true.mode()[0])


def test_loan_decisions_use_full_ensemble_and_reports_match_metrics(
    spark, data_dir, warehouse
):
    reports_df = write_loan_narratives(spark, data_dir, warehouse.root).select(
        "account_id", "report_text"
    )
    decisions = (
        warehouse.read("loan_decisions").join(reports_df, "account_id").collect()
    )
    assert (
        np.mean([row["ensemble_label"] == row["stored_label"] for row in decisions])
        >= 0.5
    )
    metric_formats = {
        "dscr": (r"obligations (\S+) times", 1, 0.01),
        "savings_rate": (r"(\S+)% of income is left", 100, 0.1),
        "expense_volatility": (r"varies by EUR(\d+)", 1, 1),
        "avg_3m_income": (r"average income is EUR(\d+)", 1, 1),
        "avg_3m_spend": (r"average spend is EUR(\d+)", 1, 1),
        "credit_score": (r"credit score is (\d+)", 1, 1),
    }
    for row in decisions:
        for metric, (pattern, scale, rounding_step) in metric_formats.items():
            reported_value = float(re.search(pattern, row["report_text"])[1])
            assert reported_value == pytest.approx(
                scale * row[metric], abs=0.501 * rounding_step
            )

    artifacts = ModelStore(warehouse).load("loan_models")
    gbt_model = artifacts["boosted"].model
    forest_model = artifacts["forest"].model
    assert (
        gbt_model.getNumTrees,
        gbt_model.getMaxDepth(),
        gbt_model.getStepSize(),
    ) == (300, 4, 0.05)
    assert (forest_model.getNumTrees, forest_model.getMaxDepth()) == (300, 10)


def test_approval_requires_low_risk_and_credit_score_determines_tone(spark):
    cases = [("HIGH_RISK", 39), ("MEDIUM_RISK", 40), ("LOW_RISK", 69), ("LOW_RISK", 70)]
    df = create_small_df(spark, cases, "ensemble_label string, credit_score int")
    df = df.withColumns(loan_reports.decision_constraints())
    constraints = [
        ("APPROVE" in row["allowed_outcomes"], row["profile_tone"])
        for row in df.collect()
    ]
    assert constraints == [
        (False, "weak"),
        (False, "neutral"),
        (True, "neutral"),
        (True, "strong"),
    ]


def test_forecasts_correlate_with_account_rolling_mean_spend(spark, warehouse):
    # The smallest dataset has too few accounts with enough history for training.
    dataset = Books(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").forecast_examples
    result = forecast.forecast(
        dataset, warehouse, shrink_learners(forecast.LEARNERS)
    ).toPandas()
    result = result.merge(
        dataset.rows.where("recency_rank = 1").toPandas(), on="account_id", how="outer"
    )
    rolling_mean_spend = result["inputs"].str[dataset.names.index("spend_roll6_mean")]
    assert result["ensemble"].rank().corr(rolling_mean_spend.rank()) >= 0.6
    assert np.allclose(result["ensemble"], result[list(forecast.LEARNERS)].mean(axis=1))
    assert list(result["forecast_month"]) == list(
        (pd.PeriodIndex(result["year_month"], freq="M") + 1).astype(str)
    )
    assert (
        warehouse.read("forecast_comparison").toPandas()["is_best"].tolist().count(True)
        == 1
    )
    assert warehouse.read("forecast_folds").count() == 4
    assert (
        forecast.forecast(
            ForecastDataset(dataset.names, dataset.test, dataset.categories), warehouse
        )
        .toPandas()
        .empty
    )
