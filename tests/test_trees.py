"""Tests that full-size random forests and gradient-boosted trees train in a small number of Spark jobs."""

import numpy as np
import pytest
from tallyweir.models import boosting, learners
from tallyweir.models.forecasting import Forecaster, FeatureSelection
from tallyweir.models.learners import GradientBoostingLearner, with_features
from tests.costs import cost_of


def make_grid_classes_df(spark):
    """Build a DataFrame whose class label is the grid cell containing ``(x, y)``."""
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "id", "pmod(hash(id), 30) as x", "pmod(hash(-id), 20) as y"
    )
    return with_features(
        df.selectExpr("*", "concat(x div 10, y div 10) as square"), ["x", "y"]
    )


def accuracy(classifier, df, label_col) -> float:
    return np.mean(
        [
            row[label_col] == row["predicted"]
            for row in classifier.predict(df, [label_col]).collect()
        ]
    )


def test_boosted_forecaster_trains_on_all_partitions_in_few_jobs(spark, monkeypatch):
    monkeypatch.setattr(learners, "_LEAST_VALUES_PER_TASK", 1500)
    train_df = make_grid_classes_df(spark).selectExpr(
        "id as account_id",
        "'2025-01' as year_month",
        "double(500 + 100 * (x div 10) * (y div 10)) as label",
        "array(double(x)) as inputs",
        "map('RENT', double(y)) as previous_category_spend",
    )
    with cost_of(spark) as cost:
        forecaster = Forecaster.fit(
            GradientBoostingLearner(30, 4, 0.3),
            train_df,
            FeatureSelection([0], ["RENT"]),
        )
    assert cost.jobs < 60
    assert all(
        abs(row["predicted"] - row["label"]) < 1
        for row in forecaster.predict(train_df).collect()
    )
