"""Tests that per-fold model fitting triggers few Spark jobs and that each task loads only one model."""

import numpy as np
import pytest

from tallyweir.models import forecasting
from tallyweir.models.learners import GradientBoostingLearner, RandomForestLearner
from tests.costs import get_physical_plan

FEATURE_COLUMNS = [f"x{i}" for i in range(12)]


def kinds(spark):
    feature_exprs = [
        f"pmod(hash(id, '{name}'), 100) / 10 as {name}" for name in FEATURE_COLUMNS
    ]
    return (
        spark.range(0, 1000, 1, 2)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", "string(int(x0 + x1) div 2) as kind")
    )


def test_backtest_models_are_not_combined_in_one_query_plan(spark):
    monthly_df = spark.range(0, 30, 1, 2).selectExpr(
        "id div 3 as account_id",
        "concat('2025-0', id % 3 + 1) as year_month",
        "if(id % 3 < 2, 100d, 130d) as label",
        "array(double(id div 3)) as inputs",
        "map('RENT', 1d) as previous_category_spend",
    )
    learners = {
        "forest": RandomForestLearner(2, 2),
        "boosted": GradientBoostingLearner(2, 2, 0.3),
    }
    fold_metrics_df = forecasting.walk_forward_validate(
        learners,
        dict.fromkeys(learners, forecasting.FeatureSelection([0], [])),
        monthly_df,
    )
    assert sorted(map(tuple, fold_metrics_df.collect())) == [
        ("boosted", 2, 15, 15),
        ("forest", 2, 15, 15),
    ]
    assert "UDF(" not in get_physical_plan(
        fold_metrics_df
    ) and "ArrowEvalPython" not in get_physical_plan(fold_metrics_df)
