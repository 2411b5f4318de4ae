"""Tests for supervised model components, using closed-form and brute-force results as references."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyweir.models import forecasting, splits
from tallyweir.models.forecasting import ForecastDataset
from tallyweir.models.learners import build_training_table, with_features
from tallyweir.operators import skew
from tallyweir.sources.tables import create_small_df


def make_banded_df(spark, classes):
    """Build a training table whose class is the equal-width bin that contains ``x``."""
    x = F.col("id") % 100
    df = spark.range(300).select(
        "id", x.alias("x"), F.floor(x * classes / 100).cast("string").alias("band")
    )
    return build_training_table(with_features(df, ["x"]), ["id"])


def test_ridge_backtest_matches_closed_form_solution(books):
    dataset = books.forecast_examples
    selected_names = [
        row["feature"] for row in dataset.ranking().where("selected").collect()
    ]
    selection = dataset.selected_inputs()
    assert sorted(selection.names(dataset.names)) == sorted(selected_names)
    monthly_pdf = (
        dataset.rows.withColumn("inputs", selection.values())
        .toPandas()
        .sort_values(["account_id", "year_month"])
    )
    features = np.vstack(monthly_pdf["inputs"])
    spend = monthly_pdf["label"].to_numpy()
    is_test = monthly_pdf["is_test"]
    scaled = (features - features[~is_test].mean(axis=0)) / features[~is_test].std(
        axis=0
    )
    x_train = scaled[~is_test]
    weights = np.linalg.solve(
        x_train.T @ x_train + 10 * np.eye(len(selected_names)),
        x_train.T @ spend[~is_test],
    )
    predicted = [
        row["predicted"]
        for row in sorted(forecasting.backtest_ridge(dataset).collect())
    ]
    assert predicted == pytest.approx(
        scaled[is_test] @ weights + spend[~is_test].mean(), rel=1e-9
    )


def test_f_score_is_zero_for_constant_and_infinite_for_perfectly_correlated_features(
    spark,
):
    category_spend = [
        {"zero": 0.0, "same": 2.0},
        {"same": 2.0},
        {"same": 2.0},
        {"same": 2.0},
        {"same": 2.0, "once": 9.0},
    ]
    rows = [
        (False, float(n), [7.0, 0.3 * n + 1, float(n % 2)], category_spend[n])
        for n in range(5)
    ]
    schema = "is_test boolean, label double, inputs array<double>, previous_category_spend map<string, double>"
    categories_df = create_small_df(
        spark, zip(["zero", "same", "once", "never"]), "category string"
    )
    dataset = ForecastDataset(
        ["flat", "line", "zigzag"], create_small_df(spark, rows, schema), categories_df
    )
    scores = {
        row["feature"].removesuffix("_lag1"): row["f_score"]
        for row in dataset.ranking().collect()
    }
    zero_scores = dict.fromkeys(("flat", "zigzag", "zero", "same", "never"), 0)
    assert scores == pytest.approx({"line": np.inf, "once": 3, **zero_scores})


def test_expanding_window_folds_end_at_last_month():
    assert forecasting.build_expanding_window_folds(list("abcdefg"), 2) == [
        ("d", "e"),
        ("f", "g"),
    ]
    assert forecasting.build_expanding_window_folds(list("ab")) == [("b", "b")]
    assert forecasting.build_expanding_window_folds(["a"]) == []


def test_stratified_folds_are_contiguous_and_balanced_per_class_and_overall(spark):
    rows = [
        (100 * size + i, f"class{size}")
        for size in (1, 2, 3, 7, 11, 14, 26)
        for i in range(size)
    ]
    folds = splits.with_stratified_folds(
        create_small_df(spark, rows, "id long, label string"),
        "label",
        skew.order_by_id("id"),
    )
    folds = folds.toPandas().sort_values("id")
    fold_sizes = folds.groupby(["label", "fold"]).size().unstack(fill_value=0)
    assert (
        list(fold_sizes.columns) == [1, 2, 3, 4, 5]
        and folds.groupby("label")["fold"].is_monotonic_increasing.all()
    )
    assert np.ptp(fold_sizes.to_numpy(), axis=1).max() == np.ptp(fold_sizes.sum()) == 1
