"""Monthly spend forecasting: lag features, feature selection, regressors and backtests."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.concurrency import run_together
from tallyweir.functions.columns import constant_array, case_when
from tallyweir.functions.dates import month_start
from tallyweir.functions.money import to_cents, sum_euros
from tallyweir.models.boosting import BoostedTrees
from tallyweir.models.learners import (
    GradientBoostingLearner,
    RidgeLearner,
    RegressionLearner,
    RegressionLearners,
    build_training_table,
    with_vector_size,
)
from tallyweir.models.metrics import regression_errors
from tallyweir.operators.credit import account_history_window, recency
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY, is_debit
from tallyweir.operators.skew import with_serial_number
from tallyweir.operators.spending import build_category_spend_maps
from tallyweir.sources.model_store import Artifact
from tallyweir.sources.scratch import materialize
from tallyweir.sources.tables import create_small_df

FIRST_USABLE_MONTH = 8
TEST_MONTHS = 8
MIN_SELECTED, MAX_SELECTED = 5, 10
TIME_SERIES_FOLDS = 5

_FEATURE_RANK_ORDER = ("weakness", "feature", "position")

HISTORY_FEATURES = (
    "spend_lag1",
    "spend_lag2",
    "spend_lag3",
    "income_lag1",
    "income_lag2",
    "spend_roll3_mean",
    "spend_roll3_std",
    "spend_roll6_mean",
    "spend_roll6_max",
    "spend_trend",
    "month_num",
    "is_year_end",
    "is_year_start",
    "quarter",
    "overdraft_lag1",
    "volatility_lag1",
    "savings_rate_lag1",
    "tx_count_lag1",
    "dscr",
    "debt_payments",
)


def add_history_features(rolling_df: DataFrame) -> DataFrame:
    """Add lag, rolling and seasonal features, ``recency_rank`` and ``is_test``, and drop the warm-up months."""
    history_window = account_history_window()
    trailing_6m_window = history_window.rowsBetween(-6, -1)
    first_day = month_start("year_month")

    def lag(column: str, months: int = 1) -> Column:
        return F.lag(column, months).over(history_window)

    features = {
        **{f"spend_lag{months}": lag("spend", months) for months in (1, 2, 3)},
        **{f"income_lag{months}": lag("income", months) for months in (1, 2)},
        **{
            f"{column}_lag1": lag(column)
            for column in ("overdraft", "savings_rate", "tx_count")
        },
        "volatility_lag1": lag("expense_volatility"),
        "spend_roll3_mean": lag("avg_3m_spend"),
        "spend_roll3_std": lag("expense_volatility"),
        "spend_roll6_mean": F.sum(to_cents("spend")).over(trailing_6m_window) / 600,
        "spend_roll6_max": F.max("spend").over(trailing_6m_window),
        "spend_trend": (to_cents(lag("spend")) - to_cents(lag("spend", 3))) / 100,
        "month_num": F.month(first_day),
        "is_year_end": (F.month(first_day) >= 11).cast("int"),
        "is_year_start": (F.month(first_day) <= 2).cast("int"),
        "quarter": F.quarter(first_day),
    }
    return _prepare_forecast_months(rolling_df.withColumns(features))


def _prepare_forecast_months(monthly_df: DataFrame) -> DataFrame:
    ranked_df = monthly_df.withColumns(
        {
            "month_no": F.row_number().over(account_history_window()),
            "recency_rank": recency(),
        }
    )
    usable_df = ranked_df.filter(F.col("month_no") >= FIRST_USABLE_MONTH)
    return usable_df.withColumn("is_test", F.col("recency_rank") <= TEST_MONTHS)


def compute_naive_errors(cleaned_df: DataFrame) -> DataFrame:
    """Compute per-account test errors for the naive baseline, which predicts the previous month's spend."""
    monthly_df = cleaned_df.groupBy(*ACCOUNT_MONTH_KEY).agg(
        sum_euros("debit", is_debit()).alias("spend")
    )
    monthly_df = _prepare_forecast_months(
        monthly_df.withColumn(
            "spend_lag1", F.lag("spend").over(account_history_window())
        )
    )
    error_metrics = regression_errors("spend", "spend_lag1")
    return (
        monthly_df.filter("is_test")
        .groupBy("account_id")
        .agg(F.count("*").cast("int").alias("test_months"), *error_metrics)
    )


class FeatureSelection(NamedTuple):
    """The features a model uses: indices into ``ForecastDataset.names``, and categories of last month's spend."""

    positions: Sequence[int]
    categories: Sequence[str]

    def values(self) -> Column:
        """Return the selected feature values as one array. This is the only place the sparse maps are densified."""
        category_spend = F.col("previous_category_spend")
        return F.concat(
            F.transform(
                constant_array(self.positions, "int"),
                lambda position: F.col("inputs")[position],
            ),
            F.transform(
                constant_array(self.categories, "string"),
                lambda category: F.zeroifnull(category_spend[category]),
            ),
        )

    def vector(self) -> Column:
        """Return the selected feature values as the MLlib vector column ``features``."""
        return with_vector_size(
            array_to_vector(self.values()),
            "features",
            len(self.positions) + len(self.categories),
        )

    def names(self, history_names: Sequence[str]) -> list[str]:
        """Return the selected feature names, in the same order as ``values``."""
        return [history_names[position] for position in self.positions] + [
            f"{name}_lag1" for name in self.categories
        ]


@dataclass(frozen=True)
class ForecastDataset:
    """One row per account and month, with spend as ``label`` and all candidate features.

    The ``inputs`` array holds the features listed in ``names``. The sparse map ``previous_category_spend`` holds
    only the categories with spend in the previous month, so rows stay small however many ``categories`` there are.
    """

    names: Sequence[str]
    rows: DataFrame
    categories: DataFrame

    @classmethod
    def build(cls, profile_df: DataFrame, categorized_df: DataFrame) -> ForecastDataset:
        """Join history features with last month's spend by category. ``categorized_df`` should be materialized."""
        monthly_df = add_history_features(profile_df).join(
            build_category_spend_maps(categorized_df), list(ACCOUNT_MONTH_KEY)
        )
        feature_cols = (
            F.array(*HISTORY_FEATURES).alias("inputs"),
            "previous_category_spend",
        )
        examples_df = monthly_df.select(
            *ACCOUNT_MONTH_KEY,
            "recency_rank",
            "is_test",
            F.col("spend").alias("label"),
            *feature_cols,
        )
        categories_df = categorized_df.filter(is_debit()).select("category").distinct()
        return cls(
            HISTORY_FEATURES,
            materialize(examples_df, "forecast-examples"),
            categories_df,
        )

    @property
    def train(self) -> DataFrame:
        """The training set: all but each account's last eight months."""
        return self.rows.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        """The test set: each account's last eight months."""
        return self.rows.filter("is_test")

    def _f_scores(self) -> tuple[DataFrame, int]:
        """Return the F statistic of each feature present in the training set, and the number of features to select.

        Missing map entries count as zeros. They are included in the moments as an extra group with a known mean.
        """
        value, label = F.col("value"), F.col("label")
        row_count, label_mean, label_variance, label_varies = self.train.agg(
            F.count("*"), F.avg(label), F.var_pop(label), F.min(label) < F.max(label)
        ).first()
        history_df = self.train.select(
            label, F.posexplode("inputs").alias("position", "value")
        )
        spend_df = self.train.select(
            label, F.explode("previous_category_spend").alias("category", "value")
        )

        density = F.count("*") / row_count
        feature_variance = density * (
            F.var_pop(value) + F.pow(F.avg(value), 2) * (1 - density)
        )
        covariance_correction = F.when(
            density < 1, F.avg(value) * (F.avg(label) - label_mean)
        ).otherwise(0.0)
        r_squared = F.try_divide(
            F.pow(density * (F.covar_pop(value, label) + covariance_correction), 2),
            feature_variance * label_variance,
        )
        is_constant = (F.min(value) == F.max(value)) & (
            (density == 1) | (F.max(value) == 0)
        )
        edge_cases = [
            (is_constant | F.lit(row_count < 3 or not label_varies), 0.0),
            (r_squared > 1 - 1e-14, math.inf),
        ]
        f_score = case_when(
            edge_cases, F.try_divide(r_squared * (row_count - 2), 1 - r_squared)
        )
        values_df = history_df.unionByName(spend_df, allowMissingColumns=True)
        scores_df = values_df.groupBy("position", "category").agg(
            f_score.alias("f_score")
        )
        return scores_df, min(MAX_SELECTED, max(MIN_SELECTED, row_count // 2))

    def _in_order(self, scores_df: DataFrame) -> DataFrame:
        """Return every candidate with its score, its name as ``feature``, and the ``_FEATURE_RANK_ORDER`` sort keys."""
        history_df = create_small_df(
            self.rows.sparkSession, zip(range(len(self.names))), "position int"
        )
        default_scores_df = history_df.unionByName(
            self.categories, allowMissingColumns=True
        ).withColumn("f_score", F.lit(0.0))
        feature_name = F.coalesce(
            constant_array(self.names, "string")[F.col("position")],
            F.concat("category", F.lit("_lag1")),
        )
        all_scores_df = (
            scores_df.unionByName(default_scores_df)
            .groupBy("position", "category")
            .agg(F.max("f_score").alias("f_score"))
        )
        # Round to ten decimal places so that scores differing only by floating-point error tie.
        return all_scores_df.withColumns(
            {"feature": feature_name, "weakness": -F.round(F.log1p("f_score"), 10)}
        )

    def ranking(self) -> DataFrame:
        """Rank all candidate features by F statistic against spend on the training set, and flag the selected ones."""
        scores_df, num_selected = self._f_scores()
        ranked_df = with_serial_number(
            self._in_order(scores_df), _FEATURE_RANK_ORDER, "feature_rank"
        ).drop("weakness")
        rank = F.col("feature_rank")
        return ranked_df.withColumns(
            {"feature_rank": rank.cast("int"), "selected": rank <= num_selected}
        )

    def selected_inputs(self) -> FeatureSelection:
        """Return the top features, as selected by ``ranking``."""
        scores_df, num_selected = self._f_scores()
        top_features = (
            self._in_order(scores_df)
            .orderBy(*_FEATURE_RANK_ORDER)
            .limit(num_selected)
            .collect()
        )
        return FeatureSelection(
            *(
                sorted({row[name] for row in top_features} - {None})
                for name in ("position", "category")
            )
        )

    def all_inputs(self) -> FeatureSelection:
        """Return all features a tree could split on, which excludes categories absent from the training set."""
        train_categories_df = self.train.select(
            F.explode(F.map_keys("previous_category_spend"))
        ).distinct()
        return FeatureSelection(
            list(range(len(self.names))),
            sorted(row[0] for row in train_categories_df.collect()),
        )


@dataclass(frozen=True)
class Forecaster:
    """A fitted regressor and the features it uses."""

    inputs: FeatureSelection
    model: Model | BoostedTrees

    @classmethod
    def fit(
        cls, learner: RegressionLearner, train_df: DataFrame, features: FeatureSelection
    ) -> Forecaster:
        """Fit a regressor for ``label`` on the selected features, using all rows. ``train_df`` must not be empty."""
        vectors_df = train_df.select(*ACCOUNT_MONTH_KEY, "label", features.vector())
        prepared_df = (
            vectors_df
            if isinstance(learner, RidgeLearner)
            else build_training_table(vectors_df, ACCOUNT_MONTH_KEY)
        )
        if isinstance(learner, GradientBoostingLearner):
            weighted_df = prepared_df.withColumn("weight", F.lit(1.0))
            return cls(
                features,
                BoostedTrees.fit(learner, weighted_df, ACCOUNT_MONTH_KEY, binary=False),
            )
        return cls(features, learner.regressor(train_df).fit(prepared_df))

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the prediction as the column ``output_col``."""
        vectors_df = df.select("*", self.inputs.vector())
        if isinstance(self.model, BoostedTrees):
            return vectors_df.withColumn(output_col, self.model.outputs()[0]).drop(
                "features"
            )
        return (
            self.model.transform(vectors_df)
            .drop("features")
            .withColumnRenamed("prediction", output_col)
        )

    def to_artifact(self, history_names: Sequence[str]) -> Artifact:
        """Package the regressor and its feature names for the model store."""
        return Artifact({"inputs": self.inputs.names(history_names)}, self.model)


def backtest_ridge(dataset: ForecastDataset) -> DataFrame:
    """Compare actual spend with the ridge forecast on the test set. The result is empty without training data."""
    if dataset.train.isEmpty():
        predictions_df = dataset.test.limit(0).withColumn("predicted", F.lit(0.0))
    else:
        ridge = Forecaster.fit(RidgeLearner(), dataset.train, dataset.selected_inputs())
        predictions_df = ridge.predict(dataset.test)
    residual = F.col("label") - F.col("predicted")
    return predictions_df.select(
        *ACCOUNT_MONTH_KEY,
        "recency_rank",
        F.col("label").alias("actual"),
        "predicted",
        residual.alias("gap"),
    )


def build_expanding_window_folds(
    months: Sequence[str], num_folds: int = TIME_SERIES_FOLDS
) -> list[tuple[str, str]]:
    """Return the first and last month of up to ``num_folds`` equal test periods at the end of the sorted ``months``."""
    num_folds = min(num_folds, len(months) - 1)
    if num_folds < 1:
        return []
    fold_size = len(months) // (num_folds + 1)
    starts = range(len(months) - num_folds * fold_size, len(months), fold_size)
    return [(months[start], months[start + fold_size - 1]) for start in starts]


def walk_forward_validate(
    learners: RegressionLearners,
    features_by_model: Mapping[str, FeatureSelection],
    train_df: DataFrame,
) -> DataFrame:
    """Return the mean and standard deviation of each model's MAE across folds, each trained on all earlier months."""
    month = F.col("year_month")
    folds = build_expanding_window_folds(
        sorted(row[0] for row in train_df.select(month).distinct().collect())
    )

    def evaluate_fold(
        name: str, first_month: str, last_month: str
    ) -> tuple[str, float]:
        forecaster = Forecaster.fit(
            learners[name],
            train_df.filter(month < first_month),
            features_by_model[name],
        )
        predictions_df = forecaster.predict(
            train_df.filter(month.between(first_month, last_month))
        )
        # Collect each fold separately: a single plan over all folds would make every task load every model.
        return (
            name,
            predictions_df.agg(
                F.avg(F.abs(F.col("label") - F.col("predicted")))
            ).first()[0],
        )

    evaluations = {
        (name, fold): partial(evaluate_fold, name, *fold)
        for name in learners
        for fold in folds
    }
    return (
        create_small_df(
            train_df.sparkSession,
            run_together(evaluations).values(),
            "model string, mae double",
        )
        .groupBy("model")
        .agg(
            F.count("*").alias("folds"),
            F.avg("mae").alias("mae_mean"),
            F.stddev_pop("mae").alias("mae_std"),
        )
    )
