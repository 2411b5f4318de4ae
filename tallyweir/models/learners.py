"""Model types, their hyperparameters, and training table preparation.

A learner holds only hyperparameters. For models fitted by MLlib, ``classifier`` and ``regressor`` build the estimator.
Classifiers are fitted on a seeded sample of at most ``max_rows`` labelled rows, which also bounds the size of a deep
forest. Regressors are fitted on all rows, and every model scores all rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.models.splits import SEED
from tallyweir.sources.scratch import get_checkpoint_dir

MAX_FIT_ROWS = 100_000

_LEAST_VALUES_PER_TASK = 2_000_000
_MAX_VALUES_PER_TASK = 20_000_000
_TARGET_PARALLELISM = 16
_SPLIT_STATISTICS_MB = 64


@dataclass(frozen=True)
class LogisticLearner:
    """Multinomial logistic regression with a unit L2 penalty; ``standardize`` scales the features during fitting."""

    iterations: int = 1000
    standardize: bool = True
    balanced: bool = True
    max_rows: int = MAX_FIT_ROWS

    def classifier(self, row_count: int) -> LogisticRegression:
        return LogisticRegression(
            family="multinomial",
            regParam=1 / row_count,
            maxIter=self.iterations,
            standardization=self.standardize,
            weightCol="weight",
        )


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest; ``balanced`` gives every class the same total weight, and ``bins`` caps the bins per feature."""

    trees: int
    depth: int
    min_leaf: int = 1
    bins: int = 32
    balanced: bool = False
    max_rows: int = MAX_FIT_ROWS

    def classifier(self, row_count: int) -> RandomForestClassifier:
        return RandomForestClassifier(**self._settings(), weightCol="weight")

    def regressor(self, train_df: DataFrame) -> RandomForestRegressor:
        return RandomForestRegressor(**self._settings(), featureSubsetStrategy="all")

    def _settings(self) -> dict:
        return {
            "numTrees": self.trees,
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf,
            "maxBins": self.bins,
            "maxMemoryInMB": _SPLIT_STATISTICS_MB,
            "seed": SEED,
        }


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees with per-tree row and feature subsampling."""

    trees: int
    depth: int
    rate: float
    row_share: float = 0.8
    input_share: float = 1.0
    balanced: bool = False
    max_rows: int = MAX_FIT_ROWS


@dataclass(frozen=True)
class RidgeLearner:
    """Ridge regression: least squares plus ``penalty`` times the squared coefficients of the standardized features."""

    penalty: float = 10.0

    def regressor(self, train_df: DataFrame) -> LinearRegression:
        # MLlib averages the loss and divides the penalty by the label's standard deviation; compensate for both.
        row_count, label_stddev = train_df.agg(
            F.count("*"), F.stddev_pop("label")
        ).collect()[0]
        return LinearRegression(
            solver="normal", regParam=self.penalty * label_stddev / row_count
        )


ClassificationLearner = LogisticLearner | RandomForestLearner | GradientBoostingLearner
RegressionLearner = RidgeLearner | RandomForestLearner | GradientBoostingLearner
ClassificationLearners = Mapping[str, ClassificationLearner]
RegressionLearners = Mapping[str, RegressionLearner]


def with_max_fit_rows(
    learners: ClassificationLearners, max_rows: int | None
) -> ClassificationLearners:
    """Return copies of the learners with ``max_rows`` overridden; ``None`` keeps each learner's own limit."""
    return {
        name: replace(learner, max_rows=max_rows or learner.max_rows)
        for name, learner in learners.items()
    }


def with_vector_size(vector: Column, name: str, size: int) -> Column:
    """Alias a vector column and record its size in the metadata, so MLlib need not read the data to infer it."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def with_features(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Assemble numeric and vector columns into the vector column ``features``."""
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows)


def build_training_table(
    rows: DataFrame, key: Sequence[str], target_parallelism: int = _TARGET_PARALLELISM
) -> DataFrame:
    """Repartition, sort and checkpoint rows deterministically. The ``features`` vector must have size metadata.

    MLlib samples by partition and position, so a layout that depends only on the data makes a fit reproducible on
    any cluster. Checkpointing also keeps the many training passes short and resilient to executor loss. The
    partition count exceeds ``target_parallelism`` only if the partitions would otherwise be too large.
    """
    get_checkpoint_dir(rows.sparkSession)
    value_count = (
        rows.count() * rows.schema["features"].metadata["ml_attr"]["num_attrs"]
    )
    parallelism = min(
        target_parallelism, math.ceil(value_count / _LEAST_VALUES_PER_TASK)
    )
    num_partitions = max(1, parallelism, math.ceil(value_count / _MAX_VALUES_PER_TASK))
    return (
        rows.repartition(num_partitions, *key).sortWithinPartitions(*key).checkpoint()
    )
