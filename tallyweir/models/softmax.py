"""High-dimensional multinomial logistic regression, fitted in few passes over partitioned data.

The loss and penalty match MLlib's. Its plain L-BFGS needs up to a thousand Spark jobs when features are sparse or
nearly collinear, as terms and calendar fields are. Here each step is preconditioned with per-class Hessians, which
are periodically estimated from a sample of each partition. The loss and gradient always use all rows.

A pass over a small training sample is faster than launching a job, so in that case all passes run in a single job.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import DenseMatrix
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyweir.models.learners import LogisticLearner, build_training_table
from tallyweir.models.scaling import matrix_to_lists, vectors_to_matrix
from tallyweir.models.splits import SEED
from tallyweir.sources import files

_TARGET_PARALLELISM = 4
_SMALL_BLOCK_COUNT = 2
_HESSIAN_SAMPLE_ROWS = 1500
_LBFGS_HISTORY_SIZE = 50
_CONVERGENCE_TOLERANCE = 1e-7
_JITTER = 1e-10


def _log_softmax(margins: np.ndarray) -> np.ndarray:
    shifted = margins - margins.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


class _Block(NamedTuple):
    """One partition's rows: the ``common`` features as a dense matrix, and the rest in sparse (COO) format."""

    common: np.ndarray
    matrix: np.ndarray
    rows: np.ndarray
    inputs: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def log_chances(self, solution: np.ndarray) -> np.ndarray:
        """Return the log probabilities, with one row per class."""
        margins = solution[:, self.common] @ self.matrix.T
        for class_margins, coefficients in zip(margins, solution):
            class_margins += np.bincount(
                self.rows,
                coefficients.take(self.inputs) * self.values,
                len(self.labels),
            )
        return _log_softmax(margins)


# Flat-maps a function over all blocks, preserving block order.
_BlockMapper = Callable[[Callable[[_Block], Iterable]], Iterable]


def _build_blocks(
    varying: np.ndarray, total_weight: float, rows: Iterator[Row]
) -> Iterator[_Block]:
    """Pack a partition into a block. A trailing column of ones fits the intercept, so constant features are zeroed."""
    if columns := list(zip(*rows)):
        vectors, labels, weights = columns
        matrix = np.zeros((len(vectors), len(varying) + 1))
        for matrix_row, (_, _, indices, values) in zip(matrix, vectors):
            matrix_row[slice(-1) if indices is None else indices] = values
        matrix[:, :-1] *= varying
        matrix[:, -1] = 1
        is_dense = np.count_nonzero(matrix, axis=0) > len(matrix) / 8
        sparse_indices = np.nonzero((matrix != 0) & ~is_dense)
        yield _Block(
            is_dense,
            matrix[:, is_dense],
            *sparse_indices,
            matrix[sparse_indices],
            np.intp(labels),
            np.divide(weights, total_weight),
        )


def _compute_gradient_and_loss(solution: np.ndarray, block: _Block) -> np.ndarray:
    log_probs = block.log_chances(solution)
    label_indices = (block.labels, np.arange(len(block.labels)))
    errors = np.exp(log_probs) * block.weights
    errors[label_indices] -= block.weights
    sparse_gradient = [
        np.bincount(
            block.inputs,
            class_errors.take(block.rows) * block.values,
            len(block.common),
        )
        for class_errors in errors
    ]
    gradient = np.array(sparse_gradient, float)
    gradient[:, block.common] = errors @ block.matrix
    return np.append(gradient, -(log_probs[label_indices] * block.weights).sum())


def _estimate_hessians(
    solution: np.ndarray, block: _Block
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each class's index and the flat indices and values of its Hessian, estimated by importance sampling."""
    probs = np.exp(block.log_chances(solution))
    random_values = np.random.default_rng(SEED).random(len(block.labels))
    for class_index, curvatures in enumerate(probs * (1 - probs) * block.weights):
        threshold = curvatures.sum() / _HESSIAN_SAMPLE_ROWS
        row_mask = curvatures > random_values * threshold
        entry_mask = row_mask[block.rows]
        matrix = np.zeros((row_mask.sum(), len(block.common)))
        matrix[:, block.common] = block.matrix[row_mask]
        matrix[
            row_mask.cumsum()[block.rows[entry_mask]] - 1, block.inputs[entry_mask]
        ] = block.values[entry_mask]
        matrix *= np.sqrt(np.maximum(curvatures[row_mask], threshold))[:, None]
        hessian = (matrix.T @ matrix).ravel()
        yield class_index, np.flatnonzero(hessian).astype(np.uint32), hessian[
            hessian != 0
        ]


def _compute_inverse_hessians(
    over_blocks: _BlockMapper, solution: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    hessians = np.tile(np.diag(penalty + _JITTER), (len(solution), 1, 1))
    for class_index, flat_indices, values in over_blocks(
        partial(_estimate_hessians, solution)
    ):
        hessians[class_index].ravel()[flat_indices] += values
    return np.linalg.inv(hessians * (1 + _JITTER * np.eye(len(penalty))))


def _compute_lbfgs_direction(
    gradient: np.ndarray,
    inverse_hessians: np.ndarray,
    history: Sequence[tuple[np.ndarray, ...]],
) -> np.ndarray:
    """Compute the L-BFGS search direction.

    Shifting all classes equally leaves the probabilities unchanged, so the coefficients are kept centered.
    """
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append((step * direction).sum() / (step * gradient_delta).sum())
        direction = direction - alphas[-1] * gradient_delta
    direction = np.einsum("kij,kj->ki", inverse_hessians, direction)
    direction -= direction.mean(axis=0)
    for step, gradient_delta in history:
        direction += (
            alphas.pop()
            - (gradient_delta * direction).sum() / (step * gradient_delta).sum()
        ) * step
    return direction


def _minimize(
    over_blocks: _BlockMapper, classes: int, penalty: np.ndarray, iterations: int
) -> np.ndarray | None:
    """Minimize the penalized loss and return the solution, or ``None`` if the features are not finite."""

    def evaluate_objective(candidate: np.ndarray) -> tuple[float, np.ndarray]:
        sums = reduce(
            np.add,
            over_blocks(lambda block: [_compute_gradient_and_loss(candidate, block)]),
        )
        return (
            sums[-1] + (penalty * candidate**2).sum() / 2,
            sums[:-1].reshape(candidate.shape) + penalty * candidate,
        )

    solution = np.zeros((classes, len(penalty)))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    next_hessian_update = 0
    loss, gradient = evaluate_objective(solution)
    if not np.isfinite(gradient).all():
        return None
    for iteration in range(iterations):
        if iteration == next_hessian_update:
            inverse_hessians = _compute_inverse_hessians(over_blocks, solution, penalty)
            next_hessian_update = 2 * next_hessian_update + 3
        step = _compute_lbfgs_direction(gradient, inverse_hessians, history)
        while (
            expected_decrease := -(gradient * step).sum()
        ) > _CONVERGENCE_TOLERANCE * loss:
            new_loss, new_gradient = evaluate_objective(solution + step)
            if new_loss < loss - expected_decrease / 10:
                break
            step /= 3
        else:
            break
        history.append((step, new_gradient - gradient))
        solution = solution + step
        loss = new_loss
        gradient = new_gradient
    return solution


def _solve(
    blocks: RDD[_Block], minimize: Callable[[_BlockMapper], np.ndarray | None]
) -> np.ndarray | None:
    def minimize_in_single_task(local_blocks: list[_Block]) -> np.ndarray | None:
        return minimize(lambda func: chain.from_iterable(map(func, local_blocks)))

    if blocks.getNumPartitions() <= _SMALL_BLOCK_COUNT:
        return blocks.coalesce(1).glom().map(minimize_in_single_task).collect()[0]
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return minimize(lambda func: blocks.flatMap(func).collect())
    finally:
        blocks.unpersist()


@dataclass(frozen=True)
class SoftmaxModel:
    """A fitted softmax model. ``solution`` has one row per class: the feature coefficients, then the intercept."""

    solution: np.ndarray

    @classmethod
    def fit(
        cls, learner: LogisticLearner, train_df: DataFrame, classes: int, row_count: int
    ) -> Self:
        """Fit on ``features``, ``weight`` and the class index ``label``, ordered by ``row``."""
        prepared_df = build_training_table(
            train_df, ["row"], _TARGET_PARALLELISM
        ).select("features", "label", "weight")
        weight = F.col("weight")
        variances, total_weight = prepared_df.agg(
            Summarizer.variance(F.col("features"), weight), F.sum(weight)
        ).first()
        varying = variances.toArray() > 0
        penalty = (
            np.append(
                np.where(varying & learner.standardize, variances.toArray(), 1.0), 0.0
            )
            / row_count
        )
        rows = prepared_df.withColumn("features", F.unwrap_udt("features")).rdd
        blocks = rows.mapPartitions(partial(_build_blocks, varying, total_weight))
        solution = _solve(
            blocks,
            partial(
                _minimize,
                classes=classes,
                penalty=penalty,
                iterations=learner.iterations,
            ),
        )
        if solution is None:
            raise ValueError(
                "a logistic model cannot be fitted to inputs that are not finite"
            )
        return cls(solution)

    def outputs(self) -> Column:
        """Return the class probabilities for the vector column ``features``."""
        coefficients = self.solution[:, :-1]
        intercepts = self.solution[:, -1:]

        @F.arrow_udf("array<double>")
        def outputs(batch: pa.Array) -> pa.Array:
            return matrix_to_lists(
                np.exp(
                    _log_softmax(coefficients @ vectors_to_matrix(batch).T + intercepts)
                ).T
            )

        return outputs(F.unwrap_udt("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON."""
        files.write_json(
            spark, f"{path}/model.json", {"solution": self.solution.tolist()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(np.array(files.read_json(spark, f"{path}/model.json")["solution"]))

    @property
    def coefficientMatrix(self) -> DenseMatrix:
        coefficients = self.solution[:, :-1]
        return DenseMatrix(*coefficients.shape, coefficients.ravel("F"))
