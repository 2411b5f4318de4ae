"""Standardising numeric inputs, and handing them to NumPy kernels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.skew import sample_rows


@dataclass(frozen=True)
class ScalerStats:
    """The mean and population deviation of each input. An input that never varies is scaled to 0."""

    inputs: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, rows: DataFrame, inputs: Sequence[str]) -> ScalerStats:
        """Measure the inputs, to ten digits so that the order of summation leaves no trace."""
        value = F.col("value")
        deviation = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(
            0.0
        )
        values = rows.select(
            F.posexplode(F.array(*inputs).cast("array<double>")).alias("index", "value")
        )
        means = [0.0] * len(inputs)
        deviations = [0.0] * len(inputs)
        for index, mean, spread in (
            values.groupBy("index").agg(F.avg(value), deviation).collect()
        ):
            means[index], deviations[index] = float(f"{mean:.10g}"), float(
                f"{spread:.10g}"
            )
        return cls(list(inputs), means, deviations)

    def point(self) -> Column:
        """The standardised inputs as one array."""
        parts = zip(self.inputs, self.means, self.deviations)
        return F.array(
            *[
                (F.col(name) - mean) / spread if spread else F.lit(0.0)
                for name, mean, spread in parts
            ]
        )


def lists_to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists as a matrix with one row per list."""
    return np.asarray(pc.list_flatten(points), dtype=np.float64).reshape(
        len(points), -1
    )


def build_sparse_vector(dimensions: str, values: str, size: int) -> Column:
    """An MLlib vector from arrays of its rising ``dimensions`` and their ``values``; its zeros are never written."""

    @F.arrow_udf(VectorUDT())
    def vector(indices: pa.Array, numbers: pa.Array) -> pa.Array:
        kinds = np.zeros(len(indices), np.int8)
        sizes = np.full(len(indices), size, np.int32)
        return pa.StructArray.from_arrays(
            [kinds, sizes, indices, numbers], VectorUDT.sqlType().names
        )

    return vector(dimensions, values)


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of MLlib vectors after ``unwrap_udt``, which keeps sparse ones short, as a matrix."""
    _, sizes, indices, values = vectors.flatten()
    if sizes.null_count == len(vectors):
        return lists_to_matrix(values)
    matrix = np.zeros((len(vectors), pc.max(sizes).as_py()))
    sparse = np.asarray(sizes.is_valid())
    numbers = np.asarray(pc.list_flatten(values))
    owners = np.asarray(pc.list_parent_indices(values))
    indexed = sparse[owners]
    matrix[~sparse] = numbers[~indexed].reshape(-1, matrix.shape[1])
    matrix[owners[indexed], np.asarray(pc.list_flatten(indices))] = numbers[indexed]
    return matrix


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The squared Euclidean distance between every row of ``left`` and every row of ``right``."""
    distances = left @ (-2 * right.T)
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return distances


def sample_points(points: DataFrame, row_id: str, size: int, seed: int) -> np.ndarray:
    """At most ``size`` values of the column ``point``, drawn repeatably, as a matrix."""
    drawn = sample_rows(points, row_id, size, seed).collect()
    return np.array([row["point"] for row in drawn])
