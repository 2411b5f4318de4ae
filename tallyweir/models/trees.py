"""Shared code for random forests and boosted trees: feature binning, Arrow batch scoring and model persistence."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.columns import seeded_hash
from tallyweir.models.scaling import matrix_to_lists, vectors_to_matrix
from tallyweir.models.splits import SEED
from tallyweir.operators.skew import sample_rows
from tallyweir.sources import files

_QUANTILE_SAMPLE_ROWS = 10_000


class BinnedBlock(NamedTuple):
    """The training rows of one partition; ``codes`` has one row of bin indices per feature."""

    number: int
    codes: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def compute_bin_edges(
    train_df: DataFrame, key: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Compute quantile edges for at most ``max_bins`` bins per feature, estimated from a 10,000-row sample."""

    def compute_feature_edges(column: np.ndarray) -> np.ndarray:
        values, counts = np.unique(column, return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) <= max_bins:
            return midpoints
        quantile_indices = np.searchsorted(
            counts.cumsum(), np.arange(1, max_bins) * len(column) / max_bins
        )
        return midpoints[np.unique(np.minimum(quantile_indices, len(midpoints) - 1))]

    sample_df = sample_rows(
        train_df.withColumn("draw", seeded_hash(SEED, *key)),
        "draw",
        _QUANTILE_SAMPLE_ROWS,
        SEED,
    )
    return [
        compute_feature_edges(column)
        for column in vectors_to_matrix(
            sample_df.select(F.unwrap_udt("features")).toArrow()[0]
        ).T
    ]


def build_binned_blocks(
    train_df: DataFrame, edges: Sequence[np.ndarray], coalesce_threshold: int = 1
) -> RDD[BinnedBlock]:
    """Build one block per partition of a ``build_training_table`` result with ``features``, ``label`` and ``weight``.

    If there are at most ``coalesce_threshold`` blocks, they are coalesced into a single partition.
    """
    code_dtype = np.min_scalar_type(max(map(len, edges)))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.column_stack(
                [*map(np.searchsorted, edges, vectors_to_matrix(batch[0]).T)]
            ).astype(code_dtype)
            arrays = codes, batch[1].to_numpy(), batch[2].to_numpy()
            yield pa.record_batch(
                [pa.array([array.tobytes()]) for array in arrays],
                ["codes", "labels", "weights"],
            )

    def assemble_block(
        partition_index: int, encoded_batches: Iterator[Row]
    ) -> Iterator[BinnedBlock]:
        if buffers := [b"".join(chunks) for chunks in zip(*encoded_batches)]:
            codes = (
                np.frombuffer(buffers[0], code_dtype).reshape(-1, len(edges)).T.copy()
            )
            yield BinnedBlock(
                partition_index,
                codes,
                np.frombuffer(buffers[1]),
                np.frombuffer(buffers[2]),
            )

    unwrapped_df = train_df.select(
        F.unwrap_udt("features"), F.col("label").cast("double"), "weight"
    )
    blocks = unwrapped_df.mapInArrow(
        encode_batches, "codes binary, labels binary, weights binary"
    ).rdd.mapPartitionsWithIndex(assemble_block)
    return (
        blocks.coalesce(1)
        if 1 < blocks.getNumPartitions() <= coalesce_threshold
        else blocks
    )


@dataclass(frozen=True)
class Trees(ABC):
    """Fitted trees stored as named flat arrays, with the learner's ``settings`` and each feature's split gain.

    The size and feature importance accessors use the same names as MLlib's tree models.
    """

    trees: Sequence[Mapping[str, np.ndarray]]
    settings: Mapping[str, float]
    gains: Sequence[float]

    @abstractmethod
    def evaluate(self, matrix: np.ndarray) -> np.ndarray:
        """Return the model outputs for each row of the feature matrix."""

    def outputs(
        self,
        postprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
        input_cols: Sequence[str] = (),
    ) -> Column:
        """Score the numeric ``input_cols``, or the vector column ``features`` by default, and apply ``postprocess``.

        The model is broadcast, so each worker loads the trees only once.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def outputs(*columns: pa.Array) -> pa.Array:
            matrix = (
                np.column_stack(columns) if input_cols else vectors_to_matrix(*columns)
            )
            if input_cols and np.isnan(matrix).any():
                raise ValueError("the inputs of a model must not be null or NaN")
            return matrix_to_lists(postprocess(broadcast_model.value.evaluate(matrix)))

        return outputs(
            *[F.col(name).cast("double") for name in input_cols]
            or [F.unwrap_udt("features")]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees as Parquet, one row per tree, and the settings and gains as JSON."""
        table = pa.Table.from_pylist(
            [{"tree": tree_index, **tree} for tree_index, tree in enumerate(self.trees)]
        )
        spark.createDataFrame(table).write.mode("overwrite").parquet(f"{path}/trees")
        files.write_json(
            spark,
            f"{path}/model.json",
            {"settings": dict(self.settings), "gains": list(self.gains)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        table = (
            spark.read.parquet(f"{path}/trees")
            .toArrow()
            .sort_by("tree")
            .drop_columns("tree")
        )
        trees = [
            {name: table[name][i].values.to_numpy() for name in table.column_names}
            for i in range(len(table))
        ]
        return cls(trees, **files.read_json(spark, f"{path}/model.json"))

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.gains) / (sum(self.gains) or 1.0)

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def getMaxDepth(self) -> int:
        return self.settings["depth"]
