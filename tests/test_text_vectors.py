"""Tests that text models keep vectors sparse and vectorize only the rows used for training or scoring."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from tallyweir.models import scaling
from tallyweir.sources.scratch import materialize
from tallyweir.sources.tables import create_small_df


def test_vectors_to_matrix_preserves_sparse_and_dense_values(spark):
    components_df = create_small_df(
        spark,
        [([0, 2], [0.5, -1.0]), ([], [])],
        "places array<int>, weights array<double>",
    )
    sparse_df = components_df.select(
        scaling.build_sparse_vector("places", "weights", 3).alias("vector")
    )
    assert [row[0] for row in sparse_df.collect()] == [
        Vectors.sparse(3, {0: 0.5, 2: -1}),
        Vectors.sparse(3, {}),
    ]
    mixed_df = sparse_df.union(
        spark.createDataFrame([(Vectors.dense(1, 0, 3),)])
    ).union(sparse_df)
    column = mixed_df.select(F.unwrap_udt("vector")).toArrow()[0]
    expected = np.array([[0.5, 0, -1], [0, 0, 0], [1, 0, 3], [0.5, 0, -1], [0, 0, 0]])
    for row_slice in (slice(None), slice(1, 2), slice(2, 3), slice(1, 4)):
        assert np.array_equal(
            scaling.vectors_to_matrix(column[row_slice]), expected[row_slice]
        )
        assert np.array_equal(
            scaling.vectors_to_matrix(column.combine_chunks()[row_slice]),
            expected[row_slice],
        )
