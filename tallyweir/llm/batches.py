"""Helpers for applying NumPy and Arrow kernels to a column in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweir.functions.columns import ColumnLike

Kernel = Callable[[pa.Array], pa.Array]
Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since kernels use tens of bytes per byte of text."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _iter_releasing_memory(results: Iterable) -> Iterator:
    """Yield each result, then release unused Arrow memory.

    Arrow's memory pool retains freed memory, and Python workers are reused across tasks.
    """
    for result in results:
        yield result
        pa.default_memory_pool().release_unused()
    pa.default_memory_pool().release_unused()


def map_column(
    column: ColumnLike, kernel_factory: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel to a column as a scalar Arrow UDF.

    The kernel is initialized once per task. The other columns stay in the JVM.
    """
    _limit_arrow_batch_size(SparkSession.active())

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield kernel(batch)

    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_releasing_memory(apply_kernel(batches))

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it into every filter on its result.
    return F.arrow_udf(kernel_udf, result_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Batches], Batches],
    output_ddl: str,
    *passthrough_cols: str
) -> DataFrame:
    """Run ``mapInArrow`` with an output schema of ``passthrough_cols`` from ``df`` followed by ``output_ddl``."""
    _limit_arrow_batch_size(df.sparkSession)
    fields = [
        *(df.schema[name] for name in passthrough_cols),
        *StructType.fromDDL(output_ddl),
    ]
    return df.mapInArrow(
        lambda batches: _iter_releasing_memory(kernel(batches)), StructType(fields)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert the lengths of consecutive segments to each element's segment index and position within its segment."""
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - counts_to_offsets(counts)[segment_indices],
    )


def flatten(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the offsets of a list array. Null lists are treated as empty."""
    return list_array.flatten(), counts_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. This is the inverse of ``flatten``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
