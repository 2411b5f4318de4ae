"""Skew-resistant joins, rankings and running totals.

A window partitioned by account sends every row of the largest account to a single task. These
operators produce the same results while distributing a hot key across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tallyweir.errors import SizeLimitError
from tallyweir.functions.columns import (
    ColumnLike,
    constant_array,
    seeded_uniform,
    seeded_hash,
)
from tallyweir.sources.scratch import materialize, materialize_lookup

_ID_BLOCK_BITS = 20
_CENTS_BLOCK_BITS = 18
_RANDOM_BLOCK_BITS = 16
_ROW_IN_PARTITION_BITS = 33
_APPROX_QUANTILE_ERROR = 0.001
_QUANTILE_BRACKET_BLOCKS = 4096
_BLOOM_FILTER_HASH_BITS = 25


@dataclass(frozen=True)
class BlockOrdering:
    """An ascending sort order, range-partitioned into blocks that each fit in one task.

    ``blocks`` must be a coarser form of ``columns``: the two sort orders must never conflict.
    Multiple block expressions form a hierarchy of levels, coarsest first.
    """

    columns: Sequence[ColumnLike]
    blocks: Sequence[Column]


def order_by_id(id_col: str) -> BlockOrdering:
    """Order by a unique id, in blocks of about a million consecutive ids."""
    return BlockOrdering([id_col], [F.shiftright(id_col, _ID_BLOCK_BITS)])


def order_by_date_and_id(date_col: str, id_col: str) -> BlockOrdering:
    """Order by date, then unique id, so that even a single high-volume day is split into blocks."""
    return BlockOrdering(
        [date_col, id_col], [F.col(date_col), *order_by_id(id_col).blocks]
    )


def order_by_cents(value_col: str) -> BlockOrdering:
    """Order distinct amounts in cents, in blocks spanning about 2,600 euros."""
    return BlockOrdering([value_col], [F.shiftright(value_col, _CENTS_BLOCK_BITS)])


def order_by_probability(value_col: str) -> BlockOrdering:
    """Order distinct values in [0, 1], in log-odds blocks that narrow near 0 and 1, where scores concentrate."""
    log_odds = F.log(F.col(value_col) + 1e-15) - F.log(
        F.greatest(1 - F.col(value_col), F.lit(1e-15))
    )
    return BlockOrdering([value_col], [F.floor(log_odds * 256)])


def order_randomly(seed: int, *id_cols: str) -> BlockOrdering:
    """Return a reproducible random ordering, in 65,536 evenly sized blocks."""
    key = seeded_hash(seed, *id_cols)
    return BlockOrdering([key, *id_cols], [F.shiftright(key, 64 - _RANDOM_BLOCK_BITS)])


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df`` so that adaptive query execution can always split a hot key.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning. Joining a DataFrame to its own aggregate breaks the first condition
    and grouping afterwards breaks the second. An extra join key that nothing else is partitioned by
    restores both. A lookup that Spark measures as small is still broadcast; in the default left join
    ``df`` never is, so it keeps its parallelism.
    """
    # One bit is enough; a full hash would add eight incompressible bytes to every shuffled row.
    extra_key = F.xxhash64(*keys).bitwiseAND(1)
    keyed = df.withColumn("_route", extra_key)
    return keyed.join(
        lookup.withColumn("_route", extra_key), ["_route", *keys], how
    ).drop("_route")


def with_bloom_filter_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag the rows whose ``keys`` may be in ``lookup``, using a Bloom filter to avoid shuffling ``df``.

    The hashed lookup keys are broadcast as a fixed-size bitmap. There are a few false positives but no
    false negatives, and rows with equal keys get the same flag.
    """
    bit = F.shiftrightunsigned(F.xxhash64(*keys), 64 - _BLOOM_FILTER_HASH_BITS)
    word = F.shiftright(bit, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    cast_keys = lookup.select(
        *[F.col(key).cast(df.schema[key].dataType) for key in keys]
    )
    bitmap = materialize(
        cast_keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
        "bitmap",
    )
    joined = df.withColumn("_word", word).join(F.broadcast(bitmap), "_word", "left")
    return joined.select(
        *df.columns, (F.zeroifnull("_bits").bitwiseAND(mask) != 0).alias(flag_col)
    )


def semi_join_mostly_matched(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a materialized ``df`` to ``lookup`` when most rows match; only possible non-matches may be shuffled."""
    unmatched_keys = df.select(*keys).distinct().join(lookup, list(keys), "left_anti")
    flagged = with_bloom_filter_flag(df, unmatched_keys, keys, "_doubtful")
    matched, maybe_unmatched = (
        flagged.where(F.col("_doubtful") == flag).drop("_doubtful")
        for flag in (False, True)
    )
    return matched.unionByName(skew_join(maybe_unmatched, lookup, keys, "left_semi"))


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: BlockOrdering,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each value's running sum within its group as ``name``, and the group total as ``name_total``.

    Running sums are computed within each block, then offset by the sum of the preceding blocks.
    The offsets are computed recursively, level by level, so that only one row per block of the coarsest
    level passes through the window over the whole group.
    """
    if not order.blocks:
        group_window = Window.partitionBy(*keys)
        running_window = group_window.orderBy(*order.columns).rowsBetween(
            Window.unboundedPreceding, 0
        )
        frames = {"": running_window, "_total": group_window}
        return df.withColumns(
            {
                name + suffix: F.sum(values[name]).over(frame)
                for suffix, frame in frames.items()
                for name in values
            }
        )

    level = len(order.blocks)
    block_cols = {
        f"_block{level}_{index}": block for index, block in enumerate(order.blocks)
    }
    block_keys = [*keys, *block_cols]
    with_blocks = df.withColumns(block_cols)

    block_sum_cols = {name: F.col(f"_own{level}_{name}") for name in values}
    block_sums = with_blocks.groupBy(*block_keys).agg(
        *[F.sum(value).alias(f"_own{level}_{name}") for name, value in values.items()]
    )
    parent_order = BlockOrdering(
        list(block_cols), [F.col(name) for name in list(block_cols)[:-1]]
    )
    offsets = with_running_sums(block_sums, keys, parent_order, block_sum_cols).select(
        *block_keys,
        *[
            (F.col(name) - block_sum_cols[name]).alias(f"_before_{name}")
            for name in values
        ],
        *[f"{name}_total" for name in values],
    )

    block_window = Window.partitionBy(*block_keys).orderBy(*order.columns)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    sums = {
        name: F.col(f"_before_{name}") + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    temp_cols = [*block_cols, *[f"_before_{name}" for name in values]]
    return (
        with_blocks.join(offsets, block_keys, "left").withColumns(sums).drop(*temp_cols)
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: BlockOrdering
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``."""
    numbered = with_running_sums(df, keys, order, {"position": F.lit(1)})
    return numbered.withColumnRenamed("position_total", "group_size")


def position_from_end() -> Column:
    """Return the 1-based position from the end of the group; requires the columns from ``with_position``."""
    return F.col("group_size") - F.col("position") + 1


def with_serial_number(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers across the whole table; ``order`` must have no ties.

    The table is sorted into range partitions and materialized once, so that the per-partition row
    counts, which are all that is collected, cannot change on a task retry.
    """
    ordered = materialize(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()),
        output_col,
    )
    partition_id = F.shiftright("_place", _ROW_IN_PARTITION_BITS).cast("int")
    row_counts = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    row_index = F.col("_place") % (1 << _ROW_IN_PARTITION_BITS)
    return ordered.withColumn(
        output_col, constant_array(offsets, "long")[partition_id] + row_index
    ).drop("_place")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)


@dataclass(frozen=True)
class CogroupSide:
    """One input to ``cogroup_in_tiles``: a DataFrame, its unique id column and its target row count per tile."""

    rows: DataFrame
    row_id: str
    rows_per_tile: int


def cogroup_in_tiles(
    left: CogroupSide, right: CogroupSide, key: str
) -> PandasCogroupedOps:
    """Cogroup two tables into bounded tiles, so that each left-right pair with the same key is in exactly one.

    Each key's rows are salted into as many slices as needed, and a tile pairs one slice from each side.
    A small key fits in a single tile, so none of its rows are replicated.
    """
    left_slices, right_slices = (
        side.rows.groupBy(key).agg(
            F.ceil(F.count("*") / side.rows_per_tile).alias(f"{name}s")
        )
        for side, name in ((left, "_left_slice"), (right, "_right_slice"))
    )
    slice_counts = materialize_lookup(left_slices.join(right_slices, key), "slices")
    tile_keys = [key, "_left_slice", "_right_slice"]

    def group_by_tile(
        side: CogroupSide, salt_col: str, other_salt_col: str
    ) -> GroupedData:
        salted = skew_join(side.rows, slice_counts, [key], "inner").withColumn(
            salt_col, F.pmod(F.xxhash64(side.row_id), f"{salt_col}s")
        )
        replicated = salted.withColumn(
            other_salt_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)),
        )
        # toDF assigns new attribute ids, so Spark does not treat the two sides as an ambiguous self-join.
        return replicated.toDF(*replicated.columns).groupBy(*tile_keys)

    return group_by_tile(left, "_left_slice", "_right_slice").cogroup(
        group_by_tile(right, "_right_slice", "_left_slice")
    )


def compute_group_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order: BlockOrdering,
    probability: float,
) -> DataFrame:
    """Compute each group's ``quantile`` of a non-null column, interpolating linearly between adjacent rows."""
    counts = df.groupBy(*keys, value_col).count()
    cumulative = with_running_sums(counts, keys, order, {"reached": F.col("count")})
    target = probability * (F.col("reached_total") - 1)
    covers_target = (F.col("reached") > F.floor(target)) & (
        F.col("reached") - F.col("count") <= F.ceil(target)
    )
    low, high = F.min(value_col), F.max(value_col)
    quantile = low + (high - low) * F.max(target - F.floor(target))
    return (
        cumulative.where(covers_target).groupBy(*keys).agg(quantile.alias("quantile"))
    )


def compute_table_quantile(df: DataFrame, value_col: str, probability: float) -> float:
    """Compute the exact quantile of a non-null column over a materialized table, or 0 if it is empty.

    Approximate quantiles first bound the result. Values outside the bounds are clamped to them and
    collapse in the partial aggregation before the shuffle, so only about one row in 200 is ranked.
    """
    row_count = df.count()
    if not row_count:
        return 0.0
    margin = 2 * _APPROX_QUANTILE_ERROR + 2 / row_count
    probability_bounds = [
        max(0.0, probability - margin),
        min(1.0, probability + margin),
    ]
    low, high = df.approxQuantile(value_col, probability_bounds, _APPROX_QUANTILE_ERROR)
    if low == high:
        return low
    clamped = df.select(
        F.greatest(F.lit(low), F.least(F.lit(high), value_col)).alias(value_col)
    )
    order = BlockOrdering(
        [value_col],
        [F.floor((F.col(value_col) - low) / (high - low) * _QUANTILE_BRACKET_BLOCKS)],
    )
    return compute_group_quantile(clamped, [], value_col, order, probability).collect()[
        0
    ]["quantile"]


def sample_rows(df: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """Reproducibly sample up to ``n`` rows of a materialized table; an oversampling pre-filter keeps the sort small."""
    random_value = seeded_uniform(seed, id_col)
    return (
        df.where(random_value * df.count() <= 2 * n + 50)
        .orderBy(random_value, id_col)
        .limit(n)
    )


def repartition_by_keys(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Repartition by ``keys`` for a compute-heavy step on small data, whose partitions Spark would otherwise coalesce."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def compute_task_count(
    spark: SparkSession, total_work: float, min_per_task: float, max_per_task: float
) -> int:
    """Choose a task count: up to one per core as ``min_per_task`` allows, or more to stay within ``max_per_task``."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / min_per_task)
    )
    return max(1, usable_cores, math.ceil(total_work / max_per_task))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small lookup table, raising ``SizeLimitError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"more than {limit} {description}")
    return rows
