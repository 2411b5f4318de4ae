"""Weighted rendezvous hashing (Thaler and Ravishankar 1998), implemented with native Spark expressions.

Each record is assigned to the shard with the highest score ``weight / -ln(u)``, where ``u`` is a uniform hash of the
record's key and the shard id. Each shard therefore receives keys in proportion to its weight. Scores are independent
across shards: adding a shard only moves records into it, and removing a shard only moves that shard's records.

Assignment depends only on the key. Rows with the same key go to the same shard, as do all rows with a null key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import (
    ColumnLike,
    as_column,
    bind_once,
    constant_array,
    seeded_uniform,
)
from tallyweir.llm.rows import content_hash, pack_columns, unpack_columns
from tallyweir.operators.skew import with_serial_number

Weights = Mapping[int, float]


def equal_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: ColumnLike, weights: Weights, seed: int = 0) -> Column:
    """Return the id of the highest-scoring shard for ``key``.

    Keys are hashed as strings, so 7 and "7" map to the same shard. A weight of 0 drains a shard.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )
    shard_ids = constant_array(weights, "int")
    shard_weights = constant_array(map(float, weights.values()), "double")

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            score = weight / -F.log(seeded_uniform(seed, key_hash, shard))
            return F.struct(score.alias("height"), shard.alias("shard"))

        return F.array_max(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]

    return bind_once(F.xxhash64(as_column(key).cast("string")), select_shard)


def assign_shards(
    df: DataFrame, weights: Weights, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive 0-based index in its shard, ordered by key with nulls last.

    Slots come from a single range sort across all shards, so neither a shard nor a hot key has to fit in one task.
    Ties on the key are broken by row content, and duplicate rows get consecutive slots.
    """
    packed_df = pack_columns(
        df,
        shard=rendezvous_shard(key, weights, seed),
        no_key=F.col(key).isNull(),
        key=F.col(key),
    )
    packed_df = packed_df.withColumns(
        {"content": content_hash(packed_df), "repeat": F.monotonically_increasing_id()}
    )
    numbered_df = with_serial_number(
        packed_df, ["shard", "no_key", "key", "content", "repeat"], "serial"
    )
    shard_offsets_df = numbered_df.groupBy("shard").agg(F.min("serial").alias("first"))
    joined_df = numbered_df.join(F.broadcast(shard_offsets_df), "shard")
    return unpack_columns(
        joined_df, {"shard": "shard", "slot": F.col("serial") - F.col("first")}
    )


def find_reassigned_rows(
    df: DataFrame,
    old_weights: Weights,
    new_weights: Weights,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that move when the shards or their weights change, with ``from_shard`` and ``to_shard``."""
    packed_df = pack_columns(
        df,
        source=rendezvous_shard(key, old_weights, seed),
        target=rendezvous_shard(key, new_weights, seed),
    )
    return unpack_columns(
        packed_df.filter("source != target"),
        {"from_shard": "source", "to_shard": "target"},
    )


def write_shards(
    df: DataFrame, weights: Weights, path: str, key: str = "doc_id", seed: int = 0
) -> None:
    """Write the rows to a new directory as Parquet, partitioned by shard. Spark splits large shards across tasks."""
    sharded_df = unpack_columns(
        pack_columns(df, shard=rendezvous_shard(key, weights, seed)), {"shard": "shard"}
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
