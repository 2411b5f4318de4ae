"""Exact deduplication against historical data indexed by a minimal perfect hash.

The history's distinct SHA-256 digests are hash-partitioned into shards of bounded size. Each shard is one table row
with a perfect hash function and slots that store the full digest, the surviving row's locator and the occurrence count.
A row matches the history only if its full digest equals the one in its slot. Unmatched rows are grouped by digest.

Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group. The row with the most
code points survives, with ties broken by the smallest ID; if that row is itself duplicated, only one copy is kept.
Only digests are shuffled, they are pre-aggregated before the shuffle, and a skewed shard is probed by multiple tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructType

from tallyweir.functions.columns import ColumnLike
from tallyweir.llm.batches import to_list_array
from tallyweir.llm.perfect_hash import (
    NO_SLOT,
    PerfectHash,
    build_perfect_hash,
    lookup_slots,
)
from tallyweir.llm.rows import select_by_locators, row_locator
from tallyweir.operators.skew import (
    CogroupSide,
    skew_join,
    cogroup_in_tiles,
    compute_task_count,
)
from tallyweir.sources import files
from tallyweir.sources.scratch import materialize

DIGESTS_PER_SHARD = 1 << 14

_MIN_DIGESTS_PER_SHARD = 256
_PROBES_PER_TASK = 1 << 16
_SLOT_BITS = 32


@dataclass(frozen=True)
class DigestIndex:
    """A sharded digest index: a table with one row per non-empty shard, and the total shard count."""

    shards: DataFrame
    shard_count: int

    def entries(self) -> DataFrame:
        """Return one row per slot, with columns ``digest``, ``winner`` and ``copies``."""
        return self.shards.select(F.inline("slots"))

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.shards.write.parquet(f"{path}/shards")
        files.write_json(
            self.shards.sparkSession,
            f"{path}/index.json",
            {"shard_count": self.shard_count},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load a saved index."""
        return cls(
            spark.read.parquet(f"{path}/shards"),
            files.read_json(spark, f"{path}/index.json")["shard_count"],
        )


def text_digest(text: ColumnLike) -> Column:
    """Return the 32-byte SHA-256 digest of the text with ASCII whitespace removed."""
    normalized = F.coalesce(text, F.lit(""))
    for whitespace in " \t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(whitespace))
    return F.unhex(F.sha2(normalized, 256))


def _materialize_digests(
    docs: DataFrame, in_history: Column, key: str, text: str
) -> DataFrame:
    """Materialize each row's ``digest`` and unique sort key (``claim``). The row with the smallest key survives."""
    sort_key = F.struct(
        (-F.coalesce(F.length(text), F.lit(0))).alias("shortness"),
        row_locator(key, text).alias("locator"),
        F.monotonically_increasing_id().alias("row"),
    )
    in_history = F.coalesce(in_history, F.lit(False)).alias("in_history")
    return materialize(
        docs.select(
            text_digest(text).alias("digest"), sort_key.alias("claim"), in_history
        ),
        "digests",
    )


def _shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count))


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def _build_digest_index(
    rows: DataFrame, digests_per_shard: int, base_index: DigestIndex | None = None
) -> DigestIndex:
    entries_df = rows.groupBy("digest").agg(
        F.min("claim").alias("winner"), F.count("*").alias("copies")
    )
    if base_index:
        combined_df = (
            base_index.entries()
            .withColumn("age", F.lit(1))
            .unionByName(entries_df.withColumn("age", F.lit(0)))
        )
        entries_df = combined_df.groupBy("digest").agg(
            F.max_by("winner", "age").alias("winner"), F.sum("copies").alias("copies")
        )
    entries_df = materialize(entries_df, "distinct-digests")
    shard_count = compute_task_count(
        rows.sparkSession, entries_df.count(), _MIN_DIGESTS_PER_SHARD, digests_per_shard
    )
    schema = StructType.fromDDL("shard long, level_sizes array<int>, bits binary")
    arrow_schema = to_arrow_schema(schema.add("slots", ArrayType(entries_df.schema)))

    def build_shard(shard: pa.Table) -> pa.Table:
        digests = _digests_to_uint64(shard["digest"])
        perfect_hash = build_perfect_hash(digests)
        slots = shard.drop_columns("shard").take(
            np.argsort(lookup_slots(perfect_hash, digests))
        )
        slots = to_list_array(
            slots.to_struct_array().combine_chunks(), np.array([0, len(slots)])
        )
        return pa.table(
            [
                shard["shard"][:1],
                [perfect_hash.level_sizes],
                [perfect_hash.bits],
                slots,
            ],
            schema=arrow_schema,
        )

    shards_df = (
        entries_df.withColumn("shard", _shard_id(shard_count))
        .groupBy("shard")
        .applyInArrow(build_shard, schema)
    )
    return DigestIndex(materialize(shards_df, "digest-index"), shard_count)


def build_index(
    docs: DataFrame,
    base_index: DigestIndex | None = None,
    key: str = "doc_id",
    text: str = "text",
    digests_per_shard: int = DIGESTS_PER_SHARD,
) -> DigestIndex:
    """Build a digest index of the documents, merging in ``base_index`` if given. Existing survivors take precedence."""
    return _build_digest_index(
        _materialize_digests(docs, F.lit(True), key, text),
        digests_per_shard,
        base_index,
    )


def _lookup_digests(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Look up each row's digest in the index and add its ``slot`` and ``entry``. Both are null for unmatched rows."""
    entry_type = index.shards.schema["slots"].dataType.elementType
    schema = (
        StructType(list(rows.schema)).add("slot", LongType()).add("entry", entry_type)
    )
    arrow_schema = to_arrow_schema(schema)
    input_cols = rows.columns

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(probes):
            return arrow_schema.empty_table()
        perfect_hash = PerfectHash(
            shard["level_sizes"][0].as_py() or [], shard["bits"][0].as_py() or b""
        )
        slots = lookup_slots(perfect_hash, _digests_to_uint64(probes["digest"]))
        entries = shard["slots"].combine_chunks().flatten()
        is_match = pc.equal(
            entries.field("digest").take(pa.array(slots, mask=slots == NO_SLOT)),
            probes["digest"],
        )
        slots = pa.array(slots, mask=~is_match.fill_null(False).to_numpy())
        global_slots = pc.add(slots, shard["shard"][0].as_py() << _SLOT_BITS)
        return pa.table(
            [*probes.select(input_cols).columns, global_slots, entries.take(slots)],
            schema=arrow_schema,
        )

    all_shards_df = (
        rows.sparkSession.range(index.shard_count)
        .toDF("shard")
        .join(index.shards, "shard", "left")
    )
    probe_side = CogroupSide(
        rows.withColumn("shard", _shard_id(index.shard_count)),
        "claim.row",
        _PROBES_PER_TASK,
    )
    return materialize(
        cogroup_in_tiles(
            probe_side, CogroupSide(all_shards_df, "shard", 1), "shard"
        ).applyInArrow(probe_shard, schema),
        "lookups",
    )


def _verdicts(rows: DataFrame, index: DigestIndex, history_wins: bool) -> DataFrame:
    def with_new_row_stats(df: DataFrame, group_col: str) -> DataFrame:
        new_row_groups = df.where("not in_history").groupBy(group_col)
        return skew_join(
            df,
            new_row_groups.agg(
                F.min("claim").alias("best"), F.count("*").alias("arrivals")
            ),
            [group_col],
        )

    probed_df = _lookup_digests(rows, index)
    in_index = F.col("slot").isNotNull()
    stats_df = with_new_row_stats(probed_df.where(in_index), "slot").unionByName(
        with_new_row_stats(probed_df.where(~in_index), "digest")
    )
    survivor = (F.coalesce if history_wins else F.least)("entry.winner", "best")
    return stats_df.select(
        "claim.locator.doc_id",
        survivor["locator"]["doc_id"].alias("keep_id"),
        (F.zeroifnull("entry.copies") + F.zeroifnull("arrivals")).alias("group_size"),
        ((F.col("claim") == survivor) & ~(in_index & history_wins)).alias("kept"),
        "digest",
        "claim.locator",
    )


def find_duplicates_against_index(
    docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Find duplicates in an incremental load against a read-only index. Rows with indexed text are never kept.

    The output schema matches ``find_duplicates``, and ``group_size`` includes occurrences in the history.
    """
    return _verdicts(
        _materialize_digests(docs, F.lit(False), key, text), index, history_wins=True
    )


def find_duplicates(
    docs: DataFrame,
    in_history: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    digests_per_shard: int = DIGESTS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, survivor ID (``keep_id``), ``group_size``, ``kept``, ``digest`` and ``locator``.

    ``in_history`` flags the rows from previous loads, which are indexed. It defaults to the lower half of the numeric
    ID range. A new row can replace a historical row as the survivor, so the result does not depend on this split.
    """
    if in_history is None:
        numeric_id = F.col(key).try_cast("double")
        in_history = numeric_id <= F.lit(
            docs.agg((F.min(numeric_id) + F.max(numeric_id)) / 2).first()[0]
        )
    rows = _materialize_digests(docs, in_history, key, text)
    return _verdicts(
        rows,
        _build_digest_index(rows.where("in_history"), digests_per_shard),
        history_wins=False,
    )


def drop_duplicates(
    docs: DataFrame,
    history: DigestIndex | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate rows by text and drop any text already in ``history``, preserving all input columns."""
    flagged_df = (
        find_duplicates_against_index(docs, history, key, text)
        if history
        else find_duplicates(docs, None, key, text)
    )
    return select_by_locators(docs, flagged_df.where("kept"), key, text)
