"""Streaming ledger jobs: ingestion, monthly totals and rolling spend.

Rows are deduplicated by ``entry_id``. Ingestion tracks previously seen IDs in a table, while the aggregation jobs
keep IDs and totals in Spark's RocksDB state store. State never expires, because a row may arrive years late,
so it grows with the ledger, on disk rather than on the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.columns import case_when
from tallyweir.functions.rules import RuleBook
from tallyweir.operators import categories, features, ledger, validation
from tallyweir.operators.features import ACCOUNT_DAY_KEY
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY
from tallyweir.operators.skew import top_n_per_group
from tallyweir.sources.scratch import materialize
from tallyweir.sources.warehouse import Warehouse
from tallyweir.streaming import feeds
from tallyweir.streaming.feeds import Feed

ACCEPTED_TABLE = "live_transactions"
QUARANTINE_TABLE = "live_quarantine"
MONTHLY_UPDATES_TABLE = "live_month_updates"
DAILY_UPDATES_TABLE = "live_day_updates"

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_ID_BLOCK_BITS = 26
_NUM_ID_BLOCKS = 1 << 14


def _deduplicate_batch(
    batch_df: DataFrame, batch_id: int, warehouse: Warehouse, seen_table: str
) -> DataFrame:
    """Deduplicate by ``entry_id`` within the batch and against earlier batches, appending new IDs to ``seen_table``.

    That table is partitioned by blocks of consecutive IDs. IDs mostly increase, so a batch touches few partitions,
    and filtering on its min/max ID skips most files within them.
    """
    id_block = F.pmod(
        F.shiftright("entry_id", _ID_BLOCK_BITS), F.lit(_NUM_ID_BLOCKS)
    ).alias("id_block")
    deduplicated_df = batch_df.dropDuplicates(["entry_id"])
    if warehouse.exists(seen_table):
        id_blocks, min_id, max_id = batch_df.agg(
            F.collect_set(id_block), F.min("entry_id"), F.max("entry_id")
        ).first()
        in_id_range = F.col("id_block").isin(id_blocks) & F.col("entry_id").between(
            min_id, max_id
        )
        seen_ids_df = warehouse.read(seen_table).filter(
            in_id_range & (F.col("batch_no") < batch_id)
        )
        deduplicated_df = deduplicated_df.join(seen_ids_df, "entry_id", "left_anti")
    deduplicated_df = materialize(deduplicated_df, "first-deliveries")
    new_ids_df = deduplicated_df.select(
        "entry_id", F.lit(batch_id).cast("long").alias("batch_no"), id_block
    )
    warehouse.write(seen_table, new_ids_df, "append", partition="id_block")
    return deduplicated_df


def _start_deduplicated_stream(
    name: str,
    feed: Feed,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    def deduplicate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            _deduplicate_batch(batch_df, batch_id, warehouse, f"{name}_seen_ids"),
            batch_id,
        )

    return feeds.start(
        name, feed.read(warehouse.spark), feed, warehouse, deduplicate_and_process
    )


def start_ingestion(
    feed: Feed, rules: RuleBook, corrections_df: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Append cleaned, categorized rows to the accepted table, and quarantine invalid and non-transaction rows.

    Each batch overwrites its own partition in both tables, so replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = F.size("broken_rules") > 0
        accepted_df = categories.categorize(
            ledger.clean_ledger(batch_df), rules, corrections_df
        )
        quarantined_df = (
            batch_df.withColumn("broken_rules", validation.broken_rules())
            .filter(is_invalid | ~ledger.is_transaction())
            .withColumn("outcome", case_when([(is_invalid, "invalid")], "artefact"))
        )
        for table_name, df in (
            (ACCEPTED_TABLE, accepted_df),
            (QUARANTINE_TABLE, quarantined_df),
        ):
            output_df = df.withColumn("batch_no", F.lit(batch_id).cast("long"))
            warehouse.replace_partitions(
                table_name, output_df.hint("rebalance", "batch_no"), "batch_no"
            )

    return _start_deduplicated_stream(ACCEPTED_TABLE, feed, warehouse, process_batch)


def read_ingestion_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of every row processed by ``start_ingestion``."""
    accepted_df = warehouse.read(ACCEPTED_TABLE).select(
        "entry_id",
        "account_id",
        F.lit("accepted").alias("outcome"),
        F.array().cast("array<string>").alias("broken_rules"),
        "tx_id",
        "amount",
        "category",
    )
    quarantined_df = warehouse.read(QUARANTINE_TABLE).select(
        "entry_id", "account_id", "outcome", "broken_rules"
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable the RocksDB state store. A query copies the session config at startup, so it keeps it."""
    previous_conf = {key: spark.conf.get(key, None) for key in _STATE_STORE_CONF}
    try:
        for key, value in _STATE_STORE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start_aggregation_stream(
    name: str,
    feed: Feed,
    warehouse: Warehouse,
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Write each batch's updated totals to its own partition of the table ``name``, so replays are idempotent."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumn("batch_no", F.lit(batch_id).cast("long"))
        warehouse.replace_partitions(
            name, output_df.hint("rebalance", "batch_no"), "batch_no"
        )

    totals_df = aggregate(
        ledger.clean_ledger(feed.read(warehouse.spark).dropDuplicates(["entry_id"]))
    )
    with _use_rocksdb_state_store(warehouse.spark):
        return feeds.start(name, totals_df, feed, warehouse, write_batch, "update")


def _read_latest_totals(
    warehouse: Warehouse, name: str, keys: Sequence[str]
) -> DataFrame:
    return top_n_per_group(warehouse.read(name), keys, [F.desc("batch_no")], 1).drop(
        "rank", "batch_no"
    )


def start_monthly_aggregates(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Incrementally aggregate totals per account and month, writing only the updated rows."""
    return _start_aggregation_stream(
        MONTHLY_UPDATES_TABLE, feed, warehouse, ledger.month_totals
    )


def read_monthly_aggregates(warehouse: Warehouse) -> DataFrame:
    """Return the latest totals from ``start_monthly_aggregates``, with their rates and scores."""
    return ledger.score_monthly_totals(
        _read_latest_totals(warehouse, MONTHLY_UPDATES_TABLE, ACCOUNT_MONTH_KEY)
    )


def start_rolling_spend(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Incrementally aggregate spend per account and day, writing only the updated rows."""
    return _start_aggregation_stream(
        DAILY_UPDATES_TABLE, feed, warehouse, features.daily_spend
    )


def read_rolling_spend(warehouse: Warehouse) -> DataFrame:
    """Return the latest daily spend from ``start_rolling_spend``, with rolling sums that include late-arriving rows."""
    return features.with_rolling_spend(
        _read_latest_totals(warehouse, DAILY_UPDATES_TABLE, ACCOUNT_DAY_KEY)
    )
