"""Streaming manual corrections to the stored categorized ledger.

Corrections can target any transaction, so applying them in place would rewrite the whole ledger for every batch.
Instead they are stored in a separate table and applied when the ledger is read (merge-on-read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.rules import RuleBook
from tallyweir.operators import categories
from tallyweir.sources.tables import SCHEMAS, create_small_df
from tallyweir.sources.warehouse import Warehouse
from tallyweir.streaming import feeds
from tallyweir.streaming.feeds import Feed

CATEGORIZED_TABLE = "live_categorized"
CORRECTIONS_TABLE = "live_corrections"


def _get_latest_corrections(corrections_df: DataFrame, batch_id: int) -> DataFrame:
    latest_df = categories.get_latest_corrections(corrections_df).withColumnRenamed(
        "hand_category", "correct_category"
    )
    return latest_df.withColumn("batch_no", F.lit(batch_id).cast("long"))


def initialize_categorized_table(
    cleaned_df: DataFrame, rules: RuleBook, warehouse: Warehouse
) -> None:
    """Write the rule-categorized ledger and an empty corrections table, unless the ledger table already exists."""
    if not warehouse.exists(CATEGORIZED_TABLE):
        empty_df = create_small_df(warehouse.spark, [], SCHEMAS["category_corrections"])
        warehouse.write(
            CORRECTIONS_TABLE,
            _get_latest_corrections(empty_df, 0),
            partition="batch_no",
        )
        warehouse.write(
            CATEGORIZED_TABLE, categories.categorize_by_rules(cleaned_df, rules)
        )


def start_upserts(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Write each batch's latest correction per transaction to the batch's own partition, so replays are idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace_partitions(
            CORRECTIONS_TABLE,
            _get_latest_corrections(batch_df, batch_id).hint("rebalance", "batch_no"),
            "batch_no",
        )

    return feeds.start(
        CATEGORIZED_TABLE, feed.read(warehouse.spark), feed, warehouse, process_batch
    )


def read_corrected(warehouse: Warehouse) -> DataFrame:
    """Read the ledger with corrections applied, using the highest ``correction_no`` for each transaction."""
    return categories.apply_manual_corrections(
        warehouse.read(CATEGORIZED_TABLE), warehouse.read(CORRECTIONS_TABLE)
    )
