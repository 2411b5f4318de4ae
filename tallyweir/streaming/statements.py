"""Streaming text statement parser that tolerates out-of-order and duplicate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.rules import RuleBook
from tallyweir.operators import statements
from tallyweir.operators.skew import semi_join_mostly_matched, with_bloom_filter_flag
from tallyweir.operators.statements import (
    FILE_KEY,
    PAGE_KEY,
    statement_period,
    get_text_layout_files,
)
from tallyweir.sources.warehouse import Warehouse, get_partition_values
from tallyweir.streaming import feeds
from tallyweir.streaming.feeds import Feed

LINES_TABLE = "live_statement_lines"
MOVEMENTS_TABLE = "live_statement_movements"


def start_ingestion(
    feed: Feed, rules: RuleBook, warehouse: Warehouse
) -> StreamingQuery:
    """Incrementally parse text statements and upsert their movements.

    A late-arriving line can extend a description or identify a file's layout, so raw lines are stored in a table.
    Each batch reparses the pages it adds lines to, and the files whose layout marker it contains.
    The parser deduplicates lines, so replays are idempotent. Bloom filter false positives only reparse extra pages.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        stored_df = warehouse.write(LINES_TABLE, batch_df, "append", partition="period")
        stored_df = stored_df.filter(
            F.col("period").isin(get_partition_values(batch_df, "period"))
        )
        flagged_df = with_bloom_filter_flag(stored_df, batch_df, PAGE_KEY, "extended")
        flagged_df = with_bloom_filter_flag(
            flagged_df, get_text_layout_files(batch_df), FILE_KEY, "revealed"
        )
        pages_df = semi_join_mostly_matched(
            flagged_df.filter(F.col("extended") | F.col("revealed")),
            get_text_layout_files(stored_df),
            FILE_KEY,
        )
        # Every parser step groups within a page, so this repartition is the parser's only shuffle.
        movements_df = statements.parse_text_pages(
            pages_df.repartition(*PAGE_KEY), rules
        )
        warehouse.upsert(
            MOVEMENTS_TABLE,
            movements_df.withColumn("period", statement_period()),
            PAGE_KEY,
            "period",
        )

    lines_df = (
        feed.read(warehouse.spark)
        .filter(statements.is_checking())
        .withColumn("period", statement_period())
    )
    return feeds.start(MOVEMENTS_TABLE, lines_df, feed, warehouse, process_batch)
