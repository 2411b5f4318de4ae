"""Ingest statements, ledger batches and label sheets into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.errors import InsufficientDataError
from tallyweir.functions.columns import case_when
from tallyweir.functions.dates import in_utc_year, utc_year
from tallyweir.functions.money import sum_euros
from tallyweir.functions.rules import RuleBook
from tallyweir.operators import ledger, savings, statements, validation
from tallyweir.operators.ledger import TRANSACTION_COLUMNS
from tallyweir.operators.skew import (
    skew_join,
    collect_at_most,
    semi_join_mostly_matched,
    with_serial_number,
)
from tallyweir.operators.statements import FILE_KEY, LINE_KEY, POSITION_KEY
from tallyweir.operators.validation import DateRange
from tallyweir.sources.scratch import frees_scratch, materialize
from tallyweir.sources.tables import create_small_df
from tallyweir.sources.warehouse import Warehouse, get_partition_values

TRANSACTIONS_TABLE = "transactions"
SAVINGS_MOVEMENTS_TABLE = "savings_movements"
MERGED_LEDGER_TABLE = "ledger"
BATCHED_LEDGER_TABLE = "ledger_batches"
SAVINGS_LEDGER_NAME = "Livret A"
MAX_LOAD_YEARS = 10_000

_BATCH_LOG_SCHEMA = (
    "load_year int, existed_before boolean, batch_rows bigint, table_rows bigint, table_accounts bigint, "
    "table_debit double"
)


def _parse_with_loaded_at(
    lines: DataFrame, grids: DataFrame, rules: RuleBook
) -> DataFrame:
    """Parse and materialize all checking transactions, with each file's earliest ``received_at`` as ``loaded_at``."""
    load_times_df = (
        lines.select(*FILE_KEY, "received_at")
        .union(grids.select(*FILE_KEY, "received_at"))
        .groupBy(*FILE_KEY)
        .agg(F.min("received_at").alias("loaded_at"))
    )
    return materialize(
        skew_join(
            statements.parse_checking(lines, grids, rules), load_times_df, FILE_KEY
        ),
        "parsed",
    )


def _require_min_valid_rows(
    parsed_df: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    valid_df = validation.filter_valid_rows(parsed_df, date_range)
    valid_count = len(valid_df.select("account_id").take(validation.MIN_ROWS))
    if valid_count < validation.MIN_ROWS:
        raise InsufficientDataError(
            f"the statements gave {valid_count} valid rows; {validation.MIN_ROWS} are needed"
        )
    return valid_df


@frees_scratch
def load_checking(
    lines: DataFrame, grids: DataFrame, rules: RuleBook, warehouse: Warehouse
) -> DataFrame:
    """Parse and validate all checking statements, and overwrite the transactions and summary tables.

    Invalid rows are written to ``transactions_quarantine``. Nothing is overwritten if there are too few valid rows.
    """
    parsed_df = _parse_with_loaded_at(lines, grids, rules)
    valid_df = _require_min_valid_rows(parsed_df)
    written_tables = warehouse.write_all(
        {
            TRANSACTIONS_TABLE: with_serial_number(valid_df, POSITION_KEY, "entry_id"),
            "transactions_quarantine": validation.filter_invalid_rows(parsed_df),
            "monthly_summary": ledger.monthly_summary(valid_df),
            "ledger_overview": ledger.build_account_overview(valid_df),
        }
    )
    return written_tables[TRANSACTIONS_TABLE].select(
        *POSITION_KEY, *TRANSACTION_COLUMNS
    )


@frees_scratch
def load_savings(
    lines: DataFrame, rules: RuleBook, checking: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Parse all savings statements, and overwrite the movements, monthly savings and unified monthly tables."""
    parsed_df = materialize(statements.parse_savings(lines, rules), "parsed-savings")
    monthly_df = savings.aggregate_monthly_flows(parsed_df)
    movements_df = parsed_df.withColumn("ledger_name", F.lit(SAVINGS_LEDGER_NAME))
    written_tables = warehouse.write_all(
        {
            SAVINGS_MOVEMENTS_TABLE: with_serial_number(
                movements_df, LINE_KEY, "movement_id"
            ),
            "savings_monthly": monthly_df,
            "unified_monthly": savings.build_unified_monthly(
                validation.filter_valid_rows(checking), monthly_df
            ),
        }
    )
    return written_tables[SAVINGS_MOVEMENTS_TABLE].select(*parsed_df.columns)


def _fingerprint_files(df: DataFrame) -> DataFrame:
    content_hash = ledger.fingerprint([*TRANSACTION_COLUMNS, "loaded_at"])
    return df.groupBy(*FILE_KEY).agg(
        F.count("*").alias("rows"), content_hash.alias("content")
    )


def get_or_create_ledger(starting_ledger: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the ledger table, initializing it from ``starting_ledger`` if it does not exist."""
    if not warehouse.exists(MERGED_LEDGER_TABLE):
        initial_df = starting_ledger.withColumn("period", statements.statement_period())
        warehouse.write(
            MERGED_LEDGER_TABLE, initial_df, partition="period", rebalance=False
        )
    return warehouse.read_for_update(MERGED_LEDGER_TABLE)


def upsert_statements(
    lines: DataFrame,
    grids: DataFrame,
    rules: RuleBook,
    warehouse: Warehouse,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Upsert parsed statements into the ledger table by file key, and return the keys of files with valid rows.

    Invalid rows are written to ``statement_quarantine``. Files already stored with the same content and
    ``loaded_at`` are skipped, so the upsert is idempotent and reruns preserve every ``entry_id``.
    """
    target_df = warehouse.read_for_update(MERGED_LEDGER_TABLE)
    period_col = {"period": statements.statement_period()}
    parsed_df = _parse_with_loaded_at(lines, grids, rules)
    valid_df = _require_min_valid_rows(parsed_df, date_range)
    warehouse.write(
        "statement_quarantine", validation.filter_invalid_rows(parsed_df, date_range)
    )

    incoming_files_df = materialize(_fingerprint_files(valid_df), "delivered-files")
    pruned_target_df = target_df.filter(
        F.col("period").isin(
            get_partition_values(incoming_files_df.withColumns(period_col), "period")
        )
    )
    changed_files_df = incoming_files_df.join(
        _fingerprint_files(pruned_target_df), [*FILE_KEY, "content"], "left_anti"
    )
    max_entry_id = target_df.agg(F.max("entry_id")).collect()[0][0] or 0
    changed_rows_df = semi_join_mostly_matched(
        valid_df,
        materialize(changed_files_df.select(*FILE_KEY), "differing-files"),
        FILE_KEY,
    )
    updates_df = with_serial_number(
        changed_rows_df, POSITION_KEY, "entry_id", start=max_entry_id + 1
    )
    warehouse.upsert(
        MERGED_LEDGER_TABLE,
        updates_df.withColumns(period_col).select(*target_df.columns),
        FILE_KEY,
        "period",
    )
    return incoming_files_df.select(*FILE_KEY)


@frees_scratch
def merge_statements(
    starting_ledger: DataFrame,
    lines: DataFrame,
    grids: DataFrame,
    rules: RuleBook,
    warehouse: Warehouse,
) -> DataFrame:
    """Run ``upsert_statements`` on a ledger initialized from ``starting_ledger``, and write a per-file merge report."""
    row_counts_df = (
        get_or_create_ledger(starting_ledger, warehouse)
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("rows"))
    )
    existing_files_df = materialize(row_counts_df, "ledger-files")
    incoming_files_df = upsert_statements(lines, grids, rules, warehouse)

    agg_exprs = {
        "rows_after": F.count("*"),
        "total_debit": sum_euros("debit"),
        "total_credit": sum_euros("credit"),
    }
    action_cases = [
        (F.col("rows").isNull(), "inserted"),
        (F.col("arrived"), "replaced"),
    ]
    report_df = (
        warehouse.read(MERGED_LEDGER_TABLE)
        .groupBy(*FILE_KEY)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .join(existing_files_df, list(FILE_KEY), "left")
        .join(
            incoming_files_df.select(*FILE_KEY, F.lit(True).alias("arrived")),
            list(FILE_KEY),
            "left",
        )
        .select(
            *FILE_KEY,
            case_when(action_cases, "kept").alias("action"),
            F.coalesce("rows", F.lit(0)).alias("rows_before"),
            *agg_exprs,
        )
    )
    return warehouse.write("merge_report", report_df)


def append_by_load_year(
    df: DataFrame, warehouse: Warehouse, if_exists: str = "replace"
) -> DataFrame:
    """Append one batch per load year, oldest first, and log table statistics after each batch.

    ``if_exists`` controls how a table from an earlier run is handled: replace it, append to it, or fail.
    """
    load_year = utc_year("loaded_at")
    has_previous_table = BATCHED_LEDGER_TABLE in warehouse.tables()
    batch_log = []
    for year, batch_rows in sorted(
        collect_at_most(df.groupBy(load_year).count(), MAX_LOAD_YEARS, "load years")
    ):
        mode = if_exists if has_previous_table and not batch_log else "append"
        existed_before = mode == "append" and warehouse.exists(BATCHED_LEDGER_TABLE)
        table_df = warehouse.write(
            BATCHED_LEDGER_TABLE, df.filter(in_utc_year("loaded_at", year)), mode
        )
        table_stats = table_df.agg(
            F.count("*"), F.count_distinct("account_id"), sum_euros("debit")
        ).collect()[0]
        batch_log.append((year, existed_before, batch_rows, *table_stats))
    return warehouse.write(
        "ledger_batch_log",
        create_small_df(warehouse.spark, batch_log, _BATCH_LOG_SCHEMA),
    )
