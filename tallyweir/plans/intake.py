"""Queries for ingesting extracted statements and label sheets into validated tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyweir.concurrency import run_together
from tallyweir.jobs import intake, quality
from tallyweir.operators import drift, labels, statements, validation
from tallyweir.plans.books import Books
from tallyweir.sources.label_sheets import SHEET_NAMES, read_sheet, write_sheet
from tallyweir.sources.tables import read_with_inferred_schema, read_table
from tallyweir.sources.warehouse import Warehouse


def _read_lines_and_grids(views: Books) -> tuple[DataFrame, DataFrame]:
    return views.table("statement_lines"), views.table("statement_grids")


def route_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each checking statement file with its year, size and layout. The layout determines the parser."""
    return statements.classify_file_layouts(
        *_read_lines_and_grids(Books(spark, data_dir))
    )


def parse_text_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transactions from text-layout statements, joining wrapped descriptions and inferring missing signs."""
    views = Books(spark, data_dir)
    return statements.parse_text(views.table("statement_lines"), views.rules)


def parse_grid_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transactions from legacy grid-layout statements, whose cells each hold multiple entries."""
    return statements.parse_grid(*_read_lines_and_grids(Books(spark, data_dir)))


def load_checking_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid transactions from all checking statements and their summaries, and quarantine invalid rows."""
    views = Books(spark, data_dir)
    return intake.load_checking(
        *_read_lines_and_grids(views), views.rules, Warehouse(spark, output_dir)
    )


def load_savings_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all savings transactions, their monthly aggregates and the combined savings and checking view."""
    views = Books(spark, data_dir)
    lines = views.table("statement_lines")
    checking_transactions = views.table("bank_transactions")
    return intake.load_savings(
        lines, views.rules, checking_transactions, Warehouse(spark, output_dir)
    )


def merge_statements_into_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new statements into the stored ledger. A reissued file replaces its previous version."""
    views = Books(spark, data_dir)
    ledger = views.table("bank_transactions")
    return intake.merge_statements(
        ledger, *_read_lines_and_grids(views), views.rules, Warehouse(spark, output_dir)
    )


def append_ledger_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ledger as a catalog table by appending one batch per load year, and log its growth."""
    return intake.append_by_load_year(
        read_table(spark, data_dir, "bank_transactions"), Warehouse(spark, output_dir)
    )


def import_label_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three label sheets to CSV, read them back, and keep the rows that have a key and a label."""
    sheets_dir = Warehouse(spark, output_dir).folder("label_sheets")
    run_together(
        {
            sheet: partial(
                write_sheet, read_table(spark, data_dir, sheet), sheets_dir, sheet
            )
            for sheet in SHEET_NAMES
        }
    )
    return labels.union_valid_labels(
        *(read_sheet(spark, sheets_dir, sheet) for sheet in SHEET_NAMES)
    )


def validate_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the rows that fail each validation rule per account, and write the invalid values."""
    return quality.validate(
        read_with_inferred_schema(spark, data_dir, "bank_transactions"),
        Warehouse(spark, output_dir),
        strict,
    )


def validate_transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the feature table that fail each validation rule."""
    return validation.count_feature_failures(
        Books(spark, data_dir, keep=["description"]).features
    )


def fingerprint_statement_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hash the content of each statement load to distinguish duplicate loads from changed ones."""
    return quality.fingerprint_loads(
        read_table(spark, data_dir, "bank_transactions"), Warehouse(spark, output_dir)
    )


def check_monthly_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report accounts whose latest month shows distribution drift relative to the previous six months."""
    return quality.check_drift(
        read_table(spark, data_dir, "bank_transactions"), Warehouse(spark, output_dir)
    )


def approx_portfolio_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's drift in amounts across all accounts, relative to the previous six months."""
    return drift.compute_portfolio_drift(Books(spark, data_dir).valid)
