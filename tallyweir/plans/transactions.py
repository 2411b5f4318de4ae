"""Query plans for cleaning, categorising, aggregating and searching checking transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions.text import strip_codes
from tallyweir.jobs import feature_tables
from tallyweir.operators import categories, labels, ledger, payers, spending, validation
from tallyweir.operators.spending import TransactionFilter
from tallyweir.plans.books import Books
from tallyweir.sources.tables import read_with_inferred_schema
from tallyweir.sources.warehouse import Warehouse

LARGE_TRANSFERS = TransactionFilter(
    category="TRANSFER", min_amount=50, period=(date(2024, 1, 1), date(2025, 12, 31))
)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to actual transactions, correct their signs and text, and add the ID used by label sheets."""
    return Books(spark, data_dir).cleaned


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each transaction using keyword rules, pattern corrections and manual corrections."""
    return Books(spark, data_dir).categorized


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip codes and numbers from each description, since they would mislead a text model."""
    cleaned = Books(spark, data_dir).cleaned
    return cleaned.select(
        "entry_id", "account_id", strip_codes("description").alias("description_clean")
    )


def build_transaction_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each transaction with its calendar, amount, rolling and monthly features."""
    validation.require_columns(
        read_with_inferred_schema(spark, data_dir, "bank_transactions")
    )
    views = Books(spark, data_dir)
    transactions = views.table("bank_transactions", spread=True)
    corrections = views.table("category_corrections")
    return feature_tables.build(
        transactions, views.rules, corrections, Warehouse(spark, output_dir)
    )


def ledger_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account: date range, totals, month and statement counts, and monthly averages."""
    return ledger.build_account_overview(Books(spark, data_dir).valid)


def ledger_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per account-month before cleaning, for reconciliation with the statements."""
    return ledger.monthly_summary(Books(spark, data_dir).valid)


def monthly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income, spend, savings rate and a simple risk score per account-month."""
    return ledger.compute_monthly_aggregates(Books(spark, data_dir).cleaned_amounts)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction counts and totals by account and category."""
    return spending.summarize_categories(Books(spark, data_dir).categorized)


def top_spending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's top ten categories by spend."""
    return spending.get_top_categories(Books(spark, data_dir).categorized)


def category_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled spend by account, month and category, along with the previous month's spend."""
    return spending.compute_monthly_category_spend(Books(spark, data_dir).categorized)


def category_debit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debit statistics by account and category: mean, median, dispersion, minimum and maximum."""
    return spending.compute_category_debit_stats(Books(spark, data_dir).categorized)


def approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median debit, upper-quantile debit and customer count per category across all accounts."""
    return spending.compute_portfolio_quantiles(Books(spark, data_dir).categorized)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that corrections reassigned to each category."""
    return categories.summarize_correction_impact(Books(spark, data_dir).categorized)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's manual labels and the transactions they correct."""
    views = Books(spark, data_dir)
    label_sheets = views.table("anomaly_labels"), views.table("category_corrections")
    return labels.compute_label_coverage(
        views.categorized,
        *label_sheets,
        pattern_rules=len(views.rules.select("correction")),
    )


def daily_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's spend for every calendar day, with a 30-day moving average."""
    return spending.compute_daily_trend(Books(spark, data_dir).cleaned_amounts)


def weekday_spend_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by account, month and weekday."""
    return spending.build_weekday_heatmap(Books(spark, data_dir).cleaned_amounts)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's transactions in 40 equal-width amount bins."""
    return spending.build_amount_histogram(Books(spark, data_dir).cleaned_amounts)


def explore_transactions(
    spark: SparkSession, data_dir: str, selection: TransactionFilter = LARGE_TRANSFERS
) -> DataFrame:
    """Filter transactions by category, type, amount and date range, ranking them newest first and adding totals."""
    return spending.search_transactions(Books(spark, data_dir).categorized, selection)


def payer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each account's incoming payments to employers and other payer groups."""
    views = Books(spark, data_dir)
    return payers.summarize_payers(views.valid, views.rules)


def monthly_income_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming payments by account, month and payer to show how income sources change over time."""
    views = Books(spark, data_dir)
    return payers.aggregate_monthly_by_payer(views.valid, views.rules)


def salary_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every payment from an employer, with monthly and overall salary totals."""
    views = Books(spark, data_dir)
    return payers.get_salary_payments(views.valid, views.rules)
