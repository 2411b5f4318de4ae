"""Query plans for savings accounts and the combined checking and savings view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import savings
from tallyweir.plans.books import Books
from tallyweir.sources.tables import read_table


def savings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deposits and withdrawals by savings account and month."""
    return Books(spark, data_dir).savings_months


def savings_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each savings movement with its running balance."""
    return savings.running_balance(read_table(spark, data_dir, "savings_movements"))


def savings_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers from savings to checking, which must not be double-counted as income."""
    return savings.get_outgoing_transfers(
        read_table(spark, data_dir, "savings_movements")
    )


def unified_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine checking and savings into one monthly view of income, spend and savings."""
    views = Books(spark, data_dir)
    return savings.build_unified_monthly(views.valid, views.savings_months)


def savings_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's checking-only and combined views, and project its savings 18 months ahead."""
    views = Books(spark, data_dir)
    return savings.project_savings(
        savings.build_unified_monthly(views.valid, views.savings_months),
        views.savings_months,
    )
