"""Checking account ledger cleaning and aggregations per month, account and load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import (
    ColumnLike,
    as_column,
    clip,
    case_when,
    safe_divide,
)
from tallyweir.functions.dates import year_month
from tallyweir.functions.money import sum_cents, sum_euros
from tallyweir.functions.text import join_wrapped_lines
from tallyweir.operators.validation import CLEAN_TYPES, DateRange, filter_valid_rows

ACCOUNT_MONTH_KEY = ("account_id", "year_month")
TRANSACTION_DATE_COLUMNS = ("date_compta", "date_operation", "date_valeur")
TRANSACTION_COLUMNS = (
    *TRANSACTION_DATE_COLUMNS,
    "description",
    "debit",
    "credit",
    "amount",
    "tx_type",
)
SUMMARY_MARKER = "RECAPITULATIF"


def is_debit() -> Column:
    """Return whether the transaction type is DEBIT."""
    return F.col("tx_type") == "DEBIT"


def is_credit() -> Column:
    """Return whether the transaction type is CREDIT."""
    return F.col("tx_type") == "CREDIT"


def is_transaction() -> Column:
    """Return false for parser artifacts: summary lines and rows that are not clearly a debit or a credit."""
    return F.col("tx_type").isin(*CLEAN_TYPES) & ~F.upper("description").contains(
        SUMMARY_MARKER
    )


def transaction_id(
    date: ColumnLike, description: ColumnLike, amount: ColumnLike
) -> Column:
    """Build the transaction ID used by label sheets. It is stable across reloads, and duplicates share an ID."""
    natural_key = F.concat_ws(
        "|",
        F.concat(as_column(date).cast("string"), F.lit(" 00:00:00")),
        F.substring(description, 1, 60),
        F.abs(amount).try_cast("decimal(38,2)").cast("string"),
    )
    return F.md5(natural_key).substr(1, 12)


def clean_ledger(
    ledger: DataFrame, date_range: DateRange | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Return valid transactions with normalized signs and text, a ``tx_id`` and the ``carried`` passthrough columns."""
    debit = F.coalesce("debit", F.lit(0.0))
    credit = F.coalesce("credit", F.lit(0.0))
    return (
        filter_valid_rows(ledger, date_range)
        .filter(is_transaction())
        .select(
            "entry_id",
            "account_id",
            "date_operation",
            year_month("date_operation").alias("year_month"),
            join_wrapped_lines("description").alias("description"),
            "tx_type",
            debit.alias("debit"),
            credit.alias("credit"),
            F.when(is_credit(), credit).otherwise(0.0 - debit).alias("amount"),
            *carried,
        )
        .withColumn("tx_id", transaction_id("date_operation", "description", "amount"))
    )


def month_totals(cleaned: DataFrame) -> DataFrame:
    """Aggregate totals in cents, transaction count and maximum absolute amount per account and month."""
    return cleaned.groupBy(*ACCOUNT_MONTH_KEY).agg(
        sum_cents("credit").alias("income"),
        sum_cents("debit").alias("spend"),
        sum_cents("amount").alias("net"),
        sum_cents(F.abs("amount")).alias("turnover"),
        F.count("*").alias("tx_count"),
        F.max(F.abs("amount")).alias("max_tx_amount"),
    )


def compute_monthly_aggregates(cleaned: DataFrame) -> DataFrame:
    """Compute income, spend, savings rate and a heuristic credit score per account and month."""
    return score_monthly_totals(month_totals(cleaned))


def score_monthly_totals(monthly_totals: DataFrame) -> DataFrame:
    """Derive the monthly aggregates and credit score from the output of ``month_totals``."""
    income = F.col("income")
    spend = F.col("spend")
    net = F.col("net")
    # Adjustments to a base score of 50. Ratios are cross-multiplied to keep the comparisons exact.
    adjustments = [
        (income > 1500_00, 15),
        (10 * (income - spend) > income, 10),
        (net > 0, 10),
        (net < 0, -20),
        (10 * spend > 9 * income, -10),
        (F.col("max_tx_amount") > 500, -5),
    ]
    score = F.col("credit_score")
    label = case_when(
        [(score <= 40, "HIGH_RISK"), (score <= 70, "MEDIUM_RISK")], "LOW_RISK"
    )
    return monthly_totals.select(
        *ACCOUNT_MONTH_KEY,
        (income / 100).alias("monthly_income"),
        (spend / 100).alias("monthly_spend"),
        (net / 100).alias("monthly_net"),
        "tx_count",
        (F.col("turnover") / (100 * F.col("tx_count"))).alias("avg_tx_amount"),
        "max_tx_amount",
        clip(safe_divide(income - spend, income), -1.0, 1.0).alias("savings_rate"),
        (net < 0).cast("int").alias("overdraft_risk"),
        (
            50
            + sum(condition.cast("int") * points for condition, points in adjustments)
        ).alias("credit_score"),
    ).withColumn("credit_risk_label", label)


def monthly_summary(valid_df: DataFrame) -> DataFrame:
    """Aggregate debit, credit, row count and net amount per account and month, before cleaning."""
    return valid_df.groupBy(
        "account_id", year_month("date_operation").alias("year_month")
    ).agg(
        sum_euros("debit").alias("total_debit"),
        sum_euros("credit").alias("total_credit"),
        F.count("*").alias("tx_count"),
        sum_euros("amount").alias("net_amount"),
    )


def build_account_overview(valid_df: DataFrame) -> DataFrame:
    """Summarize each account: date range, totals, month and statement counts, and monthly averages."""
    # Pre-aggregate by statement and month so the two distinct counts do not expand every ledger row.
    subtotals = valid_df.groupBy(
        "account_id", "source_file", F.trunc("date_operation", "month").alias("month")
    ).agg(
        F.count("*").alias("tx_count"),
        F.min("date_operation").alias("date_from"),
        F.max("date_operation").alias("date_to"),
        *[sum_cents(name).alias(name) for name in ("debit", "credit", "amount")],
    )
    accounts = subtotals.groupBy("account_id").agg(
        F.sum("tx_count").alias("tx_count"),
        F.min("date_from").alias("date_from"),
        F.max("date_to").alias("date_to"),
        (F.sum("debit") / 100).alias("total_debit"),
        (F.sum("credit") / 100).alias("total_credit"),
        (F.sum("amount") / 100).alias("net_flow"),
        F.count_distinct("month").alias("month_count"),
        F.count_distinct("source_file").alias("file_count"),
    )
    return accounts.select(
        "*",
        (F.col("total_debit") / F.col("month_count")).alias("avg_monthly_spend"),
        (F.col("total_credit") / F.col("month_count")).alias("avg_monthly_income"),
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows, as 16 hex digits.

    Row hashes are summed rather than XORed so duplicates do not cancel out. Null flags are included
    because ``xxhash64`` skips nulls.
    """
    row_hash = F.xxhash64(
        *[part for name in columns for part in (F.isnull(name), F.col(name))]
    )
    digest = F.sha2(
        F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))), 256
    )
    return digest.substr(1, 16)


def compute_table_fingerprint(df: DataFrame) -> str:
    """Compute the fingerprint of a table over all rows and columns."""
    return df.agg(fingerprint(df.columns)).first()[0]


def compute_load_fingerprints(ledger: DataFrame) -> DataFrame:
    """Fingerprint each load of a statement and flag whether its content matches the previous load."""
    loads = ledger.groupBy("account_id", "source_file", "loaded_at").agg(
        F.count("*").alias("row_count"),
        fingerprint(TRANSACTION_COLUMNS).alias("fingerprint"),
    )
    load_window = Window.partitionBy("account_id", "source_file").orderBy("loaded_at")
    return loads.select(
        "account_id",
        "source_file",
        F.row_number().over(load_window).alias("load_no"),
        "row_count",
        "fingerprint",
        F.lag("fingerprint")
        .over(load_window)
        .eqNullSafe(F.col("fingerprint"))
        .alias("same_as_previous"),
    )
