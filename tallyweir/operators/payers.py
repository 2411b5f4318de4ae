"""Income sources: credits classified by employer or other payer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.dates import year_month
from tallyweir.functions.money import to_cents, mean_euros, sum_euros
from tallyweir.functions.rules import RuleBook
from tallyweir.operators import skew
from tallyweir.operators.ledger import is_credit
from tallyweir.sources.scratch import materialize

UNKNOWN_PAYER = "Autre"
MIN_TOTAL_FOR_SHARE = 50


def _get_credits_with_payer(valid_df: DataFrame, rules: RuleBook) -> DataFrame:
    payer = rules.select("employer", "payer").first_outcome(
        "description", UNKNOWN_PAYER
    )
    credits = valid_df.filter(is_credit() & F.col("credit").isNotNull())
    return credits.select(
        "entry_id", "account_id", "date_operation", "credit", payer.alias("payer")
    )


def summarize_payers(valid_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Aggregate credits per account and payer. ``income_share`` excludes totals up to ``MIN_TOTAL_FOR_SHARE``."""
    totals = (
        _get_credits_with_payer(valid_df, rules)
        .groupBy("account_id", "payer")
        .agg(
            F.col("payer").isin(rules.select("employer").outcomes).alias("is_employer"),
            sum_euros("credit").alias("total_credit"),
            F.count("*").alias("payment_count"),
            mean_euros("credit").alias("avg_credit"),
            F.min("date_operation").alias("first_date"),
            F.max("date_operation").alias("last_date"),
        )
    )
    eligible_cents = F.when(
        F.col("total_credit") > MIN_TOTAL_FOR_SHARE, to_cents("total_credit")
    )
    return totals.withColumn(
        "income_share",
        eligible_cents / F.sum(eligible_cents).over(Window.partitionBy("account_id")),
    )


def aggregate_monthly_by_payer(valid_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Aggregate credits per account, month and payer."""
    return (
        _get_credits_with_payer(valid_df, rules)
        .groupBy(
            "account_id", year_month("date_operation").alias("year_month"), "payer"
        )
        .agg(
            sum_euros("credit").alias("total_credit"),
            F.count("*").alias("payment_count"),
        )
    )


def get_employer_credits(valid_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Return the credits whose payer is an employer."""
    credits = _get_credits_with_payer(valid_df, rules).withColumnRenamed(
        "payer", "employer"
    )
    return credits.filter(F.col("employer").isin(rules.select("employer").outcomes))


def get_salary_payments(valid_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Return employer payments ranked newest first, with monthly totals per employer and totals per account."""
    payments = get_employer_credits(valid_df, rules).withColumn(
        "year_month", year_month("date_operation")
    )
    payments = materialize(payments, "salaries")
    month_key = ["account_id", "employer", "year_month"]
    month_totals = payments.groupBy(*month_key).agg(
        sum_euros("credit").alias("employer_month_total")
    )
    order = skew.order_by_date_and_id("date_operation", "entry_id")
    ranked = skew.with_running_sums(
        payments, ["account_id"], order, {"rows": F.lit(1), "paid": to_cents("credit")}
    )
    count = F.col("rows_total")
    total = F.col("paid_total")
    return skew.skew_join(ranked, month_totals, month_key).select(
        "entry_id",
        "account_id",
        "employer",
        "date_operation",
        "year_month",
        "credit",
        (count - F.col("rows") + 1).alias("recency_rank"),
        "employer_month_total",
        (total / 100).alias("salary_total"),
        count.alias("salary_count"),
        (total / (100 * count)).alias("salary_mean"),
    )
