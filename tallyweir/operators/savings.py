"""Transformations of the savings ledger, on its own and combined with the checking ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import one_if_zero, safe_divide
from tallyweir.functions.dates import month_start, year_month
from tallyweir.functions.money import to_cents, mean_euros, sum_euros
from tallyweir.operators import skew
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY, is_credit

# The first month for which savings statements are available.
FIRST_SAVINGS_MONTH = "2024-09"
PROJECTION_MONTHS = 18


def aggregate_monthly_flows(movements: DataFrame) -> DataFrame:
    """Aggregate deposits, outgoing transfers and net flow per savings account and month."""
    amount = F.col("amount")
    return movements.groupBy(
        "account_id", year_month("movement_date").alias("year_month")
    ).agg(
        sum_euros(amount, amount > 0).alias("savings_deposits"),
        sum_euros(-amount, amount < 0).alias("transfers_to_checking"),
        sum_euros(amount).alias("net_savings"),
        F.count("*").alias("tx_count"),
    )


def running_balance(movements: DataFrame) -> DataFrame:
    """Return each movement with its running balance and its recency rank within its account and type."""
    sum_exprs = {
        "balance": to_cents("amount"),
        "credits": is_credit().cast("int"),
        "debits": (~is_credit()).cast("int"),
    }
    order = skew.order_by_date_and_id("movement_date", "movement_id")
    later_credits, later_debits = (
        F.col(f"{name}_total") - F.col(name) for name in ("credits", "debits")
    )
    return skew.with_running_sums(movements, ["account_id"], order, sum_exprs).select(
        "movement_id",
        "account_id",
        "movement_date",
        "short_label",
        "tx_type",
        "amount",
        (F.col("balance") / 100).alias("running_balance"),
        (F.when(is_credit(), later_credits).otherwise(later_debits) + 1).alias(
            "recency_rank"
        ),
    )


def get_outgoing_transfers(movements: DataFrame) -> DataFrame:
    """Return transfers from savings to checking, as positive amounts."""
    return movements.filter(F.col("amount") < 0).select(
        "movement_id",
        "account_id",
        "movement_date",
        "description",
        F.abs("amount").alias("transfer_amount"),
    )


def build_unified_monthly(
    transactions: DataFrame,
    savings_months: DataFrame,
    first_month: str = FIRST_SAVINGS_MONTH,
) -> DataFrame:
    """Full outer join the monthly checking and savings totals, from ``first_month`` onwards."""
    checking = (
        transactions.filter(F.col("date_operation") >= month_start(F.lit(first_month)))
        .groupBy("account_id", year_month("date_operation").alias("year_month"))
        .agg(
            sum_euros("debit").alias("total_spend"),
            sum_euros("credit").alias("income_checking"),
            F.count("debit").alias("debit_count"),
        )
    )
    savings = savings_months.filter(F.col("year_month") >= first_month).drop("tx_count")
    income = to_cents("savings_deposits") + to_cents("income_checking")
    combined_cols = {
        "total_income": income / 100,
        "total_net": (income - to_cents("total_spend")) / 100,
        "savings_rate_pct": safe_divide(100 * to_cents("savings_deposits"), income),
    }
    return (
        checking.join(savings, list(ACCOUNT_MONTH_KEY), "full")
        .fillna(0)
        .withColumns(combined_cols)
    )


def project_savings(
    unified: DataFrame, savings_months: DataFrame, months_ahead: int = PROJECTION_MONTHS
) -> DataFrame:
    """Compute each account's monthly means for both ledgers and project its savings at the mean monthly net flow."""
    means = unified.groupBy("account_id").agg(
        F.count("*").alias("month_count"),
        mean_euros("income_checking").alias("avg_income_checking"),
        mean_euros("total_spend").alias("avg_spend"),
        mean_euros("savings_deposits").alias("avg_deposits"),
        mean_euros("transfers_to_checking").alias("avg_transfers"),
        F.avg("savings_rate_pct").alias("avg_savings_rate_pct"),
        mean_euros("total_net").alias("avg_net"),
        F.avg(100 * F.col("income_checking") / one_if_zero("total_spend")).alias(
            "checking_cover_pct"
        ),
    )
    balances = savings_months.groupBy("account_id").agg(
        sum_euros("net_savings").alias("savings_balance"),
        (sum_euros("net_savings") + months_ahead * mean_euros("net_savings")).alias(
            "projected_balance"
        ),
    )
    return means.join(balances, "account_id", "left").fillna(
        0.0, ["savings_balance", "projected_balance"]
    )
