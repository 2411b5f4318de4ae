"""Build transaction-level model features.

Features that depend on account history are computed on daily aggregates and joined back. The valid date
range limits these to a few thousand rows per account. No window function runs over individual transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import one_if_zero, safe_divide
from tallyweir.functions.dates import calendar_features, year_month
from tallyweir.functions.money import to_cents, mean_euros, sum_cents, sum_euros
from tallyweir.functions.statistics import stddev_euros
from tallyweir.operators.categories import with_category_codes
from tallyweir.operators.ledger import (
    ACCOUNT_MONTH_KEY,
    is_credit,
    is_debit,
    compute_monthly_aggregates,
)
from tallyweir.operators.skew import skew_join

ACCOUNT_DAY_KEY = ("account_id", "date_operation")
ROLLING_DAYS = (7, 30)
MAX_DAYS_SINCE_LAST = 30

IDENTITY_COLUMNS = (
    "entry_id",
    "account_id",
    "date_operation",
    "description",
    "tx_type",
    "amount",
    "category",
)
_MEASURES = (
    "year",
    "month",
    "day",
    "day_of_week",
    "week_of_year",
    "is_weekend",
    "quarter",
    "month_part_encoded",
    "abs_amount",
    "log_amount",
    "is_round_number",
    "rolling_7d_spend",
    "rolling_30d_spend",
    "monthly_income",
    "monthly_spend",
    "monthly_net",
    "tx_count",
    "avg_tx_amount",
    "max_tx_amount",
    "savings_rate",
)
FEATURE_COLUMNS = (
    *IDENTITY_COLUMNS,
    *_MEASURES,
    "credit_score",
    "credit_risk_label",
    "type_encoded",
    "category_encoded",
)
CATEGORY_INPUTS = (*_MEASURES, "type_encoded")
DEBIT_COLUMNS = ("entry_id", "account_id", "date_operation", "category", "debit")
DETECTOR_INPUTS = (
    "abs_amount",
    "log_amount",
    "day_of_week",
    "is_weekend",
    "month",
    "quarter",
    "is_round_number",
    "rolling_7d_spend",
    "rolling_30d_spend",
    "category_encoded",
    "tx_count",
    "avg_tx_amount",
    "amount_vs_monthly_avg",
    "amount_vs_cat_avg",
    "amount_z_in_cat",
    "days_since_last",
    "tx_same_day",
)
_DAILY_METRICS = (
    "rolling_7d_spend",
    "rolling_30d_spend",
    "tx_same_day",
    "first_entry",
    "gap",
)


def daily_spend(cleaned: DataFrame, *others: Column) -> DataFrame:
    """Compute ``day_spend`` and any additional aggregates for each account and date with transactions."""
    return cleaned.groupBy(*ACCOUNT_DAY_KEY).agg(
        sum_euros("debit").alias("day_spend"), *others
    )


def with_rolling_spend(daily_df: DataFrame) -> DataFrame:
    """Add rolling spend over the last 7 and 30 calendar days, including the current day."""
    day_window = Window.partitionBy("account_id").orderBy("day_number")
    rolling_sums = {
        f"rolling_{span}d_spend": F.sum(to_cents("day_spend")).over(
            day_window.rangeBetween(1 - span, 0)
        )
        / 100
        for span in ROLLING_DAYS
    }
    return (
        daily_df.withColumn("day_number", F.unix_date("date_operation"))
        .withColumns(rolling_sums)
        .drop("day_number")
    )


def _amount_features() -> dict[str, Column]:
    abs_amount = F.abs("amount")
    return {
        "abs_amount": abs_amount,
        "log_amount": F.log1p(abs_amount),
        "is_round_number": (abs_amount % 10 == 0).cast("int"),
    }


def _row_level_features() -> dict[str, Column]:
    return {
        **calendar_features("date_operation"),
        **_amount_features(),
        "type_encoded": is_credit().cast("int"),
    }


def build_transaction_features(
    categorized: DataFrame, monthly_df: DataFrame
) -> DataFrame:
    """Add calendar, amount, rolling and encoded features, plus the metrics from ``compute_monthly_aggregates``.

    Monthly metrics are shuffled once, together with a map of daily values. ``categorized`` is scanned three times, so it
    should be a materialized table.
    """
    rolling_cols = [f"rolling_{span}d_spend" for span in ROLLING_DAYS]
    daily_df = with_rolling_spend(daily_spend(categorized)).withColumn(
        "year_month", year_month("date_operation")
    )
    by_day = F.map_from_entries(
        F.collect_list(F.struct("date_operation", F.struct(*rolling_cols)))
    )
    monthly_features = (
        daily_df.groupBy(*ACCOUNT_MONTH_KEY)
        .agg(by_day.alias("by_day"))
        .join(monthly_df, list(ACCOUNT_MONTH_KEY))
    )
    encoded = with_category_codes(categorized)
    enriched = skew_join(encoded, monthly_features, ACCOUNT_MONTH_KEY).select(
        *ACCOUNT_DAY_KEY,
        *encoded.drop(*ACCOUNT_DAY_KEY).columns,
        *[
            F.col("by_day")[F.col("date_operation")][name].alias(name)
            for name in rolling_cols
        ],
        *monthly_df.drop(*ACCOUNT_MONTH_KEY).columns,
    )
    return enriched.withColumns(_row_level_features())


def _aggregate_monthly_debits(categorized: DataFrame) -> DataFrame:
    """Aggregate debits by account and month into their mean and a map from debit date to ``_DAILY_METRICS``."""
    daily_df = daily_spend(
        categorized,
        F.count_if(is_debit()).alias("tx_same_day"),
        sum_cents(F.when(is_debit(), F.col("debit"))).alias("spent"),
        F.min(F.when(is_debit(), F.col("entry_id"))).alias("first_entry"),
    )
    history_window = Window.partitionBy("account_id").orderBy("date_operation")
    return (
        with_rolling_spend(daily_df)
        .filter(F.col("tx_same_day") > 0)
        .withColumn(
            "gap",
            F.coalesce(
                F.datediff(
                    "date_operation", F.lag("date_operation").over(history_window)
                ),
                F.lit(0),
            ),
        )
        .groupBy("account_id", year_month("date_operation").alias("year_month"))
        .agg(
            (F.sum("spent") / (100 * F.sum("tx_same_day"))).alias("month_mean"),
            F.map_from_entries(
                F.collect_list(F.struct("date_operation", F.struct(*_DAILY_METRICS)))
            ).alias("by_day"),
        )
    )


def debit_features(categorized: DataFrame) -> DataFrame:
    """Compute ``DETECTOR_INPUTS`` for each debit in a materialized table, comparing it with the account's typical spend.

    Daily metrics come from a single aggregation and are joined last, so debit rows are only shuffled while
    they are narrow. The ``description`` column is passed through if present.
    """
    description_cols = [name for name in categorized.columns if name == "description"]
    categorized = categorized.select(
        *DEBIT_COLUMNS, *description_cols, "year_month", "tx_type", "credit", "amount"
    )
    debits = categorized.filter(is_debit())
    category_stats = debits.groupBy("account_id", "category").agg(
        mean_euros("debit").alias("category_mean"),
        stddev_euros("debit").alias("category_deviation"),
    )
    monthly_stats = _aggregate_monthly_debits(categorized).join(
        compute_monthly_aggregates(categorized), list(ACCOUNT_MONTH_KEY)
    )
    enriched = skew_join(
        with_category_codes(categorized).filter(is_debit()),
        category_stats,
        ["account_id", "category"],
    )
    day_metrics = F.col("by_day")[F.col("date_operation")]
    enriched = skew_join(enriched, monthly_stats, ACCOUNT_MONTH_KEY).withColumns(
        {name: day_metrics[name] for name in _DAILY_METRICS}
    )
    debit = F.col("debit")
    is_first_of_day = F.col("entry_id") == F.col("first_entry")
    relative_features = {
        "amount_vs_monthly_avg": debit / one_if_zero("month_mean"),
        "amount_vs_cat_avg": debit / one_if_zero("category_mean"),
        "amount_z_in_cat": safe_divide(
            debit - F.col("category_mean"), "category_deviation"
        ),
        "days_since_last": F.when(
            is_first_of_day, F.least("gap", F.lit(MAX_DAYS_SINCE_LAST))
        ).otherwise(0),
    }
    return enriched.withColumns(_row_level_features() | relative_features).select(
        *DEBIT_COLUMNS, *DETECTOR_INPUTS, *description_cols
    )
