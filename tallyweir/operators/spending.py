"""Spending aggregations by category and time for the spending dashboard."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.money import to_cents, mean_euros, sum_cents, sum_euros
from tallyweir.functions.statistics import stddev_euros
from tallyweir.operators import skew
from tallyweir.operators.categories import cross_join_categories
from tallyweir.operators.histograms import compute_equal_width_bins
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY, is_debit
from tallyweir.sources.scratch import materialize

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_QUANTILE_ACCURACY = 2_000
_DISTINCT_SKETCH_BITS = 14


def summarize_categories(categorized: DataFrame) -> DataFrame:
    """Compute the transaction count, total spend and mean absolute amount per account and category."""
    return categorized.groupBy("account_id", "category").agg(
        F.count("*").alias("tx_count"),
        sum_euros("debit").alias("total_spend"),
        mean_euros(F.abs("amount")).alias("avg_amount"),
    )


def get_top_categories(categorized: DataFrame, n: int = 10) -> DataFrame:
    """Return each account's top ``n`` categories by spend, with each one's share of their combined spend."""
    order = [F.desc("total_spend"), "category"]
    top = skew.top_n_per_group(
        summarize_categories(categorized), ["account_id"], order, n, "spend_rank"
    )
    spend = to_cents("total_spend")
    share = F.try_divide(spend, F.sum(spend).over(Window.partitionBy("account_id")))
    return top.select(
        "account_id",
        "category",
        "spend_rank",
        "tx_count",
        "total_spend",
        "avg_amount",
        share.alias("spend_share"),
    )


def compute_daily_trend(cleaned: DataFrame) -> DataFrame:
    """Compute zero-filled daily spend between each account's first and last debit, with a 30-day rolling mean."""
    daily = (
        cleaned.filter(is_debit())
        .groupBy("account_id", "date_operation")
        .agg(sum_cents("debit").alias("spent"))
    )
    next_debit_day = F.lead("date_operation").over(
        Window.partitionBy("account_id").orderBy("date_operation")
    )
    gap_end = F.coalesce(F.date_sub(next_debit_day, 1), "date_operation")
    gaps = skew.repartition_by_keys(daily, "account_id").withColumn("gap_end", gap_end)
    calendar = gaps.withColumn(
        "spend_date", F.explode(F.sequence("date_operation", "gap_end"))
    )
    spend_cents = F.when(
        F.col("spend_date") == F.col("date_operation"), F.col("spent")
    ).otherwise(0)
    date_window = Window.partitionBy("account_id").orderBy("spend_date")
    rolling_mean = F.sum(spend_cents).over(date_window.rowsBetween(-29, 0)) / (30 * 100)
    return calendar.select(
        "account_id",
        "spend_date",
        (spend_cents / 100).alias("spend"),
        F.when(F.row_number().over(date_window) >= 30, rolling_mean).alias(
            "rolling_30d"
        ),
    )


def build_weekday_heatmap(cleaned: DataFrame) -> DataFrame:
    """Pivot spend per account and month into one column per weekday."""
    weekday = F.weekday("date_operation")
    columns = [
        sum_euros("debit", weekday == index).alias(name)
        for index, name in enumerate(WEEKDAYS)
    ]
    return cleaned.filter(is_debit()).groupBy(*ACCOUNT_MONTH_KEY).agg(*columns)


@dataclass(frozen=True)
class TransactionFilter:
    """Criteria for filtering transactions; fields left as ``None`` are ignored."""

    category: str | None = None
    tx_type: str | None = None
    min_amount: float | None = None
    period: tuple[date, date] | None = None

    def apply(self, categorized: DataFrame) -> DataFrame:
        """Return the matching transactions; ``period`` is inclusive at both ends."""
        df = categorized
        if self.period is not None:
            df = df.filter(F.col("date_operation").between(*self.period))
        if self.min_amount is not None:
            df = df.filter(F.abs("amount") >= self.min_amount)
        if self.tx_type is not None:
            df = df.filter(F.col("tx_type") == self.tx_type)
        if self.category is not None:
            df = df.filter(F.col("category") == self.category)
        return df


def search_transactions(
    categorized: DataFrame, tx_filter: TransactionFilter
) -> DataFrame:
    """Return the matching transactions, ranked newest first, with per-account totals over the matches."""
    detail_cols = (
        "date_operation",
        "description",
        "category",
        "tx_type",
        "debit",
        "credit",
        "amount",
    )
    selected = materialize(
        tx_filter.apply(categorized).select("entry_id", "account_id", *detail_cols),
        "selection",
    )
    sum_exprs = {
        "rows": F.lit(1),
        "paid": to_cents("debit"),
        "received": to_cents("credit"),
        "net": to_cents("amount"),
    }
    order = skew.order_by_date_and_id("date_operation", "entry_id")
    return skew.with_running_sums(selected, ["account_id"], order, sum_exprs).select(
        "entry_id",
        "account_id",
        (F.col("rows_total") - F.col("rows") + 1).alias("recency_rank"),
        *detail_cols,
        F.col("rows_total").alias("selected_count"),
        (F.col("paid_total") / 100).alias("selected_debit"),
        (F.col("received_total") / 100).alias("selected_credit"),
        (F.col("net_total") / 100).alias("selected_net"),
    )


def build_amount_histogram(cleaned: DataFrame, num_bins: int = 40) -> DataFrame:
    """Build an equal-width histogram of absolute amounts per account; a value on an edge goes to the upper bin."""
    amounts = cleaned.select("account_id", to_cents(F.abs("amount")).alias("size"))
    binned = compute_equal_width_bins(
        amounts, ["account_id"], "size", F.lit(num_bins), units=100
    )
    return binned.select(
        "account_id", "bin_no", "bin_low", "bin_high", F.col("count").alias("tx_count")
    )


def _get_positive_debits(categorized: DataFrame) -> DataFrame:
    debits = categorized.filter(is_debit() & (F.col("debit") > 0))
    return debits.select("account_id", F.upper("category").alias("category"), "debit")


def compute_category_debit_stats(categorized: DataFrame) -> DataFrame:
    """Compute statistics of positive debits per account and upper-cased category, including the exact median."""
    keys = ["account_id", "category"]
    debits = materialize(_get_positive_debits(categorized), "debits")
    stats = debits.groupBy(*keys).agg(
        F.count("*").alias("debit_count"),
        mean_euros("debit").alias("mean_debit"),
        stddev_euros("debit").alias("std_debit"),
        F.min("debit").alias("min_debit"),
        F.max("debit").alias("max_debit"),
    )
    with_cents = debits.withColumn("size", to_cents("debit"))
    medians = skew.compute_group_quantile(
        with_cents, keys, "size", skew.order_by_cents("size"), 0.5
    )
    median = (F.col("quantile") / 100).alias("median_debit")
    return stats.join(medians, keys).select(
        *keys,
        "debit_count",
        "mean_debit",
        median,
        "std_debit",
        "min_debit",
        "max_debit",
    )


def compute_portfolio_quantiles(categorized: DataFrame) -> DataFrame:
    """Estimate debit quantiles and distinct accounts per category across all accounts, using fixed-size sketches.

    The quantiles have a rank error of at most 0.05%; the account count has a standard error below 1%.
    """
    quantiles = F.percentile_approx("debit", [0.5, 0.95], _QUANTILE_ACCURACY)
    account_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("account_id", _DISTINCT_SKETCH_BITS)
    )
    return (
        _get_positive_debits(categorized)
        .groupBy("category")
        .agg(
            F.count("*").alias("debit_count"),
            F.min("debit").alias("min_debit"),
            quantiles[0].alias("median_debit"),
            quantiles[1].alias("p95_debit"),
            F.max("debit").alias("max_debit"),
            account_count.alias("account_count"),
        )
    )


def build_category_spend_maps(categorized: DataFrame) -> DataFrame:
    """Build a category-to-spend map per account and month, covering only categories with debits.

    ``category_spend`` holds the month's map and ``previous_category_spend`` that of the account's previous month.
    """
    totals = categorized.groupBy(*ACCOUNT_MONTH_KEY, "category").agg(
        sum_euros("debit", is_debit()).alias("spend"),
        F.bool_or(is_debit()).alias("has_debits"),
    )
    entries = F.collect_list(F.when(F.col("has_debits"), F.struct("category", "spend")))
    monthly = totals.groupBy(*ACCOUNT_MONTH_KEY).agg(
        F.map_from_entries(F.sort_array(entries)).alias("category_spend")
    )
    previous_map = F.lag("category_spend").over(
        Window.partitionBy("account_id").orderBy("year_month")
    )
    return monthly.withColumn("previous_category_spend", previous_map)


def compute_monthly_category_spend(categorized: DataFrame) -> DataFrame:
    """Compute zero-filled spend per account, month and category, along with the previous month's spend."""
    monthly = materialize(build_category_spend_maps(categorized), "category-months")
    observed_categories = monthly.select(
        F.explode(F.map_keys("category_spend")).alias("category")
    )
    current_map = F.col("category_spend")
    previous_map = F.col("previous_category_spend")
    category = F.col("category")
    return cross_join_categories(monthly, observed_categories).select(
        *ACCOUNT_MONTH_KEY,
        category,
        F.zeroifnull(current_map[category]).alias("spend"),
        F.when(previous_map.isNotNull(), F.zeroifnull(previous_map[category])).alias(
            "previous_spend"
        ),
    )
