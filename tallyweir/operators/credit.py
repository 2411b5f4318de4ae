"""Build the monthly credit profile: income, debt service coverage, spending mix, stability, score and label.

A single aggregation reduces the ledger to one row per account and month. Each window partition is therefore
bounded by the number of months in the valid date range (97 by default), regardless of account size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweir.functions.columns import clip, case_when, safe_divide
from tallyweir.functions.money import WIDE_INTEGER, to_cents, divide_half_up, sum_cents
from tallyweir.functions.statistics import stddev_of_three
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY, is_credit, is_debit
from tallyweir.operators.savings import FIRST_SAVINGS_MONTH

# Categories that count as debt service, and the categories included in each spend ratio.
DEBT_CATEGORIES = ("INSURANCE", "TELECOM", "BANKING_FEES", "UTILITIES")
SPEND_GROUPS = {
    "essential": ("GROCERIES", "INSURANCE", "RENT", "UTILITIES", "HEALTH", "TELECOM"),
    "discretionary": (
        "RESTAURANTS",
        "ENTERTAINMENT",
        "SHOPPING",
        "TRAVEL",
        "AI_SERVICES",
    ),
    "cash": ("CASH",),
    "transfer": ("TRANSFER",),
}
MAX_DSCR = 20
DSCR_WITHOUT_DEBT = 10
TERCILES_PCT = (33, 66)

SPEND_RATIOS = tuple(f"{group}_ratio" for group in SPEND_GROUPS)
BASE_MEASURES = (
    "income",
    "spend",
    "net",
    "debt_payments",
    "dscr",
    "savings_rate",
    "overdraft",
    *SPEND_RATIOS,
    "tx_count",
    "avg_tx_amount",
    "max_tx_amount",
    "savings_net",
    "savings_drawdown",
)
ROLLING_MEASURES = (
    "avg_3m_income",
    "avg_3m_spend",
    "expense_volatility",
    "income_stability",
    "overdraft_freq",
    "savings_drawdown_freq",
    "spend_trend",
    "savings_buffer_ratio",
)


def account_history_window() -> WindowSpec:
    """Return a window over each account's months, oldest first; missing months are skipped, not filled."""
    return Window.partitionBy("account_id").orderBy("year_month")


def recency() -> Column:
    """Rank each account's months by recency, starting at 1 for the latest."""
    return F.row_number().over(
        Window.partitionBy("account_id").orderBy(F.desc("year_month"))
    )


def _aggregate_months_with_income(
    transactions: DataFrame,
    savings_months: DataFrame,
    first_savings_month: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate by account and month in cents, with income as the exact fraction ``income_cents / income_months``.

    Salary may be paid into savings and then moved to checking, so transfers from savings are not double-counted.
    If a month has no deposits although savings statements exist, income is imputed from the average monthly deposit.
    """
    months = transactions.groupBy(*ACCOUNT_MONTH_KEY).agg(
        F.count("*").alias("tx_count"),
        F.count_if(is_debit()).alias("debit_count"),
        sum_cents("credit", is_credit()).alias("credit_cents"),
        sum_cents("debit", is_debit()).alias("spend_cents"),
        F.max(F.when(is_debit(), F.col("debit")).otherwise(0.0)).alias("max_tx_amount"),
        *extra_aggs,
    )
    flows = F.struct(
        to_cents("savings_deposits").alias("paid_in"),
        to_cents("transfers_to_checking").alias("paid_out"),
    )
    savings_by_account = savings_months.groupBy("account_id").agg(
        sum_cents("savings_deposits").alias("salary_cents"),
        F.count_if(F.col("savings_deposits") > 0).alias("salary_months"),
        F.map_from_entries(F.collect_list(F.struct("year_month", flows))).alias(
            "flows"
        ),
    )
    month_flows = F.col("flows")[F.col("year_month")]
    joined = months.join(savings_by_account, "account_id", "left").withColumns(
        {
            "deposit_cents": F.coalesce(month_flows["paid_in"], F.lit(0)),
            "withdrawal_cents": F.coalesce(month_flows["paid_out"], F.lit(0)),
        }
    )
    credits = F.col("credit_cents")
    deposits = F.col("deposit_cents")
    has_deposits = deposits > 0
    is_estimated = (
        ~has_deposits
        & (F.col("year_month") >= first_savings_month)
        & (F.col("salary_months") > 0)
    )
    combined_income = deposits + F.greatest(
        F.lit(0), credits - F.col("withdrawal_cents")
    )
    return joined.drop("flows").withColumns(
        {
            "income_basis": case_when(
                [(has_deposits, "deposits"), (is_estimated, "estimate")], "checking"
            ),
            "income_cents": case_when(
                [
                    (has_deposits, combined_income),
                    (is_estimated, F.col("salary_cents")),
                ],
                credits,
            ),
            "income_months": case_when([(is_estimated, F.col("salary_months"))], 1),
        }
    )


def compute_true_income(
    cleaned: DataFrame,
    savings_months: DataFrame,
    first_savings_month: str = FIRST_SAVINGS_MONTH,
) -> DataFrame:
    """Return the unrounded true income per account and month, with the amounts it is derived from."""
    return _aggregate_months_with_income(
        cleaned, savings_months, first_savings_month
    ).select(
        *ACCOUNT_MONTH_KEY,
        (F.col("credit_cents") / 100).alias("checking_credits"),
        (F.col("deposit_cents") / 100).alias("savings_deposits"),
        (F.col("withdrawal_cents") / 100).alias("transfers_to_checking"),
        safe_divide("salary_cents", 100 * F.col("salary_months")).alias("known_salary"),
        (F.col("income_cents") / (100 * F.col("income_months"))).alias("income"),
        "income_basis",
    )


def _cash_flow_measures() -> dict[str, Column]:
    income = F.col("income_cents")
    months = F.col("income_months")
    spend = F.col("spend_cents")
    net = income - spend * months
    net_savings = F.col("deposit_cents") - F.col("withdrawal_cents")
    return {
        "income": divide_half_up(income, months) / 100,
        "spend": spend / 100,
        "net": divide_half_up(net, months) / 100,
        "savings_rate": F.when(net > -income, divide_half_up(net, income, 4)).otherwise(
            -1.0
        ),
        "overdraft": (net < 0).cast("int"),
        "tx_count": F.col("tx_count"),
        "avg_tx_amount": F.coalesce(
            divide_half_up(spend, F.col("debit_count")), F.lit(0.0)
        )
        / 100,
        "max_tx_amount": F.col("max_tx_amount"),
        "savings_net": net_savings / 100,
        "savings_drawdown": (net_savings < 0).cast("int"),
    }


def compute_cash_flow(
    cleaned: DataFrame,
    savings_months: DataFrame,
    first_savings_month: str = FIRST_SAVINGS_MONTH,
) -> DataFrame:
    """Compute the ``build_base_profile`` measures that do not depend on categories, avoiding rule matching."""
    measures = _cash_flow_measures()
    months = _aggregate_months_with_income(cleaned, savings_months, first_savings_month)
    return months.withColumns(measures).select(*ACCOUNT_MONTH_KEY, *measures)


def build_base_profile(
    categorized: DataFrame,
    savings_months: DataFrame,
    first_savings_month: str = FIRST_SAVINGS_MONTH,
) -> DataFrame:
    """Compute ``BASE_MEASURES`` per account and month; amounts are rounded to cents and ratios to four decimals."""
    group_totals = [
        sum_cents("debit", is_debit() & F.col("category").isin(*categories)).alias(
            f"{group}_cents"
        )
        for group, categories in {"debt": DEBT_CATEGORIES, **SPEND_GROUPS}.items()
    ]
    months = _aggregate_months_with_income(
        categorized, savings_months, first_savings_month, *group_totals
    )
    income = F.col("income_cents")
    debt = F.col("debt_cents").cast(WIDE_INTEGER) * F.col("income_months")
    dscr_limits = [
        (income == 0, 0),
        (debt == 0, DSCR_WITHOUT_DEBT),
        (income >= MAX_DSCR * debt, MAX_DSCR),
    ]
    spend = F.greatest("spend_cents", F.lit(1))
    measures = {
        **_cash_flow_measures(),
        "debt_payments": F.col("debt_cents") / 100,
        "dscr": case_when(dscr_limits, divide_half_up(income, debt, 4)),
        **{
            f"{group}_ratio": divide_half_up(F.col(f"{group}_cents"), spend, 4)
            for group in SPEND_GROUPS
        },
    }
    return months.withColumns(measures).select(*ACCOUNT_MONTH_KEY, *BASE_MEASURES)


def with_rolling_measures(months: DataFrame) -> DataFrame:
    """Add ``ROLLING_MEASURES`` to a cash flow or base profile.

    Each measure ends in a single division of exact values, so accumulated floating-point error
    cannot shift a value that falls exactly on a scoring threshold.
    """
    history_window = account_history_window()
    window_3m = history_window.rowsBetween(-2, 0)
    window_6m = history_window.rowsBetween(-5, 0)
    window_4m = history_window.rowsBetween(-3, 0)
    cumulative_window = history_window.rowsBetween(Window.unboundedPreceding, 0)
    income = to_cents("income")
    spend = to_cents("spend")
    month_count = F.count("*").over(window_3m)
    income_sum = F.sum(income).over(window_3m)
    spend_sum = F.sum(spend).over(window_3m)
    cumulative_savings = F.sum(to_cents("savings_net")).over(cumulative_window)
    interval_count = F.count("*").over(window_4m) - 1

    def rolling_stddev(value: Column) -> Column:
        return stddev_of_three(
            value,
            F.lag(value, 1).over(history_window),
            F.lag(value, 2).over(history_window),
        )

    return months.withColumns(
        {
            "avg_3m_income": income_sum / (100 * month_count),
            "avg_3m_spend": spend_sum / (100 * month_count),
            "expense_volatility": rolling_stddev(spend) / 100,
            "income_stability": safe_divide(
                rolling_stddev(income) * month_count, income_sum
            ),
            "overdraft_freq": F.avg("overdraft").over(window_6m),
            "savings_drawdown_freq": F.avg("savings_drawdown").over(window_6m),
            "spend_trend": safe_divide(
                spend - F.first(spend).over(window_4m), 100 * interval_count
            ),
            "savings_buffer_ratio": clip(
                safe_divide(cumulative_savings * month_count, spend_sum), -6.0, 24.0
            ),
        }
    )


def credit_score() -> Column:
    """Return the rule-based score from 0 to 100: 50 plus the points for each signal's first matching band."""
    dscr = F.col("dscr")
    savings = F.col("savings_rate")
    overdrafts = F.col("overdraft_freq")
    volatility = F.col("expense_volatility")
    stability = F.col("income_stability")
    drawdowns = F.col("savings_drawdown_freq")
    buffer = F.col("savings_buffer_ratio")
    points = [
        case_when([(dscr >= 3, 20), (dscr >= 1.5, 10), (dscr < 1, -15)], 0),
        case_when([(savings >= 0.1, 15), (savings >= 0, 5), (savings < -0.3, -15)], -5),
        case_when([(overdrafts == 0, 10), (overdrafts <= 0.3, -5)], -15),
        case_when([(volatility < 300, 5), (volatility > 900, -8)], 0),
        case_when([(stability < 0.3, 5), (stability > 1, -8)], 0),
        case_when([(F.col("cash_ratio") > 0.3, -5)], 0),
        case_when([(F.col("transfer_ratio") > 0.2, -5)], 0),
        case_when(
            [(drawdowns == 0, 8), (drawdowns <= 0.2, 3), (drawdowns > 0.5, -10)], 0
        ),
        case_when([(buffer >= 3, 7), (buffer >= 1, 3), (buffer < 0, -8)], 0),
    ]
    return clip(50 + sum(points), 0, 100)


def _percentile_of_sorted(scores: Column, percent: int) -> Column:
    """Return a linearly interpolated percentile of a sorted integer array, computed in exact hundredths."""
    position = percent * (F.size(scores) - 1)
    lower = scores[F.floor(position / 100)]
    upper = scores[F.ceil(position / 100)]
    return (100 * lower + (upper - lower) * (position % 100)) / 100


def with_credit_scores(months: DataFrame) -> DataFrame:
    """Add ``credit_score``, per-account tercile cutoffs and the resulting ``credit_label``."""
    score = F.col("credit_score")
    scores = F.col("account_scores")
    low_cut, high_cut = (
        _percentile_of_sorted(scores, percent) for percent in TERCILES_PCT
    )
    labels = [
        (score >= F.col("high_cut"), "LOW_RISK"),
        (score >= F.col("low_cut"), "MEDIUM_RISK"),
    ]
    return (
        months.withColumn("credit_score", credit_score())
        .withColumn(
            "account_scores",
            F.sort_array(F.collect_list(score).over(Window.partitionBy("account_id"))),
        )
        .withColumns({"low_cut": low_cut, "high_cut": high_cut})
        .withColumn("credit_label", case_when(labels, "HIGH_RISK"))
        .drop("account_scores")
    )


def build_full_profile(categorized: DataFrame, savings_months: DataFrame) -> DataFrame:
    """Compute the base measures, rolling measures, score and label per account and month."""
    return with_credit_scores(
        with_rolling_measures(build_base_profile(categorized, savings_months))
    )
