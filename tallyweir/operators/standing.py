"""Account health, risk signals, history and affordability derived from the monthly credit profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import case_when, matching_condition_names
from tallyweir.operators.credit import MAX_DSCR, recency
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY
from tallyweir.operators.skew import skew_join

HEALTHY_SCORE = 60
MODERATE_SCORE = 35
STABLE_TREND_EUROS = 50
MAX_COST_SHARE = 0.35

# A mean over up to three months is always an integer multiple of one sixth of a cent.
_SIXTHS_PER_EURO = 600


def _nth_latest_month_value(rank: int, column: str) -> Column:
    """Return an aggregate expression for the value of ``column`` in the account's ``rank``-th latest month."""
    return F.max(F.when(F.col("recency") == rank, F.col(column)))


def build_health_summary(profile: DataFrame) -> DataFrame:
    """Summarize each account's health; the verdict uses the second-latest month because the latest is incomplete."""
    score = _nth_latest_month_value(2, "credit_score")
    label = F.col("credit_label")
    dscr = F.col("dscr")
    savings_rate = F.col("savings_rate")
    verdict_rules = [
        (score >= HEALTHY_SCORE, "HEALTHY"),
        (score >= MODERATE_SCORE, "MODERATE"),
        (score < MODERATE_SCORE, "HIGH_RISK"),
    ]
    return (
        profile.withColumn("recency", recency())
        .groupBy("account_id")
        .agg(
            _nth_latest_month_value(2, "year_month").alias("shown_month"),
            score.alias("shown_score"),
            _nth_latest_month_value(2, "credit_label").alias("shown_label"),
            case_when(verdict_rules).alias("verdict"),
            (score - _nth_latest_month_value(3, "credit_score")).alias("score_delta"),
            F.count("*").alias("month_count"),
            F.count_if(label == "LOW_RISK").alias("low_risk_months"),
            F.count_if(label == "HIGH_RISK").alias("high_risk_months"),
            F.max("credit_score").alias("best_score"),
            (100 * F.avg("overdraft")).alias("overdraft_pct"),
            F.avg(F.when(dscr < MAX_DSCR, dscr)).alias("avg_dscr"),
            F.avg(F.when(savings_rate > -1, savings_rate)).alias("avg_savings_rate"),
            F.avg(F.when(savings_rate > 0, savings_rate)).alias(
                "avg_positive_savings_rate"
            ),
        )
    )


def signal_conditions() -> dict[str, Column]:
    """Return the pass conditions for the eight lending benchmarks, keyed by metric name."""
    return {
        "dscr": F.col("dscr") >= 1.5,
        "savings_rate": F.col("savings_rate") >= 0.1,
        "overdraft_freq": F.col("overdraft_freq") == 0,
        "expense_volatility": F.col("expense_volatility") < 300,
        "income_stability": F.col("income_stability") < 0.3,
        "spend_trend": F.col("spend_trend") <= 0,
        "cash_ratio": F.col("cash_ratio") < 0.15,
        "transfer_ratio": F.col("transfer_ratio") < 0.2,
    }


def signal_columns() -> dict[str, Column]:
    """Build columns listing a month's passed and failed benchmarks. A low transfer ratio is not a positive signal."""
    conditions = signal_conditions()
    trend = F.col("spend_trend")
    positive = matching_condition_names(
        {
            name: passed
            for name, passed in conditions.items()
            if name != "transfer_ratio"
        }
    )
    risks = matching_condition_names(
        {name: ~passed for name, passed in conditions.items()}
    )
    direction_rules = [
        (trend > STABLE_TREND_EUROS, "increasing"),
        (trend < -STABLE_TREND_EUROS, "decreasing"),
    ]
    return {
        "positive_signals": positive,
        "risk_signals": risks,
        "n_positive": F.size(positive),
        "n_risk": F.size(risks),
        "spend_direction": case_when(direction_rules, "stable"),
    }


def compute_risk_signals(profile: DataFrame) -> DataFrame:
    """Compute the positive and risk signals reported to lenders for each account and month."""
    signals = signal_columns()
    return profile.withColumns(signals).select(*ACCOUNT_MONTH_KEY, *signals)


def get_recent_history(
    profile: DataFrame, checking_months: DataFrame, num_months: int = 12
) -> DataFrame:
    """Return each account's latest ``num_months`` months of credit metrics, joined to the checking-only totals."""
    total_cols = ("monthly_income", "monthly_spend", "monthly_net")
    latest = profile.withColumn("recency_rank", recency()).filter(
        F.col("recency_rank") <= num_months
    )
    return latest.join(
        checking_months.select(*ACCOUNT_MONTH_KEY, *total_cols), list(ACCOUNT_MONTH_KEY)
    ).select(
        *ACCOUNT_MONTH_KEY,
        "recency_rank",
        "credit_score",
        "credit_label",
        "income",
        "spend",
        "dscr",
        (100 * F.col("savings_rate")).alias("savings_pct"),
        "overdraft_freq",
        "expense_volatility",
        "avg_3m_income",
        "avg_3m_spend",
        *total_cols,
    )


def _recent_mean(three_month_mean: Column, num_months: int) -> Column:
    """Average a three-month mean over the latest ``num_months``, in whole sixths of a cent so that zero is exact."""
    sixths = F.when(
        F.col("recency") <= num_months, F.rint(three_month_mean * _SIXTHS_PER_EURO)
    )
    return F.sum(sixths) / (F.count(sixths) * _SIXTHS_PER_EURO)


def _smoothed_metrics() -> list[Column]:
    income = F.col("avg_3m_income")
    spend = F.col("avg_3m_spend")
    return [
        _recent_mean(income, 3).alias("avg_income"),
        _recent_mean(spend, 3).alias("avg_spend"),
        _recent_mean(income - spend, 3).alias("avg_net"),
        _recent_mean(income, 6).alias("avg_income_6m"),
    ]


def build_account_snapshot(profile: DataFrame) -> DataFrame:
    """Return each account's latest score, smoothed income and spend, and surplus or deficit status."""
    return (
        profile.withColumn("recency", recency())
        .groupBy("account_id")
        .agg(
            F.max("year_month").alias("latest_month"),
            _nth_latest_month_value(1, "credit_score").alias("credit_score"),
            _nth_latest_month_value(1, "credit_label").alias("credit_label"),
            *_smoothed_metrics(),
        )
        .withColumn(
            "standing", case_when([(F.col("avg_net") >= 0, "SURPLUS")], "DEFICIT")
        )
    )


def affordability_columns(avg_income: Column, avg_net: Column) -> dict[str, Column]:
    """Build columns for net income after ``monthly_cost``, the cost-to-income ratio and the affordability verdict."""
    net_after_cost = avg_net - F.col("monthly_cost")
    cost_ratio = F.try_divide("monthly_cost", avg_income)
    verdict_rules = [
        (net_after_cost.isNull(), "NO DATA"),
        ((net_after_cost > 0) & (cost_ratio < MAX_COST_SHARE), "AFFORDABLE"),
        (net_after_cost > 0, "TIGHT"),
    ]
    return {
        "net_after_cost": net_after_cost,
        "cost_ratio": cost_ratio,
        "verdict": case_when(verdict_rules, "NOT AFFORDABLE"),
    }


def affordability(messages: DataFrame, rolling_months: DataFrame) -> DataFrame:
    """Assess each recurring cost that a customer asked about against their smoothed income and spend."""
    is_cost_question = (F.col("speaker") == "user") & F.col("monthly_cost").isNotNull()
    costs = (
        messages.filter(is_cost_question)
        .select("message_id", "account_id", "monthly_cost")
        .distinct()
    )
    budgets = (
        rolling_months.withColumn("recency", recency())
        .groupBy("account_id")
        .agg(*_smoothed_metrics())
    )
    with_budget = skew_join(costs, budgets, ["account_id"]).select(
        *costs.columns, "avg_income", "avg_net"
    )
    return with_budget.withColumns(
        affordability_columns(F.col("avg_income"), F.col("avg_net"))
    )
