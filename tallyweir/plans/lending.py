"""Query plans for credit profiles, risk models and loans.

``max_fit_rows`` caps the labelled months used to fit each classifier; by default each learner uses its own limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs import credit_models, refresh
from tallyweir.models.learners import with_max_fit_rows
from tallyweir.operators import (
    augmentation,
    credit,
    ledger,
    loan_reports,
    loans,
    standing,
)
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY
from tallyweir.operators.validation import DateRange
from tallyweir.plans.books import Books, job_inputs
from tallyweir.sources.scratch import frees_scratch, materialize
from tallyweir.sources.tables import read_table
from tallyweir.sources.warehouse import Warehouse

_REQUEST_KEY_COLUMNS = ("request_id", "account_id")
_ASSESSMENT_COLUMNS = ("debt_ratio_pct", "tests_passed", "verdict", "max_loan")


def monthly_true_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate true monthly income without double-counting pay routed through savings."""
    views = Books(spark, data_dir)
    return credit.compute_true_income(views.cleaned_amounts, views.savings_months)


def monthly_credit_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base credit profile per account-month: debt coverage, savings rate, overdraft and spending mix."""
    views = Books(spark, data_dir)
    return credit.build_base_profile(views.categorized, views.savings_months)


def credit_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's stability features over rolling three- and six-month windows."""
    return Books(spark, data_dir).rolling_cash_flow.select(
        *ACCOUNT_MONTH_KEY, *credit.ROLLING_MEASURES
    )


def monthly_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account-month on nine signals and label it relative to the account's own history."""
    return Books(spark, data_dir).profile.select(
        *ACCOUNT_MONTH_KEY, "credit_score", "low_cut", "high_cut", "credit_label"
    )


def refresh_credit_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Merge new statements into the stored ledger, update categories and credit profiles, and report the changes."""
    with job_inputs(spark, data_dir, output_dir) as (views, warehouse):
        inputs = map(
            views.table, ("bank_transactions", "statement_lines", "statement_grids")
        )
        corrections = views.table("category_corrections")
        return refresh.refresh_profiles(
            *inputs, views.rules, corrections, views.savings_months, warehouse, dates
        )


def credit_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's credit health verdict, score change and long-term averages."""
    return standing.build_health_summary(Books(spark, data_dir).profile)


def credit_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmarks that each account-month passes and fails."""
    return standing.compute_risk_signals(Books(spark, data_dir).profile)


def recent_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's last twelve months of credit metrics and cash flow."""
    views = Books(spark, data_dir)
    return standing.get_recent_history(
        views.profile, ledger.compute_monthly_aggregates(views.cleaned_amounts)
    )


def account_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest score, smoothed income and spend, and surplus or deficit."""
    return standing.build_account_snapshot(Books(spark, data_dir).profile)


def assess_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether customers can afford the recurring costs they ask about."""
    views = Books(spark, data_dir)
    return standing.affordability(
        views.table("advisor_messages"), views.rolling_cash_flow
    )


def augment_monthly_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 200 synthetic months per account, resampled from its real months with a small amount of noise."""
    synthetic_months = augmentation.generate_synthetic_months(
        Books(spark, data_dir).profile
    )
    return Warehouse(spark, output_dir).write("synthetic_monthly", synthetic_months)


def train_credit_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Write the credit profiles, then train and evaluate three risk classifiers and their weighted voting ensemble."""
    learners = with_max_fit_rows(credit_models.LEARNERS, max_fit_rows)
    return credit_models.train(
        Books(spark, data_dir).profile, Warehouse(spark, output_dir), learners
    )


@frees_scratch
def _build_loan_decisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, max_fit_rows: int | None
) -> DataFrame:
    profile = materialize(Books(spark, data_dir).profile, "profile")
    return credit_models.decide_loans(
        profile, warehouse, with_max_fit_rows(credit_models.LEARNERS, max_fit_rows)
    )


def prepare_loan_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Classify each account's latest month, with probabilities, key features and the outcomes a report may propose."""
    decisions = _build_loan_decisions(
        spark, data_dir, Warehouse(spark, output_dir), max_fit_rows
    )
    return decisions.select(*credit_models.DECISION_COLUMNS)


def write_loan_narratives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Generate and write a five-section loan report for each account from its decision and signals."""
    warehouse = Warehouse(spark, output_dir)
    decisions = _build_loan_decisions(spark, data_dir, warehouse, max_fit_rows)
    return warehouse.write("loan_narratives", loan_reports.generate_reports(decisions))


def loan_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each home loan request and count the lending criteria it meets."""
    assessed = loans.assess_loan_requests(read_table(spark, data_dir, "loan_requests"))
    pricing_columns = ("principal", "loan_payment", "monthly_payment", "residual")
    return assessed.select(
        *_REQUEST_KEY_COLUMNS,
        *pricing_columns,
        *_ASSESSMENT_COLUMNS,
        "total_interest",
        "total_insurance",
    )


def loan_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each loan's total cost into principal, interest and insurance, with each criterion's result."""
    assessed = loans.assess_loan_requests(read_table(spark, data_dir, "loan_requests"))
    cost_columns = ("principal", "total_interest", "total_insurance", "total_cost")
    criteria_columns = (
        "deposit_pct",
        "payment_jump",
        "debt_ratio_ok",
        "residual_ok",
        "deposit_ok",
        "payment_jump_ok",
    )
    return assessed.select(*_REQUEST_KEY_COLUMNS, *cost_columns, *criteria_columns)


def amortization_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding balance of each requested loan for every month of its term."""
    return loans.build_amortization_schedule(
        read_table(spark, data_dir, "loan_requests", spread=True)
    )


def prequalify_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess loan requests after filling missing values from the customer's own salary, charges and savings."""
    views = Books(spark, data_dir)
    requests = views.table("loan_requests")
    movements = views.table("savings_movements")
    filled_requests = loans.fill_missing_from_ledger(
        requests, views.valid, movements, views.rules
    )
    ledger_columns = ("ledger_salary", "ledger_fixed_charges", "ledger_savings")
    return loans.assess_loan_requests(filled_requests).select(
        *_REQUEST_KEY_COLUMNS,
        *ledger_columns,
        "principal",
        "monthly_payment",
        *_ASSESSMENT_COLUMNS,
    )
