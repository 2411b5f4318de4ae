"""Home loans: pricing, lending criteria, amortization schedules, and imputing request fields from the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import case_when
from tallyweir.functions.money import sum_cents, sum_euros
from tallyweir.functions.rules import RuleBook
from tallyweir.operators.ledger import is_debit
from tallyweir.operators.payers import get_employer_credits
from tallyweir.operators.skew import skew_join

# Default values for null fields in the request form.
FORM_DEFAULTS = {
    "net_salary": 0.0,
    "other_income": 0.0,
    "current_rent": 0.0,
    "fixed_charges": 0.0,
    "existing_loans": 0.0,
    "property_price": 200_000.0,
    "deposit": 0.0,
    "term_years": 20,
    "annual_rate_pct": 3.5,
    "insurance_rate_pct": 0.3,
}

# The lending criteria.
MAX_DEBT_RATIO_PCT = 35
MIN_RESIDUAL_EUROS = 700
MIN_DEPOSIT_PCT = 10
MAX_PAYMENT_JUMP_PCT = 15

# The period over which recurring charges are averaged.
FIXED_CHARGES_SINCE = date(2025, 8, 1)
FIXED_CHARGES_MONTHS = 6


def _annuity_factor(months: Column) -> Column:
    """Return the present value of one euro paid monthly for ``months`` months. Assumes a positive ``rate``."""
    return F.try_divide(-F.expm1(-months * F.log1p("rate")), "rate")


def _with_loan_pricing(requests: DataFrame) -> DataFrame:
    """Add the monthly ``rate``, the term in ``months``, the ``principal`` and the ``loan_payment``."""
    terms = {
        "rate": F.col("annual_rate_pct") / 1200,
        "months": F.col("term_years") * 12,
        "principal": F.col("property_price") - F.col("deposit"),
    }
    annuity_factor = F.when(
        F.col("rate") > 0, _annuity_factor(F.col("months"))
    ).otherwise(F.col("months"))
    with_terms = requests.fillna(FORM_DEFAULTS).withColumns(terms)
    return with_terms.withColumn("loan_payment", F.col("principal") / annuity_factor)


def assess_loan_requests(requests: DataFrame) -> DataFrame:
    """Add pricing, costs, the four lending checks, a verdict and the maximum loan amount to each request."""
    principal = F.col("principal")
    payment = F.col("loan_payment")
    months = F.col("months")
    price = F.col("property_price")
    has_interest = F.col("rate") > 0
    income = F.col("net_salary") + F.col("other_income")
    charges = F.col("fixed_charges") + F.col("existing_loans")
    insurance = principal * F.col("insurance_rate_pct") / 1200
    monthly_payment = payment + insurance
    max_payment = F.greatest(F.lit(0.0), income * MAX_DEBT_RATIO_PCT / 100 - charges)
    metrics = {
        "monthly_payment": monthly_payment,
        "residual": income - charges - monthly_payment,
        "debt_ratio_pct": F.when(
            income > 0, 100 * (charges + monthly_payment) / income
        ).otherwise(0.0),
        "deposit_pct": F.when(price > 0, 100 * F.col("deposit") / price).otherwise(0.0),
        "payment_jump": monthly_payment - F.col("current_rent"),
        "max_loan": F.when(
            has_interest, max_payment * _annuity_factor(months)
        ).otherwise(0.0),
        "total_interest": F.when(has_interest, payment * months - principal).otherwise(
            0.0
        ),
        "total_insurance": insurance * months,
        "total_cost": monthly_payment * months,
    }
    checks = {
        "debt_ratio_ok": F.col("debt_ratio_pct") <= MAX_DEBT_RATIO_PCT,
        "residual_ok": F.col("residual") >= MIN_RESIDUAL_EUROS,
        "deposit_ok": F.col("deposit_pct") >= MIN_DEPOSIT_PCT,
        "payment_jump_ok": 100 * F.col("payment_jump") <= MAX_PAYMENT_JUMP_PCT * income,
    }
    num_passed = F.col("tests_passed")
    return (
        _with_loan_pricing(requests)
        .withColumns(metrics)
        .withColumns(checks)
        .withColumn("tests_passed", sum(F.col(name).cast("int") for name in checks))
        .withColumn(
            "verdict",
            case_when(
                [(num_passed == len(checks), "SOLID"), (num_passed >= 2, "AVERAGE")],
                "RISKY",
            ),
        )
    )


def build_amortization_schedule(requests: DataFrame) -> DataFrame:
    """Return the remaining balance of each loan for every month of its term.

    Balances use a closed-form formula, so rows are computed independently and no shuffle is needed.
    """
    month = F.col("month_no")
    months = F.col("months")
    rate = F.col("rate")
    principal = F.col("principal")
    payment = F.col("loan_payment")
    compound_factor = F.pow(F.greatest(1 + rate, F.lit(0.0)), month)
    negative_rate_balance = principal * compound_factor - F.try_divide(
        payment * (compound_factor - 1), rate
    )
    balance_cases = [
        (month == 0, principal),
        (month == months, 0.0),
        (rate > 0, payment * _annuity_factor(months - month)),
        (rate == 0, payment * (months - month)),
    ]
    balance = case_when(balance_cases, F.greatest(F.lit(0.0), negative_rate_balance))
    return (
        _with_loan_pricing(requests)
        .filter(principal > 0)
        .withColumn("month_no", F.explode(F.sequence(F.lit(0), months)))
        .select(
            "request_id", "month_no", "account_id", balance.alias("remaining_balance")
        )
    )


def fill_missing_from_ledger(
    requests: DataFrame,
    valid_df: DataFrame,
    savings_movements: DataFrame,
    rules: RuleBook,
    charges_since: date = FIXED_CHARGES_SINCE,
    charges_months: int = FIXED_CHARGES_MONTHS,
) -> DataFrame:
    """Fill null salary, fixed charges and deposit fields with estimates from the customer's accounts."""
    latest_salary = F.max_by("credit", F.struct("date_operation", "entry_id"))
    salaries = (
        get_employer_credits(valid_df, rules)
        .groupBy("account_id")
        .agg(latest_salary.alias("ledger_salary"))
    )
    charges = (
        valid_df.filter(is_debit() & (F.col("date_operation") >= charges_since))
        .filter(rules.select("fixed_charge").matches("description"))
        .groupBy("account_id")
        .agg(
            F.rint(sum_cents("debit") / (100 * charges_months)).alias(
                "ledger_fixed_charges"
            )
        )
    )
    savings = savings_movements.groupBy("account_id").agg(
        F.greatest(sum_euros("amount"), F.lit(0.0)).alias("ledger_savings")
    )
    estimates = salaries.join(charges, "account_id", "full").join(
        savings, "account_id", "full"
    )
    fallbacks = {
        "net_salary": "ledger_salary",
        "fixed_charges": "ledger_fixed_charges",
        "deposit": "ledger_savings",
    }
    return (
        skew_join(requests, estimates, ["account_id"])
        .fillna(0.0, list(fallbacks.values()))
        .withColumns(
            {
                field: F.coalesce(field, fallback)
                for field, fallback in fallbacks.items()
            }
        )
    )
