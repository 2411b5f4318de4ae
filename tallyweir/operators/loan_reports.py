"""Loan reports generated from risk decisions, with the five sections that the audit requires.

The text is built from templates, so it can neither misquote a figure nor recommend an outcome that
the decision does not allow.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import case_when
from tallyweir.operators.guardrails import METRIC_KEYWORDS, REPORT_HEADERS

APPROVE = "APPROVE"
CONDITIONAL = "CONDITIONAL APPROVAL"
DECLINE = "DECLINE"
WEAK_SCORE_THRESHOLD = 40
STRONG_SCORE_THRESHOLD = 70


class FindingTemplate(NamedTuple):
    """A signal's format string, display scale factor, and the advice shown when it is flagged as a risk."""

    statement: str
    factor: int
    advice: str


FINDING_TEMPLATES = {
    "dscr": FindingTemplate(
        "Income covers fixed obligations %.2f times",
        1,
        "Cut recurring charges until cover is 1.5",
    ),
    "savings_rate": FindingTemplate(
        "%.1f%% of income is left after spending",
        100,
        "Put a tenth of income aside on pay day",
    ),
    "overdraft_freq": FindingTemplate(
        "%.0f%% of recent months ended in deficit",
        100,
        "Stay within income for six months",
    ),
    "expense_volatility": FindingTemplate(
        "Monthly outlay varies by EUR%.0f", 1, "Spread large purchases over the quarter"
    ),
    "income_stability": FindingTemplate(
        "Income varies by %.0f%% of its level", 100, "Show three months of regular pay"
    ),
    "spend_trend": FindingTemplate(
        "Outlay changes by EUR%+.0f a month",
        1,
        "Hold next quarter's outlay at today's level",
    ),
    "cash_ratio": FindingTemplate(
        "Cash makes up %.1f%% of outlay",
        100,
        "Pay by card, so that spending can be traced",
    ),
    "transfer_ratio": FindingTemplate(
        "Transfers make up %.1f%% of outlay",
        100,
        "Keep transfers below a fifth of outlay",
    ),
}
# Display names for the risk model features.
FEATURE_DISPLAY_NAMES = {
    "dscr": "Cover of fixed obligations",
    "savings_rate": "Share of income left over",
    "essential_ratio": "Share of essentials",
    "discretionary_ratio": "Share of extras",
    "cash_ratio": "Share of cash",
    "transfer_ratio": "Share of transfers",
    "avg_tx_amount": "Mean debit",
    "max_tx_amount": "Largest debit",
    "tx_count": "Number of transactions",
    "debt_payments": "Fixed obligations",
    "savings_net": "Net flow into savings",
    "avg_3m_income": "Usual income",
    "avg_3m_spend": "Usual outlay",
    "expense_volatility": "Variation of outlay",
    "income_stability": "Variation of income",
    "overdraft_freq": "Share of months in deficit",
    "savings_drawdown_freq": "Share of months drawing on savings",
    "spend_trend": "Monthly change in outlay",
    "savings_buffer_ratio": "Months of outlay held in savings",
}
CLOSING_STATEMENTS = {
    APPROVE: "The account supports a loan on the usual terms.",
    CONDITIONAL: "The loan can be granted after three more months in which any points of section 4 are met.",
    DECLINE: "A new request can be made after six months of progress on the points of section 4.",
}


def decision_constraints() -> dict[str, Column]:
    """Derive ``allowed_outcomes`` from the model's label and ``profile_tone`` from the credit score."""
    score = F.col("credit_score")
    base_outcomes = [CONDITIONAL, DECLINE]
    tones = [
        (score < WEAK_SCORE_THRESHOLD, "weak"),
        (score >= STRONG_SCORE_THRESHOLD, "strong"),
    ]
    outcomes = F.when(
        F.col("ensemble_label") == "LOW_RISK", F.lit([APPROVE, *base_outcomes])
    ).otherwise(F.lit(base_outcomes))
    return {"profile_tone": case_when(tones, "neutral"), "allowed_outcomes": outcomes}


def _recommendation() -> Column:
    """Derive the recommendation. The label is relative to the account's own history, so the score must agree."""
    label = F.col("ensemble_label")
    tone = F.col("profile_tone")
    should_approve = F.array_contains("allowed_outcomes", APPROVE) & (tone == "strong")
    should_decline = ((label == "HIGH_RISK") & (tone != "strong")) | (
        (label == "MEDIUM_RISK") & (tone == "weak")
    )
    return case_when(
        [(should_approve, APPROVE), (should_decline, DECLINE)], CONDITIONAL
    )


def _format_bullets(signals_col: str, with_advice: bool) -> Column:
    lines = []
    for name, finding in FINDING_TEMPLATES.items():
        template = (
            f"- {finding.statement}. {finding.advice}."
            if with_advice
            else f"- {finding.statement}."
        )
        lines.append(
            F.when(
                F.array_contains(signals_col, name),
                F.format_string(template, F.col(name) * finding.factor),
            )
        )
    return F.when(F.size(signals_col) > 0, F.concat_ws("\n", *lines)).otherwise(
        "- None."
    )


def generate_reports(decisions: DataFrame) -> DataFrame:
    """Generate one report per decision, with the ``given_figures`` that the audit validates it against."""
    name_map = F.create_map(
        *[F.lit(text) for pair in FEATURE_DISPLAY_NAMES.items() for text in pair]
    )
    feature_lines = F.zip_with(
        "top_features",
        "top_values",
        lambda name, x: F.format_string("- %s: %.2f", name_map[name], x),
    )
    sections = [
        F.format_string(
            "The month %s is rated %s and the profile is %s. The average income is EUR%.0f and the average spend "
            "is EUR%.0f, with %s outlay. The credit score is %d.",
            "analysis_month",
            "ensemble_label",
            "profile_tone",
            "avg_3m_income",
            "avg_3m_spend",
            "spend_direction",
            "credit_score",
        ),
        F.format_string(
            "Set against the account's own history, the models see low risk at %.1f%%, medium risk at %.1f%% and "
            "high risk at %.1f%%. The inputs that weigh most stand at:\n%s",
            "low_risk_pct",
            "medium_risk_pct",
            "high_risk_pct",
            F.array_join(feature_lines, "\n"),
        ),
        _format_bullets("positive_signals", with_advice=False),
        _format_bullets("risk_signals", with_advice=True),
        case_when(
            [
                (F.col("recommendation") == name, f"{name}. {text}")
                for name, text in CLOSING_STATEMENTS.items()
            ]
        ),
    ]
    heading = F.format_string(
        "Account : %d\nMonth : %s", "account_id", "analysis_month"
    )
    titled_sections = [
        F.concat(F.lit(f"{header}\n"), body)
        for header, body in zip(REPORT_HEADERS, sections, strict=True)
    ]
    return decisions.withColumn("recommendation", _recommendation()).select(
        "account_id",
        "analysis_month",
        "ensemble_label",
        "allowed_outcomes",
        "recommendation",
        F.struct(
            *[F.col(name).cast("double").alias(name) for name in METRIC_KEYWORDS]
        ).alias("given_figures"),
        F.concat_ws("\n\n", heading, *titled_sections).alias("report_text"),
    )
