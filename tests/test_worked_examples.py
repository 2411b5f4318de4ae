"""Tests on small ledgers with hand-calculated expected results. Replies and reports are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from tallyweir.functions.rules import RuleBook
from tallyweir.operators import (
    categories,
    credit,
    drift,
    features,
    guardrails,
    ledger,
    loans,
    payers,
    questions,
    review,
    savings,
    spending,
    standing,
    statements,
    validation,
)
from tallyweir.operators.validation import DateRange
from tallyweir.sources.tables import create_small_df
from tests.builders import (
    make_ledger_entry,
    make_grid_page,
    make_message,
    make_text_page,
    table,
)

RULES = RuleBook(
    [
        (1, "category", "RENT", "LOYER"),
        (2, "category", "SALARY", "VIREMENT"),
        (3, "category", "GROCERIES", "EPICERIE|CRÈMERIE"),
        (4, "category", "TELECOM", "^FORFAIT"),
        (5, "correction", "SAVINGS", "LIVRET"),
        (6, "correction", "TRANSFER", "DEVISES"),
        (7, "employer", "Acme", "ACME"),
        (8, "credit_hint", "CREDIT", "VIREMENT"),
        (9, "intent", "spending", "SPEND|DÉPENS"),
    ]
)
HOUSEHOLD_ENTRIES = [
    make_ledger_entry(1, "2025-01-02", "VIREMENT ACME", 2000.0),
    make_ledger_entry(2, "2025-01-03", "LOYER", -800.0),
    make_ledger_entry(3, "2025-01-09", "EPICERIE", -60.0),
    make_ledger_entry(4, "2025-01-10", "EPICERIE", -20.0),
    make_ledger_entry(5, "2025-01-10", "FORFAIT", -120.0),
    make_ledger_entry(6, "2025-02-01", "VIREMENT ACME", 500.0),
    make_ledger_entry(7, "2025-02-02", "LOYER", -800.0),
]
# (value, points) pairs per signal. The first is the baseline used while other signals vary;
# together they cover both sides of every threshold.
SCORE_POINTS = {
    "dscr": [(1.0, 0), (0.9999, -15), (1.4999, 0), (1.5, 10), (2.9999, 10), (3.0, 20)],
    "savings_rate": [
        (0.0, 5),
        (-0.3001, -15),
        (-0.3, -5),
        (-0.0001, -5),
        (0.0999, 5),
        (0.1, 15),
    ],
    "overdraft_freq": [(0.3, -5), (0.0, 10), (0.01, -5), (0.31, -15)],
    "expense_volatility": [(300.0, 0), (299.99, 5), (900.0, 0), (900.01, -8)],
    "income_stability": [(0.3, 0), (0.29, 5), (1.0, 0), (1.01, -8)],
    "cash_ratio": [(0.3, 0), (0.3001, -5)],
    "transfer_ratio": [(0.2, 0), (0.2001, -5)],
    "savings_drawdown_freq": [
        (0.5, 0),
        (0.0, 8),
        (0.01, 3),
        (0.2, 3),
        (0.21, 0),
        (0.51, -10),
    ],
    "savings_buffer_ratio": [
        (0.0, 0),
        (-0.01, -8),
        (0.99, 0),
        (1.0, 3),
        (2.99, 3),
        (3.0, 7),
    ],
}


def values(df, *columns):
    """Collect the given columns as sorted tuples, with doubles rounded to four decimal places."""
    rows = [
        [round(x, 4) if isinstance(x, float) else x for x in row]
        for row in df.select(*columns).collect()
    ]
    return sorted(map(tuple, rows))


def categorize(spark, rows, corrections=()):
    cleaned_df = ledger.clean_ledger(table(spark, "bank_transactions", rows))
    return categories.categorize(
        cleaned_df, RULES, table(spark, "category_corrections", corrections)
    )


def make_savings_movements_df(spark, *dated_amounts):
    rows = [
        {
            "movement_id": movement_id,
            "account_id": 1,
            "movement_date": date.fromisoformat(day),
            "amount": amount,
        }
        | {"tx_type": "CREDIT" if amount > 0 else "DEBIT"}
        for movement_id, (day, amount) in enumerate(dated_amounts)
    ]
    return table(spark, "savings_movements", rows)


@pytest.fixture(scope="module")
def household(spark):
    return spark.createDataFrame(categorize(spark, HOUSEHOLD_ENTRIES).toArrow())


def test_categorize_applies_first_rule_then_last_pattern_then_manual_correction(spark):
    descriptions = [
        "virement loyer",
        "Crèmerie",
        "MON FORFAIT",
        "VIREMENT LIVRET",
        "LIVRET DEVISES",
        "EPICERIE",
    ]
    rows = [
        make_ledger_entry(entry_id, "2025-01-01", text, -1.0)
        for entry_id, text in enumerate(descriptions)
    ]
    tx_id = max(ledger.clean_ledger(table(spark, "bank_transactions", rows)).collect())[
        "tx_id"
    ]
    corrections = [
        {"correction_no": n, "account_id": 1, "tx_id": tx_id, "correct_category": c}
        for n, c in enumerate("AB ")
    ]
    assert values(
        categorize(spark, rows, corrections),
        "entry_id",
        "rule_category",
        "category",
        "corrected_by",
    ) == [
        (0, "RENT", "RENT", "none"),
        (1, "GROCERIES", "GROCERIES", "none"),
        (2, "OTHER", "OTHER", "none"),
        (3, "SALARY", "SAVINGS", "pattern"),
        (4, "OTHER", "TRANSFER", "pattern"),
        (5, "GROCERIES", "B", "hand"),
    ]


def test_clean_ledger_drops_artefacts_and_normalizes_signs_and_text(spark):
    rows = [
        make_ledger_entry(1, "2025-01-01", " A | B ", -5.0, amount=5.0),
        make_ledger_entry(2, "2025-01-01", "Recapitulatif", -1.0),
        make_ledger_entry(3, "2025-01-01", "A", -1.0, tx_type="BOTH"),
        make_ledger_entry(4, "2025-01-01", "\xa0", -1.0),
        make_ledger_entry(5, "2025-01-01", "A", -1.0, amount=math.nan),
    ]
    cleaned_df = ledger.clean_ledger(table(spark, "bank_transactions", rows))
    assert values(
        cleaned_df, "entry_id", "description", "debit", "credit", "amount"
    ) == [(1, "A B", 5, 0, -5)]


def test_valid_date_range_is_configurable_by_spark_conf_or_argument(spark):
    days = ["2019-12-31", "2020-01-01", "2028-01-01", "2028-01-02"]
    df = table(
        spark,
        "bank_transactions",
        [
            make_ledger_entry(entry_id, day, "A", -1.0)
            for entry_id, day in enumerate(days)
        ],
    )
    assert values(ledger.clean_ledger(df), "entry_id") == [(1,), (2,)]
    assert values(
        ledger.clean_ledger(df, DateRange(date(2000, 1, 1), date(2020, 1, 1))),
        "entry_id",
    ) == [(0,), (1,)]
    spark.conf.set("spark.tallyweir.lastValidDate", "2040-01-01")
    try:
        assert values(
            validation.filter_invalid_rows(df), "entry_id", "broken_rules"
        ) == [(0, ["date_in_range"])]
    finally:
        spark.conf.unset("spark.tallyweir.lastValidDate")


def test_monthly_aggregates_and_credit_score(household):
    columns = "year_month monthly_net tx_count avg_tx_amount savings_rate credit_score credit_risk_label".split()
    assert values(ledger.compute_monthly_aggregates(household), *columns) == [
        ("2025-01", 1000, 5, 600, 0.5, 80, "LOW_RISK"),
        ("2025-02", -300, 2, 650, -0.6, 15, "HIGH_RISK"),
    ]


def test_transaction_and_debit_features(household):
    features_df = features.build_transaction_features(
        household, ledger.compute_monthly_aggregates(household)
    )
    columns = (
        "entry_id",
        "rolling_7d_spend",
        "rolling_30d_spend",
        "day_of_week",
        "is_weekend",
        "category_encoded",
    )
    assert values(features_df.filter("entry_id in (3, 4, 6, 7)"), *columns) == [
        (3, 860, 860, 3, 0, 0),
        (4, 200, 1000, 4, 0, 0),
        (6, 0, 1000, 5, 1, 2),
        (7, 800, 1000, 6, 1, 1),
    ]
    columns = "entry_id amount_vs_monthly_avg amount_vs_cat_avg amount_z_in_cat days_since_last tx_same_day".split()
    assert values(features.debit_features(household), *columns) == [
        (2, 3.2, 1, 0, 0, 1),
        (3, 0.24, 1.5, 0.7071, 6, 1),
        (4, 0.08, 0.5, -0.7071, 1, 2),
        (5, 0.48, 1, 0, 0, 2),
        (7, 1, 1, 0, 23, 1),
    ]


def test_feature_validation_counts_failures_per_rule(spark):
    data = [("DEBIT", 0.0, 1, 0), ("CREDIT", 1.0, 12, 6)]
    data += [("BOTH", -1.0, 0, 7), ("DEBIT", None, 13, -1), ("DEBIT", 1.0, 13, 0)]
    data = create_small_df(
        spark, data, "tx_type string, abs_amount double, month int, day_of_week int"
    )
    assert dict(
        values(validation.count_feature_failures(data), "rule", "failures")
    ) == {
        "no_nulls": 1,
        "type_known": 1,
        "abs_amount_not_negative": 2,
        "month_in_range": 3,
        "weekday_in_range": 2,
    }


def test_spending_views(household):
    top_categories = values(
        spending.get_top_categories(household, 2),
        "spend_rank",
        "category",
        "total_spend",
        "spend_share",
    )
    assert top_categories == [(1, "RENT", 1600, 0.9302), (2, "TELECOM", 120, 0.0698)]
    heatmap = values(
        spending.build_weekday_heatmap(household),
        "year_month",
        "thursday",
        "friday",
        "sunday",
    )
    assert heatmap == [("2025-01", 60, 940, 0), ("2025-02", 0, 0, 800)]
    assert values(
        spending.build_amount_histogram(household, 4), "bin_low", "bin_high", "tx_count"
    ) == [
        (20, 515, 4),
        (515, 1010, 2),
        (1505, 2000, 1),
    ]
    trend = values(spending.compute_daily_trend(household), "spend_date", "rolling_30d")
    assert [mean for _, mean in trend] == [None] * 29 + [33.3333, 33.3333]
    groceries_df = spending.compute_category_debit_stats(household).filter(
        "category = 'GROCERIES'"
    )
    assert values(groceries_df, "median_debit", "std_debit") == [(40, 28.2843)]


def test_payers_and_salaries(spark):
    df = table(
        spark,
        "bank_transactions",
        [*HOUSEHOLD_ENTRIES, make_ledger_entry(8, "2025-02-03", "GIFT", 50.0)],
    )
    assert values(
        payers.summarize_payers(df, RULES), "payer", "total_credit", "income_share"
    ) == [
        ("Acme", 2500, 1),
        ("Autre", 50, None),
    ]
    salaries = values(
        payers.get_salary_payments(df, RULES), "recency_rank", "credit", "salary_mean"
    )
    assert salaries == [(1, 500, 1250), (2, 2000, 1250)]


def test_true_income_does_not_double_count_salary_routed_through_savings(spark):
    salary_rows = [
        make_ledger_entry(month, f"2024-{month:02}-05", "PAY", 300.0)
        for month in range(8, 12)
    ]
    flows = {
        "2024-10-01": 1000.0,
        "2024-10-02": -200.0,
        "2024-11-01": 2000.0,
        "2024-11-02": -900.0,
    }
    savings_df = make_savings_movements_df(spark, *flows.items())
    income_df = credit.compute_true_income(
        ledger.clean_ledger(table(spark, "bank_transactions", salary_rows)),
        savings.aggregate_monthly_flows(savings_df),
    )
    assert values(income_df, "year_month", "income", "income_basis") == [
        ("2024-08", 300, "checking"),
        ("2024-09", 1500, "estimate"),
        ("2024-10", 1100, "deposits"),
        ("2024-11", 2000, "deposits"),
    ]
    balances = values(
        savings.running_balance(savings_df),
        "movement_id",
        "running_balance",
        "recency_rank",
    )
    assert balances == [(0, 1000, 2), (1, 800, 2), (2, 2800, 1), (3, 1900, 1)]


def test_credit_profile_snapshot_and_affordability(spark, household):
    profile_df = credit.build_full_profile(
        household, savings.aggregate_monthly_flows(make_savings_movements_df(spark))
    )
    columns = "dscr savings_rate essential_ratio expense_volatility spend_trend credit_score credit_label".split()
    assert values(profile_df, "year_month", *columns) == [
        ("2025-01", 16.6667, 0.5, 1, 0, 0, 100, "LOW_RISK"),
        ("2025-02", 10, -0.6, 1, 141.4214, -200, 53, "HIGH_RISK"),
    ]
    assert values(
        standing.build_account_snapshot(profile_df),
        "avg_income",
        "avg_spend",
        "standing",
    ) == [(1625, 950, "SURPLUS")]
    messages = [
        make_message(message_id, "user", "?", monthly_cost=cost)
        for message_id, cost in enumerate([568.0, 569.0, 675.0])
    ]
    verdicts = values(
        standing.affordability(table(spark, "advisor_messages", messages), profile_df),
        "message_id",
        "verdict",
    )
    assert verdicts == [(0, "AFFORDABLE"), (1, "TIGHT"), (2, "NOT AFFORDABLE")]


def test_credit_score_threshold_boundaries(spark):
    baseline = {signal: cases[0][0] for signal, cases in SCORE_POINTS.items()}
    rows = [
        (*(baseline | {signal: value}).values(), 50 + points - cases[0][1])
        for signal, cases in SCORE_POINTS.items()
        for value, points in cases
    ]
    monthly_df = create_small_df(
        spark, rows, ", ".join(f"{name} double" for name in (*baseline, "expected"))
    )
    assert monthly_df.filter(credit.credit_score() != F.col("expected")).collect() == []


def test_terciles_interpolate_and_score_at_cutoff_gets_lower_risk_label(
    spark, monkeypatch
):
    monkeypatch.setattr(credit, "credit_score", lambda: F.col("given"))
    rows = [(1, 10), (1, 20), (1, 30), (1, 40), (2, 55), (3, 20), (3, 20), (3, 90)]
    scored_df = credit.with_credit_scores(
        create_small_df(spark, rows, "account_id long, given int")
    )
    assert set(values(scored_df, "account_id", "low_cut", "high_cut")) == {
        (1, 19.9, 29.8),
        (2, 55, 55),
        (3, 20, 42.4),
    }
    labels = [
        label.removesuffix("_RISK")
        for *_, label in values(scored_df, "account_id", "given", "credit_label")
    ]
    assert labels == ["HIGH", "MEDIUM", "LOW", "LOW", "LOW", "MEDIUM", "MEDIUM", "LOW"]


def test_loan_pricing_eligibility_and_amortization(spark):
    interest_free = {
        "annual_rate_pct": 0.0,
        "insurance_rate_pct": 0.0,
        "term_years": 10,
        "property_price": 40_000.0,
    }
    boundary_request = interest_free | {
        "deposit": 4000.0,
        "net_salary": 1000.0,
        "current_rent": 150.0,
    }
    requests = [
        {"net_salary": 4000.0, "deposit": 20_000.0, "current_rent": 900.0},
        boundary_request,
        boundary_request | {"deposit": 3999.0},
        boundary_request | {"fixed_charges": 50.0},
        boundary_request | {"fixed_charges": 51.0},
    ]
    requests_df = table(
        spark,
        "loan_requests",
        [
            request | {"request_id": request_id}
            for request_id, request in enumerate(requests)
        ],
    )
    assessments = (
        loans.assess_loan_requests(requests_df).orderBy("request_id").collect()
    )
    verdicts = [(row.tests_passed, row.verdict) for row in assessments]
    assert verdicts == [
        (4, "SOLID"),
        (4, "SOLID"),
        (1, "RISKY"),
        (3, "AVERAGE"),
        (2, "AVERAGE"),
    ]
    amounts = [
        assessments[0][name]
        for name in ("loan_payment", "monthly_payment", "total_interest", "max_loan")
    ]
    assert amounts == pytest.approx([1043.93, 1088.93, 70_542.60, 241_396.08], abs=0.01)
    schedule_df = loans.build_amortization_schedule(requests_df).filter(
        "request_id < 2 and month_no in (1, 240)"
    )
    expected = [(0, 1, 179_481.0725), (0, 240, 0), (1, 1, 35_700)]
    assert (
        values(schedule_df, "request_id", "month_no", "remaining_balance") == expected
    )


def test_parses_statement_text_lines_and_multiline_cells(spark):
    lines = ["DETAIL DES OPERATIONS", "03/01 VIREMENT 02/01 03/01 1 200,50", "ACME"]
    lines += ["04/01 CAFE 04/01 04/01 2,00", "SOLDE 9"]
    cells = [
        "05/01\n06/01\n07/01",
        "A\nTOTAL 1\nB\nC\nD",
        "04/01",
        None,
        "1 000,00\n0,00\n2,00",
        "0,00\n0,00\n5,50",
    ]
    lines_df = table(
        spark, "statement_lines", make_text_page("releve_20250131-1.pdf", 1, lines)
    )
    grids_df = table(
        spark, "statement_grids", make_grid_page("releve_20230131-1.pdf", 1, [cells])
    )
    parsed_df = statements.parse_checking(lines_df, grids_df, RULES)
    assert values(parsed_df, "date_operation", "description", "amount", "tx_type") == [
        (date(2023, 1, 4), "A", -1000, "DEBIT"),
        (date(2023, 1, 6), "B", 0, "UNKNOWN"),
        (date(2023, 1, 7), "C | D", 3.5, "BOTH"),
        (date(2025, 1, 2), "VIREMENT ACME", 1200.5, "CREDIT"),
        (date(2025, 1, 4), "CAFE", -2, "DEBIT"),
    ]


def test_drift_compares_latest_month_with_previous_six(spark):
    historical_rows = [
        make_ledger_entry(month, f"2024-{month:02}-01", "A", -float(month))
        for month in range(1, 8)
    ]
    latest_rows = [
        make_ledger_entry(10 + i, "2024-12-01", "A", -amount)
        for i, amount in enumerate([6.0, 8.0, 9.0])
    ]
    drift_df = drift.detect_account_drift(
        table(spark, "bank_transactions", historical_rows + latest_rows)
    )
    columns = (
        "measure",
        "n_baseline",
        "n_current",
        "ks_statistic",
        "p_value",
        "drifted",
        "unreliable",
    )
    assert values(drift_df, *columns) == [
        (measure, 6, 3, 0.6667, 0.3364, False, True) for measure in ("amount", "debit")
    ]


def test_parses_verdict_replies(spark):
    texts = [
        '{"suspicion": "high", "action": "monitor", "reason": "3 times the mean"}',
        '{"suspicion": "LOW", "action": "MONITOR", "reason": "looks fine"}',
        '{"name": "lookup", "arguments": "HIGH"}',
        " medium, please flag ",
        None,
    ]
    rows = [
        {"reply_id": reply_id, "amount_eur": 12.5, "reply_text": text}
        for reply_id, text in enumerate(texts)
    ]
    replies_df = table(spark, "verdict_replies", rows)
    columns = ("reply_id", "parsed_as", "suspicion", "action", "reason", "is_valid")
    assert values(guardrails.parse_verdict_replies(replies_df), *columns) == [
        (0, "json", "HIGH", "MONITOR", "3 times the mean", True),
        (1, "json", "MEDIUM", "REVIEW", "looks fine", False),
        (2, "tool_call", "MEDIUM", "REVIEW", None, True),
        (
            3,
            "keywords",
            "MEDIUM",
            "FLAG_FOR_AUDIT",
            "EUR12 — medium, please flag",
            True,
        ),
        (4, "keywords", "LOW", "MONITOR", "EUR12 — ", True),
    ]


def test_flags_report_figures_outside_fifteen_percent_tolerance(spark):
    quoted_values = ["115", "115.01", "85", "84.99", "3 months, 100", "unknown"]
    base_row = {"given_figures": {"avg_3m_income": 100.0}}
    rows = [
        base_row | {"report_id": report_id, "report_text": f"Average income: {value}"}
        for report_id, value in enumerate(quoted_values)
    ]
    checked_df = guardrails.check_report_numbers(table(spark, "loan_reports", rows))
    assert values(checked_df, "report_id", "misquoted") == list(
        enumerate([False, True, False, True, False])
    )


def test_detects_question_intents_and_language(spark):
    messages = [
        make_message(1, "user", "Combien je dépense ?"),
        make_message(2, "user", "Hello"),
        make_message(3, "assistant", "spend"),
    ]
    routed_df = questions.route_by_intent(
        questions.get_distinct_questions(
            table(spark, "advisor_messages", messages * 2)
        ),
        RULES,
    )
    expected = [(1, ["spending"], "français"), (2, ["general"], "English")]
    assert values(routed_df, "message_id", "intents", "language") == expected


def test_flag_rate_band_boundaries(spark):
    rows = [
        (1, f"{flag_count}", n < flag_count)
        for flag_count in (50, 51, 150, 151)
        for n in range(1000)
    ]
    rates_df = review.compute_monthly_flag_rate(
        create_small_df(
            spark, rows, "account_id long, year_month string, is_flagged boolean"
        )
    )
    assert values(rates_df, "rate_pct", "band") == [
        (5, "normal"),
        (5.1, "raised"),
        (15, "raised"),
        (15.1, "high"),
    ]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (1, 1, 1, 1, 1, 40.0),
        (2, 1, 1, 1, 0, 70.0),
        (3, 1, 0, 1, 1, 70.0),
        (4, 1, 1, 0, 1, 50.0),
    ]
    rows += [
        (5, 1, 0, 0, 1, 10.0),
        (6, 2, 1, 1, 0, 49.9),
        (7, 3, 0, 0, 0, 5.0),
        (8, 3, 0, 0, 0, 5.0),
    ]
    schema = "entry_id long, account_id long, iso_anomaly int, ocsvm_anomaly int, lof_anomaly int, anomaly_score double"
    return create_small_df(spark, rows, schema).selectExpr(
        "*",
        "iso_anomaly + ocsvm_anomaly + lof_anomaly as vote_count",
        "int(vote_count >= 2) as is_anomaly",
        "double(entry_id) / 10 as debit",
        *[f"'any' as {name}" for name in ("date_operation", "description", "category")],
    )
