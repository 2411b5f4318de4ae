"""Tests for the ingestion and data quality jobs: stored outputs, idempotency and invalid input handling."""

import json
import math
import re
from pathlib import Path

import numpy as np
import pytest

from tallyweir.errors import InsufficientDataError, SchemaError
from tallyweir.functions.dates import in_utc_year
from tallyweir.functions.rules import RuleBook
from tallyweir.jobs import intake, quality
from tallyweir.operators import drift, features, ledger, spending, statements
from tests.builders import make_ledger_entry, make_text_page, table
from tests.comparing import assert_same_rows

EMPTY_RULES = RuleBook([])


def statement(spark, *extra_lines, days=10):
    transaction_lines = [
        f"{day:02}/01 ITEM {day:02}/01 {day:02}/01 - {day},00"
        for day in range(1, days + 1)
    ]
    lines = make_text_page(
        "releve_20250131-1.pdf",
        1,
        ["DETAIL DES OPERATIONS", *transaction_lines, *extra_lines],
    )
    return table(spark, "statement_lines", lines), table(spark, "statement_grids")


def test_load_quarantines_invalid_rows_and_does_not_overwrite_on_insufficient_data(
    spark, warehouse
):
    loaded = intake.load_checking(
        *statement(spark, "01/02 BAD 31/02 01/02 1,00"), EMPTY_RULES, warehouse
    ).toArrow()
    stored_rows = (
        warehouse.read("transactions").orderBy(*statements.POSITION_KEY).collect()
    )
    assert [row["entry_id"] for row in stored_rows] == list(range(1, 11))
    assert [
        row["broken_rules"]
        for row in warehouse.read("transactions_quarantine").collect()
    ] == [["date_in_range"]]
    assert tuple(warehouse.read("monthly_summary").first()) == (
        1,
        "2025-01",
        55.0,
        0.0,
        10,
        -55.0,
    )
    with pytest.raises(InsufficientDataError):
        intake.load_checking(*statement(spark, days=9), EMPTY_RULES, warehouse)
    assert_same_rows(
        warehouse.read("transactions").select(*loaded.column_names), loaded
    )


def test_merge_statements_is_idempotent(spark, warehouse):
    superseded_entry = make_ledger_entry(7, "2025-01-01", "OLD", -1.0)
    other_file_entry = make_ledger_entry(3, None, None, -1.0, source_file="other.pdf")
    initial_df = table(spark, "bank_transactions", [superseded_entry, other_file_entry])
    intake.merge_statements(initial_df, *statement(spark), EMPTY_RULES, warehouse)
    merged = warehouse.read("ledger").toArrow()
    assert sorted(merged["entry_id"].to_pylist()) == [3, *range(8, 18)]
    intake.merge_statements(initial_df, *statement(spark), EMPTY_RULES, warehouse)
    assert_same_rows(warehouse.read("ledger"), merged)


def test_append_by_load_year_is_idempotent_and_preserves_all_rows(spark, warehouse):
    transactions_df = table(
        spark,
        "bank_transactions",
        [make_ledger_entry(1, None, " a\xa0", -1.0, amount=math.nan)],
    )
    first_run_log = intake.append_by_load_year(transactions_df, warehouse).toArrow()
    assert_same_rows(
        intake.append_by_load_year(transactions_df, warehouse), first_run_log
    )
    with pytest.raises(FileExistsError):
        intake.append_by_load_year(transactions_df, warehouse, if_exists="fail")
    assert_same_rows(warehouse.read("ledger_batches"), transactions_df)


def test_load_year_filter_is_pushed_down_to_scan(books):
    batch_df = books.table("bank_transactions").where(in_utc_year("loaded_at", 2024))
    pushed_filters = (
        batch_df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .apply("PushedFilters")
    )
    assert (
        "GreaterThanOrEqual(loaded_at" in pushed_filters
        and "LessThan(loaded_at" in pushed_filters
    )


def test_strict_validation_reports_all_failures_before_raising(spark, warehouse):
    transactions_df = table(
        spark,
        "bank_transactions",
        [make_ledger_entry(1, "2019-12-31", "A", -1.0, tx_type="OTHER")],
    )
    with pytest.raises(
        SchemaError, match=r"date_in_range \(1\), enough_rows \(1\), type_known \(1\)"
    ):
        quality.validate(transactions_df, warehouse, strict=True)
    failures = sorted(map(tuple, warehouse.read("validation_failures").collect()))
    assert failures == [
        (1, 1, "date_in_range", "2019-12-31"),
        (1, 1, "type_known", "OTHER"),
    ]


def test_validation_rejects_missing_required_columns(spark, warehouse):
    with pytest.raises(SchemaError, match="description, amount"):
        quality.validate(
            table(spark, "bank_transactions").drop("description", "amount"), warehouse
        )


def test_fingerprints_depend_only_on_content(spark, warehouse):
    entry_a = make_ledger_entry(0, "2025-01-01", "A", -1.0, amount=math.nan)
    entry_b = make_ledger_entry(0, "2025-01-02", None, 0.0)
    batches = [
        [entry_a, entry_b],
        [entry_b, entry_a],
        [entry_a, entry_b, entry_b],
        [entry_a, entry_b, entry_b, entry_b],
        [entry_a, entry_b | {"description": ""}],
        [entry_a, entry_b | {"debit": None, "credit": 0.0}],
        [entry_a | {"description": "a"}, entry_b],
    ]
    rows = [
        row
        | {
            "entry_id": 10 * batch_index + row_index,
            "loaded_at": row["loaded_at"].replace(hour=batch_index),
        }
        for batch_index, batch in enumerate(batches)
        for row_index, row in enumerate(batch)
    ]
    loads = sorted(
        quality.fingerprint_loads(
            table(spark, "bank_transactions", rows), warehouse
        ).collect()
    )
    assert [load["same_as_previous"] for load in loads] == [False, True] + [False] * 5
    assert len({load["fingerprint"] for load in loads}) == 6
    assert re.fullmatch(
        "[0-9a-f]{16}", warehouse.read("ledger_fingerprint").first()["fingerprint"]
    )


def test_drift_check_writes_json_and_preserves_existing_run_status(spark, warehouse):
    rows = [
        make_ledger_entry(n, "2025-01-01" if n < 10 else "2025-02-01", "A", -float(n))
        for n in range(1, 19)
    ]
    warehouse.update_document("run_status", {"overall": "success"})
    quality.check_drift(table(spark, "bank_transactions", rows), warehouse)
    status = json.loads(
        "".join(
            path.read_text()
            for path in Path(warehouse.path("drift_status")).glob("part-*.json")
        )
    )
    assert (
        status["drift_warning"],
        status["drifted_share"],
        len(status["measures"]),
    ) == (True, 1.0, 2)
    assert warehouse.read_document("run_status") == {
        "overall": "success",
        "drift": {"accounts": 1, "warnings": 1},
    }


def test_audited_report_is_stored_with_one_warning_per_mismatched_figure(
    spark, warehouse
):
    # Synthetic report for this test.
    report = {
        "report_id": 1,
        "report_text": "Credit score 95.",
        "given_figures": {"credit_score": 60.0},
    }
    quality.audit_reports(table(spark, "loan_reports", [report]), warehouse)
    text, warning = (
        warehouse.read("audited_reports").first()["audited_text"].split("\n")
    )
    assert text == "Credit score 95." and "95.00" in warning and "60.00" in warning


def test_portfolio_drift_approximates_exact_ks_statistic(books):
    valid_pdf = books.valid.toPandas()
    valid_pdf["month"] = valid_pdf["date_operation"].astype(str).str[:7]
    months = sorted(set(valid_pdf["month"]))
    expected = {}
    for i, month in enumerate(months):
        for measure in drift.MEASURES:
            current = np.sort(
                valid_pdf.loc[valid_pdf["month"] == month, measure].dropna()
            )
            reference = np.sort(
                valid_pdf.loc[
                    valid_pdf["month"].isin(months[max(0, i - 6) : i]), measure
                ].dropna()
            )
            if len(current) and len(reference):
                ecdfs = [
                    np.searchsorted(sample, [*current, *reference], "right")
                    / len(sample)
                    for sample in (current, reference)
                ]
                ks_statistic = pytest.approx(
                    np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.006
                )
                expected[month, measure] = (len(reference), len(current), ks_statistic)
    assert {
        row[:2]: row[2:] for row in drift.compute_portfolio_drift(books.valid).collect()
    } == expected


def test_approximate_quantiles_are_within_rank_error_tolerance(books):
    debits_pdf = (
        books.stored_categorized.where(ledger.is_debit()).where("debit > 0").toPandas()
    )
    debits_by_category = dict(
        list(debits_pdf.groupby(debits_pdf["category"].str.upper()))
    )
    quantile_rows = spending.compute_portfolio_quantiles(
        books.stored_categorized
    ).collect()
    assert {row["category"] for row in quantile_rows} == set(debits_by_category)
    for row in quantile_rows:
        group = debits_by_category[row["category"]]
        assert (row["debit_count"], row["account_count"]) == (
            len(group),
            group["account_id"].nunique(),
        )
        for quantile, estimate in (
            (0.5, row["median_debit"]),
            (0.95, row["p95_debit"]),
        ):
            assert (
                (group["debit"] < estimate).mean() - 0.01
                <= quantile
                <= (group["debit"] <= estimate).mean() + 0.01
            )
