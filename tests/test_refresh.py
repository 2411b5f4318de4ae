"""Tests that the monthly refresh matches a full recompute of the merged ledger, even after a failure or rerun."""

from datetime import date

import pytest

from tallyweir.functions.rules import RuleBook
from tallyweir.jobs import refresh
from tallyweir.operators import categories, credit, ledger, savings
from tallyweir.operators.validation import DateRange
from tallyweir.plans.lending import refresh_credit_profiles
from tallyweir.sources.warehouse import Warehouse
from tests.builders import make_ledger_entry, make_text_page, table
from tests.comparing import assert_same_rows
from tests.costs import cost_of


def test_refreshed_tables_match_full_recompute(spark, books, data_dir, warehouse):
    report_df = refresh_credit_profiles(spark, data_dir, warehouse.root)
    merged_df = ledger.clean_ledger(warehouse.read("ledger"))
    recomputed_df = categories.categorize(
        merged_df, books.rules, books.table("category_corrections")
    )
    assert_same_rows(
        warehouse.read(refresh.CATEGORIZED_LEDGER_TABLE).select(*recomputed_df.columns),
        recomputed_df,
    )
    assert_same_rows(
        warehouse.read("monthly_credit"),
        credit.build_full_profile(recomputed_df, books.savings_months),
    )
    assert_same_rows(
        report_df,
        refresh.diff_profiles(books.stored_profile, warehouse.read("monthly_credit")),
    )
    assert {"added", "changed", "unchanged"} <= {
        row["outcome"] for row in report_df.collect()
    }


def test_refresh_recovers_from_failure_and_is_idempotent(spark, warehouse, monkeypatch):
    existing_rows = [
        make_ledger_entry(
            n, f"2025-0{n}-05", "OLD", -7.0, source_file=f"releve_20250{n}28-1.pdf"
        )
        for n in (1, 2, 3)
    ]
    existing_rows.append(
        make_ledger_entry(4, "2024-01-05", "TOO EARLY", -1.0, source_file="early.pdf")
    )
    descriptions_by_month = {
        1: ["RECAPITULATIF"],
        2: ["NEW"] * 10,
        4: ["NEW"],
        5: ["TOO LATE"],
    }
    lines = [
        line
        for month, descriptions in descriptions_by_month.items()
        for transaction_lines in [
            [
                f"01/0{month} {description} 01/0{month} 01/0{month} - 1,00"
                for description in descriptions
            ]
        ]
        for line in make_text_page(
            f"releve_20250{month}28-1.pdf",
            1,
            ["DETAIL DES OPERATIONS", *transaction_lines],
        )
    ]
    rows_by_table = {
        "bank_transactions": existing_rows,
        "statement_lines": lines,
        "statement_grids": [],
    }
    inputs = [table(spark, name, rows) for name, rows in rows_by_table.items()]
    lookups = (
        RuleBook([]),
        table(spark, "category_corrections"),
        savings.aggregate_monthly_flows(table(spark, "savings_movements")),
    )

    def run_refresh():
        report_df = refresh.refresh_profiles(
            *inputs, *lookups, warehouse, DateRange(date(2025, 1, 1), date(2025, 4, 30))
        )
        return [
            (row["outcome"], row["spend_before"], row["spend"])
            for row in sorted(report_df.collect())
        ]

    def fail_on_report_write(
        self, name, *args, original_write=Warehouse.write, **kwargs
    ):
        if name == refresh.PROFILE_CHANGES_TABLE:
            raise OSError("stopped")
        return original_write(self, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Warehouse, "write", fail_on_report_write)
        run_refresh()
    assert run_refresh() == [
        ("removed", 7, None),
        ("changed", 7, 10),
        ("unchanged", 7, 7),
        ("added", None, 1),
    ]
    assert run_refresh() == [
        ("unchanged", 10, 10),
        ("unchanged", 7, 7),
        ("unchanged", 1, 1),
    ]
    assert warehouse.read("statement_quarantine").first()["broken_rules"] == [
        "date_in_range"
    ]


def test_refresh_does_not_shuffle_stored_ledger(spark, warehouse):
    existing_df = table(
        spark,
        "bank_transactions",
        [make_ledger_entry(n, "2025-01-05", "OLD", -1.0) for n in range(5000)],
    )
    lines = make_text_page(
        "releve_20250228-1.pdf",
        1,
        ["DETAIL DES OPERATIONS", *["01/02 NEW 01/02 01/02 - 1,00"] * 10],
    )
    inputs = (
        existing_df,
        table(spark, "statement_lines", lines),
        table(spark, "statement_grids"),
    )
    lookups = (
        RuleBook([]),
        table(spark, "category_corrections"),
        savings.aggregate_monthly_flows(table(spark, "savings_movements")),
    )
    with cost_of(spark) as metrics:
        report_rows = sorted(
            refresh.refresh_profiles(*inputs, *lookups, warehouse).collect()
        )
    assert [row["spend"] for row in report_rows] == [
        5000,
        10,
    ] and metrics.shuffled_rows < 5000


def test_corrections_too_large_to_broadcast_do_not_shuffle_ledger(spark, warehouse):
    existing_df = table(
        spark,
        "bank_transactions",
        [
            make_ledger_entry(n, "2025-01-05", f"OLD {n // 2}", -1.0)
            for n in range(5000)
        ],
    )
    lines = make_text_page(
        "releve_20250228-1.pdf",
        1,
        ["DETAIL DES OPERATIONS", *["01/02 NEW 01/02 01/02 - 1,00"] * 10],
    )
    inputs = (
        existing_df,
        table(spark, "statement_lines", lines),
        table(spark, "statement_grids"),
    )
    correction = {
        "correction_no": 1,
        "account_id": 1,
        "tx_id": ledger.clean_ledger(existing_df).first()["tx_id"],
        "correct_category": "RENT",
    }
    monthly_savings_df = savings.aggregate_monthly_flows(
        table(spark, "savings_movements")
    )
    lookups = (
        RuleBook([]),
        table(spark, "category_corrections", [correction]),
        monthly_savings_df,
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with cost_of(spark) as metrics:
            refresh.refresh_profiles(*inputs, *lookups, warehouse)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    category_counts_df = (
        warehouse.read(refresh.CATEGORIZED_LEDGER_TABLE).groupBy("category").count()
    )
    assert (
        dict(category_counts_df.collect()) == {"RENT": 2, "OTHER": 5008}
        and metrics.shuffled_rows < 1000
    )
