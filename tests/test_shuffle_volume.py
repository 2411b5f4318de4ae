"""Tests that jobs over the full ledger keep shuffle volume to a minimum."""

import pytest
from tallyweir.operators import features, ledger
from tallyweir.sources.scratch import materialize
from tests.builders import make_ledger_entry, table
from tests.costs import cost_of, shuffled_rows

DAYS = [f"2025-{month:02}-{day:02}" for month in range(1, 13) for day in range(1, 29)]


@pytest.fixture(autouse=True)
def plans_of_large_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_monthly_aggregates_are_not_shuffled_once_per_day(spark):
    df = ledger.clean_ledger(
        table(
            spark,
            "bank_transactions",
            [make_ledger_entry(i, day, "A", -1.0) for i, day in enumerate(DAYS)],
        )
    )
    df = materialize(df.selectExpr("*", "'OTHER' as category"), "categorized")
    with cost_of(spark) as cost:
        result = (
            features.build_transaction_features(
                df, ledger.compute_monthly_aggregates(df)
            )
            .toPandas()
            .sort_values("entry_id")
        )
    assert list(result["rolling_7d_spend"][:8]) == [1, 2, 3, 4, 5, 6, 7, 7] and set(
        result["monthly_spend"]
    ) == {28}
    assert cost.shuffled_rows < 4 * len(DAYS)


def test_daily_debit_totals_are_aggregated_and_shuffled_once(spark):
    df = table(
        spark,
        "bank_transactions",
        [make_ledger_entry(i, day, "SHOP", -1.0) for i, day in enumerate(DAYS)],
    )
    df = materialize(
        ledger.clean_ledger(df).selectExpr("*", "'FOOD' AS category"), "categorized"
    )
    with cost_of(spark) as cost:
        result = features.debit_features(df).toPandas().sort_values("entry_id")
    assert list(result["days_since_last"].iloc[[0, 1, 28]]) == [0, 1, 4] and set(
        result["tx_count"]
    ) == {28}
    assert cost.shuffled_rows < 5 * len(DAYS)


def test_scratch_tables_are_compressed_with_zstd(spark):
    assert {
        path.split(".")[-2]
        for path in materialize(spark.range(10), "numbers").inputFiles()
    } == {"zstd"}
