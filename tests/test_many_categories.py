"""Tests that queries place no limit on the cardinality of user-defined categories."""

import numpy as np
import pytest

from tallyweir.models import forecasting
from tallyweir.operators import ledger, spending
from tallyweir.plans import advice
from tallyweir.plans.books import Books
from tallyweir.sources.tables import get_table_path
from tests.builders import make_ledger_entry, make_message, table

CATEGORIES, MONTHS = 3000, 30


@pytest.fixture(scope="module")
def inventive(spark, tmp_path_factory) -> Books:
    """Return ledger views for one account in which every debit has a distinct, manually assigned category."""
    data_dir = str(tmp_path_factory.mktemp("inventive"))
    amounts = np.random.default_rng(0).integers(1, 500, CATEGORIES)
    month_starts = [
        f"{2022 + month // 12}-{month % 12 + 1:02}-01" for month in range(MONTHS)
    ]
    debits = [
        make_ledger_entry(n, month_starts[n % MONTHS], f"SHOP {n}", -float(amount))
        for n, amount in enumerate(amounts)
    ]
    rows_by_table = {
        "bank_transactions": debits,
        "advisor_messages": [make_message(1, "user", "forecast?")],
    }
    rows_by_table["keyword_rules"] = [
        {
            "rule_no": 1,
            "rule_set": "intent",
            "outcome": "cashflow",
            "match_expr": "FORECAST",
        }
    ]
    for name in (*rows_by_table, "savings_movements"):
        table(spark, name, rows_by_table.get(name, ())).write.parquet(
            get_table_path(data_dir, name)
        )
    corrections_df = ledger.clean_ledger(
        table(spark, "bank_transactions", debits)
    ).selectExpr(
        "entry_id as correction_no",
        "account_id",
        "tx_id",
        "concat('own', entry_id) as correct_category",
    )
    corrections_df.write.parquet(get_table_path(data_dir, "category_corrections"))
    return Books(spark, data_dir)


def test_spend_is_zero_filled_for_every_category(inventive):
    spend_pdf = spending.compute_monthly_category_spend(
        inventive.stored_categorized
    ).toPandas()
    assert (
        len(spend_pdf) == CATEGORIES * MONTHS
        and (spend_pdf["spend"] > 0).sum() == CATEGORIES
    )
    assert spend_pdf["previous_spend"].isna().sum() == CATEGORIES
    assert list(
        spend_pdf.query("category == 'own31' and previous_spend > 0")["year_month"]
    ) == ["2022-03"]


def test_f_scores_from_sparse_maps_match_dense_computation(inventive):
    dataset = inventive.forecast_examples
    ranking_pdf = dataset.ranking().toPandas().set_index("feature")
    train_rows = dataset.train.collect()
    assert (
        sorted(ranking_pdf["feature_rank"]) == list(range(1, CATEGORIES + 21))
        and ranking_pdf["selected"].sum() == 7
    )
    for category in ("own7", "own40"):
        spend = [row["previous_category_spend"].get(category, 0) for row in train_rows]
        r_squared = np.corrcoef(spend, [row["label"] for row in train_rows])[0, 1] ** 2
        assert ranking_pdf["f_score"][f"{category}_lag1"] == pytest.approx(
            r_squared * (len(train_rows) - 2) / (1 - r_squared)
        )
    assert (
        ranking_pdf["f_score"]["own29_lag1"] == 0
        and forecasting.backtest_ridge(dataset).count() == 8
    )


def test_advisor_context_includes_forecasts(spark, inventive):
    assert (
        advice.build_advisor_context(spark, inventive.data_dir)
        .first()["context_text"]
        .count("forecast EUR")
        == 4
    )
