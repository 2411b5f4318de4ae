"""Tests that the flagged-debit review does not broadcast tables that grow with the ledger."""

import pytest

from tallyweir.operators import review, similar_amounts
from tallyweir.plans import anomalies
from tallyweir.sources.scratch import materialize
from tests.costs import get_physical_plan


def test_similar_amount_buckets_are_not_broadcast(spark):
    columns = (
        "id as entry_id",
        "1 as account_id",
        "date'2025-01-01' as date_operation",
        "double(id) as debit",
    )
    debits_df = materialize(
        spark.range(50).selectExpr(*columns, "'DEBIT' as tx_type"), "debits"
    )
    assert "Broadcast" not in get_physical_plan(
        similar_amounts.count_similar_debits(debits_df, debits_df)
    )


def capture_review_join_plan(query, spark, data_dir, monkeypatch) -> str:
    """Interrupt the query at its flagged-debits join and return that join's physical plan."""

    def raise_with_plan(transactions_df, labels_df, *_):
        raise InterruptedError(
            get_physical_plan(review.get_flagged_debits(transactions_df, labels_df))
        )

    monkeypatch.setattr(review, "investigate", raise_with_plan)
    monkeypatch.setattr(review, "safe_negatives", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        query(spark, data_dir)
    return str(exc_info.value)


def test_investigation_report_does_not_broadcast_review_sheet(
    spark, data_dir, monkeypatch
):
    assert "Broadcast" not in capture_review_join_plan(
        anomalies.investigation_report, spark, data_dir, monkeypatch
    )


def test_supervised_training_does_not_broadcast_review_sheet(
    spark, data_dir, monkeypatch
):
    assert "Broadcast" not in capture_review_join_plan(
        anomalies.train_supervised_anomaly, spark, data_dir, monkeypatch
    )
