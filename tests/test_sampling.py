"""Tests that random samples have the expected size and distribution and are independent of row order."""

import numpy as np
import pytest

from tallyweir.models import splits
from tallyweir.operators import augmentation, review
from tests.comparing import assert_same_rows


def test_stratified_split_holds_out_fifteen_percent_of_each_category(books):
    df = books.stored_categorized.select("entry_id", "category")
    split_table = splits.split_stratified(df).toArrow()
    assert_same_rows(splits.split_stratified(df.repartition(5)), split_table)
    for _, group in split_table.to_pandas().groupby("category"):
        holdout_size = (15 * len(group) + 50) // 100
        assert len(group) >= 5
        assert [
            (group["split"] == split_name).sum()
            for split_name in ("validation", "test")
        ] == [holdout_size, holdout_size]


def test_safe_negatives_are_deterministic_sample_of_eligible_debits(books):
    transactions_df = books.stored_categorized
    labels_df = books.table("anomaly_labels")
    negatives = review.safe_negatives(
        transactions_df, labels_df, per_account=20
    ).toArrow()
    assert_same_rows(
        review.safe_negatives(
            transactions_df.repartition(5), labels_df, per_account=20
        ),
        negatives,
    )
    debits = transactions_df.toPandas().query("tx_type == 'DEBIT' and debit < 150")
    flagged_ids = books.flagged.toPandas()["entry_id"]
    eligible = debits[
        debits["category"].str.upper().isin(review.SAFE_CATEGORIES)
        & ~debits["entry_id"].isin(flagged_ids)
    ]
    samples_by_account = dict(list(negatives.to_pandas().groupby("account_id")))
    assert set(samples_by_account) == set(eligible["account_id"])
    for account_id, candidates in eligible.groupby("account_id"):
        sample = samples_by_account[account_id]
        assert sorted(sample["draw_no"]) == list(range(1, min(20, len(candidates)) + 1))
        assert set(sample["eligible_count"]) == {len(candidates)}
        assert (
            sample["entry_id"].is_unique
            and sample["entry_id"].isin(candidates["entry_id"]).all()
        )


def test_synthetic_months_have_expected_noise_and_bounds(books):
    synthetic_table = augmentation.generate_synthetic_months(
        books.stored_profile
    ).toArrow()
    assert_same_rows(
        augmentation.generate_synthetic_months(books.stored_profile.repartition(5)),
        synthetic_table,
    )
    real = books.stored_profile.toPandas()
    synthetic = synthetic_table.to_pandas()
    months = synthetic.groupby("account_id")["year_month"]
    assert (months.nunique() == 200).all() and (
        months.min() > real.groupby("account_id")["year_month"].max()
    ).all()
    assert synthetic[list(augmentation.RATIO_MEASURES)].stack().between(0, 1).all()
    assert synthetic["tx_count"].min() >= 1 and synthetic["spend"].min() >= 0

    real["noise"] = 0.05 * real.groupby("account_id")["spend_trend"].transform(
        "std"
    ).fillna(0)
    merged = synthetic.merge(
        real,
        left_on=["account_id", "source_month"],
        right_on=["account_id", "year_month"],
    )
    delta = merged["spend_trend_x"] - merged["spend_trend_y"]
    has_noise = merged["noise"] > 0
    assert len(merged) == len(synthetic) and (delta[~has_noise] == 0).all()
    assert np.std(delta[has_noise] / merged["noise"][has_noise]) == pytest.approx(
        1, abs=0.05
    )
