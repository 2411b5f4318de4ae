"""Deterministic train, validation and test splits that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import case_when
from tallyweir.operators import skew
from tallyweir.operators.credit import recency
from tallyweir.operators.labels import drop_rare_categories
from tallyweir.sources.scratch import materialize_lookup

SEED = 42
FOLDS = 5
HOLDOUT_PCT = 15
MAX_TEST_MONTHS = 6


def is_split(name: str) -> Column:
    """Return whether a row belongs to the given split: ``train``, ``validation`` or ``test``."""
    return F.col("split") == name


def _with_chronological_position(transactions_df: DataFrame) -> DataFrame:
    return skew.with_position(
        transactions_df,
        ["account_id"],
        skew.order_by_date_and_id("date_operation", "entry_id"),
    )


def _assign_train_validation_test(
    ranked_df: DataFrame, holdout_size: Column
) -> DataFrame:
    reverse_position = skew.position_from_end()
    split = case_when(
        [
            (reverse_position <= holdout_size, "test"),
            (reverse_position <= 2 * holdout_size, "validation"),
        ],
        "train",
    )
    return ranked_df.withColumn("split", split).drop("position", "group_size")


def split_chronologically(transactions_df: DataFrame) -> DataFrame:
    """Drop rare categories and add ``split``: each account's last 15% for test, the preceding 15% for validation."""
    ranked_df = _with_chronological_position(
        drop_rare_categories(transactions_df, transactions_df)
    )
    return _assign_train_validation_test(
        ranked_df,
        F.greatest(F.lit(1), F.floor(F.col("group_size") * HOLDOUT_PCT / 100)),
    )


def split_stratified(transactions_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Drop rare categories and add ``split``: a random 15% of each category for test, another 15% for validation."""
    filtered_df = drop_rare_categories(transactions_df, transactions_df)
    ranked_df = skew.with_position(
        filtered_df, ["category"], skew.order_randomly(seed, "entry_id")
    )
    return _assign_train_validation_test(
        ranked_df, F.floor((F.col("group_size") * HOLDOUT_PCT + 50) / 100)
    )


def split_train_test_by_time(
    transactions_df: DataFrame, train_pct: int = 80
) -> DataFrame:
    """Add ``split``: the first ``train_pct`` percent of each account's history for training, the rest for test."""
    is_train = 100 * F.col("position") <= train_pct * F.col("group_size")
    ranked_df = _with_chronological_position(transactions_df)
    return ranked_df.withColumn("split", case_when([(is_train, "train")], "test")).drop(
        "position", "group_size"
    )


def split_by_latest_months(monthly_df: DataFrame) -> DataFrame:
    """Add ``split``: the last 20% of each account's months for test, clamped to between one and six months."""
    holdout_size = F.floor(F.count("*").over(Window.partitionBy("account_id")) / 5)
    is_test = recency() <= F.least(
        F.lit(MAX_TEST_MONTHS), F.greatest(F.lit(1), holdout_size)
    )
    return monthly_df.withColumn("split", case_when([(is_test, "test")], "train"))


def with_stratified_folds(
    df: DataFrame, label_col: str, ordering: skew.BlockOrdering, num_folds: int = FOLDS
) -> DataFrame:
    """Add a 1-based ``fold`` column by splitting each class's ordered rows into contiguous ranges.

    Fold sizes differ by at most one, both within a class and overall: remainder rows are assigned round-robin,
    with each class continuing from where the previous class stopped.
    """
    class_sizes_df = df.groupBy(label_col).count()
    class_ends_df = skew.with_running_sums(
        class_sizes_df,
        [],
        skew.order_randomly(SEED, label_col),
        {"class_end": F.col("count")},
    )
    class_start = (F.col("class_end") - F.col("count")).alias("class_start")
    class_starts_df = materialize_lookup(
        class_ends_df.select(label_col, class_start), "class-starts"
    )
    ranked_df = skew.skew_join(
        skew.with_position(df, [label_col], ordering), class_starts_df, [label_col]
    )

    class_size = F.col("group_size")
    fold_end = F.lit(0)
    fold = F.lit(1)
    for fold_index in range(num_folds - 1):
        has_extra_row = (
            F.pmod(fold_index - F.col("class_start"), F.lit(num_folds))
            < class_size % num_folds
        )
        fold_end = (
            fold_end + F.floor(class_size / num_folds) + has_extra_row.cast("int")
        )
        fold = fold + (F.col("position") > fold_end).cast("int")
    return ranked_df.select(*df.columns, fold.alias("fold"))


def compute_split_sizes_and_weights(split_df: DataFrame) -> DataFrame:
    """Per split and category, compute the row count, the split's total and the balanced class weight for training."""
    split_window = Window.partitionBy("split")
    split_total = F.sum("category_rows").over(split_window)
    class_weight = F.when(
        is_split("train"),
        split_total / (F.count("*").over(split_window) * F.col("category_rows")),
    )
    counts_df = split_df.groupBy("split", "category").agg(
        F.count("*").alias("category_rows")
    )
    return counts_df.withColumns(
        {"split_rows": split_total, "class_weight": class_weight}
    )
