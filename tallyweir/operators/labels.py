"""Manual ground-truth labels: validation, coverage metrics and matching to transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.text import is_not_blank, trim
from tallyweir.operators.skew import skew_join
from tallyweir.sources.scratch import materialize_lookup

MIN_CATEGORY_ROWS = 5


def has_review_decision() -> Column:
    """Return whether a review sheet row has ``is_anomaly`` set to 0 or 1."""
    return F.col("is_anomaly").isin("0", "1")


def union_valid_labels(
    anomaly_labels: DataFrame, corrections: DataFrame, manual_labels: DataFrame
) -> DataFrame:
    """Union the three label sheets into a common schema, keeping rows that have both a key and a label."""
    null_note = F.lit(None).cast("string")
    sheets = [
        anomaly_labels.filter(has_review_decision()).select(
            F.lit("anomaly_labels"),
            "label_no",
            "account_id",
            "tx_id",
            "is_anomaly",
            "your_note",
        ),
        corrections.filter(is_not_blank("correct_category")).select(
            F.lit("category_corrections"),
            "correction_no",
            "account_id",
            "tx_id",
            trim("correct_category"),
            null_note,
        ),
        manual_labels.filter(is_not_blank("category")).select(
            F.lit("manual_labels"),
            "sheet_row",
            "account_id",
            "description",
            "category",
            null_note,
        ),
    ]
    columns = ("sheet", "row_no", "account_id", "match_key", "label_value", "note")
    return (
        reduce(DataFrame.union, sheets)
        .toDF(*columns)
        .filter(F.col("match_key").isNotNull())
    )


def compute_label_coverage(
    categorized: DataFrame,
    anomaly_labels: DataFrame,
    corrections: DataFrame,
    pattern_rules: int,
) -> DataFrame:
    """Count the labels, corrections and corrected transactions per account."""
    label = F.col("is_anomaly")
    corrected_id = F.when(is_not_blank("correct_category"), F.col("tx_id")).alias(
        "tx_id"
    )
    corrected = corrections.select("account_id", corrected_id).distinct()
    flag_dfs = [
        anomaly_labels.select(
            "account_id",
            (label == "1").alias("positive"),
            (label == "0").alias("negative"),
        ),
        corrected.select("account_id", F.col("tx_id").isNotNull().alias("correction")),
        categorized.select(
            "account_id", (F.col("corrected_by") != "none").alias("fixed")
        ),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            flag_dfs,
        )
        .groupBy("account_id")
        .agg(
            (F.count_if("positive") + F.count_if("negative")).alias("total_labels"),
            F.count_if("positive").alias("positive_labels"),
            F.count_if("negative").alias("negative_labels"),
            F.count_if("correction").alias("hand_corrections"),
            F.lit(pattern_rules).cast("long").alias("pattern_rules"),
            F.count_if("fixed").alias("transactions_fixed"),
        )
    )


def drop_rare_categories(df: DataFrame, categorized: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose category has enough transactions across all accounts to train on."""
    common_categories = (
        categorized.groupBy("category")
        .count()
        .filter(F.col("count") >= MIN_CATEGORY_ROWS)
    )
    return skew_join(
        df,
        materialize_lookup(common_categories, "common-categories"),
        ["category"],
        "left_semi",
    )


def match_manual_labels(manual_labels: DataFrame, categorized: DataFrame) -> DataFrame:
    """Match each manual label to the account's earliest transaction with the same description.

    Returns that transaction's ``entry_id`` and ``rule_category`` with the ``true_category``. Labels with a
    rare category are dropped, and the rest are deduplicated per description by keeping the first sheet row.
    """
    join_keys = ["account_id", "description"]
    ground_truth = (
        drop_rare_categories(manual_labels, categorized)
        .groupBy(*join_keys)
        .agg(F.min_by("category", "sheet_row").alias("true_category"))
    )
    return (
        skew_join(categorized, ground_truth, join_keys, "inner")
        .groupBy(*join_keys, "true_category")
        .agg(
            F.min(F.struct("date_operation", "entry_id", "rule_category")).alias(
                "earliest"
            )
        )
        .select("earliest.entry_id", "true_category", "earliest.rule_category")
    )
