"""Assign spending categories by applying keyword rules, then pattern corrections, then manual corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import constant_array, case_when
from tallyweir.functions.rules import RuleBook
from tallyweir.functions.text import is_not_blank, trim
from tallyweir.operators.skew import (
    skew_join,
    with_bloom_filter_flag,
    with_serial_number,
)
from tallyweir.sources.scratch import materialize_lookup

FALLBACK_CATEGORY = "OTHER"
LABEL_KEY = ("account_id", "tx_id")
MAX_INLINE_CATEGORIES = 256


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the ``correction_no`` and ``hand_category`` of each transaction's latest valid manual correction."""
    return (
        corrections.filter(
            F.col("tx_id").isNotNull() & is_not_blank("correct_category")
        )
        .groupBy(*LABEL_KEY)
        .agg(
            F.max("correction_no").alias("correction_no"),
            trim(F.max_by("correct_category", "correction_no")).alias("hand_category"),
        )
    )


def categorize_by_rules(cleaned: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``rule_category`` (the first matching rule), ``category`` and ``corrected_by``.

    Pattern corrections fix systematic errors in the keyword rules; the last match takes precedence.
    """
    keyword_category = rules.select("category").first_outcome(
        "description", FALLBACK_CATEGORY
    )
    pattern_category = rules.select("correction").last_outcome("description")
    is_changed = F.col("category") != F.col("rule_category")
    return (
        cleaned.withColumn("rule_category", keyword_category)
        .withColumn("category", F.coalesce(pattern_category, "rule_category"))
        .withColumn("corrected_by", case_when([(is_changed, "pattern")], "none"))
    )


def apply_manual_corrections(
    categorized: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Apply manual corrections and add ``correction_no``; a correction covers all duplicates of its transaction."""
    has_correction = F.col("hand_category").isNotNull()
    return (
        skew_join(categorized, get_latest_corrections(corrections), LABEL_KEY)
        .withColumn("category", F.coalesce("hand_category", "category"))
        .withColumn(
            "corrected_by",
            F.when(has_correction, "hand").otherwise(F.col("corrected_by")),
        )
        .select(*categorized.columns, "correction_no")
    )


def categorize(
    cleaned: DataFrame, rules: RuleBook, corrections: DataFrame
) -> DataFrame:
    """Run ``categorize_by_rules``, then override the result with manual corrections."""
    return apply_manual_corrections(
        categorize_by_rules(cleaned, rules), corrections
    ).drop("correction_no")


def categorize_partitioned(
    cleaned: DataFrame, rules: RuleBook, corrections: DataFrame, partition_col: str
) -> DataFrame:
    """Categorize a partitioned table, scanning it twice and keeping the output clustered by ``partition_col``.

    A Bloom filter limits the shuffle to rows that may have a manual correction, regardless of the number of corrections.
    """
    flagged = with_bloom_filter_flag(cleaned, corrections, LABEL_KEY, "_doubtful")
    unmatched, candidates = (
        flagged.filter(F.col("_doubtful") == flag).drop("_doubtful")
        for flag in (False, True)
    )
    corrected = categorize(candidates, rules, corrections).hint(
        "rebalance", F.col(partition_col)
    )
    return categorize_by_rules(unmatched, rules).unionByName(corrected)


def summarize_correction_impact(categorized: DataFrame) -> DataFrame:
    """Count corrected transactions and distinct affected accounts per category."""
    corrected_by = F.col("corrected_by")
    return (
        categorized.filter(corrected_by != "none")
        .groupBy("category")
        .agg(
            F.count("*").alias("corrected_rows"),
            F.count_if(corrected_by == "pattern").alias("by_pattern"),
            F.count_if(corrected_by == "hand").alias("by_hand"),
            F.count_if(F.col("category") != F.col("rule_category")).alias(
                "changed_rows"
            ),
            F.count_distinct("account_id").alias("account_count"),
        )
    )


def _build_category_index(categorized: DataFrame, index_col: str) -> DataFrame:
    return with_serial_number(
        categorized.select("category").distinct(), ["category"], index_col, start=0
    )


def cross_join_categories(df: DataFrame, categorized: DataFrame) -> DataFrame:
    """Cross join ``df`` with each distinct ``category`` in ``categorized``, for building zero-filled tables.

    Customers can define any number of categories, so rows are exploded by index and then joined to the names.
    """
    category_index = materialize_lookup(
        _build_category_index(categorized, "category_no"), "categories"
    )
    num_categories = category_index.count()
    exploded = df.withColumn(
        "category_no",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(num_categories - 1, 0)))),
    )
    return exploded.join(category_index, "category_no").drop("category_no")


def with_category_codes(
    categorized: DataFrame, inline_limit: int = MAX_INLINE_CATEGORIES
) -> DataFrame:
    """Add ``category_encoded``, a zero-based index of the distinct categories in code-point order.

    Up to ``inline_limit`` categories are inlined as an array literal. Customers can define their own
    categories, so larger sets are indexed and joined as a lookup table instead.
    """
    names = sorted(
        row[0]
        for row in categorized.select("category")
        .distinct()
        .limit(inline_limit + 1)
        .collect()
    )
    if len(names) > inline_limit:
        encoded = skew_join(
            categorized,
            _build_category_index(categorized, "category_encoded"),
            ["category"],
        )
        return encoded.select(
            *categorized.columns, F.col("category_encoded").cast("int")
        )
    position = F.array_position(constant_array(names, "string"), F.col("category"))
    return categorized.withColumn("category_encoded", (position - 1).cast("int"))
