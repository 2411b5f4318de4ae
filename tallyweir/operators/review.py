"""Summaries, context and rule-based verdicts for debits flagged for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import case_when
from tallyweir.functions.money import WIDE_INTEGER, to_cents, mean_euros, sum_euros
from tallyweir.operators import skew
from tallyweir.operators.categories import LABEL_KEY
from tallyweir.operators.labels import has_review_decision
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY, is_debit
from tallyweir.operators.similar_amounts import count_similar_debits
from tallyweir.operators.spending import compute_category_debit_stats
from tallyweir.sources.scratch import materialize

# Criteria for using an unflagged debit as a negative example.
SAFE_CATEGORIES = (
    "GROCERIES",
    "TRANSPORT",
    "SALARY",
    "UTILITIES",
    "TELECOM",
    "INSURANCE",
)
SAFE_DEBIT_LIMIT = 150

HIGH_RATE_PCT = 15
ELEVATED_RATE_PCT = 5

_ACCOUNT_CATEGORY_KEY = ("account_id", "category")


def _get_latest_decisions(anomaly_labels: DataFrame) -> DataFrame:
    """Return one row per flagged transaction, with the ``label`` and ``note`` of its latest decision, if any."""
    decision = F.max(
        F.when(has_review_decision(), F.struct("label_no", "is_anomaly", "your_note"))
    )
    return (
        anomaly_labels.filter(F.col("tx_id").isNotNull())
        .groupBy(*LABEL_KEY)
        .agg(
            decision["is_anomaly"].cast("int").alias("label"),
            decision["your_note"].alias("note"),
        )
    )


def disable_broadcast(anomaly_labels: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to the anomaly labels, for jobs that join them several times.

    The table grows with the ledger, and each broadcast takes about ten times its size on disk.
    """
    return anomaly_labels.hint("merge")


def get_flagged_debits(transactions: DataFrame, anomaly_labels: DataFrame) -> DataFrame:
    """Return the debits in ``anomaly_labels``, with or without a decision, adding ``label`` and ``note``."""
    return skew.skew_join(
        transactions.filter(is_debit()),
        _get_latest_decisions(anomaly_labels),
        LABEL_KEY,
        "inner",
    )


def get_debits_with_flag(
    transactions: DataFrame, anomaly_labels: DataFrame
) -> DataFrame:
    """Return all debits, with ``is_flagged`` marking those in ``anomaly_labels``."""
    flagged_keys = (
        anomaly_labels.select(*LABEL_KEY)
        .distinct()
        .withColumn("is_flagged", F.lit(True))
    )
    return skew.skew_join(
        transactions.filter(is_debit()), flagged_keys, LABEL_KEY
    ).fillna({"is_flagged": False})


def compute_category_totals(flagged: DataFrame) -> DataFrame:
    """Compute the count, total, mean and maximum of flagged debits per account and category."""
    return flagged.groupBy(*_ACCOUNT_CATEGORY_KEY).agg(
        F.count("*").alias("flagged_count"),
        sum_euros("debit").alias("total_debit"),
        mean_euros("debit").alias("mean_debit"),
        F.max("debit").alias("max_debit"),
    )


def rank_category_totals(flagged: DataFrame) -> DataFrame:
    """Rank each account's rows from ``compute_category_totals`` by flagged count, highest first."""
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("flagged_count"), "category"
    )
    return compute_category_totals(flagged).withColumn(
        "count_rank", F.row_number().over(rank_window)
    )


def compute_monthly_flag_rate(debits: DataFrame) -> DataFrame:
    """Compute the percentage of debits with ``is_flagged`` per account and month, and its alert band."""
    flagged_count = F.col("flagged_count")
    rate = F.col("rate_pct")
    bands = [(rate > HIGH_RATE_PCT, "high"), (rate > ELEVATED_RATE_PCT, "raised")]
    return (
        debits.groupBy(*ACCOUNT_MONTH_KEY)
        .agg(
            F.count("*").alias("debit_count"),
            F.count_if("is_flagged").alias("flagged_count"),
        )
        .withColumns(
            {
                "has_flags": flagged_count > 0,
                "rate_pct": F.rint(1000 * flagged_count / F.col("debit_count")) / 10,
            }
        )
        .withColumn("band", case_when(bands, "normal"))
    )


def safe_negatives(
    categorized: DataFrame,
    anomaly_labels: DataFrame,
    per_account: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible random sample of each account's small, unflagged debits in ``SAFE_CATEGORIES``."""
    is_safe = (F.col("debit") < SAFE_DEBIT_LIMIT) & F.upper("category").isin(
        *SAFE_CATEGORIES
    )
    eligible = get_debits_with_flag(categorized.filter(is_safe), anomaly_labels).filter(
        ~F.col("is_flagged")
    )
    eligible = materialize(
        eligible.select("account_id", "entry_id", "category", "debit"), "safe-debits"
    )
    counts = eligible.groupBy("account_id").agg(F.count("*").alias("eligible_count"))
    random_order = skew.order_randomly(seed, "entry_id").columns
    sampled = skew.top_n_per_group(
        eligible, ["account_id"], random_order, per_account, "draw_no"
    )
    return sampled.join(counts, "account_id").select(
        "account_id",
        "draw_no",
        "eligible_count",
        "entry_id",
        "category",
        "debit",
        F.lit(0).alias("label"),
    )


def _verdict_columns() -> dict[str, Column]:
    """Build columns that grade a debit by its ratio to the category's mean flagged debit, compared in integer cents."""
    total = to_cents("total_debit").cast(WIDE_INTEGER)
    scaled_debit = to_cents("debit").cast(WIDE_INTEGER) * F.col("flagged_count")
    is_high = scaled_debit > 2 * total
    is_medium = (2 * scaled_debit > 3 * total) | (total == 0)
    ratio = F.try_divide(scaled_debit.cast("double"), total.cast("double"))
    ratio_reason = F.format_string(
        "The debit of EUR%.2f is %.1f times the mean flagged debit of EUR%.2f in its category.",
        "debit",
        ratio,
        "flagged_mean",
    )
    no_mean_reason = F.format_string(
        "The debit of EUR%.2f has no mean to be compared with and needs a look.",
        "debit",
    )
    return {
        "ratio": ratio,
        "suspicion": case_when([(is_high, "HIGH"), (is_medium, "MEDIUM")], "LOW"),
        "action": case_when(
            [(is_high, "FLAG_FOR_AUDIT"), (is_medium, "REVIEW")], "MONITOR"
        ),
        "reason": F.when(total == 0, no_mean_reason).otherwise(ratio_reason),
    }


def investigate(
    categorized: DataFrame, anomaly_labels: DataFrame, per_account: int = 10
) -> DataFrame:
    """Return each account's largest flagged debits with context statistics and a verdict.

    ``categorized`` is scanned several times, so it should be materialized.
    """
    columns = (
        *ACCOUNT_MONTH_KEY,
        "entry_id",
        "date_operation",
        "category",
        "debit",
        "is_flagged",
    )
    debits = materialize(
        get_debits_with_flag(categorized, anomaly_labels).select(*columns), "debits"
    )
    flagged = debits.filter("is_flagged")
    cases = skew.top_n_per_group(
        flagged, ["account_id"], [F.desc("debit"), "entry_id"], per_account, "case_rank"
    )
    category_stats = compute_category_debit_stats(categorized).select(
        "account_id",
        F.col("category").alias("category_upper"),
        F.col("mean_debit").alias("category_mean"),
        F.col("median_debit").alias("category_median"),
    )
    rates = compute_monthly_flag_rate(debits).select(
        *ACCOUNT_MONTH_KEY, F.col("rate_pct").alias("month_rate")
    )
    context_cols = (
        "category_mean",
        "category_median",
        "similar_count",
        "month_rate",
        "flagged_mean",
    )
    verdict_cols = _verdict_columns()
    return (
        cases.withColumn("category_upper", F.upper("category"))
        .join(category_stats, ["account_id", "category_upper"], "left")
        .join(
            compute_category_totals(flagged).withColumnRenamed(
                "mean_debit", "flagged_mean"
            ),
            list(_ACCOUNT_CATEGORY_KEY),
        )
        .join(rates, list(ACCOUNT_MONTH_KEY))
        .join(count_similar_debits(cases, categorized), ["account_id", "debit"])
        .withColumns(verdict_cols)
        .select(
            "entry_id",
            "account_id",
            "case_rank",
            "date_operation",
            "category",
            "debit",
            *context_cols,
            *verdict_cols,
        )
    )


def investigation_report(verdicts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Count the flagged, investigated and escalated debits per account, and add a summary line."""
    outcomes = verdicts.groupBy("account_id").agg(
        F.count("*").alias("investigated"),
        F.count_if(F.col("suspicion") == "HIGH").alias("high_count"),
        F.count_if(F.col("action").isin("REVIEW", "FLAG_FOR_AUDIT")).alias(
            "review_count"
        ),
    )
    summary = F.format_string(
        "Looked into %d of %d flagged debits: %d highly suspicious, %d to review or audit.",
        "investigated",
        "total_flagged",
        "high_count",
        "review_count",
    )
    totals = flagged.groupBy("account_id").agg(F.count("*").alias("total_flagged"))
    return totals.join(outcomes, "account_id").withColumn("summary", summary)
