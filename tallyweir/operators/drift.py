"""Detect distribution drift between a month's transaction amounts and those of the preceding months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import constant_array
from tallyweir.functions.dates import year_month
from tallyweir.functions.money import to_cents
from tallyweir.functions.statistics import kolmogorov_tail
from tallyweir.operators import skew
from tallyweir.sources.scratch import materialize

MEASURES = ("amount", "debit", "credit")
BASELINE_MONTHS = 6
SIGNIFICANCE_LEVEL = 0.05
DRIFT_WARNING_SHARE = 0.5
MIN_RELIABLE_ROWS = 5

_SKETCH_POINTS = 400
_SKETCH_ACCURACY = 2_000


def _unpivot_measures(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per transaction and non-null measure, with ``value`` in cents."""
    unpivoted = df.unpivot(list(id_cols), list(MEASURES), "measure", "value")
    return unpivoted.withColumn("value", to_cents("value")).dropna(subset=["value"])


def compute_ks_statistic(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic and each sample's total weight per group.

    ``samples`` must have a ``value`` in cents, an integer ``weight`` and ``is_current``. Groups missing either sample are dropped.
    """
    weights = samples.groupBy(*keys, "value").agg(
        F.sum(F.when(F.col("is_current"), 0).otherwise(F.col("weight"))).alias(
            "in_baseline"
        ),
        F.sum(F.when(F.col("is_current"), F.col("weight")).otherwise(0)).alias(
            "in_current"
        ),
    )
    weight_cols = {"baseline": F.col("in_baseline"), "current": F.col("in_current")}
    cdf_diff = F.abs(
        F.try_divide("baseline", "baseline_total")
        - F.try_divide("current", "current_total")
    )
    return (
        skew.with_running_sums(weights, keys, skew.order_by_cents("value"), weight_cols)
        .groupBy(*keys)
        .agg(
            F.max("baseline_total").alias("n_baseline"),
            F.max("current_total").alias("n_current"),
            F.max(cdf_diff).alias("ks_statistic"),
        )
        .dropna(subset=["ks_statistic"])
    )


def detect_account_drift(
    valid_df: DataFrame, significance: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test each account's latest month for drift against a baseline of up to six preceding non-empty months.

    The ledger is scanned once and aggregated to counts by account, month and value; only these counts are joined.
    """
    transactions = valid_df.select(
        "account_id", F.trunc("date_operation", "month").alias("month"), *MEASURES
    )
    unpivoted = _unpivot_measures(transactions, ["account_id", "month"])
    value_counts = materialize(
        unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("weight")),
        "value-counts",
    )
    amount_counts = value_counts.filter(F.col("measure") == "amount")
    monthly_counts = amount_counts.groupBy("account_id", "month").agg(
        F.sum("weight").alias("count")
    )
    periods = (
        skew.top_n_per_group(
            monthly_counts, ["account_id"], [F.desc("month")], 1 + BASELINE_MONTHS
        )
        .groupBy("account_id")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            (F.max_by("count", "month") < MIN_RELIABLE_ROWS).alias("unreliable"),
        )
    )
    account_cols = ["account_id", "last_month", "unreliable"]
    samples = (
        skew.skew_join(value_counts, periods, ["account_id"])
        .filter(F.col("month") >= F.col("first_month"))
        .withColumn("is_current", F.col("month") == F.col("last_month"))
    )
    effective_size = 1 / (1 / F.col("n_baseline") + 1 / F.col("n_current"))
    drifted = F.col("p_value") < significance
    drifted_share = F.avg(drifted.cast("int")).over(Window.partitionBy("account_id"))
    return (
        compute_ks_statistic(samples, [*account_cols, "measure"])
        .withColumn(
            "p_value", kolmogorov_tail(F.col("ks_statistic") * F.sqrt(effective_size))
        )
        .select(
            "account_id",
            "measure",
            year_month("last_month").alias("current_month"),
            "n_baseline",
            "n_current",
            "ks_statistic",
            "p_value",
            drifted.alias("drifted"),
            (drifted_share >= DRIFT_WARNING_SHARE).alias("drift_warning"),
            "unreliable",
        )
    )


def summarize_account_drift(drift: DataFrame) -> DataFrame:
    """Return one status row per account, with nested per-measure results and the share of measures that drifted."""
    measure_struct = F.struct(
        "measure", "n_baseline", "n_current", "ks_statistic", "p_value", "drifted"
    )
    return drift.groupBy(
        "account_id", "current_month", "drift_warning", "unreliable"
    ).agg(
        F.avg(F.col("drifted").cast("int")).alias("drifted_share"),
        F.sort_array(F.collect_list(measure_struct)).alias("measures"),
    )


def compute_portfolio_drift(valid_df: DataFrame) -> DataFrame:
    """Compute each month's KS statistic across all accounts against the preceding six months.

    A single pass approximates each month and measure with a sketch of 400 evenly spaced quantiles.
    The resulting error is below 0.003 for each CDF, and twice that for the KS statistic.
    """
    transactions = valid_df.withColumn("year_month", year_month("date_operation"))
    probabilities = constant_array(
        ((point + 0.5) / _SKETCH_POINTS for point in range(_SKETCH_POINTS)), "double"
    )
    sketches = (
        _unpivot_measures(transactions, ["year_month"])
        .groupBy("year_month", "measure")
        .agg(
            F.percentile_approx("value", probabilities, _SKETCH_ACCURACY).alias(
                "points"
            ),
            F.count("*").alias("weight"),
        )
    )
    sketches = materialize(sketches, "month-sketches")
    # Every valid row has an amount, so that measure covers all months. The valid date range bounds the window size.
    lookahead_window = (
        Window.partitionBy("measure")
        .orderBy("year_month")
        .rowsBetween(0, BASELINE_MONTHS)
    )
    comparisons = (
        sketches.filter(F.col("measure") == "amount")
        .select(
            "year_month",
            F.collect_list("year_month").over(lookahead_window).alias("tested_months"),
        )
        .select("year_month", F.explode("tested_months").alias("tested_month"))
    )
    samples = sketches.join(comparisons, "year_month").select(
        F.col("tested_month").alias("year_month"),
        "measure",
        (F.col("year_month") == F.col("tested_month")).alias("is_current"),
        "weight",
        F.explode("points").alias("value"),
    )
    # Each sketch point is weighted by its month's full row count, so divide to recover the actual counts.
    row_counts = {
        name: F.call_function("div", F.col(name), F.lit(_SKETCH_POINTS))
        for name in ("n_baseline", "n_current")
    }
    return compute_ks_statistic(samples, ["year_month", "measure"]).withColumns(
        row_counts
    )
