"""Equal-width histograms over each group's value range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.skew import skew_join


def compute_equal_width_bins(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: Column, units: int
) -> DataFrame:
    """Return one row per group and non-empty bin.

    Each row has a 1-based ``bin_no``, the bin edges, ``count``, and the group's ``lowest`` and ``highest`` values.
    ``value_col`` holds integers scaled by ``units`` (e.g. 100 for cents), so binning is exact and a value on an
    edge falls in the upper bin. ``num_bins`` may depend on the keys.
    """
    ranges = df.groupBy(*keys).agg(
        F.min(value_col).alias("low"),
        (F.max(value_col) - F.min(value_col)).alias("span"),
    )
    low = F.col("low")
    span = F.col("span")
    bin_no = F.col("bin_no")
    bin_index = F.call_function(
        "div", num_bins * (F.col(value_col) - low), F.greatest(span, F.lit(1))
    )
    return (
        skew_join(df, ranges, keys)
        .groupBy(
            *keys,
            low,
            span,
            F.least(bin_index + 1, num_bins).cast("int").alias("bin_no"),
        )
        .count()
        .select(
            *keys,
            bin_no,
            ((low * num_bins + (bin_no - 1) * span) / (units * num_bins)).alias(
                "bin_low"
            ),
            ((low * num_bins + bin_no * span) / (units * num_bins)).alias("bin_high"),
            "count",
            (low / units).alias("lowest"),
            ((low + span) / units).alias("highest"),
        )
    )
