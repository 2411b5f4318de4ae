"""Deterministic statistical expressions with bit-identical results across runs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnLike, clip, case_when, seeded_uniform
from tallyweir.functions.money import to_cents


def stddev_euros(euros: ColumnLike) -> Column:
    """Aggregate: return the sample standard deviation of amounts; null for one row, exactly 0 for equal amounts.

    Squares are summed as integers and centred on the integer part of the mean before casting to
    double, which avoids catastrophic cancellation and makes the result independent of row order.
    """
    cents = to_cents(euros).cast("decimal(18,0)")
    count = F.nullif(F.count(cents), F.lit(0))
    total = F.sum(cents)
    sum_squares = F.sum(cents * cents)
    int_mean = F.call_function("div", total, count).cast("decimal(18,0)")
    remainder = total - int_mean * count
    sum_sq_deviations = (sum_squares - int_mean * (total + remainder)).cast(
        "double"
    ) - F.pow(remainder, 2) / count
    return F.sqrt(F.try_divide(sum_sq_deviations, count - 1)) / 100


def stddev_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the sample standard deviation of up to three integers (trailing ones may be null); 0 for one value.

    Uses pairwise differences so that rounding error cannot shift a result that lies exactly on a threshold.
    """
    first_sq_diff = F.pow(first - second, 2)
    variance_of_three = (
        first_sq_diff + F.pow(second - third, 2) + F.pow(first - third, 2)
    ) / 6
    return F.sqrt(F.coalesce(variance_of_three, first_sq_diff / 2, F.lit(0.0)))


def kolmogorov_tail(statistic: Column) -> Column:
    """Evaluate the survival function of the limiting Kolmogorov distribution at ``statistic``.

    Uses one series expansion below 1 and another from 1 up; each reaches double precision within five terms.
    """
    squared = statistic * statistic
    terms = range(1, 6)
    theta = sum(
        F.exp(F.try_divide(F.lit(-(((2 * k - 1) * math.pi) ** 2) / 8), squared))
        for k in terms
    )
    small_x_tail = 1 - F.try_divide(math.sqrt(2 * math.pi) * theta, statistic)
    large_x_tail = sum(2 * (-1) ** (k - 1) * F.exp(-2 * k * k * squared) for k in terms)
    return clip(
        case_when([(statistic <= 0, 1.0), (statistic < 1, small_x_tail)], large_x_tail),
        0.0,
        1.0,
    )


def standard_normal(seed: int, *key_cols: ColumnLike) -> Column:
    """Return a standard normal sample determined by the seed and key columns (Box-Muller transform)."""
    radius = F.sqrt(-2 * F.log(seeded_uniform(seed, *key_cols, F.lit("radius"))))
    return radius * F.cos(2 * math.pi * seeded_uniform(seed, *key_cols, F.lit("angle")))
