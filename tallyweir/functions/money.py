"""Exact money arithmetic.

Tables store euros as doubles. Sums are computed in integer cents, so they do not depend on row order,
partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnLike, as_column
from tallyweir.functions.text import trim

WIDE_INTEGER = "decimal(38,0)"


def to_cents(euros: ColumnLike) -> Column:
    """Convert euros to integer cents; non-finite values and 64-bit overflows become null."""
    return F.rint(as_column(euros) * 100).try_cast("long")


def sum_cents(euros: ColumnLike, where: Column | None = None) -> Column:
    """Aggregate: return the sum in cents of the rows matching ``where``, or zero if there are none."""
    cents = to_cents(euros) if where is None else F.when(where, to_cents(euros))
    return F.coalesce(F.sum(cents), F.lit(0))


def sum_euros(euros: ColumnLike, where: Column | None = None) -> Column:
    """Aggregate: return ``sum_cents`` converted to euros."""
    return sum_cents(euros, where) / 100


def mean_euros(euros: ColumnLike) -> Column:
    """Aggregate: return the unrounded mean of the non-null amounts, or null if there are none."""
    return F.try_divide(F.sum(to_cents(euros)), F.count(euros) * 100)


def divide_half_up(numerator: Column, denominator: Column, places: int = 0) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero in integer arithmetic."""
    scale = 10**places
    divisor = denominator.cast(WIDE_INTEGER)
    adjusted_numerator = F.abs(numerator).cast(WIDE_INTEGER) * (2 * scale) + divisor
    scaled_quotient = F.call_function(
        "div", adjusted_numerator, F.nullif(divisor * 2, F.lit(0))
    )
    return F.when(numerator < 0, -scaled_quotient).otherwise(scaled_quotient) / scale


def whole_euros(euros: ColumnLike) -> Column:
    """Format an amount like ``EUR1250``: rounded half to even, with no thousands separator or negative zero."""
    return F.concat(F.lit("EUR"), F.rint(euros).try_cast(WIDE_INTEGER).cast("string"))


def parse_amount(text: ColumnLike) -> Column:
    """Parse a French-formatted amount such as ``1 600,00 €`` or ``-9,90``; invalid input returns null."""
    normalized = trim(F.translate(text, ",€ ", "."))
    return F.when(
        normalized.rlike(r"^-?(?:\d+\.?\d*|\.\d+)\z"), normalized.try_cast("double")
    )


def parse_savings_amount(text: ColumnLike) -> Column:
    """Parse a savings amount, allowing whitespace after the minus sign: ``- 700,00``."""
    magnitude = parse_amount(F.translate(text, "-", ""))
    return F.when(trim(text).startswith("-"), 0.0 - magnitude).otherwise(magnitude)
