"""General-purpose column expression helpers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array of any length, including empty, that is sent to Spark as a single JSON literal."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even inside higher-order array functions."""
    return F.transform(F.array(value), func)[0]


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to ``[low, high]``."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def safe_divide(
    numerator: ColumnLike, denominator: ColumnLike, default: float = 0.0
) -> Column:
    """Return the quotient, or ``default`` if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def one_if_zero(value: ColumnLike) -> Column:
    """Replace zero with one so that the value is safe to use as a divisor."""
    value = as_column(value)
    return F.when(value == 0, 1.0).otherwise(value)


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, falling back to ``default``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def seeded_hash(seed: int, *key_cols: ColumnLike) -> Column:
    """Hash the seed and key columns to a uniform 64-bit integer that is stable across retries and reruns."""
    return F.xxhash64(F.lit(seed), *key_cols)


def seeded_uniform(seed: int, *key_cols: ColumnLike) -> Column:
    """Map ``seeded_hash`` to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(seeded_hash(seed, *key_cols), 12) + 0.5) / float(
        1 << 52
    )
