"""Count an account's debits within a tolerance of a given amount, and find the earliest ones.

A range join between debits and their matches would be quadratic for a large account. Instead, amounts
are pre-aggregated into hierarchical buckets of 1, 8, 64, ... cents. Any range is the union of a few dozen
buckets, so its count is the sum of their counts and its earliest rows are among their earliest rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.money import to_cents
from tallyweir.operators import skew
from tallyweir.operators.ledger import is_debit

TOLERANCE_PCT = 15

_BITS_PER_LEVEL = 3
_FAN_OUT = 1 << _BITS_PER_LEVEL
_BUCKET_KEY = ("account_id", "shift", "cell")
_RANGE_KEY = ("account_id", "debit")


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _level_shifts_up_to(width: Column) -> Column:
    """Return the bit shifts 0, 3, 6, ... of all levels whose buckets are at most ``width`` cents wide."""
    return F.sequence(F.lit(0), F.length(F.bin(width)) - 1, F.lit(_BITS_PER_LEVEL))


def _contained_bucket_bounds(
    low: Column, end: Column, shift: Column
) -> tuple[Column, Column]:
    """Return the half-open index range of a level's buckets that are fully contained in ``[low, end)``."""
    return _shift_right(low - 1, shift) + 1, _shift_right(end, shift)


def _half_open_range(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def _explode_debit_buckets(transactions: DataFrame, tolerance_pct: int) -> DataFrame:
    """Explode each debit into one row per level, up to the widest bucket that a range containing it could use."""
    if not 0 <= tolerance_pct < 100:
        raise ValueError("the tolerance must be a whole percentage from 0 to 99")
    cents = to_cents("debit")
    max_range_width = (
        F.call_function("div", cents * 2 * tolerance_pct, F.lit(100 - tolerance_pct))
        + 1
    )
    return (
        transactions.filter(is_debit())
        .select("account_id", "entry_id", "date_operation", "debit")
        .withColumn("shift", F.explode(_level_shifts_up_to(max_range_width)))
        .withColumn("cell", _shift_right(cents, F.col("shift")))
    )


def _explode_range_buckets(probes: DataFrame, tolerance_pct: int) -> DataFrame:
    """Explode each distinct amount into the buckets contained in its tolerance range whose parent bucket is not.

    The merge hint prevents a broadcast: Spark would estimate the result's size from ``probes``, which
    has dozens of times fewer rows.
    """
    cents = to_cents("debit")
    low = F.col("low")
    end = F.col("end")
    shift = F.col("shift")
    start, stop = _contained_bucket_bounds(low, end, shift)
    parent_start, parent_stop = _contained_bucket_bounds(
        low, end, shift + _BITS_PER_LEVEL
    )
    edge_buckets = F.concat(
        _half_open_range(start, parent_start * _FAN_OUT),
        _half_open_range(parent_stop * _FAN_OUT, stop),
    )
    buckets = F.when(parent_start < parent_stop, edge_buckets).otherwise(
        _half_open_range(start, stop)
    )
    bounds = {
        "low": F.call_function("div", cents * (100 - tolerance_pct) + 99, F.lit(100)),
        "end": F.call_function("div", cents * (100 + tolerance_pct), F.lit(100)) + 1,
    }
    return (
        probes.select(*_RANGE_KEY)
        .distinct()
        .withColumns(bounds)
        .withColumn("shift", F.explode(_level_shifts_up_to(end - low)))
        .select(*_RANGE_KEY, "shift", F.explode(buckets).alias("cell"))
        .hint("merge")
    )


def count_similar_debits(
    probes: DataFrame, transactions: DataFrame, tolerance_pct: int = TOLERANCE_PCT
) -> DataFrame:
    """Count the debits within the tolerance of each ``account_id`` and ``debit`` in ``probes`` that has a match."""
    bucket_counts = (
        _explode_debit_buckets(transactions, tolerance_pct)
        .groupBy(*_BUCKET_KEY)
        .count()
    )
    matched = skew.skew_join(
        _explode_range_buckets(probes, tolerance_pct),
        bucket_counts,
        _BUCKET_KEY,
        "inner",
    )
    return matched.groupBy(*_RANGE_KEY).agg(F.sum("count").alias("similar_count"))


def find_similar_debits(
    probes: DataFrame,
    transactions: DataFrame,
    tolerance_pct: int = TOLERANCE_PCT,
    shown: int = 5,
) -> DataFrame:
    """Return the ``shown`` earliest matches for each probe, with its total match count.

    ``probes`` must have ``entry_id``, ``account_id`` and ``debit``. Both inputs should be materialized.
    """
    order = ["match_date", "match_entry_id"]
    match_columns = {
        "entry_id": "match_entry_id",
        "date_operation": "match_date",
        "debit": "match_debit",
    }
    matches = _explode_debit_buckets(transactions, tolerance_pct).withColumnsRenamed(
        match_columns
    )
    first_per_bucket = skew.top_n_per_group(matches, _BUCKET_KEY, order, shown)
    candidates = skew.skew_join(
        _explode_range_buckets(probes, tolerance_pct),
        first_per_bucket,
        _BUCKET_KEY,
        "inner",
    )
    first_matches = skew.top_n_per_group(
        candidates, _RANGE_KEY, order, shown, "match_rank"
    )
    with_counts = first_matches.join(
        count_similar_debits(probes, transactions, tolerance_pct), list(_RANGE_KEY)
    )
    return skew.skew_join(
        probes.select("entry_id", *_RANGE_KEY), with_counts, _RANGE_KEY, "inner"
    ).select(
        "entry_id", "match_rank", *_RANGE_KEY, "similar_count", *match_columns.values()
    )
