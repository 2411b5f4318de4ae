"""Schema validation for the ledger and its derived tables. All failures are reported together."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.errors import SchemaError
from tallyweir.functions.columns import matching_condition_names
from tallyweir.functions.text import is_not_blank

# Spark config keys for the first and last valid operation date, with their defaults.
DATE_SETTINGS = {
    "spark.tallyweir.firstValidDate": "2020-01-01",
    "spark.tallyweir.lastValidDate": "2028-01-01",
}
RAW_TYPES = ("DEBIT", "CREDIT", "BOTH", "UNKNOWN")
CLEAN_TYPES = ("DEBIT", "CREDIT")
MIN_ROWS = 10
REQUIRED_COLUMNS = (
    "entry_id",
    "account_id",
    "date_operation",
    "description",
    "amount",
    "tx_type",
)


class DateRange(NamedTuple):
    """Inclusive range of valid operation dates."""

    first: date
    last: date

    @classmethod
    def of(cls, spark: SparkSession) -> DateRange:
        """Read the range from the session config. This is the default for jobs not given an explicit range."""
        return cls(
            *(
                date.fromisoformat(spark.conf.get(key, default))
                for key, default in DATE_SETTINGS.items()
            )
        )


class RowRule(NamedTuple):
    """A row-level validation rule: its name, the column it checks, and the condition a valid row satisfies."""

    name: str
    column: str
    passes: Column


def row_rules(date_range: DateRange | None = None) -> list[RowRule]:
    """Return the four row-level validation rules for the ledger, sorted by name."""
    in_range = F.col("date_operation").between(
        *(date_range or DateRange.of(SparkSession.active()))
    )
    return [
        RowRule("amount_finite", "amount", F.abs("amount") < math.inf),
        RowRule("date_in_range", "date_operation", in_range),
        RowRule("description_filled", "description", is_not_blank("description")),
        RowRule("type_known", "tx_type", F.col("tx_type").isin(*RAW_TYPES)),
    ]


def _violates_rule(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def filter_valid_rows(
    ledger: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return the rows that pass every rule. The date and type predicates are pushed down to the file scan."""
    return ledger.filter(reduce(and_, (rule.passes for rule in row_rules(date_range))))


def broken_rules(date_range: DateRange | None = None) -> Column:
    """Return the names of the rules that a row fails, in alphabetical order."""
    return matching_condition_names(
        {rule.name: _violates_rule(rule.passes) for rule in row_rules(date_range)}
    )


def filter_invalid_rows(
    ledger: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return the rows to quarantine, with their failed rules in the ``broken_rules`` column."""
    return ledger.withColumn("broken_rules", broken_rules(date_range)).filter(
        F.size("broken_rules") > 0
    )


def get_failing_values(ledger: DataFrame) -> DataFrame:
    """Return one row per ledger row and failed rule, with the invalid value cast to a string."""
    rules = row_rules()
    values_by_rule = F.map_from_arrays(
        F.lit([rule.name for rule in rules]),
        F.array(*[F.col(rule.column).cast("string") for rule in rules]),
    )
    failures = ledger.withColumn("rule", F.explode(broken_rules()))
    return failures.select(
        "entry_id", "account_id", "rule", values_by_rule[F.col("rule")].alias("value")
    )


def build_failure_report(ledger: DataFrame) -> DataFrame:
    """Count failures per account and row-level rule, and check that each account has at least ``MIN_ROWS`` rows."""
    rule_results = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.count_if(_violates_rule(rule.passes)).alias("failures"),
            F.min(F.when(_violates_rule(rule.passes), F.col("entry_id"))).alias(
                "first_entry_id"
            ),
        )
        for rule in row_rules()
    ]
    min_rows_result = F.struct(
        F.lit("enough_rows").alias("rule"),
        (F.count("*") < MIN_ROWS).cast("long").alias("failures"),
        F.lit(None).cast("long").alias("first_entry_id"),
    )
    return (
        ledger.groupBy("account_id")
        .agg(
            F.count("*").alias("rows_checked"),
            F.array(*rule_results, min_rows_result).alias("outcomes"),
        )
        .select("account_id", "rows_checked", F.inline("outcomes"))
        .select("account_id", "rule", "rows_checked", "failures", "first_entry_id")
    )


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Raise a ``SchemaError`` listing any required columns missing from ``df``."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(f"required columns are missing: {', '.join(missing)}")


def count_failures(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that fail each rule in a single scan, returning one row per rule."""
    failure_counts = [
        F.count_if(_violates_rule(condition)).alias(name)
        for name, condition in rules.items()
    ]
    totals = df.agg(F.count("*").alias("rows_checked"), *failure_counts)
    return totals.unpivot("rows_checked", list(rules), "rule", "failures").select(
        "rule", "rows_checked", "failures"
    )


def raise_on_failures(report: DataFrame, subject: str) -> None:
    """Raise a single ``SchemaError`` listing every failed rule in the report, if there are any."""
    failed_rules = (
        report.filter(F.col("failures") > 0).groupBy("rule").sum("failures").collect()
    )
    if failed_rules:
        raise SchemaError(
            f"{subject} failed: "
            + ", ".join(f"{rule} ({n})" for rule, n in sorted(failed_rules))
        )


def count_feature_failures(features: DataFrame) -> DataFrame:
    """Count feature rows with nulls, an unknown type, or an out-of-range absolute amount, month or weekday."""
    rules = {
        "no_nulls": reduce(
            and_, (F.col(name).isNotNull() for name in features.columns)
        ),
        "type_known": F.col("tx_type").isin(*CLEAN_TYPES),
        "abs_amount_not_negative": F.col("abs_amount") >= 0,
        "month_in_range": F.col("month").between(1, 12),
        "weekday_in_range": F.col("day_of_week").between(0, 6),
    }
    return count_failures(features, rules)
