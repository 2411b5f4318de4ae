"""Input tables for one bank and the derived views shared across queries."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions.rules import RuleBook
from tallyweir.models.forecasting import ForecastDataset
from tallyweir.operators import (
    categories,
    credit,
    features,
    ledger,
    questions,
    review,
    savings,
    validation,
)
from tallyweir.operators.skew import collect_at_most
from tallyweir.sources import files
from tallyweir.sources.label_sheets import SHEET_NAMES, read_sheet
from tallyweir.sources.scratch import materialize, scratch_scope
from tallyweir.sources.tables import read_table, get_table_path
from tallyweir.sources.warehouse import Warehouse

MAX_RULES = 20_000
WIDE_COLUMNS = ("description", "tx_id")


class Books:
    """Lazily built views of the input tables. Views prefixed with ``stored_`` are materialized once for reuse."""

    def __init__(
        self, spark: SparkSession, data_dir: str, keep: Collection[str] = ()
    ) -> None:
        """Materialized views drop the wide columns ``description`` and ``tx_id`` unless listed in ``keep``."""
        self.spark = spark
        self.data_dir = data_dir
        self._left_out = [name for name in WIDE_COLUMNS if name not in keep]

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read an input table; see ``read_table``. A label sheet may also be a CSV file, or missing."""
        if name in SHEET_NAMES and not files.exists(
            self.spark, get_table_path(self.data_dir, name)
        ):
            return read_sheet(self.spark, self.data_dir, name)
        return read_table(self.spark, self.data_dir, name, spread)

    @cached_property
    def rules(self) -> RuleBook:
        """Keyword rules. These are configuration data, so they are small enough to collect to the driver."""
        return RuleBook(
            collect_at_most(self.table("keyword_rules"), MAX_RULES, "keyword rules")
        )

    @cached_property
    def valid(self) -> DataFrame:
        """Raw ledger rows that pass schema validation."""
        return validation.filter_valid_rows(self.table("bank_transactions"))

    @cached_property
    def cleaned(self) -> DataFrame:
        """The ledger filtered to actual transactions, with signs and text normalized."""
        return ledger.clean_ledger(self.table("bank_transactions", spread=True))

    @cached_property
    def cleaned_amounts(self) -> DataFrame:
        """``cleaned`` without the wide text columns, so queries can aggregate directly from the scan."""
        return ledger.clean_ledger(self.table("bank_transactions")).drop(*WIDE_COLUMNS)

    @cached_property
    def categorized(self) -> DataFrame:
        """Cleaned transactions with their categories."""
        return self._categorize(self.cleaned)

    @cached_property
    def stored_categorized(self) -> DataFrame:
        """Materialized ``categorized``, so the rules are evaluated only once."""
        return materialize(self.categorized.drop(*self._left_out), "categorized")

    @cached_property
    def flagged(self) -> DataFrame:
        """Debits listed in ``anomaly_labels``, categorized after filtering so the rules run on few rows."""
        return self._categorize(
            review.get_flagged_debits(self.cleaned, self.table("anomaly_labels"))
        )

    @cached_property
    def savings_months(self) -> DataFrame:
        """Monthly cash flows per savings account."""
        return savings.aggregate_monthly_flows(self.table("savings_movements"))

    @cached_property
    def rolling_cash_flow(self) -> DataFrame:
        """The cash flow metrics in ``profile`` that do not depend on categories."""
        return credit.with_rolling_measures(
            credit.compute_cash_flow(self.cleaned_amounts, self.savings_months)
        )

    @cached_property
    def profile(self) -> DataFrame:
        """All credit metrics, the score and the label per account and month."""
        return credit.build_full_profile(self.categorized, self.savings_months)

    @cached_property
    def stored_profile(self) -> DataFrame:
        """Materialized credit profile, for queries that also read ``stored_categorized``."""
        return materialize(
            credit.build_full_profile(self.stored_categorized, self.savings_months),
            "profile",
        )

    @cached_property
    def forecast_examples(self) -> ForecastDataset:
        """All candidate features for the spend forecast, per account and month."""
        return ForecastDataset.build(self.stored_profile, self.stored_categorized)

    @cached_property
    def features(self) -> DataFrame:
        """Categorized transactions with the features for the category models."""
        transactions = self.stored_categorized
        return features.build_transaction_features(
            transactions, ledger.compute_monthly_aggregates(transactions)
        )

    @cached_property
    def stored_features(self) -> DataFrame:
        """Materialized ``features``, for the training jobs."""
        return materialize(self.features, "features")

    @cached_property
    def debit_features(self) -> DataFrame:
        """Debits with the features for the anomaly detectors."""
        return features.debit_features(self.stored_categorized)

    @cached_property
    def stored_debit_features(self) -> DataFrame:
        """Materialized ``debit_features``, for the anomaly detectors."""
        return materialize(self.debit_features, "debit-features")

    @cached_property
    def questions(self) -> DataFrame:
        """Deduplicated customer questions."""
        return questions.get_distinct_questions(self.table("advisor_messages"))

    def _categorize(self, transactions: DataFrame) -> DataFrame:
        return categories.categorize(
            transactions, self.rules, self.table("category_corrections")
        )


@contextmanager
def job_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    keep: Collection[str] = (),
) -> Iterator[tuple[Books, Warehouse]]:
    """Yield the views and warehouse for a job that persists its result. Materialized views are deleted on exit."""
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark):
        yield Books(spark, data_dir, keep), warehouse
