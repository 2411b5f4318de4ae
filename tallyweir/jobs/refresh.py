"""Monthly refresh job: upsert new statements into the ledger, then update categories and credit profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import case_when
from tallyweir.functions.rules import RuleBook
from tallyweir.jobs import intake
from tallyweir.jobs.credit_models import MONTHLY_CREDIT
from tallyweir.jobs.intake import MERGED_LEDGER_TABLE
from tallyweir.operators import categories, credit, ledger
from tallyweir.operators.ledger import ACCOUNT_MONTH_KEY
from tallyweir.operators.skew import skew_join, with_bloom_filter_flag
from tallyweir.operators.statements import FILE_KEY, statement_period
from tallyweir.operators.validation import DateRange
from tallyweir.sources.scratch import frees_scratch, materialize_lookup
from tallyweir.sources.warehouse import Warehouse, get_partition_values

CATEGORIZED_LEDGER_TABLE = "ledger_categorized"
PROFILE_CHANGES_TABLE = "credit_profile_changes"
REPORTED_COLUMNS = ("income", "spend", "credit_score", "credit_label")


def diff_profiles(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the old and new values and the change type (``outcome``) for each account month in either profile."""
    old_df, new_df = (
        profile_df.select(*ACCOUNT_MONTH_KEY, F.struct(*REPORTED_COLUMNS).alias(side))
        for profile_df, side in ((before_df, "old"), (after_df, "new"))
    )
    old, new = F.col("old"), F.col("new")
    outcome = case_when(
        [(old.isNull(), "added"), (new.isNull(), "removed"), (old != new, "changed")],
        "unchanged",
    )
    return old_df.join(new_df, list(ACCOUNT_MONTH_KEY), "full").select(
        *ACCOUNT_MONTH_KEY,
        outcome.alias("outcome"),
        *[old[name].alias(f"{name}_before") for name in REPORTED_COLUMNS],
        "new.*",
    )


@frees_scratch
def refresh_profiles(
    starting_ledger: DataFrame,
    lines: DataFrame,
    grids: DataFrame,
    rules: RuleBook,
    corrections: DataFrame,
    savings_months: DataFrame,
    warehouse: Warehouse,
    dates: DateRange | None = None,
) -> DataFrame:
    """Upsert statements into the ledger, incrementally update the derived tables, and write a change report.

    Missing tables are bootstrapped from ``starting_ledger``. Only the ingested files are recategorized, and only
    their accounts are rescored. The scope of the update depends on the input statements alone, not on the progress
    of a previous attempt, so an interrupted refresh is safe to rerun.
    """

    def clean_and_categorize(df: DataFrame) -> DataFrame:
        cleaned_df = ledger.clean_ledger(df, dates, carried=("source_file", "period"))
        return categories.categorize_partitioned(
            cleaned_df, rules, corrections, "period"
        )

    ledger_df = intake.get_or_create_ledger(starting_ledger, warehouse)
    if not (
        warehouse.exists(CATEGORIZED_LEDGER_TABLE) and warehouse.exists(MONTHLY_CREDIT)
    ):
        initial_df = warehouse.write(
            CATEGORIZED_LEDGER_TABLE,
            clean_and_categorize(ledger_df),
            partition="period",
            rebalance=False,
        )
        warehouse.write(
            MONTHLY_CREDIT, credit.build_full_profile(initial_df, savings_months)
        )
    before_df = warehouse.read(MONTHLY_CREDIT)

    ingested_df = intake.upsert_statements(
        lines, grids, rules, warehouse, dates
    ).withColumn("period", statement_period())
    partitions_df = warehouse.read(MERGED_LEDGER_TABLE).filter(
        F.col("period").isin(get_partition_values(ingested_df, "period"))
    )
    candidates_df = with_bloom_filter_flag(
        partitions_df, ingested_df, FILE_KEY, "candidate"
    ).filter("candidate")
    recategorized_df = clean_and_categorize(
        skew_join(candidates_df, ingested_df, FILE_KEY, "left_semi")
    )
    warehouse.upsert(
        CATEGORIZED_LEDGER_TABLE,
        recategorized_df,
        FILE_KEY,
        "period",
        replaced=ingested_df,
    )

    accounts_df = materialize_lookup(
        ingested_df.select("account_id").distinct(), "accounts"
    )
    history_df = skew_join(
        warehouse.read(CATEGORIZED_LEDGER_TABLE),
        accounts_df,
        ["account_id"],
        "left_semi",
    )
    unaffected_df = before_df.join(accounts_df, "account_id", "left_anti")
    after_df = unaffected_df.unionByName(
        credit.build_full_profile(history_df, savings_months)
    )
    # Write the change report before committing the new profiles, so a failure between the two cannot lose it.
    warehouse.write(
        MONTHLY_CREDIT,
        after_df,
        check=lambda df: warehouse.write(
            PROFILE_CHANGES_TABLE, diff_profiles(before_df, df)
        ),
    )
    return warehouse.read(PROFILE_CHANGES_TABLE)
