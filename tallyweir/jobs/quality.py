"""Quality checks for stored data and model-generated reports. Results are written to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.jobs.stages import RUN_STATUS
from tallyweir.operators import drift, guardrails, ledger, validation
from tallyweir.sources.warehouse import Warehouse


def validate(df: DataFrame, warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Write all failing values and a per-account report; if ``strict``, then raise on any validation failure."""
    validation.require_columns(df)
    written_tables = warehouse.write_all(
        {
            "validation_report": validation.build_failure_report(df),
            "validation_failures": validation.get_failing_values(df),
        }
    )
    if strict:
        validation.raise_on_failures(
            written_tables["validation_report"], "ledger validation"
        )
    return written_tables["validation_report"]


def fingerprint_loads(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write a fingerprint for each statement load and one for the entire ledger."""
    ledger_fingerprint_df = df.agg(
        F.count("*").alias("row_count"),
        ledger.fingerprint(ledger.TRANSACTION_COLUMNS).alias("fingerprint"),
    )
    written_tables = warehouse.write_all(
        {
            "load_fingerprints": ledger.compute_load_fingerprints(df),
            "ledger_fingerprint": ledger_fingerprint_df,
        }
    )
    return written_tables["load_fingerprints"]


def check_drift(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write drift test results and a per-account JSON status, and add the totals to the run status."""
    drift_tests_df = warehouse.write(
        "drift_tests", drift.detect_account_drift(validation.filter_valid_rows(df))
    )
    status_df = warehouse.write(
        "drift_status",
        drift.summarize_account_drift(drift_tests_df),
        file_format="json",
    )
    totals_df = status_df.agg(
        F.count("*").alias("accounts"), F.count_if("drift_warning").alias("warnings")
    )
    warehouse.update_document(RUN_STATUS, {"drift": totals_df.collect()[0].asDict()})
    return drift_tests_df


def audit_reports(reports_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write all loan reports, including failing ones, with their audit findings, warning lines and sections."""
    written_tables = warehouse.write_all(
        {
            "audited_reports": guardrails.audit_reports(reports_df),
            "report_sections": guardrails.split_report_sections(reports_df),
        }
    )
    return written_tables["audited_reports"].drop("audited_text")
