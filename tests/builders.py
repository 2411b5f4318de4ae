"""Test data builders for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweir.sources.tables import SCHEMAS, create_small_df

ARRIVAL_TIME = datetime(2026, 2, 10, tzinfo=timezone.utc)


def make_ledger_entry(
    entry_id: int,
    iso_date: str | None,
    description: str | None,
    amount: float,
    /,
    **overrides,
) -> dict:
    """Build a ledger row for account 1: a credit if the amount is positive, otherwise a debit."""
    return {
        "entry_id": entry_id,
        "account_id": 1,
        "date_operation": iso_date and date.fromisoformat(iso_date),
        "description": description,
        "debit": None if amount > 0 else abs(amount),
        "credit": amount if amount > 0 else None,
        "amount": amount,
        "tx_type": "CREDIT" if amount > 0 else "DEBIT",
        "source_file": "releve_20250131-1.pdf",
        "loaded_at": ARRIVAL_TIME,
    } | overrides


def make_text_page(
    source_file: str,
    page_no: int,
    lines: Sequence[str | None],
    product: str = "checking",
) -> list[dict]:
    """Build the ``statement_lines`` rows for one statement page of account 1."""
    base_row = {
        "account_id": 1,
        "source_file": source_file,
        "product": product,
        "page_no": page_no,
    }
    return [
        base_row | {"line_no": n, "line_text": text, "received_at": ARRIVAL_TIME}
        for n, text in enumerate(lines, 1)
    ]


def make_grid_page(
    source_file: str, page_no: int, rows: Sequence[Sequence[str | None] | None]
) -> list[dict]:
    """Build the ``statement_grids`` rows for one statement page of account 1."""
    base_row = {
        "account_id": 1,
        "source_file": source_file,
        "page_no": page_no,
        "received_at": ARRIVAL_TIME,
    }
    return [
        base_row | {"row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, 1)
    ]


def make_message(message_id: int, speaker: str, body: str | None, **overrides) -> dict:
    """Build a chat message row for account 1."""
    base_row = {"chat_id": -1, "account_id": 1, "sent_at": ARRIVAL_TIME}
    return (
        base_row
        | {"message_id": message_id, "speaker": speaker, "message_body": body}
        | overrides
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Omitted fields are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_small_df(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )
