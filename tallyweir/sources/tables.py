"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.sources import files

SCHEMAS = {
    "statement_lines": (
        "account_id bigint, source_file string, product string, page_no int, line_no int, "
        "line_text string, received_at timestamp"
    ),
    "statement_grids": (
        "account_id bigint, source_file string, page_no int, row_no int, cells array<string>, "
        "received_at timestamp"
    ),
    "bank_transactions": (
        "entry_id bigint, account_id bigint, date_compta date, date_operation date, date_valeur date, "
        "description string, debit double, credit double, amount double, tx_type string, "
        "source_file string, loaded_at timestamp"
    ),
    "savings_movements": (
        "movement_id bigint, account_id bigint, movement_date date, description string, "
        "short_label string, amount double, tx_type string"
    ),
    "keyword_rules": "rule_no bigint, rule_set string, outcome string, match_expr string",
    "anomaly_labels": "label_no bigint, account_id bigint, tx_id string, is_anomaly string, your_note string",
    "category_corrections": "correction_no bigint, account_id bigint, tx_id string, correct_category string",
    "manual_labels": "sheet_row bigint, account_id bigint, description string, category string",
    "loan_requests": (
        "request_id bigint, account_id bigint, net_salary double, other_income double, current_rent double, "
        "fixed_charges double, existing_loans double, property_price double, deposit double, "
        "term_years int, annual_rate_pct double, insurance_rate_pct double"
    ),
    "advisor_messages": (
        "message_id bigint, chat_id bigint, account_id bigint, speaker string, message_body string, "
        "monthly_cost double, tools_used array<string>, "
        "tool_figures array<struct<figure_name: string, figure_value: double>>, sent_at timestamp"
    ),
    "loan_reports": (
        "report_id bigint, account_id bigint, given_figures struct<dscr: double, savings_rate: double, "
        "avg_3m_income: double, avg_3m_spend: double, expense_volatility: double, credit_score: double>, "
        "report_text string"
    ),
    "verdict_replies": (
        "reply_id bigint, account_id bigint, tx_id string, amount_eur double, reply_text string"
    ),
    "sentence_model": "file_no bigint, file_name string, file_bytes binary",
    "embeddings": "vec_id bigint, embedding array<float>",
}

_MIN_BYTES_PER_CORE = 16 << 20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` when per-row processing is expensive: a table too small to give every core an
    input split is repartitioned by its first column. Large tables are never repartitioned.
    """
    path = get_table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        spread
        and files.get_size_in_bytes(spark, path) < num_cores * _MIN_BYTES_PER_CORE
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, so that missing columns can be detected."""
    return spark.read.parquet(get_table_path(data_dir, name))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow so that reading it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
