"""Helpers for identifying rows and passing a caller's columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnLike, as_column
from tallyweir.operators.skew import top_n_per_group

PACKED_COLUMN = "packed"


def sanitize_text(text_col: ColumnLike) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def row_locator(key_col: ColumnLike, text_col: ColumnLike) -> Column:
    """Build a non-null row lookup key that sorts by ``doc_id`` with nulls last and differs for different texts."""
    key_col = as_column(key_col)
    return F.struct(
        key_col.isNull().alias("no_id"),
        key_col.alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all columns in one struct so that ``working_cols`` can be added alongside without name collisions."""
    return df.select(
        F.struct("*").alias(PACKED_COLUMN),
        *[column.alias(name) for name, column in working_cols.items()],
    )


def unpack_columns(
    packed_df: DataFrame, new_cols: Mapping[str, ColumnLike] | None = None
) -> DataFrame:
    """Restore the packed columns and append ``new_cols``, which replace any packed columns of the same name."""
    new_cols = new_cols or {}
    replaced_names = {name.lower() for name in new_cols}
    retained_names = [
        name
        for name in packed_df.schema[PACKED_COLUMN].dataType.names
        if name.lower() not in replaced_names
    ]
    return packed_df.select(
        *[F.col(PACKED_COLUMN)[name].alias(name) for name in retained_names],
        *[as_column(column).alias(name) for name, column in new_cols.items()],
    )


def content_hash(packed_df: DataFrame) -> Column:
    """Hash all packed columns for use as a deterministic tie-breaker."""
    fields = [
        (F.col(PACKED_COLUMN)[field.name], field.dataType.simpleString())
        for field in packed_df.schema[PACKED_COLUMN].dataType
    ]
    unhashable_types = ("map<", "variant")
    return F.xxhash64(
        *[
            F.to_json(column) if any(map(type_name.count, unhashable_types)) else column
            for column, type_name in fields
        ]
    )


def select_by_locators(
    docs: DataFrame, locators_df: DataFrame, key_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs`` for each given ``locator``. Duplicate rows are dropped before the only shuffle."""
    # Cast the locator to a string so the join can reuse the ranking's partitioning; a struct join key prevents that.
    packed_df = pack_columns(
        docs, locator=row_locator(key_col, text_col).cast("string")
    )
    deduplicated_df = top_n_per_group(
        packed_df, ["locator"], [content_hash(packed_df)], 1
    )
    return unpack_columns(
        deduplicated_df.join(
            locators_df.select(F.col("locator").cast("string")), "locator", "left_semi"
        )
    )
