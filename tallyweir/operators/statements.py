"""Parse transactions from the text lines and table rows extracted from statement files.

Each task processes a bounded number of pages, so there is no limit on the page count of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import case_when
from tallyweir.functions.dates import parse_day_month
from tallyweir.functions.money import parse_amount, parse_savings_amount
from tallyweir.functions.rules import RuleBook
from tallyweir.functions.text import (
    extract_regex_groups,
    concat_ordered_lines,
    null_to_empty,
    trim,
    unicode_regex,
)
from tallyweir.operators.ledger import TRANSACTION_COLUMNS, is_credit
from tallyweir.operators.skew import skew_join

FILE_KEY = ("account_id", "source_file")
PAGE_KEY = (*FILE_KEY, "page_no")
LINE_KEY = (*PAGE_KEY, "line_no")
POSITION_KEY = (*PAGE_KEY, "position_no", "item_no")

# Bank-specific file name and layout conventions.
TEXT_LAYOUT_MARKER = "DETAIL DES OPERATIONS"
DEFAULT_STATEMENT_YEAR = 2022
CHECKING_FILE_DATE_PATTERN = r"(\d{8})-"
SAVINGS_FILE_YEAR_PATTERN = r"(?<!\d)(20\d\d)\d{4}-"
TEXT_TRANSACTION_PATTERN = (
    r"^(\d\d/\d\d)\s+(.+?)\s+(\d\d/\d\d)\s+(\d\d/\d\d)\s+([+-])?\s*([\d\s]+,\d\d)"
)
TEXT_BLOCK_START_PATTERN = r"(?iu)^(?:\d\d/\d\d\s|SOLDE\s|TOTAL\s|RECAPITULATIF)"
GRID_DATE_PATTERN = r"^\d\d/\d\d\z"
GRID_AMOUNT_PATTERN = r"^[\d\s]+,\d\d\z"
GRID_DESCRIPTION_PATTERN = r"(?iu)^(?!SOLDE\s|TOTAL\s|\d\d/\d\d/\d{4})\S"
SAVINGS_TRANSACTION_WITH_CODE_PATTERN = (
    r"^(\d\d/\d\d)\s+(\S.*?)\s+\d{7}\s+\d\d/\d\d\s+\d\d/\d\d\s+([-\d\s,]+)"
)
SAVINGS_TRANSACTION_PATTERN = (
    r"^(\d\d/\d\d)\s+(\S.*?)\s+\d\d/\d\d\s+\d\d/\d\d\s+([-\d\s,]+)"
)
SAVINGS_YEAR_FIRST_MONTH = 9
SAVINGS_NOTE_MAX_LENGTH = 59
SAVINGS_INTEREST_MARKER = "INTERETS"
SAVINGS_INTEREST_DESCRIPTION = "INTERETS LIVRET A"

_PAGE_CHUNK_BITS = 10


def is_checking() -> Column:
    """Return whether a line comes from a checking statement."""
    return F.col("product") == "checking"


def has_text_layout_marker() -> Column:
    """Return whether a checking line contains the text layout marker. Only page 1 is considered."""
    return (F.col("page_no") == 1) & F.col("line_text").contains(TEXT_LAYOUT_MARKER)


def _closing_date_digits(num_digits: int) -> Column:
    return (
        F.regexp_extract("source_file", CHECKING_FILE_DATE_PATTERN, 1)
        .substr(1, num_digits)
        .try_cast("int")
    )


def statement_year() -> Column:
    """Extract the year from a checking file name, falling back to ``DEFAULT_STATEMENT_YEAR``."""
    return F.coalesce(_closing_date_digits(4), F.lit(DEFAULT_STATEMENT_YEAR))


def statement_period() -> Column:
    """Extract the closing month from a file name as a ``yyyyMM`` integer, or 0 if missing or invalid.

    Tables that are updated per file are partitioned by this value, because incoming files are mostly recent.
    """
    period = _closing_date_digits(6)
    return F.when(
        period.between(2000_01, 2099_12) & (period % 100).between(1, 12), period
    ).otherwise(0)


def classify_file_layouts(lines: DataFrame, grids: DataFrame) -> DataFrame:
    """Return one row per checking file with its size, year and layout. The layout determines the parser."""
    line_positions = lines.filter(is_checking()).select(
        *PAGE_KEY,
        F.col("line_no").alias("place"),
        F.lit(False).alias("in_grid"),
        has_text_layout_marker().alias("marker"),
    )
    grid_positions = grids.select(*PAGE_KEY, "row_no", F.lit(True), F.lit(False))
    in_grid = F.col("in_grid")
    layout_cases = [
        (F.bool_or("marker"), "text"),
        (F.bool_or(in_grid & (F.col("page_no") == 1)), "grid"),
    ]
    return (
        line_positions.union(grid_positions)
        .distinct()
        .groupBy(*FILE_KEY)
        .agg(
            case_when(layout_cases, "none").alias("layout"),
            statement_year().alias("statement_year"),
            F.max("page_no").alias("page_count"),
            F.count_if(~in_grid).alias("line_count"),
            F.count_if(in_grid).alias("grid_row_count"),
        )
    )


def get_text_layout_files(lines: DataFrame) -> DataFrame:
    """Return the files that ``classify_file_layouts`` labels as text, using only their first pages."""
    return (
        lines.filter(is_checking() & has_text_layout_marker())
        .select(*FILE_KEY)
        .distinct()
    )


def get_grid_layout_files(lines: DataFrame, grids: DataFrame) -> DataFrame:
    """Return the files that ``classify_file_layouts`` labels as grid, using only their first pages."""
    files_with_grid = grids.filter(F.col("page_no") == 1).select(*FILE_KEY).distinct()
    return files_with_grid.join(
        get_text_layout_files(lines), list(FILE_KEY), "left_anti"
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        *LINE_KEY, trim(null_to_empty("line_text")).alias("line")
    ).distinct()


def parse_text_pages(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse transactions from complete text-layout pages.

    A dated, balance, total or summary line starts a block that runs to the next such line. If a
    block starts with a transaction, its remaining lines are appended to the description.
    """
    page_window = (
        Window.partitionBy(*PAGE_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts_block = F.col("line").rlike(unicode_regex(TEXT_BLOCK_START_PATTERN))
    is_first_line = F.col("line_no") == F.col("block_no")
    blocks = (
        _deduplicate_lines(lines)
        .withColumn(
            "block_no", F.max(F.when(starts_block, F.col("line_no"))).over(page_window)
        )
        .filter(F.col("block_no").isNotNull() & (F.col("line") != ""))
        .groupBy(*PAGE_KEY, "block_no")
        .agg(
            extract_regex_groups(
                F.max(F.when(is_first_line, F.col("line"))), TEXT_TRANSACTION_PATTERN, 6
            ).alias("fields"),
            concat_ordered_lines(
                "line_no", F.when(~is_first_line, F.col("line")), " "
            ).alias("continuation"),
            statement_year().alias("year"),
        )
    )
    booking_date, label, operation_date, value_date, sign, raw_amount = (
        F.get("fields", index) for index in range(6)
    )
    year = F.col("year")
    transactions = blocks.select(
        *PAGE_KEY,
        F.col("block_no").alias("line_no"),
        parse_day_month(booking_date, year).alias("date_compta"),
        parse_day_month(operation_date, year).alias("date_operation"),
        parse_day_month(value_date, year).alias("date_valeur"),
        F.concat_ws(" ", trim(label), F.nullif("continuation", F.lit(""))).alias(
            "description"
        ),
        sign.alias("sign"),
        parse_amount(raw_amount).alias("money"),
    ).filter(F.col("money").isNotNull())
    return _with_debit_and_credit(transactions, rules).select(
        *LINE_KEY, *TRANSACTION_COLUMNS
    )


def _with_debit_and_credit(transactions: DataFrame, rules: RuleBook) -> DataFrame:
    """Classify each amount as a debit or credit by its sign, or by the description if it has no sign."""
    sign, abs_amount = F.col("sign"), F.col("money")
    is_incoming = (sign == "+") | (
        (sign == "") & rules.select("credit_hint").matches("description")
    )
    return transactions.withColumn(
        "tx_type", case_when([(is_incoming, "CREDIT")], "DEBIT")
    ).withColumns(
        {
            "debit": F.when(~is_credit(), abs_amount),
            "credit": F.when(is_credit(), abs_amount),
            "amount": F.when(is_credit(), abs_amount).otherwise(0.0 - abs_amount),
        }
    )


def parse_text(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse transactions from all checking files with the text layout."""
    # Every parser step groups within a page, so this repartition is the parser's only shuffle.
    transactions = parse_text_pages(
        lines.filter(is_checking()).repartition(*PAGE_KEY), rules
    )
    return skew_join(transactions, get_text_layout_files(lines), FILE_KEY, "left_semi")


def _extract_cell_entries(cell_index: int, pattern: str) -> Column:
    entries = F.transform(
        F.split(null_to_empty(F.get("cells", cell_index)), "\n"), trim
    )
    return F.filter(entries, lambda entry: entry.rlike(unicode_regex(pattern)))


def parse_grid(lines: DataFrame, grids: DataFrame) -> DataFrame:
    """Parse transactions from all checking files with the legacy grid layout.

    A row holds one transaction per booking date, and the entries of its cells are matched by position.
    Description lines are split evenly across the transactions, with any remainder going to the last one.
    """
    rows = (
        grids.filter(F.size("cells") >= 4)
        .select(*PAGE_KEY, "row_no", "cells")
        .distinct()
    )
    items = (
        skew_join(rows, get_grid_layout_files(lines, grids), FILE_KEY, "left_semi")
        .select(
            *PAGE_KEY,
            "row_no",
            statement_year().alias("year"),
            _extract_cell_entries(0, GRID_DATE_PATTERN).alias("bookings"),
            _extract_cell_entries(1, GRID_DESCRIPTION_PATTERN).alias("texts"),
            _extract_cell_entries(2, GRID_DATE_PATTERN).alias("operated"),
            _extract_cell_entries(3, GRID_DATE_PATTERN).alias("valued"),
            _extract_cell_entries(4, GRID_AMOUNT_PATTERN).alias("debits"),
            _extract_cell_entries(5, GRID_AMOUNT_PATTERN).alias("credits"),
        )
        .select("*", F.posexplode("bookings").alias("index", "booked"))
    )
    index, year = F.col("index"), F.col("year")
    lines_per_item = F.greatest(
        F.lit(1), F.floor(F.size("texts") / F.size("bookings"))
    ).cast("int")
    slice_length = F.when(index == F.size("bookings") - 1, F.size("texts")).otherwise(
        lines_per_item
    )
    transactions = items.select(
        *PAGE_KEY,
        "row_no",
        (index + 1).alias("item_no"),
        parse_day_month(F.col("booked"), year).alias("date_compta"),
        parse_day_month(F.coalesce(F.get("operated", index), "booked"), year).alias(
            "date_operation"
        ),
        parse_day_month(F.coalesce(F.get("valued", index), "booked"), year).alias(
            "date_valeur"
        ),
        F.array_join(
            F.slice("texts", index * lines_per_item + 1, slice_length), " | "
        ).alias("description"),
        parse_amount(F.get("debits", index)).alias("debit"),
        parse_amount(F.get("credits", index)).alias("credit"),
    )
    debit = F.coalesce("debit", F.lit(0.0))
    credit = F.coalesce("credit", F.lit(0.0))
    tx_type_cases = [
        ((debit > 0) & (credit > 0), "BOTH"),
        (credit > 0, "CREDIT"),
        (debit > 0, "DEBIT"),
    ]
    return transactions.withColumns(
        {
            "amount": F.round(credit - debit, 2),
            "tx_type": case_when(tx_type_cases, "UNKNOWN"),
        }
    )


def parse_checking(lines: DataFrame, grids: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse and union the transactions of both layouts, keyed by their position in the file."""
    text_transactions = parse_text(lines, rules).withColumnRenamed(
        "line_no", "position_no"
    )
    grid_transactions = parse_grid(lines, grids).withColumnRenamed(
        "row_no", "position_no"
    )
    return grid_transactions.unionByName(
        text_transactions.withColumn("item_no", F.lit(1))
    )


def _with_next_line(lines: DataFrame) -> DataFrame:
    """Add a ``next_line`` column with the following line in the file, including across page breaks.

    Files are partitioned into chunks of 1,024 pages. The last line of a chunk gets the first line of the next.
    """
    chunk_key = [*FILE_KEY, "sheaf"]
    chunked_lines = lines.withColumn("sheaf", F.shiftright("page_no", _PAGE_CHUNK_BITS))
    file_window = Window.partitionBy(*FILE_KEY).orderBy("sheaf")
    chunk_boundaries = (
        chunked_lines.groupBy(*chunk_key)
        .agg(F.min(F.struct("page_no", "line_no", "line"))["line"].alias("opening"))
        .select(*chunk_key, F.lead("opening").over(file_window).alias("next_opening"))
        .filter(F.col("next_opening").isNotNull())
    )
    chunk_window = Window.partitionBy(*chunk_key).orderBy("page_no", "line_no")
    next_line = F.coalesce(F.lead("line").over(chunk_window), "next_opening")
    return chunked_lines.join(chunk_boundaries, chunk_key, "left").select(
        *lines.columns, next_line.alias("next_line")
    )


def parse_savings(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse transactions from all savings statements.

    The statement year starts in September, and a transaction may have one short note on the next line.
    """
    skip_rules = rules.select("savings_skip")
    line, note = F.col("line"), F.col("next_line")
    date_prefix_pattern = r"^\d\d/\d\d"
    fields_with_code = extract_regex_groups(
        line, SAVINGS_TRANSACTION_WITH_CODE_PATTERN, 3
    )
    fields = F.when(F.size(fields_with_code) == 3, fields_with_code).otherwise(
        extract_regex_groups(line, SAVINGS_TRANSACTION_PATTERN, 3)
    )
    candidates = (
        _with_next_line(_deduplicate_lines(lines.filter(F.col("product") == "savings")))
        .filter(line.rlike(date_prefix_pattern) & ~skip_rules.matches(line))
        .withColumn("fields", fields)
    )
    day_and_month, label, raw_amount = (F.get("fields", index) for index in range(3))
    closing_year = F.regexp_extract(
        "source_file", SAVINGS_FILE_YEAR_PATTERN, 1
    ).try_cast("int")
    is_previous_year = (
        day_and_month.substr(4, 2).try_cast("int") >= SAVINGS_YEAR_FIRST_MONTH
    )
    has_note = (
        F.length(note).between(1, SAVINGS_NOTE_MAX_LENGTH)
        & ~note.rlike(date_prefix_pattern)
        & ~skip_rules.matches(note)
    )
    description_cases = [
        (
            F.upper(label).contains(SAVINGS_INTEREST_MARKER),
            SAVINGS_INTEREST_DESCRIPTION,
        ),
        (has_note, F.concat_ws(" | ", label, note)),
    ]
    return (
        candidates.select(
            *LINE_KEY,
            parse_day_month(
                day_and_month, closing_year - is_previous_year.cast("int")
            ).alias("movement_date"),
            case_when(description_cases, label).alias("description"),
            label.alias("short_label"),
            parse_savings_amount(raw_amount).alias("amount"),
        )
        .dropna(subset=["movement_date", "amount"])
        .withColumn("tx_type", case_when([(F.col("amount") > 0, "CREDIT")], "DEBIT"))
    )
