"""Text expressions with Unicode-aware whitespace and word handling.

Bank statement text contains tabs, non-breaking spaces and accented letters, which Spark's ``trim`` and
Java's default character classes do not fully handle.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnLike, as_column

# The characters with Unicode's White_Space property: six control characters and all separators.
WHITESPACE = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character).startswith("Z")
)
_UNICODE_CLASSES = {
    r"\s": r"\p{IsWhite_Space}",
    r"\S": r"\P{IsWhite_Space}",
    r"\w": r"[\p{L}\p{N}_]",
}

# Noise patterns stripped from descriptions, in order of removal: long codes, card numbers, short numbers.
_DESCRIPTION_NOISE = (
    r"(?<!\w)[A-Z0-9]{6,}+(?!\w)",
    r"CB\*+\d+",
    r"(?<!\w)\d{2,5}(?!\w)",
)


def unicode_regex(pattern: str) -> str:
    r"""Replace ``\s``, ``\S`` and ``\w`` in a Java regex with their Unicode classes; ``\d`` stays ASCII."""
    for shorthand, unicode_class in _UNICODE_CLASSES.items():
        pattern = pattern.replace(shorthand, unicode_class)
    return pattern


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim(text: ColumnLike) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_not_blank(text: ColumnLike) -> Column:
    """Check whether the text contains a non-whitespace character; null input returns false."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(unicode_regex(r"\S"))


def words(text: ColumnLike, min_length: int = 1) -> Column:
    """Tokenize the text into lower-cased runs of letters, digits and underscores."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(unicode_regex(rf"\w{{{min_length},}}")), 0
    )


def extract_regex_groups(line: ColumnLike, pattern: str, num_groups: int) -> Column:
    """Extract all capture groups of a start-anchored pattern in a single regex pass.

    A non-matching line returns a single-element array.
    """
    replacement = "\n".join(f"${group}" for group in range(1, num_groups + 1))
    return F.split(
        F.regexp_replace(line, unicode_regex(f"(?s){pattern}.*"), replacement), "\n"
    )


def join_wrapped_lines(description: ColumnLike) -> Column:
    """Replace each ``|`` line-wrap marker with a single space and trim the result."""
    text = as_column(description)
    joined = F.regexp_replace(text, unicode_regex(r"(?:(?<!\s)\s++)?\|\s*"), " ")
    return trim(F.when(text.contains("|"), joined).otherwise(text))


def strip_codes(description: ColumnLike) -> Column:
    """Upper-case a description and remove its codes, dates and card numbers."""
    text = F.upper(description)
    for noise_pattern in _DESCRIPTION_NOISE:
        text = F.regexp_replace(text, unicode_regex(noise_pattern), "")
    return F.trim(F.regexp_replace(text, unicode_regex(r"\s+"), " "))


def concat_ordered_lines(
    position: ColumnLike, line: ColumnLike, separator: str = "\n"
) -> Column:
    """Aggregate: concatenate a group's lines in ascending position order. Intended for small groups."""
    entries = F.collect_list(
        F.struct(as_column(position).alias("position"), as_column(line).alias("line"))
    )
    return F.array_join(F.sort_array(entries)["line"], separator)
