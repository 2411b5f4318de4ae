"""Ordered keyword rules as column expressions.

A rule matches if its pattern is found anywhere in the upper-cased text. The rules are
configuration and do not grow with the ledger, so applying them needs neither a join nor a shuffle.

Evaluating hundreds of regular expressions per row would cost more than all other cleaning steps combined.
Each rule is therefore prefiltered by literal keywords, at least one of which must occur in any match, and its
regex only runs on rows that pass. Large keyword lists use an n-gram hash index instead of a linear scan.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnLike, bind_once, constant_array

_NGRAM_BYTES = 3
_SLOT_MASK = 4095
_MAX_LINEAR_SCAN_KEYWORDS = 48

_LITERAL_ALTERNATION = re.compile(r"[^\\()\[\]{}.*+?^$]*")
_ESCAPE_OR_CLASS = r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]"
_INNERMOST_GROUP = re.compile(r"\([^()]*\)")


class Rule(NamedTuple):
    """A regex pattern and the outcome assigned when it matches."""

    pattern: str
    outcome: str


class _Keyword(NamedTuple):
    """A literal that matches a rule directly or, if ``pattern`` is set, acts as a prefilter for that regex."""

    rule: int
    text: str
    pattern: str | None = None


@dataclass(frozen=True)
class RuleSet:
    """A group of related rules in order of precedence."""

    rules: Sequence[Rule] = ()

    def __len__(self) -> int:
        return len(self.rules)

    @property
    def outcomes(self) -> list[str]:
        """The distinct outcomes, in rule order."""
        return list(dict.fromkeys(rule.outcome for rule in self.rules))

    def matches(self, text: ColumnLike) -> Column:
        """Check whether any rule matches."""
        return F.size(self._matching_rules(text)) > 0

    def first_outcome(self, text: ColumnLike, default: str | None = None) -> Column:
        """Return the outcome of the first matching rule, or ``default`` if none matches."""
        return F.coalesce(
            self._outcome_of(F.array_min(self._matching_rules(text))), F.lit(default)
        )

    def last_outcome(self, text: ColumnLike) -> Column:
        """Return the outcome of the last matching rule, or null if none matches."""
        return self._outcome_of(F.array_max(self._matching_rules(text)))

    def all_outcomes(self, text: ColumnLike) -> Column:
        """Return the distinct outcomes of all matching rules, in rule order."""
        return F.array_distinct(
            F.transform(F.sort_array(self._matching_rules(text)), self._outcome_of)
        )

    def _outcome_of(self, rule_index: Column) -> Column:
        return constant_array((outcome for _, outcome in self.rules), "string")[
            rule_index
        ]

    def _matching_rules(self, text: ColumnLike) -> Column:
        """Return the indices of the matching rules, in no particular order."""
        keywords = _extract_keywords([rule.pattern for rule in self.rules])
        rule_indices = constant_array((keyword.rule for keyword in keywords), "int")
        literals = constant_array((keyword.text for keyword in keywords), "string")
        patterns = constant_array((keyword.pattern for keyword in keywords), "string")

        def match_keywords(upper_text: Column) -> Column:
            def is_match(idx: Column) -> Column:
                return upper_text.contains(literals[idx]) & (
                    patterns[idx].isNull() | F.rlike(upper_text, patterns[idx])
                )

            return F.filter(_candidate_keyword_indices(upper_text, keywords), is_match)

        return F.transform(
            bind_once(F.upper(text), match_keywords), lambda idx: rule_indices[idx]
        )


class RuleBook:
    """All rule sets, built from ``(rule_no, rule_set, outcome, match_expr)`` rows in any order."""

    def __init__(self, rows: Iterable[tuple[int, str, str, str]]) -> None:
        self._rows = sorted(rows)

    def select(self, *rule_sets: str) -> RuleSet:
        """Combine the named rule sets into one, ordered by ascending rule number."""
        return RuleSet(
            [
                Rule(pattern, outcome)
                for _, name, outcome, pattern in self._rows
                if name in rule_sets
            ]
        )


def extract_required_literals(pattern: str) -> list[str]:
    """Return literal substrings that every match must contain, or just the empty string if none is guaranteed."""
    if re.search(r"\\[^\Wsdwb]|\{|\(\?(?!:)", pattern):
        return [""]
    simplified = re.sub(_ESCAPE_OR_CLASS, ".", pattern)
    while _INNERMOST_GROUP.search(simplified):
        simplified = _INNERMOST_GROUP.sub(".", simplified)
    if "|" in simplified:
        return [""]
    return [
        literal for literal in re.split(r"(?s).[*?]+|[.+*?^$]", simplified) if literal
    ] or [""]


def _to_java_regex(pattern: str) -> str:
    """Convert to a Java regex where ``$`` matches only at end of input and ``.`` excludes only line feeds."""
    return "(?d)" + re.sub(
        rf"{_ESCAPE_OR_CLASS}|\$",
        lambda token: r"\z" if token[0] == "$" else token[0],
        pattern,
    )


def _extract_keywords(patterns: Sequence[str]) -> list[_Keyword]:
    """Extract each rule's keywords. A regex rule uses the required literal shared by the fewest other rules."""
    literal_counts = Counter(
        literal
        for pattern in patterns
        for literal in extract_required_literals(pattern)
    )
    keywords = []
    for rule_index, pattern in enumerate(patterns):
        if _LITERAL_ALTERNATION.fullmatch(pattern):
            keywords += [
                _Keyword(rule_index, literal) for literal in pattern.split("|")
            ]
        else:
            rarest_literal = min(
                extract_required_literals(pattern),
                key=lambda s: (literal_counts[s], -len(s)),
            )
            keywords.append(
                _Keyword(rule_index, rarest_literal, _to_java_regex(pattern))
            )
    return keywords


def _candidate_keyword_indices(
    upper_text: Column, keywords: Sequence[_Keyword]
) -> Column:
    """Return candidate keyword indices: all for a short list, otherwise those sharing an n-gram hash with the text.

    The text is sampled with a stride of two bytes, so each keyword is indexed by its first two n-grams.
    """
    if len(keywords) <= _MAX_LINEAR_SCAN_KEYWORDS:
        return constant_array(range(len(keywords)), "int")
    short_keyword_indices = []
    indices_by_slot = defaultdict(list)
    for idx, keyword in enumerate(keywords):
        encoded = keyword.text.encode()
        if len(encoded) <= _NGRAM_BYTES:
            short_keyword_indices.append(idx)
        else:
            for start in (0, 1):
                indices_by_slot[
                    zlib.crc32(encoded[start : start + _NGRAM_BYTES]) & _SLOT_MASK
                ].append(idx)
    hash_table = constant_array(
        (indices_by_slot[slot] for slot in range(_SLOT_MASK + 1)), "array<int>"
    )

    def lookup_ngrams(text_bytes: Column) -> Column:
        def lookup_at(start: Column) -> Column:
            return hash_table[
                F.crc32(F.substring(text_bytes, start, _NGRAM_BYTES)).bitwiseAND(
                    _SLOT_MASK
                )
            ]

        starts = F.sequence(F.lit(1), F.length(text_bytes) + 1, F.lit(2))
        return F.flatten(
            F.transform(
                F.filter(starts, lambda start: F.size(lookup_at(start)) > 0), lookup_at
            )
        )

    candidates = bind_once(upper_text.cast("binary"), lookup_ngrams)
    return F.array_union(constant_array(short_keyword_indices, "int"), candidates)
