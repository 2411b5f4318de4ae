"""Validation of LLM-generated text: loan reports, advisor answers and verdicts.

Every check is row-level, so the text columns are never shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import case_when
from tallyweir.functions.money import whole_euros
from tallyweir.functions.text import null_to_empty, trim, unicode_regex

# Required section headers of a loan report.
REPORT_HEADERS = (
    "## 1. EXECUTIVE SUMMARY",
    "## 2. RISK DECISION RATIONALE",
    "## 3. POSITIVE FINANCIAL SIGNALS",
    "## 4. AREAS REQUIRING IMPROVEMENT",
    "## 5. FINAL RECOMMENDATION",
)
# Keyword patterns that precede each metric's value in a report.
METRIC_KEYWORDS = {
    "dscr": ("dscr", "debt service coverage", "coverage ratio"),
    "savings_rate": ("savings rate", "saving rate"),
    "avg_3m_income": ("average income", "3-month.*income", "avg.*income"),
    "avg_3m_spend": ("average spend", "3-month.*spend", "avg.*spend"),
    "expense_volatility": ("expense volatility", "spending volatility"),
    "credit_score": ("credit score",),
}
PERCENT_METRICS = ("savings_rate",)

# Smaller numbers are usually counts, as in "3 months", rather than metric values.
MIN_CHECKED_VALUE = 10
MISQUOTE_TOLERANCE = 0.15
GROUNDING_TOLERANCE = 0.2
# Number of characters after a metric's name to search for its value.
REPORT_WINDOW_CHARS = 120
ANSWER_WINDOW_CHARS = 150

SUSPICION_LEVELS = ("HIGH", "MEDIUM", "LOW")
ACTIONS = ("FLAG_FOR_AUDIT", "REVIEW", "MONITOR")
JSON_VERDICT_PATTERN = r'(?isu)\{\s*"suspicion"\s*:\s*"(HIGH|MEDIUM|LOW)".*?"action"\s*:\s*"(\w+)".*?"reason"\s*:\s*"([^"]+)"'
REPLY_EXCERPT_LENGTH = 150

_REPORT_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_ANSWER_NUMBER_PATTERN = r"[0-9][0-9,]*(?:\.[0-9]+)?"


def _extract_numbers(text: Column, number_pattern: str) -> Column:
    numbers = F.regexp_extract_all(text, F.lit(number_pattern), 0)
    values = F.transform(
        numbers, lambda number: F.replace(number, F.lit(",")).cast("double")
    )
    return F.filter(values, lambda value: value >= MIN_CHECKED_VALUE)


def _relative_error(actual: Column, expected: Column) -> Column:
    """Return the relative error, rounded so floating-point noise cannot push a boundary value over the tolerance."""
    return F.round(F.try_divide(F.abs(actual - expected), expected), 12)


def _extract_quoted_metrics() -> Column:
    """Extract the metrics quoted in a report, each with its keyword, expected value and ``misquoted`` flag."""
    mentions = []
    for metric, keywords in METRIC_KEYWORDS.items():
        expected = F.col("given_figures")[metric] * (
            100 if metric in PERCENT_METRICS else 1
        )
        for keyword in keywords:
            text_after = F.regexp_extract(
                "report_text", f"(?iud){keyword}((?s:.{{0,{REPORT_WINDOW_CHARS}}}))", 1
            )
            mentions.append(
                F.struct(
                    F.lit(keyword).alias("keyword"),
                    F.lit(metric).alias("metric"),
                    expected.alias("expected"),
                    F.when(expected > 0, text_after).alias("after"),
                )
            )

    def parse_value(mention: Column) -> Column:
        quoted_value = F.get(
            _extract_numbers(mention["after"], _REPORT_NUMBER_PATTERN), 0
        )
        return mention.withField("found", quoted_value).dropFields("after")

    def flag_misquote(quote: Column) -> Column:
        return quote.withField(
            "misquoted",
            _relative_error(quote["found"], quote["expected"]) > MISQUOTE_TOLERANCE,
        )

    quotes = F.filter(
        F.transform(F.array(*mentions), parse_value),
        lambda quote: quote["found"].isNotNull(),
    )
    return F.transform(quotes, flag_misquote)


def check_report_numbers(reports: DataFrame) -> DataFrame:
    """Return one row per metric quoted in a report, compared with its expected value in ``given_figures``."""
    return reports.select("report_id", F.inline(_extract_quoted_metrics()))


def _with_header_lines(reports: DataFrame) -> DataFrame:
    """Add a report's ``lines`` and the line numbers of its section ``headers``."""
    line_numbers = F.transform(
        "lines", lambda line, index: F.when(line.rlike(r"(?s)^## [0-9]+\.."), index + 1)
    )
    with_lines = reports.withColumn(
        "lines", F.split(null_to_empty("report_text"), "\n")
    )
    return with_lines.withColumn("headers", F.array_compact(line_numbers))


def _build_section_struct(
    line_no: Column, kind: str, title: Column, body: Column
) -> Column:
    return F.struct(
        line_no.alias("line_no"),
        F.lit(kind).alias("kind"),
        trim(title).alias("title"),
        trim(body).alias("body"),
    )


def split_report_sections(reports: DataFrame) -> DataFrame:
    """Split each report into the ``Key : value`` fields above its first header and its titled sections."""
    lines = F.col("lines")
    headers = F.col("headers")
    fields = F.col("fields")

    def line_before_header(index: Column | int) -> Column:
        return F.coalesce(F.get(headers, index) - 1, F.size(lines))

    def parse_section(line_no: Column, index: Column) -> Column:
        body = F.array_join(
            F.slice(lines, line_no + 1, line_before_header(index + 1) - line_no), "\n"
        )
        return _build_section_struct(
            line_no,
            "section",
            F.replace(F.element_at(lines, line_no), F.lit("##")),
            body,
        )

    def parse_field(line: Column, index: Column) -> Column:
        key = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.when(
            line.contains(":"), _build_section_struct(index + 1, "field", key, value)
        )

    def is_first_occurrence(field: Column, index: Column) -> Column:
        return F.array_position(fields["title"], field["title"]) == index + 1

    reversed_fields = F.reverse(
        F.array_compact(
            F.transform(F.slice(lines, 1, line_before_header(0)), parse_field)
        )
    )
    parts = F.concat(
        F.reverse(F.filter(fields, is_first_occurrence)),
        F.transform(headers, parse_section),
    )
    return (
        _with_header_lines(reports)
        .withColumn("fields", reversed_fields)
        .select("report_id", F.inline(parts))
    )


def audit_reports(reports: DataFrame) -> DataFrame:
    """Check each report for missing sections and misquotes; ``audited_text`` appends a warning per misquote."""
    text = null_to_empty("report_text")
    missing = [
        F.when(~text.contains(header), number)
        for number, header in enumerate(REPORT_HEADERS, 1)
    ]

    def format_warning(quote: Column) -> Column:
        template = "WARNING: '%s' is followed by %.2f, but %s was given as %.2f"
        line = F.format_string(
            template,
            *[quote[name] for name in ("keyword", "found", "metric", "expected")],
        )
        return F.when(quote["misquoted"], line)

    return (
        _with_header_lines(reports)
        .withColumns(
            {
                "quotes": _extract_quoted_metrics(),
                "missing_sections": F.array_compact(F.array(*missing)),
            }
        )
        .withColumn("warnings", F.array_compact(F.transform("quotes", format_warning)))
        .select(
            "report_id",
            "account_id",
            "missing_sections",
            F.size("headers").alias("section_count"),
            F.size("quotes").alias("numbers_checked"),
            F.size("warnings").alias("warning_count"),
            ((F.size("missing_sections") == 0) & (F.size("warnings") == 0)).alias(
                "passed"
            ),
            F.concat_ws("\n", text, "warnings").alias("audited_text"),
        )
    )


def check_answer_grounding(messages: DataFrame) -> DataFrame:
    """Check whether each advisor answer cites a figure returned by its tool calls, and assign a confidence level."""
    body, cited = F.col("body"), F.col("cited")
    tool_figures = F.filter(
        F.coalesce("tool_figures", F.array()), lambda entry: entry["figure_value"] > 0
    )

    def is_cited(entry: Column) -> Column:
        return F.exists(
            cited,
            lambda figure: _relative_error(figure, entry["figure_value"])
            <= GROUNDING_TOLERANCE,
        )

    def is_misquoted(entry: Column) -> Column:
        name = F.lower(entry["figure_name"])
        text_after = F.substr(
            body, F.position(name, body) + F.length(name), F.lit(ANSWER_WINDOW_CHARS)
        )
        quoted_value = F.get(_extract_numbers(text_after, _ANSWER_NUMBER_PATTERN), 0)
        return body.contains(name) & (
            _relative_error(quoted_value, entry["figure_value"]) > MISQUOTE_TOLERANCE
        )

    has_figure = F.size(cited) > 0
    confidence = case_when(
        [(has_figure & (F.size("tools_used") > 0), "HIGH"), (has_figure, "MEDIUM")],
        "LOW",
    )
    return (
        messages.filter(F.col("speaker") == "assistant")
        .withColumn("body", F.lower(null_to_empty("message_body")))
        .withColumn("cited", _extract_numbers(body, _ANSWER_NUMBER_PATTERN))
        .select(
            "message_id",
            "account_id",
            has_figure.alias("has_figure"),
            confidence.alias("confidence"),
            F.exists(tool_figures, is_cited).alias("grounded"),
            F.size(F.filter(tool_figures, is_misquoted)).alias("misquote_count"),
        )
        .distinct()
    )


def verdict_rules() -> dict[str, Column]:
    """Return the verdict validation rules: a known level, a known action and a reason containing a digit."""
    return {
        "suspicion_known": F.col("suspicion").isin(*SUSPICION_LEVELS),
        "action_known": F.col("action").isin(*ACTIONS),
        "reason_has_digit": F.col("reason").rlike(r"\p{Nd}"),
    }


def parse_verdict_replies(replies: DataFrame) -> DataFrame:
    """Parse a verdict from the JSON in each raw reply, falling back to keyword matching.

    Tool calls and JSON that fails validation are routed to manual review.
    """
    text = null_to_empty("reply_text")
    upper = F.upper(text)
    pattern = unicode_regex(JSON_VERDICT_PATTERN)
    formats = [
        (text.rlike(pattern), "json"),
        (text.contains('"name"') & text.contains('"arguments"'), "tool_call"),
    ]
    is_json = F.col("parsed_as") == "json"
    is_free_text = F.col("parsed_as") == "keywords"
    level, action, reason = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    levels = [
        (is_json, F.upper(level)),
        (upper.contains("HIGH"), "HIGH"),
        (upper.contains("MEDIUM"), "MEDIUM"),
    ]
    actions = [
        (is_json, F.upper(action)),
        (upper.contains("FLAG"), "FLAG_FOR_AUDIT"),
        (upper.contains("REVIEW"), "REVIEW"),
    ]
    excerpt = F.concat(
        whole_euros("amount_eur"),
        F.lit(" — "),
        trim(text.substr(1, REPLY_EXCERPT_LENGTH)),
    )
    parsed_columns = {
        "suspicion": case_when(levels, "LOW"),
        "action": case_when(actions, "MONITOR"),
        "reason": case_when([(is_json, reason), (is_free_text, excerpt)]),
    }
    is_accepted = is_free_text | (is_json & F.col("is_valid"))
    return (
        replies.withColumn("parsed_as", case_when(formats, "keywords"))
        .withColumns(parsed_columns)
        .withColumn("is_valid", ~is_json | reduce(and_, verdict_rules().values()))
        .select(
            "reply_id",
            "account_id",
            "tx_id",
            "parsed_as",
            F.when(is_accepted, F.col("suspicion"))
            .otherwise("MEDIUM")
            .alias("suspicion"),
            F.when(is_accepted, F.col("action")).otherwise("REVIEW").alias("action"),
            "reason",
            "is_valid",
        )
    )
