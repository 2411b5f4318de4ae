"""Tests for column expressions, using fixed cases and Python's arithmetic and regex results as references."""

import random
import re
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyweir.functions import dates, money, text
from tallyweir.functions.rules import Rule, RuleBook, RuleSet, extract_required_literals
from tallyweir.functions.statistics import (
    kolmogorov_tail,
    standard_normal,
    stddev_euros,
)
from tallyweir.sources.tables import create_small_df


def evaluate(spark, build_expr, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(build_expr(F.col("value"))).collect()]


def assert_evaluates_to(spark, build_expr, cases, data_type="string"):
    assert evaluate(spark, build_expr, cases, data_type) == list(cases.values())


def test_parses_french_amounts(spark):
    valid_cases = {
        "1 600,00": 1600.0,
        "4,95": 4.95,
        "12 345,67": 12345.67,
        "€9,90": 9.9,
        "-9,90": -9.9,
    }
    assert_evaluates_to(
        spark,
        money.parse_amount,
        valid_cases | dict.fromkeys(["", None, "SOLDE", "1\xa0600,00", "1,2,3", "1d"]),
    )


def test_parses_savings_amounts(spark):
    assert_evaluates_to(
        spark,
        money.parse_savings_amount,
        {" - 1 610,00 ": -1610.0, "4 724,17": 4724.17, "-": None, "5-": 5.0},
    )


def test_whole_euros_rounds_half_to_even_without_negative_zero(spark):
    assert_evaluates_to(
        spark,
        money.whole_euros,
        {2.5: "EUR2", 3.5: "EUR4", -0.4: "EUR0", 12345678.9: "EUR12345679"},
        "double",
    )


def test_divide_half_up_rounds_ties_away_from_zero(spark):
    assert_evaluates_to(
        spark,
        lambda value: money.divide_half_up(value, F.lit(200), 2),
        {201: 1.01, -201: -1.01, 0: 0.0},
        "long",
    )


def test_strip_codes_preserves_accented_words(spark):
    cases = {
        "260824 cb****5585 crêperie du 75001": "CRÊPERIE DU",
        "EPICERIE": "",
        "a\xa0\t1": "A 1",
    }
    assert_evaluates_to(spark, text.strip_codes, cases)


def test_invalid_dates_parse_to_null(spark):
    cases = {"29/02": date(2024, 2, 29), "30/02": None, "00/01": None, "01/13": None}
    assert_evaluates_to(
        spark, lambda value: dates.parse_day_month(value, F.lit(2024)), cases
    )


def test_kolmogorov_tail_matches_reference_values(spark):
    tail_probabilities = evaluate(
        spark, kolmogorov_tail, [0.0, 0.5, 1.0, 1.3580986, 5.0], "double"
    )
    assert tail_probabilities == pytest.approx(
        [1.0, 0.9639452, 0.2699997, 0.05, 0.0], abs=1e-7
    )


@pytest.mark.parametrize(
    "amounts", [[0.1] * 7, [1e9 + 0.01, 1e9 + 0.02, 1e9 + 0.04], [3.0, 250.75]]
)
def test_stddev_euros_is_numerically_stable(spark, amounts):
    expected = statistics.stdev(round(amount * 100) for amount in amounts) / 100
    assert evaluate(spark, stddev_euros, amounts, "double") == [
        pytest.approx(expected, rel=1e-12, abs=0)
    ]


def test_hash_based_samples_are_standard_normal(spark):
    sample_col = standard_normal(7, "id")
    moments = (
        spark.range(40_000)
        .agg(F.avg(sample_col), F.stddev(sample_col), F.kurtosis(sample_col))
        .first()
    )
    assert list(moments) == pytest.approx([0, 1, 0], abs=0.07)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("^AB?C+ (D|E)F$", ["A", "C", " ", "F"]),
        ("A|B.", [""]),
        ("[|(]XY*", ["X"]),
        (r"A\.B", ["A", "B"]),
        ("A{0}", [""]),
    ],
)
def test_extracts_required_literals(pattern, expected):
    assert extract_required_literals(pattern) == expected


@pytest.mark.parametrize("rule_count", [0, 12, 300])
def test_random_rules_match_python_regex_results(spark, rule_count):
    rng = random.Random(rule_count)
    fragments = [*"AABBÉÉ 旅"] * 3 + [
        "|A",
        ".",
        "A*",
        "B+",
        "É?",
        "[AB]",
        "[^$]",
        "(A|B )",
        "(^| )",
        "( |$)",
    ]
    patterns = [
        "".join(rng.choices(fragments, k=rng.randint(2, 7))) for _ in range(rule_count)
    ]
    texts = ["".join(rng.choices("abé 旅\n", k=rng.randint(0, 30))) for _ in range(300)]
    rules = RuleSet([Rule(pattern, str(i)) for i, pattern in enumerate(patterns)])
    compiled = [re.compile(pattern.replace("|$)", r"|\Z)")) for pattern in patterns]
    expected = [
        [str(i) for i, pattern in enumerate(compiled) if pattern.search(value.upper())]
        for value in texts
    ]
    assert evaluate(spark, rules.all_outcomes, texts) == expected


def test_rule_order_determines_precedence(spark):
    rule_book = RuleBook(
        [
            (2, "set", "SALARY", "VIREMENT"),
            (1, "set", "RENT", "LOYER"),
            (0, "other", "X", "."),
        ]
    )
    rules = rule_book.select("set")
    assert_evaluates_to(
        spark,
        lambda value: rules.first_outcome(value, "OTHER"),
        {"virement loyer": "RENT", "x": "OTHER"},
    )
    assert_evaluates_to(
        spark, rules.last_outcome, {"virement loyer": "SALARY", "x": None, None: None}
    )
