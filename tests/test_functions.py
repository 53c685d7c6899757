"""Tests comparing column expressions with pure Python reference results."""

import math

from hypothesis import example, given, settings
from hypothesis import strategies as st

from hearthscore.functions.rules import ColumnPrefixRule
from hearthscore.functions.scores import four_decimals
from hearthscore.functions.text import WHITE_SPACE, clean_key, to_number
from hearthscore.runtime import create_summary_df
from hearthscore.studies import PREGNANCY, REPORTED_VIOLENCE
from tests.helpers import decimal_or_none

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, values, data_type, column_fn):
    df = create_summary_df(spark, [[value] for value in values], f"`a.b` {data_type}")
    return [row[0] for row in df.select(column_fn("a.b")).collect()]


@few_examples
@given(
    st.lists(st.text("0123456789+-.eEdx \t\n\x0b\x01\xa0٣", max_size=5), min_size=50)
)
@example(["", " ", "7", "/", ":", "NaN", "inf", "1e999", "1e-999"])
@example(["1d", "0x1p3", "1,0", "2\n", "."])
def test_to_number_parses_only_finite_decimals(spark, texts):
    assert evaluate(spark, texts, "string", to_number) == [
        decimal_or_none(t) for t in texts
    ]


def test_to_number_nulls_only_non_finite_numeric_values(spark):
    values = [1.5, 1e300, math.nan, -math.inf, None]
    assert evaluate(spark, values, "double", to_number) == [
        1.5,
        1e300,
        None,
        None,
        None,
    ]


def test_clean_key_removes_only_ascii_whitespace(spark):
    keys = ["001  2", f"{WHITE_SPACE}a{WHITE_SPACE}B", "1\xa02", "  ", None]
    assert evaluate(spark, keys, "string", clean_key) == [
        "0012",
        "aB",
        "1\xa02",
        "",
        None,
    ]


@few_examples
@given(st.lists(st.floats(-1e6, 1e6), min_size=50))
@example([(2 * n + 1) / 20_000 for n in range(-100, 10_000)] + [1e300, 5e-324])
def test_four_decimals_matches_python_round(spark, scores):
    assert evaluate(spark, scores, "double", four_decimals) == [
        round(s, 4) for s in scores
    ]


def test_missing_values_do_not_flag_birth_as_at_risk(spark):
    at_risk = [
        ("3", "21"),
        ("0", "21"),
        ("9", "011"),
        ("9", "12.0"),
        (None, "96"),
        ("3.9", None),
    ]
    not_at_risk = [("4", "21"), (" ", "21"), ("9", None), (None, None), ("NaN", "11.5")]
    births_df = create_summary_df(
        spark, at_risk + not_at_risk, "M14 string, M15 string"
    )
    flags = [
        row[0] for row in births_df.select(PREGNANCY.flags(births_df.columns)).collect()
    ]
    assert flags == [True] * len(at_risk) + [False] * len(not_at_risk)


def test_prefix_rule_matches_columns_and_truncates_values_toward_zero(spark):
    rows = [("1", 2, 1), ("2.7", None, 1), ("3", 8, 1), ("0.5", -1, 1), (None, None, 1)]
    responses_df = create_summary_df(spark, rows, "d105a string, D101B int, D106 int")
    counts_df = responses_df.select(
        REPORTED_VIOLENCE.count(responses_df.columns),
        ColumnPrefixRule(("D9",), (1,)).count(responses_df.columns),
    )
    assert counts_df.collect() == [(2, 0), (1, 0), (0, 0), (0, 0), (0, 0)]
