"""Test that duplicate keys are counted exactly without shuffling all values (synthetic data)."""

import pytest

from hearthscore.operators import quality
from hearthscore.operators.key_filter import KeyFilter
from hearthscore.runtime import create_summary_df
from tests.helpers import measured, collect_sorted_rows


@pytest.mark.parametrize("filter_words", [1, 1 << 19])
def test_edge_case_duplicate_counts_are_independent_of_filter_size(
    spark, monkeypatch, filter_words
):
    rows = [
        ("1 2", "1", "a", 1),
        ("12", "01", "a", 3),
        (" 12", "1", "a ", 2),
        ("12", "2", "a", 9),
    ]
    rows += [("", "0", None, 1), (" ", "-0", None, 2), ("\t", "0", "", 4)]
    rows += [(None, "1", "a", 1), ("7", None, "a", 1), ("8", "x", "a", 1)] * 2
    rows += [("9", "1", None, None)] * 2
    rows += [(f"single {number}", "1", "a", 1) for number in range(20_000)]
    births_df = create_summary_df(
        spark, rows, "caseid string, midx string, m14 string, loaded_at int"
    )
    monkeypatch.setattr(quality, "REPEAT_FILTER_WORDS", filter_words)
    assert collect_sorted_rows(
        quality.find_duplicate_keys(
            {"births": births_df, "violence": births_df.limit(0)}
        )
    ) == [
        ("births", "", 0, 3, 2, 4),
        ("births", "12", 1, 3, 2, 3),
        ("births", "9", 1, 2, 1, None),
    ]


def test_only_keys_are_shuffled_for_unique_rows(spark):
    respondents_df = spark.range(50_000, numPartitions=4).selectExpr(
        "string(if(id % 5 = 0, 0, id)) AS caseid", "id % 3 AS v501", "id AS loaded_at"
    )
    with measured(spark) as metrics:
        duplicates = collect_sorted_rows(
            quality.find_duplicate_keys({"respondents": respondents_df})
        )
    assert duplicates == [("respondents", "0", 0, 10_000, 3, 49_995)]
    assert metrics.shuffled < 41_000


def test_key_filter_respects_size_and_has_no_false_negatives(spark):
    keys_df = spark.range(10_000)
    key_filter = KeyFilter.of(keys_df, ["id"], size=16)
    assert key_filter.words.count() == 16
    assert key_filter.narrow(keys_df).count() == 10_000
