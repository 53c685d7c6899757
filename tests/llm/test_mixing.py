"""Tests for source mixing: target sizes, repeat caps and sampling."""

import pytest
from pyspark.sql import functions as F

from hearthscore.llm import mixing
from hearthscore.llm.mixing import emit_copies, plan_mix
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def docs(spark):
    sources = ["B"] * 100 + ["a"] * 1_000 + ["é"] * 4_000 + [None] * 2_900
    return spark.createDataFrame(
        [(n, "one two", s) for n, s in enumerate(sources)], SCHEMA
    )


def test_redistributes_excess_budget_from_capped_sources(docs):
    plan_df = plan_mix(docs, (5, 2, 1), share=1.5, max_repeats=2)
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.expr("sum(size * copies) taken")
    )
    expected = [
        ("B", 200, 400.0),
        ("a", 2_000, 4e3),
        ("é", 8_000, 8e3),
        (None, 5_800, 11_600.0),
    ]
    assert_same_rows(totals_df, [(*source, source[2]) for source in expected])


def test_fractional_sampling_meets_targets_deterministically(docs, monkeypatch):
    weights = {"a": 1, "é": 1, None: 2}
    plan_df = plan_mix(docs, weights, share=0.9)
    mixed_df = emit_copies(plan_df)
    sampled_sizes = dict(mixed_df.groupBy("source").agg(F.sum("size")).collect())
    assert sampled_sizes == pytest.approx(
        {"a": 3_600, "é": 3_600, None: 7_200}, rel=0.05
    )
    assert collect_sorted_rows(
        plan_df.filter("source = 'a'").select("copies").distinct()
    ) == [(1,), (2,)]
    assert (
        mixed_df.select("doc_id", "copy").distinct().count()
        == sum(sampled_sizes.values()) / 2
    )

    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), weights, share=0.9)
    ) == collect_sorted_rows(plan_df)


def test_plan_includes_edge_case_rows(spark):
    rows = [(1, None, "blank"), (2, " ", "blank"), (None, "w " * 50_000, "")] + [
        (3, "a", "")
    ] * 2
    docs = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    plan_df = plan_mix(docs, (1,), share=5, max_repeats=2).select(
        "doc_id", "size", "copies", "key"
    )
    expected = [(None, 50_000, 2), (1, 0, 0), (2, 0, 0), (3, 1, 2), (3, 1, 2)]
    assert collect_sorted_rows(plan_df) == [(*row, "extra") for row in expected]
    assert emit_copies(plan_mix(docs.limit(0), (1,))).isEmpty()
