"""Tests that aggregations by key keep task size bounded without changing results."""

import pytest

from hearthscore.operators import grouping
from hearthscore.operators.quality import delivery_lag, join_coverage
from hearthscore.studies import MODULE_KEYS
from tests.helpers import measured, collect_sorted_rows


def make_modules(spark, key_expr: str):
    df = spark.range(10_000, numPartitions=1).selectExpr(
        f"concat({key_expr}, repeat(' ', int(id % 3))) AS caseid",
        "int(nullif(id % 4, 3)) AS midx",
        "timestamp_seconds(id * 1000) AS loaded_at",
    )
    return {name: df.sample(0.9, seed) for seed, name in enumerate(MODULE_KEYS)}


@pytest.mark.parametrize("check", [join_coverage, delivery_lag])
def test_task_count_scales_with_key_cardinality(spark, monkeypatch, check):
    modules = make_modules(spark, "nullif(id % 3000, 7)")
    expected = collect_sorted_rows(check(modules))
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 2_000)
    with measured(spark) as metrics:
        assert collect_sorted_rows(check(modules)) == expected
    assert metrics.most_tasks >= 20


def test_hot_keys_are_aggregated_before_shuffle(spark, monkeypatch):
    modules = make_modules(
        spark, "CASE WHEN id < 1000 THEN id WHEN id < 6000 THEN 0 END"
    )
    expected = collect_sorted_rows(join_coverage(modules))
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 5_000)
    with measured(spark) as metrics:
        assert collect_sorted_rows(join_coverage(modules)) == expected
    assert metrics.shuffled < 10_000
