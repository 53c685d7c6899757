"""Tests that skew joins match standard joins and balance partitions with hot keys on either side."""

import pytest

from hearthscore.operators.joins import (
    HotKeys,
    skew_join,
    find_hot_keys,
    find_keys_to_salt,
)
from hearthscore.runtime import estimate_size_bytes
from tests.helpers import assert_same_rows, max_partition_fraction, physical_plan

NUM_ROWS = 60_000


def make_skewed_df(spark, hot_key: str):
    """Return a DataFrame in which a third of the rows are exact duplicates sharing the hot key."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id)) AS k",
        "if(id % 3 = 0, 0, id) AS skewed_value",
    )


def make_uniform_df(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "if(id = 0, 'hot', string(id)) AS k", "id AS even_value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, shuffled_joins, how):
    key_expr = "array('a', 'b', 'c', '', NULL)[id % 5] AS k"
    left_df = spark.range(90).selectExpr(
        key_expr, "int(nullif(id % 4, 3)) AS n", "id % 7 AS x"
    )
    right_df = spark.range(60).selectExpr(
        key_expr, "nullif(id % 4, 0) / 2 AS n", "id % 3 AS y"
    )
    hot_keys = HotKeys(
        left=[("a", 1.0), ("a", 2.0), (None, 1.0), ("c", None)],
        right=[("b", 1.0), ("", 1.5), ("c", 0.5)],
        salts=16,
    )
    join_keys = ["k", "n"]
    joined_df = skew_join(left_df, right_df, join_keys, how, hot_keys)
    expected_df = left_df.join(right_df, join_keys, how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df, expected_df)


@pytest.mark.parametrize(
    "hot_key, on_left", [("'hot'", True), ("NULL", True), ("'hot'", False)]
)
def test_hot_key_is_distributed_across_partitions(
    spark, shuffled_joins, hot_key, on_left
):
    sides = [make_skewed_df(spark, hot_key), make_uniform_df(spark)]
    left_df, right_df = sides if on_left else reversed(sides)
    joined_df = skew_join(left_df, right_df, ["k"], "left")
    unsalted_df = left_df.join(right_df, "k", "left")
    assert (
        max_partition_fraction(joined_df)
        < 0.22
        < 0.33
        < max_partition_fraction(unsalted_df)
    )
    checksum_exprs = ["count(*)", "sum(hash(*))"]
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == unsalted_df.selectExpr(*checksum_exprs).first()
    )


def test_find_hot_keys_returns_only_skewed_keys(spark):
    detected_keys = find_hot_keys(
        make_uniform_df(spark), make_skewed_df(spark, "'hot'"), ["k"]
    )
    assert (detected_keys.left, detected_keys.right) == ([], [("hot",)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_small_side_is_broadcast_only_without_hot_keys(spark, how):
    skewed_df = make_skewed_df(spark, "'hot'")
    uniform_df = make_uniform_df(spark)
    assert "BuildRight" in physical_plan(skew_join(skewed_df, uniform_df, ["k"], how))
    assert "Broadcast" not in physical_plan(
        skew_join(uniform_df, skewed_df, ["k"], how)
    )


def test_large_side_is_not_scanned_when_small_side_can_be_broadcast(spark):
    unreadable_df = (
        spark.range(NUM_ROWS).filter("raise_error('scanned') IS NULL").toDF("k")
    )
    assert find_keys_to_salt(
        unreadable_df, spark.range(500_000).toDF("k"), ["k"]
    ).broadcast


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(make_uniform_df(spark), make_uniform_df(spark), ["k"], "full")


@pytest.mark.parametrize("key, hot_keys", [("0L", [(0,)]), ("id DIV 1000", [])])
def test_highly_compressed_large_table_is_not_broadcast(spark, tmp_path, key, hot_keys):
    spark.range(3_000_000).selectExpr(f"{key} AS k").write.parquet(
        str(tmp_path / "right")
    )
    left_df = spark.range(10**8).toDF("k")
    right_df = spark.read.parquet(str(tmp_path / "right"))
    assert estimate_size_bytes(right_df) < 1 << 20
    detected_keys = find_keys_to_salt(left_df, right_df, ["k"])
    assert detected_keys.right == hot_keys
    assert "Broadcast" not in physical_plan(
        skew_join(left_df, right_df, ["k"], hot=detected_keys)
    )


def test_million_row_table_is_not_broadcast_despite_small_file_size(spark, tmp_path):
    spark.range(1_000_000).selectExpr("string(id) AS k").write.parquet(
        str(tmp_path / "small")
    )
    small_df = spark.read.parquet(str(tmp_path / "small"))
    large_df = spark.range(5_000_000).selectExpr("string(id) AS k")
    assert estimate_size_bytes(small_df) < 10 << 20
    assert "Broadcast" not in physical_plan(skew_join(large_df, small_df, ["k"]))
    assert "Broadcast" not in physical_plan(skew_join(small_df, large_df, ["k"]))
