"""Test dataset splitting and class balancing."""

import math
from collections import Counter

import pytest

from hearthscore.operators.balancing import oversample_positives
from hearthscore.operators.joins import HotKeys
from hearthscore.operators.masters import build_master
from hearthscore.operators.splits import assign_buckets_to_folds, random_split
from hearthscore.operators.tallies import replicate_rows, count_by_class
from hearthscore.queries.inputs import build_study_master
from hearthscore.queries.preparation import train_test_split
from hearthscore.runtime import create_summary_df
from hearthscore.sources.tables import read_tables
from hearthscore.studies import PREGNANCY, VIOLENCE
from tests.helpers import assert_same_rows, max_partition_fraction, physical_plan


@pytest.fixture(scope="module")
def labelled(spark):
    """Return skewed rows: a third have a null key (mixed labels); other keys occur twice each."""
    return spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 3) AS key", "int(id % 5 = 0) AS label"
    )


@pytest.mark.parametrize(
    "before, after",
    [
        ((10, 3, 0), (10, 9, 0)),
        ((10, 3, 1), (10, 9, 0)),
        ((10, 6, 0), (10, 6, 0)),
        ((5, 5, 1), (5, 5, 1)),
        ((3, 10, 0), (3, 10, 0)),
        ((10, 0, 0), (10, 0, 0)),
        ((0, 0, 0), (0, 0, 0)),
        ((50_001, 1, 0), (50_001, 50_001, 0)),
    ],
)
def test_oversamples_only_when_positives_are_minority(spark, before, after):
    rows = [[label] for label, count in enumerate(before) for _ in range(count)]
    balanced_df = oversample_positives(
        create_summary_df(spark, rows, "label int"), "label"
    )
    counts = dict(balanced_df.groupBy("label").count().collect())
    assert tuple(counts.get(label, 0) for label in range(3)) == after


def test_oversampling_logs_class_counts_before_and_after(spark, caplog):
    caplog.set_level("INFO", "hearthscore")
    oversample_positives(spark.range(13).selectExpr("int(id < 3) AS label"), "label")
    assert (
        "positives=3) before, ClassCounts(negatives=10, positives=9) after"
        in caplog.text
    )


def test_large_replication_is_distributed_across_partitions(spark):
    counts_df = create_summary_df(
        spark, [("a", 1_000_001), ("b", 2), ("c", 0)], "k string, copies long"
    )
    replicated_df = replicate_rows(counts_df)
    assert dict(replicated_df.groupBy("k").count().collect()) == {
        "a": 1_000_001,
        "b": 2,
    }
    assert max_partition_fraction(replicated_df) < 0.25


def test_split_fractions_hold_per_class_despite_key_skew(labelled):
    fractions = {"a": 0.5, "b": 0.2, "c": 0.3}
    split_rows = random_split(labelled, "label", fractions).collect()
    assert_same_rows([row[:2] for row in split_rows], labelled)
    for label in (0, 1):
        counts = Counter(row.side for row in split_rows if row.label == label)
        assert {
            split: n / counts.total() for split, n in counts.items()
        } == pytest.approx(fractions, abs=0.02)


def test_split_depends_on_seed_but_not_partitioning_or_labels(labelled):
    def count_assignments(df, seed=42):
        return Counter(
            row[::2] for row in random_split(df, "label", seed=seed).collect()
        )

    baseline = count_assignments(labelled)
    assert (
        count_assignments(labelled.repartition(3).sortWithinPartitions("label"))
        == baseline
    )
    assert count_assignments(labelled.selectExpr("key", "0 AS label")) == baseline
    assert count_assignments(labelled, seed=1) != baseline


def test_births_split_preserves_rows_and_assigns_about_70_percent_to_train(
    spark, medium_dir
):
    split_rows = train_test_split(spark, medium_dir).collect()
    births_df = build_study_master(spark, medium_dir, PREGNANCY).select(
        *PREGNANCY.keys, PREGNANCY.label
    )
    assert_same_rows([row[:3] for row in split_rows], births_df)
    for labels in ({0}, {1}, {0, 1}):
        splits = [row.side for row in split_rows if row.target_riesgo in labels]
        assert abs(splits.count("train") / len(splits) - 0.7) < 2 / math.sqrt(
            len(splits)
        )


def test_splitting_salted_master_scans_each_module_once(spark, small_dir, configure):
    configure("spark.sql.adaptive.enabled", "false")
    modules = read_tables(spark, small_dir, VIOLENCE.modules)
    hot_keys = {"violence_respondents": HotKeys(left=[("",)], salts=4)}
    split_df = random_split(
        build_master(VIOLENCE, modules, hot_keys=hot_keys), VIOLENCE.label
    )
    assert physical_plan(split_df).count("FileScan") == len(modules)


def test_non_binary_label_raises_descriptive_error(spark):
    with pytest.raises(Exception, match="Labels must be 0 or 1"):
        count_by_class(spark.range(3).selectExpr("id AS label"), "label", []).collect()


def test_folds_are_balanced_with_skewed_bucket_sizes():
    bucket_sizes = {0: 300, **dict.fromkeys(range(1, 61), 10)}
    folds = assign_buckets_to_folds(bucket_sizes, 3)
    assert sorted(sum(folds, [])) == sorted(bucket_sizes)
    assert [sum(bucket_sizes[bucket] for bucket in fold) for fold in folds] == [
        300,
        300,
        300,
    ]
