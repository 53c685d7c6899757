"""Tests for incremental merges of late-arriving data, whose cost should scale with batch size."""

from datetime import datetime
from itertools import permutations

import pytest

from hearthscore.operators.key_filter import KeyFilter
from hearthscore.operators.masters import build_master
from hearthscore.plans.deliveries import (
    loaded_before,
    read_stored_master,
    refresh_master,
    store_master,
    upsert_latest,
)
from hearthscore.runtime import create_summary_df
from hearthscore.sources import journal, versioned
from hearthscore.sources.journal import Journal
from hearthscore.sources.tables import read_tables
from hearthscore.sources.versioned import VersionedTable
from hearthscore.streaming.masters import start_stream_static_join
from hearthscore.streaming.runner import FileStreamSource
from hearthscore.studies import CASE_ID, PREGNANCY
from tests.helpers import assert_same_rows, measured, collect_sorted_rows

APRIL = datetime(2024, 4, 1)
AUGUST = datetime(2024, 8, 1)
NUM_RESPONDENTS = 100_000


@pytest.fixture
def modules(spark):
    """Return modules with one row per respondent, where 1% of rows arrive late."""
    base_df = spark.range(NUM_RESPONDENTS).selectExpr(
        "string(id) AS caseid",
        "make_timestamp_ntz(2024, if(id % 100 = 0, 9, 1), 1, 0, 0, 0) AS loaded_at",
    )
    return {
        "births": base_df.selectExpr("*", "1 AS midx", "5 AS m14", "21 AS m15"),
        "birth_extra": base_df.selectExpr("*", "1 AS idx94"),
        "respondents": base_df.selectExpr("*", "30 AS v012"),
    }


def test_incremental_refreshes_match_full_build_and_are_idempotent(
    spark, small_dir, tmp_path
):
    full_modules = read_tables(spark, small_dir, PREGNANCY.modules)

    def get_modules_before(cutoff):
        return {
            name: df.filter(loaded_before(cutoff)) for name, df in full_modules.items()
        }

    table = VersionedTable(spark, str(tmp_path))
    store_master(table, PREGNANCY, get_modules_before(APRIL))
    refresh_master(table, PREGNANCY, get_modules_before(AUGUST), APRIL)
    refresh_master(table, PREGNANCY, full_modules, AUGUST)
    merged_df = read_stored_master(table)
    assert_same_rows(merged_df.drop("refreshed"), build_master(PREGNANCY, full_modules))
    refresh_master(table, PREGNANCY, full_modules, AUGUST)
    assert_same_rows(read_stored_master(table), merged_df)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_upserts_are_independent_of_batch_order(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    first_batch = [
        ("1 1", 30, early),
        ("2", 20, late),
        (" ", 1, early),
        (None, 1, early),
    ]
    second_batch = [("11", None, late), ("2", None, late), ("2", 49, early)]
    schema = "caseid string, v012 int, loaded_at timestamp_ntz"
    for index, batches in enumerate(permutations([first_batch, second_batch])):
        table = VersionedTable(spark, str(tmp_path / str(index)))
        for rows in (*batches, batches[0]):
            upsert_latest(table, create_summary_df(spark, rows, schema), [CASE_ID])
        assert collect_sorted_rows(table.read()) == [
            ("", 1, early),
            ("11", None, late),
            ("2", 20, late),
        ]


def test_small_refresh_shuffles_and_writes_few_rows(
    spark, modules, shuffled_joins, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    before_cutoff = loaded_before(AUGUST)
    store_master(
        table,
        PREGNANCY,
        {name: df.filter(before_cutoff) for name, df in modules.items()},
    )
    with measured(spark) as metrics:
        refresh_master(table, PREGNANCY, modules, AUGUST)
    assert (
        0 < metrics.shuffled < len(modules) * NUM_RESPONDENTS / 20
        and 0 < metrics.written < NUM_RESPONDENTS / 10
    )
    counts_df = read_stored_master(table).groupBy("refreshed").count()
    assert collect_sorted_rows(counts_df) == [(False, 99_000), (True, 1_000)]


def test_small_upsert_shuffles_and_writes_few_rows(
    spark, modules, shuffled_joins, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    before_cutoff = loaded_before(AUGUST)
    upsert_latest(table, modules["respondents"], [CASE_ID])
    for _ in range(2):
        with measured(spark) as metrics:
            upsert_latest(
                table, modules["respondents"].filter(~before_cutoff), [CASE_ID]
            )
        assert (
            0 < metrics.shuffled < NUM_RESPONDENTS / 10
            and 0 < metrics.written < NUM_RESPONDENTS / 10
        )
    assert table.read().count() == NUM_RESPONDENTS


def test_stream_static_join_shuffles_few_rows_for_small_batch(
    spark, modules, shuffled_joins, tmp_path
):
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "output", "progress")
    )
    births_df = modules["births"].filter(~loaded_before(AUGUST))
    births_df.write.parquet(input_dir)
    with measured(spark) as metrics:
        source = FileStreamSource(input_dir, births_df.schema)
        start_stream_static_join(
            spark, PREGNANCY, source, modules, output_dir, checkpoint_dir
        ).awaitTermination()
    assert 0 < metrics.shuffled < NUM_RESPONDENTS / 10
    expected_df = build_master(PREGNANCY, {**modules, "births": births_df})
    assert_same_rows(spark.read.parquet(output_dir).drop("batch"), expected_df)


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = KeyFilter.of(spark.range(50_000), ["id"]).narrow(spark.range(500_000))
    assert filtered_df.filter("id < 50000").count() == 50_000 > filtered_df.count() - 50


def test_patch_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PATCHES", 2)
    table = VersionedTable(spark, str(tmp_path))
    expected = dict.fromkeys(range(20), 0)
    base_layers = []
    table.publish(spark.range(20).selectExpr("id", "0 AS value"))
    for value, key_range in enumerate([(0, 3), (2, 4), (10, 30), (0, 1)], start=1):
        table.patch(
            spark.range(*key_range).selectExpr("id", f"{value} AS value"),
            ["id"],
            "patch",
        )
        expected |= dict.fromkeys(range(*key_range), value)
        assert collect_sorted_rows(table.read()) == list(expected.items())
        base_layers.append(table.current().layers[0])
    assert (
        base_layers[0] == base_layers[2] != base_layers[3]
        and len(table.current().layers) == 2
    )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.patch(
            spark.range(1).filter("raise_error('stopped') IS NULL"), ["id"], "patch"
        )
    assert table.read().count() == 3
    table.publish(table.read().union(spark.range(2)))
    assert table.read().count() == 5


def test_latest_journal_entry_is_found_without_full_scan(spark, tmp_path, monkeypatch):
    log = Journal(spark, str(tmp_path))
    exists_calls = []
    original_exists = journal.exists
    assert log.latest() is None
    for number in range(70):
        log.append({"number": number})
        assert log.latest() == {"number": number}
    monkeypatch.setattr(
        journal,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    log.latest()
    assert len(exists_calls) <= 14
