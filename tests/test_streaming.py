"""Streaming results must match batch results regardless of batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthscore.operators.joins import HotKeys
from hearthscore.operators.masters import build_master
from hearthscore.plans.scoring import score_all
from hearthscore.queries.streams import (
    STREAM_CONFUSION_MATRIX_SQL,
    STREAM_REQUEST_COUNTS_SQL,
)
from hearthscore.sources.layout import study_folder
from hearthscore.sources.model_store import load_model, save_model
from hearthscore.sources.tables import read_table, read_tables, table_path
from hearthscore.sources.versioned import VersionedTable
from hearthscore.streaming.counters import start_confusion_counts, start_request_counts
from hearthscore.streaming.masters import (
    start_stream_static_join,
    start_stream_stream_join,
)
from hearthscore.streaming.runner import FileStreamSource
from hearthscore.streaming.scoring import start_scoring
from hearthscore.studies import PREGNANCY, VIOLENCE
from tests.helpers import assert_same_rows, connect_duckdb, measured

DELIVERIES = range(3)


class FileDeliverySimulator:
    """Writes a table in interleaved thirds, each file's mtime a year before the previous one's."""

    def __init__(self, data_dir: str, name: str, parent_dir: Path):
        self.table = pq.read_table(table_path(data_dir, name))
        self.path = str(parent_dir / name)
        os.mkdir(self.path)

    def deliver(self, part: int) -> None:
        mtime = 1.7e9 - len(os.listdir(self.path)) * 365 * 86_400
        file_path = f"{self.path}/{part}.parquet"
        pq.write_table(self.table[part :: len(DELIVERIES)], file_path)
        os.utime(file_path, (mtime, mtime))


class FailAfterCommitTable(VersionedTable):
    """Simulates a failure after the table commit but before the checkpoint commit."""

    def publish(self, df, tag="full"):
        super().publish(df, tag)
        raise RuntimeError("stopped")


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "output"), str(tmp_path / "checkpoint")


def test_scoring_is_exactly_once_across_restarts(
    spark, odd_dir, model_dir, tmp_path, folders
):
    simulator = FileDeliverySimulator(odd_dir, "score_requests", tmp_path)
    for parts in ([], [0], [], [1, 2]):
        for part in parts:
            simulator.deliver(part)
        start_scoring(
            spark, simulator.path, model_dir, *folders, max_files=1
        ).awaitTermination()
    expected_df = score_all(read_table(spark, odd_dir, "score_requests"), model_dir)
    assert_same_rows(spark.read.parquet(folders[0]), expected_df)


def test_large_batch_after_small_batch_uses_all_input_splits(
    spark, medium_dir, model_dir, tmp_path, folders, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    requests_df = read_table(spark, medium_dir, "score_requests")
    input_dir = tmp_path / "inbox"
    requests_df.write.parquet(f"{input_dir}/first")
    requests_df.repartition(24).write.parquet(f"{tmp_path}/second")
    query = start_scoring(
        spark, f"{input_dir}/*", model_dir, *folders, every="100 milliseconds"
    )
    query.processAllAvailable()
    with measured(spark) as metrics:
        (tmp_path / "second").rename(input_dir / "second")
        while query.lastProgress.batchId < 1 or query.status["isDataAvailable"]:
            query.processAllAvailable()
    query.stop()
    assert (metrics.most_tasks, metrics.shuffled) == (24, 0)


def test_restart_loads_new_model_and_preserves_existing_scores(
    spark, odd_dir, model_dir, tmp_path, folders
):
    simulator = FileDeliverySimulator(odd_dir, "score_requests", tmp_path)
    model_store_dir = str(tmp_path / "models")
    model = load_model(spark, study_folder(model_dir, VIOLENCE)).model
    for version in (1, 2):
        save_model(
            spark, model, study_folder(model_store_dir, VIOLENCE), version=version
        )
        simulator.deliver(version)
        start_scoring(
            spark, simulator.path, model_store_dir, *folders, only=[VIOLENCE]
        ).awaitTermination()
    requests_df = spark.read.parquet(simulator.path).filter("route = 'violencia'")
    assert_same_rows(
        spark.read.parquet(folders[0]).select("request_id", "model_version"),
        requests_df.selectExpr("request_id", "request_id % 3"),
    )


def test_stream_static_join_is_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, folders
):
    modules = read_tables(spark, odd_dir, PREGNANCY.modules)
    simulator = FileDeliverySimulator(odd_dir, "births", tmp_path)
    births_source = FileStreamSource(simulator.path, modules["births"].schema)
    for part in DELIVERIES:
        simulator.deliver(part)
        start_stream_static_join(
            spark, PREGNANCY, births_source, modules, *folders
        ).awaitTermination()
        # Simulate a failure between writing a batch and committing it to the checkpoint.
        for commit_file in Path(folders[1], "commits").glob(f"*{part}*"):
            commit_file.unlink()
    assert_same_rows(
        spark.read.parquet(folders[0]).drop("batch"), build_master(PREGNANCY, modules)
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        start_stream_static_join(
            spark, PREGNANCY, births_source, modules, folders[0], str(tmp_path / "new")
        )


def test_salted_join_matches_rows_across_restarts(spark, odd_dir, tmp_path, folders):
    modules = read_tables(spark, odd_dir, VIOLENCE.modules)
    simulators = {
        name: FileDeliverySimulator(odd_dir, name, tmp_path) for name in modules
    }
    sources = {
        name: FileStreamSource(simulators[name].path, df.schema)
        for name, df in modules.items()
    }
    initial_hot_keys = {
        "violence_respondents": HotKeys(left=[("",)], right=[("112",)], salts=5)
    }
    original_conf = dict(spark.conf.getAll)
    for part in DELIVERIES:
        simulators["violence"].deliver(part)
        simulators["respondents"].deliver(DELIVERIES[-1] - part)
        hot_keys = None if part else initial_hot_keys
        start_stream_stream_join(
            spark, VIOLENCE, sources, *folders, hot_keys=hot_keys
        ).awaitTermination()
    assert_same_rows(spark.read.parquet(folders[0]), build_master(VIOLENCE, modules))
    assert spark.conf.getAll == original_conf


def test_skewed_placeholder_key_is_salted_when_stream_starts_empty(
    spark, tmp_path, folders, caplog
):
    key_expr = "CASE id % 3 WHEN 0 THEN '0000000000  0' WHEN 1 THEN 'undeclared' ELSE string(id) END"
    violence_df = spark.range(30_000).selectExpr(f"{key_expr} AS caseid", "id AS d113")
    modules = {
        "violence": violence_df,
        "respondents": violence_df.select("caseid").distinct(),
    }
    sources = {
        name: FileStreamSource(str(tmp_path / name), df.schema)
        for name, df in modules.items()
    }
    for name in modules:
        (tmp_path / name).mkdir()
    start_stream_stream_join(spark, VIOLENCE, sources, *folders).awaitTermination()
    for name, df in modules.items():
        df.write.mode("append").parquet(sources[name].path)
    rebuild_dirs = str(tmp_path / "rebuilt"), str(tmp_path / "new-checkpoint")
    for (output_dir, checkpoint_dir), hot_key in (
        (folders, "00000000000"),
        (rebuild_dirs, "undeclared"),
    ):
        start_stream_stream_join(
            spark, VIOLENCE, sources, output_dir, checkpoint_dir
        ).awaitTermination()
        output_df = spark.read.parquet(output_dir)
        assert_same_rows(output_df, build_master(VIOLENCE, modules))
        rows_per_task = (
            output_df.filter(output_df.CASEID == hot_key)
            .groupBy("_metadata.file_name")
            .count()
        )
        assert max(count for _, count in rows_per_task.collect()) < 10_000 / 3
    assert caplog.text.count("has 1 hot keys that need a state rebuild") == 1


def test_stream_stream_join_rejects_study_with_outer_joins(spark, folders):
    with pytest.raises(ValueError, match="unmatched"):
        start_stream_stream_join(spark, PREGNANCY, {}, *folders)


@pytest.mark.parametrize(
    "start, source, statement",
    [
        (start_request_counts, "score_requests", STREAM_REQUEST_COUNTS_SQL),
        (start_confusion_counts, "holdout_scores", STREAM_CONFUSION_MATRIX_SQL),
    ],
    ids=["requests", "confusion"],
)
def test_counts_are_correct_after_late_data_and_mid_batch_failure(
    spark, odd_dir, tmp_path, folders, start, source, statement
):
    simulator, (output_dir, checkpoint_dir) = (
        FileDeliverySimulator(odd_dir, source, tmp_path),
        folders,
    )
    table = VersionedTable(spark, output_dir)
    simulator.deliver(0)
    start(simulator.path, table, checkpoint_dir).awaitTermination()
    simulator.deliver(1)
    with pytest.raises(StreamingQueryException, match="stopped"):
        start(
            simulator.path, FailAfterCommitTable(spark, output_dir), checkpoint_dir
        ).awaitTermination()
    simulator.deliver(2)
    start(simulator.path, table, checkpoint_dir).awaitTermination()
    assert_same_rows(
        table.read(), connect_duckdb(odd_dir).execute(statement).fetchall()
    )
