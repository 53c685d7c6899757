"""Test shared scratch directories and concurrent job execution."""

from types import SimpleNamespace

import pytest

from hearthscore.runtime import (
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
    repartition_small_scan,
)
from tests.helpers import physical_plan


def make_stub_session(master: str, conf: dict[str, str]):
    """Return a stub SparkSession whose context has no checkpoint directory set."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session, "x")
    second = new_scratch_path(session, "x")
    assert first != second and first.startswith("hdfs:///shared/hearthscore/x-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, {}))


def test_large_scan_is_not_repartitioned(spark):
    assert "Exchange" not in physical_plan(repartition_small_scan(spark.range(10**12)))


def test_concurrent_jobs_inherit_local_properties_and_propagate_exceptions(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "test")
    results = run_concurrently(
        spark, [lambda: context.getLocalProperty("owner"), lambda: 2]
    )
    context.setLocalProperty("owner", None)
    assert results == ["test", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])
