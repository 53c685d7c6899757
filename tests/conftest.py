"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hearthscore.operators.classifiers import fit
from hearthscore.operators.examples import Examples
from hearthscore.queries.inputs import build_study_master
from hearthscore.runtime import SESSION_SETTINGS
from hearthscore.sources.layout import study_folder
from hearthscore.sources.model_store import save_model
from hearthscore.studies import STUDIES
from tests import odd_tables
from tests.helpers import FAST_FOREST


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write(folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Override the session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def shuffled_joins(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def model_dir(spark, small_dir, tmp_path_factory) -> str:
    """A folder with a small saved model for each study."""
    folder = str(tmp_path_factory.mktemp("models"))
    for study in STUDIES:
        model = fit(
            FAST_FOREST,
            Examples.whole(build_study_master(spark, small_dir, study), study),
        )
        save_model(spark, model, study_folder(folder, study), version=1)
    return folder
