"""Shared test assertions, Spark metrics helpers and brute-force reference implementations."""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from types import SimpleNamespace

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.functions.text import WHITE_SPACE
from hearthscore.operators.candidates import GRADIENT_BOOSTING, RANDOM_FOREST

FAST_BOOSTING = GRADIENT_BOOSTING.with_settings(maxIter=2, maxDepth=2)
FAST_FOREST = RANDOM_FOREST.with_settings(numTrees=5, maxDepth=3)
FAST_CANDIDATES = (FAST_BOOSTING, FAST_FOREST)


def collect_sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 7) if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point summation error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def write_files(folder: Path, files: dict[str, str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())


def run_jobs_concurrently(jobs: Mapping[str, Callable]) -> dict[str, Future]:
    """Run small Spark jobs concurrently. A failure is raised in the test that reads its result."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the block's stages and its records read, shuffled and written, using an event log."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    stats = SimpleNamespace()
    conf = jvm.SparkConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(f"file://{log_dir}"),
            conf,
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield stats
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in Path(log_dir, "events").read_bytes().splitlines()
        ]
    tasks = [event for event in events if "Task Metrics" in event]
    tasks_per_stage = Counter(task["Stage ID"] for task in tasks)
    stats.stages, stats.most_tasks = len(tasks_per_stage), max(tasks_per_stage.values())
    metrics = [task["Task Metrics"] for task in tasks]
    stats.read = sum(m["Input Metrics"]["Records Read"] for m in metrics)
    stats.shuffled = sum(
        m["Shuffle Write Metrics"]["Shuffle Records Written"] for m in metrics
    )
    stats.written = sum(m["Output Metrics"]["Records Written"] for m in metrics)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def decimal_or_none(text: str) -> float | None:
    text = text.strip(WHITE_SPACE)
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return float(text) if math.isfinite(float(text)) else None
    return None


def pair_outcomes(labels, scores) -> np.ndarray:
    """Compare every positive with every negative: 1 if it scores higher, 0.5 on a tie, else 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :]) + 1
    ) / 2


def pairwise_auc(labels, scores) -> float | None:
    outcomes = pair_outcomes(labels, scores)
    return float(outcomes.mean()) if outcomes.size else None
