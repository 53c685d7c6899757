"""Spark session utilities: shared scratch storage, size estimation and concurrent jobs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Optional settings that reduce planning and codegen overhead across many short jobs. The CLI
# applies them to its session; they do not affect results.
SESSION_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_JOBS = 8

# Spark does not create input splits smaller than this, regardless of how many cores are idle.
MIN_SCAN_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 64 << 10
MIN_REPARTITION_SPEEDUP = 4

SKETCHES_PER_CORE = 4


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hearthscore-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/hearthscore/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, preserving its partitioning and row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as a Parquet table in the shared directory.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size,
    which Spark uses to decide whether to broadcast it in a join.
    """
    staging_dir = new_scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(staging_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(staging_dir)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate without scanning the data."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(frame: DataFrame) -> bool:
    """Tell whether ``frame`` is estimated to be within ``spark.sql.autoBroadcastJoinThreshold``.

    Files are judged by their compressed size, so this alone does not make a broadcast safe.
    """
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    return (
        not frame.isStreaming
        and estimate_size_bytes(frame) <= sql_conf.autoBroadcastJoinThreshold()
    )


def repartition_small_scan(
    frame: DataFrame, speedup: int = MIN_REPARTITION_SPEEDUP
) -> DataFrame:
    """Repartition a scan too small for Spark to split, to parallelize expensive per-row work.

    The shuffle is skipped unless it multiplies the task count by at least ``speedup``. Streaming
    DataFrames are returned unchanged because their micro-batches can be any size.
    """
    if frame.isStreaming:
        return frame
    size_bytes = estimate_size_bytes(frame)
    cores = frame.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, size_bytes // MIN_TASK_BYTES)
    splits = 1 + size_bytes // MIN_SCAN_SPLIT_BYTES
    return frame.repartition(tasks) if tasks >= speedup * splits else frame


def coalesce_for_sketches(frame: DataFrame) -> DataFrame:
    """Coalesce partitions ahead of a sketch aggregation, without a shuffle.

    Each task emits one sketch per group and a single task merges them, so the partition count must
    scale with the cluster size rather than the input size.
    """
    spark = frame.sparkSession
    parallelism = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return frame.coalesce(SKETCHES_PER_CORE * parallelism)


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    The jobs inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side summary rows, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
