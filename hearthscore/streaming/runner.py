"""Helpers for configuring and starting streaming queries over file sources."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hearthscore.sources.files import is_file

# By default Spark ignores files a week older than the newest, which could skip late-arriving files.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress metrics would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class FileStreamSource:
    """A file source with an explicit schema. ``path`` may be a folder, a file or a glob.

    ``max_files`` limits the files per micro-batch; the rest are deferred to later batches.
    """

    path: str
    schema: StructType | str
    max_files: int | None = None
    file_format: str = "parquet"

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema).options(**_MAX_FILE_AGE_OPTIONS)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        # Spark can stream a single file only through a glob.
        glob_path = re.sub(r"[^/]+$", r"{\g<0>}", self.path)
        return reader.load(
            glob_path if is_file(spark, self.path) else self.path, self.file_format
        )

    def so_far(self, spark: SparkSession) -> DataFrame:
        """Read the currently available files as a batch DataFrame."""
        return spark.read.load(self.path, self.file_format, self.schema)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query with trigger ``interval``. If None, process the available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def create_append_writer(df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Create an append-mode Parquet writer. The sink's metadata log ensures exactly-once output."""
    return df.writeStream.format("parquet").option("path", output_dir)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless configured otherwise.

    Unbounded state would outgrow the default on-heap store. A query copies the session config when
    it starts, so the original config can be restored on exit.
    """
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
