"""Splitting a multi-step shard exchange into separate jobs to limit shuffle disk usage."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.llm.buckets import BUCKET_KEY, ShardBucketing
from hearthscore.llm.shards import Bundle, Shards
from hearthscore.runtime import stage
from hearthscore.sources.files import ScratchFolders

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = Lock()
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
# The final job needs the texts and all replies at once, so it processes the shards in batches.
_LAST_PARTS = 2


class Phases:
    """Materializes results between jobs and cleans up each job's shuffle files when it ends.

    Spark only supports bucketed reads from tables, so each job's output directory is registered as
    an external table in the session catalog until the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders = ScratchFolders(spark)
        self._buckets, self._tables = None, []

    def __enter__(self) -> "Phases":
        return self

    def __exit__(self, *_) -> None:
        while self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._tables.pop()}")

    def keep(self, *messages: Shards | Bundle) -> list[Shards]:
        """Write compressed messages to shared storage in one job and return the stored versions.

        Each message is written to its sender's bucket, or to its receiver's if already delivered.
        """
        bundles = [
            m if isinstance(m, Bundle) else Bundle(m.rows, [m]) for m in messages
        ]
        messages = [message for bundle in bundles for message in bundle.parts]
        self._buckets = self._buckets or ShardBucketing(
            self._spark, messages[0].count, messages[0].tasks()
        )
        keyed = (
            self._buckets.keyed(rows, _get_holder_column(parts[0]))
            for rows, parts in bundles
        )
        rows = reduce(DataFrame.union, keyed)
        folder = self._folders.create("parcels")
        table = f"hearthscore_parcels_{uuid.uuid4().hex}"
        self._tables.append(table)
        writer = rows.write.partitionBy("topic").bucketBy(
            self._buckets.count, BUCKET_KEY
        )
        with _enable_shuffle_cleanup(self._spark):
            writer.saveAsTable(
                table, "parquet", path=folder, **_UNCOMPRESSED_WRITE_OPTIONS
            )

        def read_stored(message: Shards) -> Shards:
            # Without aliases, Spark conflates two scans of one table and a union loses bucketing.
            columns = [F.col(name).alias(name) for name in rows.columns]
            topic_rows = (
                self._spark.table(table)
                .filter(F.col("topic") == message.topic)
                .select(columns)
            )
            return replace(
                message,
                rows=topic_rows,
                folder=folder,
                buckets=self._buckets,
                held_by=_get_holder_column(message),
            )

        return [read_stored(message) for message in messages]

    def release(self, *messages: Shards) -> None:
        """Delete messages written by :meth:`keep` that no later job needs."""
        for message in messages:
            self._folders.remove(message.folder, f"topic={message.topic}")

    def finish(
        self, shards: Shards, func: Callable[..., dict], schema: str, *messages: Shards
    ) -> DataFrame:
        """Materialize and return the result of ``shards.apply``, and release its ``messages``."""
        results = []
        for batch in range(min(_LAST_PARTS, shards.count)):
            batch_filter = f"shard * {_LAST_PARTS} DIV {shards.count} = {batch}"
            batch_shards, *batch_messages = (
                replace(s, rows=s.rows.filter(batch_filter))
                for s in (shards, *messages)
            )
            with _enable_shuffle_cleanup(self._spark):
                results.append(
                    stage(
                        batch_shards.apply(func, schema, *batch_messages),
                        "shard-results",
                    )
                )
        self.release(*messages)
        return reduce(DataFrame.union, results)


def _get_holder_column(message: Shards) -> str:
    return message.held_by or "sender"


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
