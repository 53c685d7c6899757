"""Corpus-wide group-by and join-back for high-cardinality keys (about one per word).

One row per word would shuffle many times the corpus size. Instead, texts are partitioned into
shards of bounded size. Each shard pre-aggregates its keys and *sends* them to the shards that own
them, as one message (a row of integer arrays) per destination, which Spark encodes, compresses and
groups. The owners *reply* in request order, so keys are not sent back and document ids are never
sent. A shard sends each key once, regardless of its frequency.

All steps are grouped Arrow functions in one lazy plan, in which Spark reuses the shuffle of the
texts. Shard contents depend only on the data, so any task can be retried. An exchange with many
steps can compress its arrays and be split into several jobs by ``phases.Phases``.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthscore.llm.arrays import factorize, find_run_offsets, sum_by_group
from hearthscore.llm.buckets import BUCKET_KEY, ShardBucketing
from hearthscore.llm.compression import COMPRESSED_SCHEMA, compress, decompress
from hearthscore.llm.frames import with_copy_index
from hearthscore.runtime import get_shuffle_partitions

# A task needs about 30 times this much memory. Larger shards pack and pre-aggregate better.
SHARD_BYTES = 8 << 20
_ROW_BYTES = 16
_MAX_SPLIT = 8
_SHARDS_PER_TASK = 6

_ADDRESS_SCHEMA = "shard int, sender int, topic int"
_PAYLOAD_SCHEMA = "keys array<bigint>, values array<array<bigint>>"
_topic_counter = itertools.count()


class Records(NamedTuple):
    """A shard's outgoing records: integer keys, ideally ascending, and integer value columns.

    Each record is routed to shard ``route % n_shards``.
    """

    routes: np.ndarray
    keys: np.ndarray
    values: Sequence[np.ndarray]

    @classmethod
    def abridged(cls, hashes: np.ndarray, *values: np.ndarray) -> "Records":
        """Build records keyed by the high 32 bits of each hash and routed by the low 32 bits.

        At any corpus size, about one key in 4,000 then collides with another on the owning shard.
        """
        return cls(hashes & 0xFFFFFFFF, hashes >> 32, values)


class Inbox:
    """The ``keys`` and ``values`` that one shard has received, ordered by sender.

    ``columns`` holds the values in their received dtypes, which may be too narrow for arithmetic.
    """

    def __init__(self, messages: pa.Table, shard: int, n_shards: int):
        messages = messages.sort_by("sender")
        self.shard, self.shards = shard, n_shards
        if "keys" in messages.column_names:
            sizes = pc.list_value_length(messages["keys"])
            self.keys = _flatten_to_numpy(messages["keys"]).view(np.uint64)
            n_columns = len(messages["values"][0]) if messages.num_rows else 0
            self.columns = [
                _flatten_to_numpy(pc.list_element(messages["values"], i))
                for i in range(n_columns)
            ]
        else:
            sizes, (self.keys, self.columns) = messages["records"], decompress(messages)
        self._senders = messages["sender"].to_numpy()
        self._sizes = sizes.to_numpy()

    @cached_property
    def values(self) -> list[np.ndarray]:
        return [column.astype(np.int64, copy=False) for column in self.columns]

    @property
    def senders(self) -> np.ndarray:
        return np.repeat(self._senders, self._sizes)

    def places(self, routes: np.ndarray) -> np.ndarray:
        """Return the reply index of each record that this shard sent with ``routes``."""
        if len(routes) != len(self.keys):
            raise RuntimeError(
                "The input changed while it was read; write it to a table first"
            )
        return get_reply_indices(routes, self.shards)

    def answers(self, routes: np.ndarray, n_columns: int = 1) -> list[np.ndarray]:
        """Return the replies aligned with the records that this shard sent with ``routes``."""
        reply_indices = self.places(routes)
        replies = np.empty((n_columns, len(routes)), np.int64)
        for reply, column in zip(replies, self.columns):
            reply[:] = column.take(reply_indices)
        return list(replies)


@dataclass(frozen=True)
class Shards:
    """Rows partitioned into ``count`` shards by their ``shard`` column. Messages have a ``topic``.

    Task functions receive the shard's rows as a table, or its records as an :class:`Inbox`,
    followed by an :class:`Inbox` for each side input. ``compressed`` shards send their arrays as
    binary values, which are smaller but opaque to SQL.

    Messages persisted in a ``folder`` are stored in ``buckets``. ``held_by`` names the bucketing
    column: the ``sender`` or the destination ``shard``. Messages bucketed by destination are read
    without a shuffle.
    """

    rows: DataFrame
    count: int
    topic: int | None = None
    compressed: bool = False
    folder: str | None = None
    buckets: ShardBucketing | None = None
    held_by: str | None = None

    @classmethod
    def by(cls, df: DataFrame, key: Column, min_shards: float) -> "Shards":
        """Partition rows by an integer key into at least ``min_shards`` shards.

        The shard count is raised towards one per shuffle partition, but capped so that the
        messages, whose number is quadratic in the shard count, do not outweigh the data.
        """
        target_shards = min(
            get_shuffle_partitions(df.sparkSession), _MAX_SPLIT * min_shards
        )
        n_shards = math.ceil(max(min_shards, target_shards, 1))
        return cls(
            df.withColumn("shard", F.pmod(key, F.lit(n_shards)).cast("int")), n_shards
        )

    @classmethod
    def of_texts(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        """Hash-partition documents by id and text to spread duplicate texts and sources evenly.

        If a shard is oversized, e.g. from many duplicates of one row, identical rows are salted
        with their ``copy`` index, which is otherwise 0.
        """
        key = F.xxhash64("doc_id", "text").bitwiseXOR(F.col("copy"))
        size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        min_shards = (docs.agg(F.sum(size)).first()[0] or 0) / shard_bytes
        shards = cls.by(docs.withColumn("copy", F.lit(0).cast("long")), key, min_shards)
        # Exclude each shard's longest text, because repartitioning cannot split a single row.
        loads = shards.rows.groupBy("shard").agg(
            (F.sum(size) - F.max(size)).alias("load")
        )
        if (loads.agg(F.max("load")).first()[0] or 0) <= 2 * shard_bytes:
            return shards
        return cls.by(with_copy_index(docs), key, min_shards)

    def apply(
        self, func: Callable[..., dict | pa.Table], schema: str, *side_inputs: "Shards"
    ) -> DataFrame:
        """Apply ``func`` to every non-empty shard. Its output columns are matched by name."""
        n_shards = self.count
        is_packed = self.topic is not None
        topics = [s.topic for s in side_inputs]
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_cogroup(shard_data: pa.Table, messages: pa.Table) -> pa.Table:
            if not shard_data.num_rows:
                return arrow_schema.empty_table()
            shard = shard_data["shard"][0].as_py()
            inboxes = [
                Inbox(
                    messages.filter(pc.equal(messages["topic"], topic)), shard, n_shards
                )
                for topic in topics
            ]
            columns = func(
                Inbox(shard_data, shard, n_shards) if is_packed else shard_data,
                *inboxes,
            )
            return pa.table(columns).select(arrow_schema.names).cast(arrow_schema)

        def apply_group(shard_data: pa.Table) -> pa.Table:
            return apply_cogroup(shard_data, None)

        group_by = (
            _group_by_bucket
            if self.held_by == "shard"
            else partial(_group_by_shard, tasks=self.tasks())
        )
        if not side_inputs:
            return group_by([self]).applyInArrow(apply_group, schema)
        return (
            group_by([self])
            .cogroup(group_by(side_inputs))
            .applyInArrow(apply_cogroup, schema)
        )

    def send(self, func: Callable[..., Records], *side_inputs: "Shards") -> "Shards":
        """Apply ``func`` to each shard and route the resulting records to their destinations."""
        messages_df, (outgoing,) = self.send_several(
            lambda *inputs: [func(*inputs)], 1, *side_inputs
        )
        return replace(outgoing, rows=messages_df)

    def send_several(
        self,
        func: Callable[..., Sequence[Records]],
        n_topics: int,
        *side_inputs: "Shards",
    ) -> "Bundle":
        """Route the ``n_topics`` record sets that ``func`` produces in one pass over each shard."""
        n_shards, compressed = self.count, self.compressed
        topics = list(itertools.islice(_topic_counter, n_topics))

        def build_messages(shard_data: pa.Table | Inbox, *inboxes: Inbox) -> pa.Table:
            sender = (
                shard_data.shard
                if isinstance(shard_data, Inbox)
                else shard_data["shard"][0].as_py()
            )
            tables = []
            for topic, records in zip(topics, func(shard_data, *inboxes), strict=True):
                messages = _pack_messages(records, n_shards, compressed)
                size = len(messages["shard"])
                headers = {
                    "sender": np.full(size, sender),
                    "topic": np.full(size, topic),
                }
                tables.append(pa.table(messages | headers))
            return pa.concat_tables(tables)

        messages_df = self.apply(
            build_messages,
            f"{_ADDRESS_SCHEMA}, {COMPRESSED_SCHEMA if compressed else _PAYLOAD_SCHEMA}",
            *side_inputs,
        )
        outgoing = replace(self, folder=None, held_by=None)
        parts = [
            replace(outgoing, rows=messages_df.where(F.col("topic") == t), topic=t)
            for t in topics
        ]
        return Bundle(messages_df, parts)

    def returned(self) -> "Shards":
        """Route messages back to their senders, so that a shard can reuse its own output."""
        swapped_df = self.rows.withColumns(
            {"shard": F.col("sender"), "sender": F.col("shard")}
        )
        held_by = {"sender": "shard", "shard": "sender"}.get(self.held_by)
        return replace(self, rows=swapped_df, held_by=held_by)

    def delivered(self) -> "Shards":
        """Bucket messages by destination shard, unless they already are."""
        if self.held_by == "shard":
            return self
        return replace(
            self, rows=self.buckets.deal(self.rows, "shard"), held_by="shard"
        )

    def reply(
        self, func: Callable[..., Sequence[np.ndarray]], *side_inputs: "Shards"
    ) -> "Shards":
        """Apply ``func`` to the received records and send the resulting columns to the senders."""

        def build_reply(received: Inbox, *inboxes: Inbox) -> Records:
            return Records(
                received.senders, np.zeros_like(received.keys), func(received, *inboxes)
            )

        return self.send(build_reply, *side_inputs)

    def tasks(self) -> int:
        """Return the number of tasks to use for a step on these shards."""
        spark = self.rows.sparkSession
        n_tasks = get_shuffle_partitions(spark)
        if self.compressed and self.topic is not None:
            # Processing one shard's compressed messages costs little more than starting a task.
            cores = spark.sparkContext.defaultParallelism
            n_tasks = min(
                n_tasks, cores * math.ceil(self.count / cores / _SHARDS_PER_TASK)
            )
        return max(n_tasks, self.count // 16)


class Bundle(NamedTuple):
    """The output of a multi-topic send: all message ``rows``, and their ``parts`` by topic."""

    rows: DataFrame
    parts: list[Shards]


def get_reply_indices(routes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the reply index of each record sent with ``routes``."""
    reply_indices = np.empty(len(routes), np.uint32)
    order = np.argsort(_get_destination_shards(routes, n_shards), kind="stable")
    reply_indices[order] = np.arange(len(routes), dtype=np.uint32)
    return reply_indices


def totals(received: Inbox) -> list[np.ndarray]:
    """Sum each value column by key and return the totals aligned with the received records."""
    first_indices, group_ids = factorize(received.keys)
    return [
        sum_by_group(group_ids, values, len(first_indices))[group_ids]
        for values in received.values
    ]


def _group_by_shard(parts: Sequence[Shards], tasks: int) -> GroupedData:
    union_df = reduce(DataFrame.union, (part.rows for part in parts))
    return union_df.repartitionById(tasks, "shard").groupBy("shard")


def _group_by_bucket(parts: Sequence[Shards]) -> GroupedData:
    # A union keeps the partitioning that all its inputs share, so grouping adds no shuffle.
    return reduce(DataFrame.union, (part.delivered().rows for part in parts)).groupBy(
        BUCKET_KEY
    )


def _get_destination_shards(routes: np.ndarray, n_shards: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than modulo.
    floored = routes // n_shards
    floored *= n_shards
    return np.subtract(routes, floored, out=floored).astype(
        np.min_scalar_type(n_shards)
    )


def _pack_messages(records: Records, n_shards: int, compressed: bool) -> dict:
    """Build one row per destination shard, with an array of keys and one array per value column."""
    destinations = _get_destination_shards(records.routes, n_shards)
    is_sorted = (destinations[:-1] <= destinations[1:]).all()
    order = slice(None) if is_sorted else np.argsort(destinations, kind="stable")
    destinations = destinations[order]
    record_offsets = find_run_offsets(destinations)
    address = {"shard": destinations[record_offsets[:-1]]}
    if compressed:
        return address | compress(
            records.keys[order], [v[order] for v in records.values], record_offsets
        )
    keys, *values = (
        pa.ListArray.from_arrays(
            record_offsets, column[order].astype(np.int64, copy=False)
        )
        for column in (records.keys, *records.values)
    )
    destination_order = (
        np.arange(len(values) * len(keys)).reshape(len(values), -1).T.ravel()
    )
    value_offsets = np.arange(len(keys) + 1) * len(values)
    values = pa.concat_arrays(values)
    return address | {
        "keys": keys,
        "values": pa.ListArray.from_arrays(
            value_offsets, values.take(destination_order)
        ),
    }


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
