"""Equi-joins that handle data skew by salting hot keys.

Placeholder, blank and null keys are common in field data. Adaptive query execution can split such a
key only on the preserved side of an outer join, and not at all in a stateful stream. Here a hot key
is salted on the side where it has more rows, and the other side's rows for that key are replicated
to every salt. The result is always the same as that of an unsalted join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from hearthscore.functions.text import quoted
from hearthscore.operators.columns import union_by_name
from hearthscore.runtime import (
    fits_broadcast,
    run_concurrently,
    get_shuffle_partitions,
    stage,
)

HOT_KEY_ROWS = 5_000
SAMPLE_FRACTION = 0.01
# A key outside the top thousand has under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
SALTS_PER_TASK = 4
# Maximum uncompressed size of a broadcast side, and the fixed overhead per row and field.
# The hash table is larger still, and a single process builds the tables for all concurrent joins.
MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES, _FIELD_BYTES = 48, 8

_SALT_COL = "_salt"
_MATCHED_COL = "_matched"
_FILTERING_JOINS = ("left_semi", "left_anti")


@dataclass(frozen=True)
class HotKeys:
    """Hot key values, each listed only under the side on which it is salted.

    For a left join, a key may be listed under ``right`` only if it exists on the right side.
    ``broadcast`` means that the right side was measured and can be broadcast without salting.
    """

    left: Sequence[Sequence] = ()
    right: Sequence[Sequence] = ()
    salts: int = 1
    broadcast: bool = False

    def also_left(self, keys: Sequence[Sequence], num_salts: int) -> "HotKeys":
        """Add keys that are known to be hot on the left, unless they are already salted."""
        new_keys = [
            key for key in dict.fromkeys(keys) if key not in (*self.left, *self.right)
        ]
        return (
            HotKeys([*self.left, *new_keys], self.right, max(self.salts, num_salts))
            if new_keys
            else self
        )

    def missing_from(self, other: "HotKeys") -> set[tuple]:
        """Return the keys that ``other`` doesn't salt on the same side."""
        sides = ((self.left, other.left), (self.right, other.right))
        return {
            key
            for keys, other_keys in sides
            for key in set(map(tuple, keys)) - set(map(tuple, other_keys))
        }


def find_hot_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> HotKeys:
    """Estimate the most frequent join keys from a sample of the key columns.

    The estimate affects only partitioning, never the join result.
    """
    return find_hot_keys_for_joins(left, [(right, on)])[0]


def find_hot_keys_for_joins(
    left: DataFrame,
    joins: Sequence[tuple[DataFrame, Sequence[str]]],
    is_sampled: bool = False,
) -> list[HotKeys]:
    """Find the hot keys for each ``(right, on)`` pair in a single scan of ``left``.

    ``is_sampled`` means that each side is already a random ``SAMPLE_FRACTION`` of its table.
    """
    if not joins:
        return []
    joins = [(right.dropna(subset=list(on)), on) for right, on in joins]
    if not is_sampled:
        joins = [(right.sample(SAMPLE_FRACTION, seed=1), on) for right, on in joins]
        key_cols = dict.fromkeys(name for _, on in joins for name in on)
        left = left.sample(SAMPLE_FRACTION, seed=0).select(*key_cols)
        if len(joins) > 1:
            left = stage(left, "key-probe")
    return run_concurrently(
        left.sparkSession, [partial(_select_hot_keys, left, *join) for join in joins]
    )


def _select_hot_keys(
    left_probe: DataFrame, right_probe: DataFrame, on: Sequence[str]
) -> HotKeys:
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(left_probe.sparkSession)
    # With no more salts than rows, replicating the other side costs no more than the join's output.
    min_rows = max(HOT_KEY_ROWS, num_salts)
    samples = [
        sample.select(*on, F.lit(side).alias("_side"))
        for side, sample in enumerate((left_probe, right_probe))
    ]
    top_keys = (
        union_by_name(samples)
        .groupBy(*on)
        .agg(F.expr("count(*) AS _rows"), F.expr("avg(_side) > 0.5 AS _mostly_right"))
        .filter(f"_rows >= {min_rows * SAMPLE_FRACTION}")
        .orderBy(F.desc("_rows"))
        .take(MAX_HOT_KEYS)
    )
    return HotKeys(
        left=[row[: len(on)] for row in top_keys if not row["_mostly_right"]],
        right=[row[: len(on)] for row in top_keys if row["_mostly_right"]],
        salts=num_salts,
    )


def can_broadcast(side: DataFrame, on: Sequence[str]) -> bool:
    """Return whether a side is small in both estimated and uncompressed size, with no hot key."""
    if not fits_broadcast(side):
        return False
    field_lengths = (
        F.coalesce(F.octet_length(F.col(quoted(field.name)).cast("string")), F.lit(0))
        for field in side.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = sum(field_lengths, F.lit(_ROW_BYTES + _FIELD_BYTES * len(side.columns)))
    # Every row counts towards the size. Rows outside the key sample are grouped under a null key.
    has_key = F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in on))
    sampled_key = F.when(has_key & (F.rand(0) < SAMPLE_FRACTION), F.xxhash64(*on))
    total_bytes, max_key_rows = (
        side.select(sampled_key.alias("key"), row_bytes.alias("bytes"))
        .coalesce(1)
        .groupBy("key")
        .agg(F.sum("bytes").alias("bytes"), F.count("key").alias("probed"))
        .agg(F.sum("bytes"), F.max("probed"))
        .first()
    )
    return not total_bytes or (
        total_bytes <= MAX_BROADCAST_BYTES
        and max_key_rows < HOT_KEY_ROWS * SAMPLE_FRACTION
    )


def find_keys_to_salt(left: DataFrame, right: DataFrame, on: Sequence[str]) -> HotKeys:
    """Find the hot keys that need salting. There are none if ``right`` can be broadcast."""
    return (
        HotKeys(broadcast=True)
        if can_broadcast(right, on)
        else find_hot_keys(left, right, on)
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, salting hot keys to spread them across tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Streams cannot be sampled for
    hot keys, so ``hot`` is required for streaming inputs.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS):
        raise ValueError(f"Unsupported join type: {how}")
    hot = hot or find_keys_to_salt(left, right, on)
    if hot.broadcast:
        return left.join(F.broadcast(right), list(on), how)
    hot_right = () if how in _FILTERING_JOINS else hot.right
    if not hot.left and not hot_right:
        # The hint keeps Spark from broadcasting a side that is small only when compressed.
        may_auto_broadcast = fits_broadcast(right) or (
            how == "inner" and fits_broadcast(left)
        )
        return left.join(
            right.hint("merge") if may_auto_broadcast else right, list(on), how
        )

    key_type = _common_key_type(left, right, on)
    right = right.dropna(subset=list(on)).withColumn(_MATCHED_COL, F.lit(True))
    is_hot_left = _key_in(hot.left, key_type)
    is_hot_right = _key_in(hot_right, key_type)
    # Force a sort-merge join: broadcasting a side with a hot key would put all its salts in one task.
    joined = _with_salt(left, is_hot_left, is_hot_right, hot.salts).join(
        _with_salt(right, is_hot_right, is_hot_left, hot.salts).hint("merge"),
        [*on, _SALT_COL],
        how,
    )
    if how == "left":
        # A replicated left row matches under at least one salt, so drop its unmatched copies.
        joined = joined.filter(F.col(_MATCHED_COL).isNotNull() | ~is_hot_right)
    return joined.drop(_SALT_COL, _MATCHED_COL)


def _common_key_type(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> StructType:
    """Return the types that the join keys are coerced to, such as double for int and double."""
    typed_nulls = {
        n: [F.lit(None).cast(side.schema[n].dataType) for side in (left, right)]
        for n in on
    }
    return left.select(
        *(F.coalesce(*pair).alias(name) for name, pair in typed_nulls.items())
    ).schema


def _key_in(keys: Sequence[Sequence], key_type: StructType) -> Column:
    if not keys:
        return F.lit(False)
    literals = [F.struct(*map(F.lit, key)).cast(key_type) for key in keys]
    return F.struct(*key_type.names).cast(key_type).isin(literals)


def _with_salt(
    df: DataFrame, should_salt: Column, should_replicate: Column, num_salts: int
) -> DataFrame:
    # Hashing the partition id spreads out identical rows. Unlike a random number or a row counter,
    # it does not depend on row order, so a retried task assigns each row the same salt.
    hash_salt = F.pmod(F.hash("*", F.spark_partition_id()), F.lit(num_salts))
    all_salts = F.sequence(F.lit(0), F.lit(num_salts - 1))
    row_salts = F.when(should_replicate, all_salts).otherwise(F.array(_SALT_COL))
    return df.withColumn(
        _SALT_COL, F.when(should_salt, hash_salt).otherwise(0)
    ).withColumn(_SALT_COL, F.explode(row_salts))
