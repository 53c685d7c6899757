"""Aggregation by high-cardinality keys with bounded partition sizes."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.operators.joins import MAX_HOT_KEYS, SAMPLE_FRACTION

ROWS_PER_TASK = 500_000


def summarize_by_key(
    rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``aggregate(rows)``. Every grouping in ``aggregate`` must include ``key``.

    Rows are shuffled once, with a partition count that scales with the row count, so per-task hash
    tables do not grow with the input. Hot keys that would fill a partition skip the repartition and
    rely on Spark's map-side aggregation. The sample that detects them affects only partitioning.
    """
    n_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    if n_partitions <= 1:
        return aggregate(rows)
    n_partitions = max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism)
    key_hash = F.xxhash64(key)
    hot_keys = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash)
        .count()
        .filter(F.col("count") >= ROWS_PER_TASK * SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return aggregate(rows.repartition(n_partitions, key))
    is_hot = key_hash.isin([row[0] for row in hot_keys])
    non_hot_df = rows.filter(~is_hot).repartition(n_partitions, key)
    return aggregate(non_hot_df).unionByName(aggregate(rows.filter(is_hot)))
