"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscore.runtime import get_shuffle_partitions, stage

# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33
_COPIES_PER_BATCH = 1_024


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to use as a key at any corpus size."""
    return F.struct(
        F.xxhash64(F.lit(0), *columns).alias("high"),
        F.xxhash64(F.lit(1), *columns).alias("low"),
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to ``lookup_df``, which has one row per key.

    Rows are salted with a hash of ``spread``. Each distinct (key, salt) pair is looked up once, so
    neither join has a hot key and lookup rows are replicated only to the salts that need them.
    """
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(num_salts)))
    salted_lookup_df = salted_df.select(on, "_salt").distinct().join(lookup_df, on)
    return salted_df.join(salted_lookup_df, [on, "_salt"], how).drop("_salt")


def with_copy_index(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index within each group of identical rows.

    To avoid sending a whole group to one task, duplicates are counted before the shuffle and then
    regenerated in batches distributed across partitions.
    """
    counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_rows"))
    batch_starts = F.expr(f"explode(sequence(0, _rows - 1, {_COPIES_PER_BATCH}))")
    batches_df = counts_df.withColumn("_first", batch_starts)
    batches_df = batches_df.repartition(
        get_shuffle_partitions(df.sparkSession), *batches_df.columns
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {_COPIES_PER_BATCH}, _rows) - 1))"
    )
    return batches_df.select(*df.columns, copy_index.alias("copy"))


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based global row number, ``rank``, without a single-partition sort."""
    numbered_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("rank", F.monotonically_increasing_id()),
        "ranks",
    ).withColumn("_range", F.shiftright("rank", _ROW_BITS))
    # This unpartitioned window only processes one row per range partition.
    rows_before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    rank_offset = rows_before - F.shiftleft("_range", _ROW_BITS)
    offsets_df = (
        numbered_df.groupBy("_range")
        .count()
        .select("_range", rank_offset.alias("_shift"))
    )
    ranked_df = numbered_df.join(F.broadcast(offsets_df), "_range")
    return ranked_df.withColumn("rank", F.col("rank") + F.col("_shift")).drop(
        "_range", "_shift"
    )
