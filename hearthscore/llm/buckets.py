"""Distribute shards evenly across the buckets of a Spark table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_KEY = "bucket_key"

# Candidate keys per shard, chosen so that every bucket receives enough keys.
_CANDIDATE_KEY_FACTOR = 64


class ShardBucketing:
    """Assigns each shard a unique key that Spark hashes to bucket ``shard % num_buckets``.

    Hashing shard IDs directly would cause skew, giving some tasks twice their share of shards.
    """

    def __init__(self, spark: SparkSession, num_shards: int, num_buckets: int):
        bucket = F.pmod(F.hash("id"), F.lit(num_buckets))
        rank_in_bucket = (
            F.row_number().over(Window.partitionBy(bucket).orderBy("id")) - 1
        )
        keys_df = (
            spark.range(_CANDIDATE_KEY_FACTOR * max(num_shards, num_buckets))
            .select((rank_in_bucket * num_buckets + bucket).alias("shard"), "id")
            .filter(F.col("shard") < num_shards)
        )
        key_by_shard = dict(keys_df.collect())
        self.count = num_buckets
        self._keys = F.lit([key_by_shard[shard] for shard in range(num_shards)]).cast(
            "array<bigint>"
        )

    def keyed(self, df: DataFrame, shard_col: str) -> DataFrame:
        """Set the ``BUCKET_KEY`` column to the key for the shard ID in ``shard_col``."""
        return df.withColumn(BUCKET_KEY, self._keys[F.col(shard_col)])

    def deal(self, df: DataFrame, shard_col: str) -> DataFrame:
        """Repartition by bucket key so that partitions align with the buckets."""
        return self.keyed(df, shard_col).repartition(self.count, BUCKET_KEY)
