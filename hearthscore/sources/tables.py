"""Readers for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthscore.runtime import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of part files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables by name, listing their files concurrently."""
    readers = {name: partial(read_table, spark, data_dir, name) for name in names}
    return dict(zip(readers, run_concurrently(spark, readers.values())))
