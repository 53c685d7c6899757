"""Aggregate labelled rows into class counts, and expand the counts back into rows.

The ``negatives`` and ``positives`` columns count the rows of each class per combination of the
other columns. Survey answers have low cardinality and tree scores have many ties, so aggregating
first greatly reduces downstream data: any number of duplicates collapses into one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.text import quoted
from hearthscore.runtime import get_shuffle_partitions

COUNT_COLUMNS = ("negatives", "positives")
COPIES_COLUMN = "copies"

# Rows with more copies than this are chunked and repartitioned before they are exploded.
MAX_LOCAL_COPIES = 1_000


def count_by_class(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Count rows per class in each ``by`` group. A label other than 0 or 1 fails the job."""
    label_sql = quoted(label)
    validated_sql = (
        f"if({label_sql} IN (0, 1), {label_sql}, raise_error('Labels must be 0 or 1'))"
    )
    return df.groupBy(*map(quoted, by)).agg(
        F.expr(f"count_if({validated_sql} = 0) AS negatives"),
        F.expr(f"count_if({label_sql} = 1) AS positives"),
    )


def sum_counts() -> list[Column]:
    """Return aggregate expressions that sum ``negatives`` and ``positives``."""
    return [F.expr(f"sum({name}) AS {name}") for name in COUNT_COLUMNS]


def reaggregate_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the class counts in each ``by`` group."""
    return counts_df.groupBy(*map(quoted, by)).agg(*sum_counts())


def unpivot_class_counts(counts_df: DataFrame, label: str) -> DataFrame:
    """Unpivot class counts into ``label`` and ``copies`` columns, dropping zero counts."""
    stack_sql = (
        f"stack(2, 0, negatives, 1, positives) AS ({quoted(label)}, {COPIES_COLUMN})"
    )
    return (
        counts_df.selectExpr("*", stack_sql)
        .drop(*COUNT_COLUMNS)
        .filter(f"{COPIES_COLUMN} > 0")
    )


def chunk_copies(df: DataFrame, chunk_size: int | str) -> DataFrame:
    """Split each row into chunks of at most ``chunk_size`` copies, with the offset in ``piece``.

    ``chunk_size`` is a number or a SQL expression.
    """
    offsets = F.expr(f"explode(sequence(0L, {COPIES_COLUMN} - 1, {chunk_size}))")
    return df.withColumn("piece", offsets).withColumn(
        COPIES_COLUMN, F.expr(f"least({COPIES_COLUMN} - piece, {chunk_size})")
    )


def replicate_rows(
    df: DataFrame, most: int | None = None, number_as: str | None = None
) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column.

    Rows with many copies are split into chunks that are exploded by different tasks. Pass the
    maximum count as ``most`` to skip the scan for such rows when there can be none. If set,
    ``number_as`` names an added column with the zero-based index of each copy.
    """
    output_cols = [quoted(name) for name in df.columns if name != COPIES_COLUMN]
    chunks_df = df.selectExpr("*", "0L AS piece")
    if most is None or most > MAX_LOCAL_COPIES:
        is_large = f"{COPIES_COLUMN} > {MAX_LOCAL_COPIES}"
        n_tasks = get_shuffle_partitions(df.sparkSession)
        # The square root keeps both the array of chunks and each chunk's array of copies small.
        size = f"greatest({MAX_LOCAL_COPIES}, bigint(sqrt({COPIES_COLUMN})))"
        large_df = chunk_copies(df.filter(is_large), size).repartition(
            n_tasks, *output_cols, "piece"
        )
        chunks_df = chunks_df.filter(f"NOT {is_large}").unionByName(large_df)
    explode_sql = (
        f"posexplode(array_repeat(piece, int({COPIES_COLUMN}))) AS (_place, _offset)"
    )
    index_exprs = [f"_offset + _place AS {quoted(number_as)}"] if number_as else []
    return chunks_df.selectExpr("*", explode_sql).selectExpr(*output_cols, *index_exprs)
