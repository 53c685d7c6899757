"""Readers and schema inference for raw semicolon-delimited files whose headers vary by year."""

import csv
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hearthscore.errors import UnreadableInputError
from hearthscore.functions.text import DECIMAL_PATTERN, is_blank
from hearthscore.operators.columns import normalize_column_names, union_by_name
from hearthscore.runtime import create_summary_df
from hearthscore.studies import BIRTH_INDEX, CASE_ID

SEPARATOR = ";"

# Column types from narrowest to widest. A column is inferred as the widest type any cell requires.
TYPES = ("int", "bigint", "double", "string")

_KEYS = (CASE_ID, BIRTH_INDEX)


def read_delimited(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a raw file and apply inferred or declared types with :func:`cast_columns`."""
    return cast_columns([read_cells(spark, path)], schema)[0]


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw file, or a directory of part files sharing a header, with all columns as strings.

    Column names are trimmed and upper-cased; values are not trimmed. Blank lines are skipped, empty
    and missing fields become null, and extra fields are ignored.
    """
    header = _read_header(spark, path)
    has_valid_names = all(header) and len({name.lower() for name in header}) == len(
        header
    )
    names = header if has_valid_names else _positional_column_names(header)
    raw_df = spark.read.csv(
        path,
        schema=StructType([StructField(name, StringType()) for name in names]),
        sep=SEPARATOR,
        escape='"',
        header=True,
        # Spark can only validate each part file's header if the names are unique and non-empty.
        enforceSchema=not has_valid_names,
    )
    return normalize_column_names(raw_df.toDF(*header))


def compute_cell_stats(
    dfs_by_id: Mapping[int, DataFrame], sample_fraction: float
) -> DataFrame:
    """Compute cell statistics and sample keys in one pass over string DataFrames keyed by file ID.

    Each sampled row is output separately with its keys; a file's other rows are aggregated into
    one. :func:`profile_columns` and :func:`get_sampled_keys` use the result to avoid a rescan.
    """

    def tag_sampled_rows(file_id: int, df: DataFrame) -> DataFrame:
        names = _positional_column_names(df.columns)
        name_map = dict(zip(df.columns, names))
        sample_id = F.when(
            F.rand(file_id) < sample_fraction, F.monotonically_increasing_id()
        )
        key_exprs = (
            f"if(probe_id IS NULL, NULL, string({name_map.get(key, 'NULL')})) AS {key}"
            for key in _KEYS
        )
        # The case ID is always a string and is only counted, so truncate it to skip regex matching.
        cell_exprs = (
            f"left({n}, 1) AS {n}" if n == name_map.get(CASE_ID) else n for n in names
        )
        tagged_df = df.toDF(*names).withColumn("probe_id", sample_id)
        return tagged_df.selectExpr(
            f"{file_id}L AS file_id", "probe_id", *key_exprs, *cell_exprs
        )

    columns = _positional_column_names(
        max((df.columns for df in dfs_by_id.values()), key=len)
    )
    return (
        union_by_name(tag_sampled_rows(*item) for item in dfs_by_id.items())
        .groupBy("file_id", "probe_id", *_KEYS)
        .agg(
            F.expr("count(*) AS row_count"),
            F.array(*map(F.count, columns)).alias("filled"),
            F.array(
                *(F.expr(f"max({_type_index_sql(name)})") for name in columns)
            ).alias("widths"),
        )
    )


def get_sampled_keys(
    cell_stats: DataFrame, file_id: int, typed_df: DataFrame
) -> DataFrame:
    """Return a file's keys sampled by :func:`compute_cell_stats`, cast to match ``typed_df``."""
    key_cols = (
        F.col(name).try_cast(dtype) for name, dtype in typed_df.dtypes if name in _KEYS
    )
    return cell_stats.filter(f"file_id = {file_id} AND probe_id IS NOT NULL").select(
        *key_cols
    )


def profile_columns(
    spark: SparkSession,
    dfs_by_id: Mapping[int, DataFrame],
    cell_stats: DataFrame | None = None,
) -> DataFrame:
    """Profile every column in one pass over string DataFrames keyed by file ID.

    The result has ``file_id``, ``ordinal``, ``column_name``, ``inferred_type``, ``row_count`` and
    ``filled`` (the non-null count). The case ID remains a string to preserve leading zeros. Pass
    ``cell_stats`` from :func:`compute_cell_stats` to avoid rescanning the data.
    """
    headers = create_summary_df(
        spark,
        [
            (file_id, *column)
            for file_id, df in dfs_by_id.items()
            for column in enumerate(df.columns)
        ],
        "file_id bigint, place int, column_name string",
    )
    if cell_stats is None:
        exploded_dfs = [
            df.selectExpr(
                f"{file_id}L AS file_id", "posexplode(array(*)) AS (place, cell)"
            )
            for file_id, df in dfs_by_id.items()
        ]
        cells = (
            union_by_name(exploded_dfs)
            if exploded_dfs
            else headers.withColumnRenamed("column_name", "cell")
        )
        row_count_sql = "count(*)"
        non_null_count_sql = "count(cell)"
        type_index_sql = _type_index_sql("cell")
    else:
        cells = cell_stats.selectExpr("*", "posexplode(widths) AS (place, width)")
        row_count_sql = "sum(row_count)"
        non_null_count_sql = "sum(filled[place])"
        type_index_sql = "width"
    column_stats = cells.groupBy("file_id", "place").agg(
        F.expr(f"{row_count_sql} AS row_count"),
        F.expr(f"{non_null_count_sql} AS filled"),
        F.expr(f"max({type_index_sql}) AS width"),
    )
    return headers.join(
        F.broadcast(column_stats), ["file_id", "place"], "left"
    ).selectExpr(
        "file_id",
        "place + 1 AS ordinal",
        "column_name",
        f"if(column_name = '{CASE_ID}' OR width IS NULL, 'string', array{TYPES}[width])"
        " AS inferred_type",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(filled, 0) AS filled",
    )


def cast_columns(
    dfs: Sequence[DataFrame],
    schema: str | None = None,
    cell_stats: DataFrame | None = None,
) -> list[DataFrame]:
    """Cast the string columns of each DataFrame to the types inferred by :func:`profile_columns`.

    Inference requires a full scan, which an explicit ``schema`` such as ``"MIDX int, M15 int"``
    avoids. Its columns are matched by name, values that fail to cast become null, and undeclared
    columns remain strings. Passing ``cell_stats``, with file IDs starting at 0, also avoids it.
    """
    if schema is None:
        profile = profile_columns(
            dfs[0].sparkSession, dict(enumerate(dfs)), cell_stats
        ).collect()
        dtypes = {
            (column.file_id, column.ordinal): column.inferred_type for column in profile
        }
    else:
        declared_types = {
            f.name.upper(): f.dataType.simpleString()
            for f in StructType.fromDDL(schema)
        }
        dtypes = {
            (file_id, ordinal): declared_types.get(name, "string")
            for file_id, df in enumerate(dfs)
            for ordinal, name in enumerate(df.columns, start=1)
        }
    typed_dfs = []
    for file_id, df in enumerate(dfs):
        names = _positional_column_names(df.columns)
        casts = (
            f"try_cast({name} AS {dtypes[file_id, n]})"
            for n, name in enumerate(names, 1)
        )
        typed_dfs.append(df.toDF(*names).selectExpr(*casts).toDF(*df.columns))
    return typed_dfs


def _type_index_sql(cell: str) -> str:
    """Return SQL for the index in ``TYPES`` of the narrowest type that can hold a cell's value."""
    return rf"""
        CASE
            WHEN {cell} IS NULL THEN NULL
            WHEN octet_length({cell}) = 1 THEN if({cell} BETWEEN '0' AND '9', 0, 3)
            WHEN {cell} RLIKE r'^[+-]?\d++\z' THEN
                CASE
                    WHEN try_cast({cell} AS BIGINT) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
                    WHEN try_cast({cell} AS BIGINT) IS NOT NULL THEN 1
                    ELSE 2
                END
            WHEN {cell} RLIKE r'{DECIMAL_PATTERN}|^\s*NaN\s*\z' THEN 2
            ELSE 3
        END"""


def _positional_column_names(header: Sequence[str]) -> list[str]:
    """Return positional column names for a header that may have duplicate or empty names."""
    return [f"_c{index}" for index in range(len(header))]


def _read_header(spark: SparkSession, path: str) -> list[str]:
    try:
        first_row = spark.read.text(path).filter(~is_blank(F.col("value"))).first()
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(f"Cannot read the raw file {path}") from error
    if first_row is None or "\0" in first_row.value:
        raise UnreadableInputError(
            f"The raw file {path} does not start with a header line"
        )
    return next(csv.reader([first_row.value], delimiter=SEPARATOR))
