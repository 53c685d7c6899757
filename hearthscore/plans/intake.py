"""Raw file ingestion jobs: profiling, quarantine and multi-year loads."""

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.functions.text import clean_key, to_number
from hearthscore.operators.line_checks import (
    filter_bad_lines,
    validate_lines,
    line_report,
)
from hearthscore.runtime import run_concurrently, create_summary_df
from hearthscore.sources.delimited import profile_columns, read_cells
from hearthscore.sources.files import exists
from hearthscore.sources.layout import year_folder
from hearthscore.sources.raw_folder import RawFile, find_raw_files, read_raw_modules
from hearthscore.studies import CASE_ID

log = logging.getLogger(__name__)


def profile_raw_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Infer the column types of every raw file. If any file lacks an ID, all get sequential IDs."""
    files = [
        file
        for year_files in find_raw_files(spark, raw_dir).values()
        for file in year_files
    ]
    tables = run_concurrently(
        spark, [partial(read_cells, spark, file.path) for file in files]
    )
    file_ids = [file.file_id for file in files]
    if None in file_ids:
        file_ids = list(range(1, len(files) + 1))
        log.info(
            "Numbered the files: %s", dict(zip(file_ids, (file.path for file in files)))
        )
    return profile_columns(spark, dict(zip(file_ids, tables)))


def quarantine_bad_lines(
    catalog: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Quarantine invalid lines with their full text and rejection reason, and return them.

    Overwrites ``output_dir/quarantine`` and the per-file counts in ``output_dir/line_report``.
    """
    invalid_df = filter_bad_lines(validate_lines(catalog, lines))
    invalid_df.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    quarantined_df = invalid_df.sparkSession.read.schema(invalid_df.schema).parquet(
        f"{output_dir}/quarantine"
    )
    line_report(catalog, lines, quarantined_df).write.mode("overwrite").parquet(
        f"{output_dir}/line_report"
    )
    return quarantined_df


def load_module_across_years(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    module: str,
    numeric_cols: Sequence[str],
    years: Collection[int] | None = None,
) -> DataFrame:
    """Load one survey module into a Parquet table partitioned by year, and return that table.

    The table holds the cleaned case key and ``numeric_cols``, matched by name and null where a year
    lacks them. Loading a year overwrites only its partition, even if the new data is empty.
    """

    def load_year(year: int, files: list[RawFile]) -> None:
        raw_df = read_raw_modules(spark, files)[module]
        missing_cols = [
            name for name in (CASE_ID, *numeric_cols) if name not in raw_df.columns
        ]
        cleaned_df = raw_df.withColumns(
            {name: F.expr("string(NULL)") for name in missing_cols}
        ).select(
            clean_key(CASE_ID).alias(CASE_ID),
            *(to_number(name).alias(name) for name in numeric_cols),
        )
        cleaned_df.write.mode("overwrite").parquet(year_folder(output_dir, year))

    files_by_year = {
        year: [file for file in files if file.module == module]
        for year, files in find_raw_files(spark, raw_dir).items()
        if years is None or year in years
    }
    run_concurrently(
        spark,
        [
            partial(load_year, year, files)
            for year, files in files_by_year.items()
            if files
        ],
    )
    schema = ", ".join(
        ["survey_year int", f"{CASE_ID} string", *(f"{n} double" for n in numeric_cols)]
    )
    if not exists(spark, output_dir):
        return create_summary_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(output_dir)
        .select("survey_year", CASE_ID, *numeric_cols)
    )
