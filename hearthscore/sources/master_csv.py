"""Read and write master tables as CSV, the interchange format between ETL and training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.errors import UnreadableInputError
from hearthscore.functions.text import WHITE_SPACE, quoted
from hearthscore.operators.columns import (
    normalize_column_names,
    select_existing,
    union_by_name,
)
from hearthscore.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    exists,
    is_write_complete,
    list_folder,
)
from hearthscore.sources.layout import study_folder
from hearthscore.studies import BIRTH_INDEX, Study

# Values may contain newlines, so files are not splittable. Keep each small enough for one task.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WHOLE_INDEX_SQL = f"""if(
    try_cast({BIRTH_INDEX} AS BIGINT) = {BIRTH_INDEX},
    string(try_cast({BIRTH_INDEX} AS BIGINT)), string({BIRTH_INDEX}))"""


def write_master(master: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write ``master`` as CSV with an upper-case header, overwriting ``folder``.

    Strings are trimmed of ASCII whitespace. Use ``single_file`` for exports to desktop tools: rows
    are still computed in parallel, but a single task writes them.
    """
    df = normalize_column_names(master)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    df = df.withColumns(
        {name: F.btrim(quoted(name), F.lit(WHITE_SPACE)) for name in string_cols}
    )
    if (BIRTH_INDEX, "double") in df.dtypes:
        # One blank or malformed value widens the index to double; still write 1 rather than 1.0.
        df = df.withColumn(BIRTH_INDEX, F.expr(_WHOLE_INDEX_SQL))
    if single_file:
        df = df.repartition(1)
    (
        df.write.mode("overwrite")
        .options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS)
        .option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
        .csv(folder)
    )


def read_master(spark: SparkSession, folder: str) -> DataFrame:
    """Read a master directory with all columns as strings. Empty strings are read as null."""
    if not exists(spark, folder):
        raise UnreadableInputError(f"There is no master table at {folder}")
    if exists(spark, f"{folder}/_temporary") and not is_write_complete(spark, folder):
        raise UnreadableInputError(
            f"The master table at {folder} was not written to its end"
        )
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(folder)


def list_master_folders(
    spark: SparkSession, master_dir: str, study: Study
) -> list[str]:
    """List a study master's year partitions, falling back to its root directory if that exists."""
    folder = study_folder(master_dir, study)
    partition_dirs = [
        entry.path for entry in list_folder(spark, folder, "survey_year=*")
    ]
    return partition_dirs or ([folder] if exists(spark, folder) else [])


def read_study_master(spark: SparkSession, master_dir: str, study: Study) -> DataFrame:
    """Read a study's master table as strings, unioning any year partitions by column name."""
    folders = list_master_folders(spark, master_dir, study) or [
        study_folder(master_dir, study)
    ]
    master = union_by_name(
        normalize_column_names(read_master(spark, folder)) for folder in folders
    )
    return select_existing(master, dict.fromkeys([*study.columns, *master.columns]))
