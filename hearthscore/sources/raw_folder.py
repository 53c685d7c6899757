"""Raw file discovery and loading: one entry per module, at the root or in a subfolder per year.

A module is a file such as ``2023/births.csv``, a folder of part files that share a header, or a
folder of ``file_id=...`` partitions that each have their own. Years and modules may also use
Hive-style partition names, as in ``survey_year=2023/module_name=births``.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthscore.errors import UnreadableInputError
from hearthscore.operators.columns import union_by_name, apply_standard_names
from hearthscore.runtime import run_concurrently
from hearthscore.sources.delimited import read_cells
from hearthscore.sources.files import FileEntry, exists, list_folder
from hearthscore.studies import MODULE_FILES


@dataclass(frozen=True)
class RawFile:
    """A raw file, or a folder of part files that share a header."""

    year: int | None
    module: str
    path: str
    file_id: int | None = None


def find_raw_files(
    spark: SparkSession,
    raw_dir: str,
    module_by_filename: Mapping[str, str] | None = None,
) -> dict[int | None, list[RawFile]]:
    """List the raw files by ascending year. Without year subfolders, the only key is None.

    ``module_by_filename`` maps files that use neither a module's name nor its published file name.
    """
    if not exists(spark, raw_dir):
        raise UnreadableInputError(f"There is no folder of raw files at {raw_dir}")
    entries = list_folder(spark, raw_dir)
    year_dirs = {
        int(_parse_partition_value(entry)): entry.path
        for entry in entries
        if _parse_partition_value(entry).isdecimal()
    }
    if entries and not year_dirs:
        year_dirs = {None: raw_dir}
    files_by_year: dict[int | None, list[RawFile]] = {
        year: [] for year in sorted(year_dirs)
    }
    for year, files in files_by_year.items():
        for entry in list_folder(spark, year_dirs[year]):
            module = (module_by_filename or {}).get(entry.name) or _infer_module_name(
                entry
            )
            partitions = (
                list_folder(spark, entry.path, "file_id=*") if entry.is_folder else []
            )
            files += [
                RawFile(
                    year, module, partition.path, int(_parse_partition_value(partition))
                )
                for partition in partitions
            ]
            if not partitions:
                files.append(RawFile(year, module, entry.path))
    return files_by_year


def read_raw_modules(
    spark: SparkSession, files: Iterable[RawFile]
) -> dict[str, DataFrame]:
    """Read one year's files as strings with standardized column names, one DataFrame per module."""
    files = list(files)
    file_dfs = run_concurrently(
        spark, [partial(read_cells, spark, file.path) for file in files]
    )
    dfs_by_module = defaultdict(list)
    for file, df in zip(files, file_dfs):
        dfs_by_module[file.module].append(apply_standard_names(df))
    return {module: union_by_name(dfs) for module, dfs in dfs_by_module.items()}


def _infer_module_name(entry: FileEntry) -> str:
    stem = _parse_partition_value(entry).partition(".")[0]
    return MODULE_FILES.get(re.sub(r"_\d{4}$", "", stem).upper(), stem)


def _parse_partition_value(entry: FileEntry) -> str:
    return entry.name.rpartition("=")[2]
