"""ETL job that builds both labelled master tables from each year's raw files."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthscore.errors import MissingInputError
from hearthscore.operators.columns import select_existing
from hearthscore.operators.joins import SAMPLE_FRACTION
from hearthscore.operators.masters import (
    Modules,
    build_master,
    check_complete,
    check_unambiguous,
    find_master_hot_keys,
    get_used_columns,
)
from hearthscore.runtime import (
    fits_broadcast,
    run_concurrently,
    stage,
    create_summary_df,
)
from hearthscore.sources.delimited import (
    get_sampled_keys,
    compute_cell_stats,
    cast_columns,
)
from hearthscore.sources.layout import study_folder, year_folder
from hearthscore.sources.master_csv import read_master, write_master
from hearthscore.sources.raw_folder import RawFile, find_raw_files, read_raw_modules
from hearthscore.studies import CASE_ID, STUDIES, Study

log = logging.getLogger(__name__)

WRITTEN = "written"
MISSING_INPUT = "missing_input"


@dataclass(frozen=True)
class MasterSummary:
    """ETL result for one study and year. Statistics are computed by reading the output back."""

    survey_year: int | None
    study: str
    status: str
    header: str | None = None
    row_count: int | None = None
    positives: int | None = None
    women: int | None = None


def run_etl(
    spark: SparkSession,
    raw_dir: str,
    master_dir: str,
    studies: Sequence[Study] = STUDIES,
    single_file: bool = False,
    module_of: Mapping[str, str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite ``master_dir/<study>/survey_year=<year>`` for every year in ``raw_dir``.

    Keys are reused across years, so each year is processed separately. A year with missing input
    for any study is skipped and reported without affecting the other years. Returns one summary row
    per year and study. Column types are inferred unless ``schema`` declares them.

    Files directly under ``raw_dir`` are treated as a single survey and written to
    ``master_dir/<study>``. If that survey has missing input, ``MissingInputError`` is raised and
    nothing is written.
    """

    def write_study(
        year: int | None, study: Study, modules: Modules, key_samples: Modules | None
    ) -> MasterSummary:
        output_dir = study_folder(master_dir, study)
        output_dir = output_dir if year is None else year_folder(output_dir, year)
        # One year's modules may be small, but the broadcasts of all years would add up.
        master_df = build_master(
            study, modules, hot_keys=find_master_hot_keys(study, modules, key_samples)
        )
        write_master(master_df, output_dir, single_file)
        return _summarize(year, study, read_master(spark, output_dir))

    def run_year(year: int | None, files: Sequence[RawFile]) -> list[MasterSummary]:
        try:
            raw_modules = select_required_columns(
                spark, read_year_modules(spark, files, studies), studies
            )
        except MissingInputError as error:
            if year is None:
                raise
            log.warning("Skipping %d: %s", year, error)
            return [MasterSummary(year, study.name, MISSING_INPUT) for study in studies]
        inputs = _cast_and_sample_keys(raw_modules, schema)
        return run_concurrently(
            spark, [partial(write_study, year, study, *inputs) for study in studies]
        )

    jobs = [
        partial(run_year, *item)
        for item in find_raw_files(spark, raw_dir, module_of).items()
    ]
    return create_summary_df(
        spark,
        [
            astuple(summary)
            for summaries in run_concurrently(spark, jobs)
            for summary in summaries
        ],
        "survey_year int, study string, status string, header string, row_count bigint,"
        " positives bigint, women bigint",
    )


def export_master(
    study: Study, modules: Modules, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Build a master table from typed modules, overwrite ``output_dir`` and log the row count.

    Returns the typed DataFrame. It is materialized first so that the joins run only once.
    """
    master_df = stage(build_master(study, modules), "master")
    write_job = partial(write_master, master_df, output_dir, single_file)
    row_count, _ = run_concurrently(
        master_df.sparkSession, [master_df.count, write_job]
    )
    log.info("Wrote %d rows of %s to %s", row_count, study.name, output_dir)
    return master_df


def read_year_modules(
    spark: SparkSession, files: Sequence[RawFile], studies: Sequence[Study] = STUDIES
) -> dict[str, DataFrame]:
    """Read one year's modules as strings and validate their headers against every study."""
    required_modules = {module for study in studies for module in study.modules}
    modules = read_raw_modules(
        spark, [file for file in files if file.module in required_modules]
    )
    headers = {name: df.columns for name, df in modules.items()}
    for check in (check_complete, check_unambiguous):
        for study in studies:
            check(study, headers)
    return modules


def select_required_columns(
    spark: SparkSession, modules: Modules, studies: Sequence[Study]
) -> dict[str, DataFrame]:
    """Select the modules and columns that the studies use, leaving the values as strings."""
    columns = defaultdict(set)
    for study in studies:
        for name in study.modules:
            columns[name].update(get_used_columns(study, modules[name].columns))

    def prune_module(name: str) -> DataFrame:
        df = select_existing(modules[name], sorted(columns[name]))
        # Type inference and the joins both read the module, so stage a large one to parse it once.
        return df if fits_broadcast(df) else stage(df, name)

    return dict(
        zip(
            columns,
            run_concurrently(spark, [partial(prune_module, name) for name in columns]),
        )
    )


def cast_modules(
    raw_modules: Modules, schema: str | None = None, tally: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Cast each module's string columns to inferred or declared types with :func:`cast_columns`."""
    return dict(
        zip(raw_modules, cast_columns(list(raw_modules.values()), schema, tally))
    )


def _cast_and_sample_keys(
    raw_modules: Modules, schema: str | None
) -> tuple[Modules, Modules | None]:
    """Cast the modules. The type inference pass also samples keys for hot key detection."""
    if schema is not None:
        return cast_modules(raw_modules, schema), None
    stats_df = stage(
        compute_cell_stats(dict(enumerate(raw_modules.values())), SAMPLE_FRACTION),
        "cell-tally",
    )
    modules = cast_modules(raw_modules, tally=stats_df)
    return modules, {
        name: get_sampled_keys(stats_df, i, modules[name])
        for i, name in enumerate(modules)
    }


def _summarize(year: int | None, study: Study, master_df: DataFrame) -> MasterSummary:
    stats = master_df.selectExpr(
        "count(*)", f"count_if({study.label} = '1')", f"count(DISTINCT {CASE_ID})"
    ).first()
    return MasterSummary(year, study.name, WRITTEN, ",".join(master_df.columns), *stats)
