"""Shared input and setup helpers for queries."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.operators.candidates import CANDIDATES, Candidate
from hearthscore.operators.columns import union_by_name
from hearthscore.operators.masters import build_master
from hearthscore.plans.training import train_study
from hearthscore.runtime import run_concurrently, new_scratch_path
from hearthscore.sources.line_archive import restore_files
from hearthscore.sources.tables import read_tables
from hearthscore.studies import STUDIES, Study


def build_study_master(
    spark: SparkSession, data_dir: str, study: Study, carry: Sequence[str] = ()
) -> DataFrame:
    """Build a study's master table from the module tables."""
    return build_master(study, read_tables(spark, data_dir, study.modules), carry)


def union_study_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Study], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to each master table and union the results, adding a ``study`` column."""

    def build_report(study: Study) -> DataFrame:
        report_df = report_fn(build_study_master(spark, data_dir, study), study)
        return report_df.select(F.lit(study.name).alias("study"), "*")

    return union_by_name(
        run_concurrently(spark, [partial(build_report, study) for study in STUDIES])
    )


def train_scratch_models(
    spark: SparkSession,
    data_dir: str,
    studies: Sequence[Study],
    candidates: Sequence[Candidate] = CANDIDATES,
) -> str:
    """Train a model per study, save them to a new scratch directory and return its path."""
    model_dir = new_scratch_path(spark, "models")

    def train(study: Study) -> None:
        train_study(
            build_study_master(spark, data_dir, study),
            study,
            model_dir,
            candidates=candidates,
        )

    run_concurrently(spark, [partial(train, study) for study in studies])
    return model_dir


def read_line_archive(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw file archive and return its header catalog and data lines."""
    catalog_df, lines_df = read_tables(
        spark, data_dir, ["module_files", "module_lines"]
    ).values()
    return catalog_df, lines_df


def restore_raw_files(
    spark: SparkSession, data_dir: str, module: str | None = None
) -> str:
    """Restore raw files, optionally for one module, to a new directory and return its path."""
    catalog_df, lines_df = read_line_archive(spark, data_dir)
    if module:
        catalog_df = catalog_df.filter(F.col("module_name") == module)
    raw_dir = new_scratch_path(spark, "raw")
    restore_files(catalog_df, lines_df, raw_dir)
    return raw_dir
