"""Year-by-year retraining of a study's model in a single model directory."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthscore.errors import MissingInputError
from hearthscore.operators.candidates import CANDIDATES, Candidate
from hearthscore.operators.examples import Examples
from hearthscore.operators.masters import build_master
from hearthscore.plans.etl import (
    read_year_modules,
    cast_modules,
    select_required_columns,
)
from hearthscore.plans.training import Assessment, Comparison
from hearthscore.runtime import run_concurrently, create_summary_df
from hearthscore.sources.layout import study_folder
from hearthscore.sources.model_store import try_load_model
from hearthscore.sources.raw_folder import find_raw_files
from hearthscore.studies import STUDIES, Study

log = logging.getLogger(__name__)


def retrain_by_year(
    spark: SparkSession,
    raw_dir: str,
    model_dir: str,
    study: Study,
    candidates: Sequence[Candidate] = CANDIDATES,
    module_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Evaluate the saved model on each new year, then replace it with that year's best model.

    The saved model is unchanged if the ETL job would skip the year or no candidate is selected.
    Years are independent, so they are trained concurrently and only model promotion is sequential.
    """
    files_by_year = find_raw_files(spark, raw_dir, module_mapping)

    def fit_year(year: int) -> tuple[Examples, Comparison] | None:
        try:
            modules = read_year_modules(spark, files_by_year[year], [*STUDIES, study])
        except MissingInputError as error:
            log.warning("Keeping the model through %s: %s", year, error)
            return None
        master = build_master(
            study, cast_modules(select_required_columns(spark, modules, [study]))
        )
        examples = Examples.split(master, study)
        return examples, Comparison.on_holdout(examples, candidates)

    rows = []
    for year, result in zip(
        files_by_year,
        run_concurrently(spark, [partial(fit_year, y) for y in files_by_year]),
    ):
        previous = try_load_model(spark, model_dir, study)
        if result is None:
            rows.append(
                (year, None, None, previous.version, None, None, None, previous.version)
            )
            continue
        examples, comparison = result
        previous_auc = None
        if previous.model:
            previous_auc = Assessment.of({"carried": (previous.model, examples)}).areas[
                "carried"
            ]
        comparison.save_winner(study_folder(model_dir, study), version=year)
        winner = comparison.winner
        before = (
            examples.total.rows,
            examples.total.positives,
            previous.version,
            previous_auc,
        )
        after = (
            winner,
            comparison.areas.get(winner),
            year if winner else previous.version,
        )
        rows.append((year, *before, *after))
    return create_summary_df(
        spark,
        rows,
        "survey_year int, master_rows bigint, positives bigint, carried_year int,"
        " carried_auc double, winner string, auc double, active_year int",
    )
