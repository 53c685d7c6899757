"""The training job: compare candidates on a holdout split and save each study's best model."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.operators.candidates import CANDIDATES, Candidate
from hearthscore.operators.classifiers import fit, predict
from hearthscore.operators.columns import union_by_name
from hearthscore.operators.confusion import confusion_counts
from hearthscore.operators.examples import Examples
from hearthscore.operators.ranking import Ranking
from hearthscore.operators.selection import get_best_candidate_index
from hearthscore.operators.splits import TEST, TRAIN
from hearthscore.operators.tallies import COUNT_COLUMNS
from hearthscore.plans.evaluation import write_reports
from hearthscore.runtime import checkpoint, run_concurrently, create_summary_df
from hearthscore.sources.layout import study_folder
from hearthscore.sources.master_csv import read_study_master
from hearthscore.sources.model_store import save_model
from hearthscore.studies import STUDIES, Study

log = logging.getLogger(__name__)

BY_CANDIDATE = ("candidate",)
LEADERBOARD_SCHEMA = (
    "study string, candidate string, fit_order int, status string, total_rows bigint,"
    " total_positives bigint, train_rows bigint, balanced_rows bigint, test_rows bigint,"
    " auc double, winner boolean"
)


@dataclass(frozen=True)
class Assessment:
    """Checkpointed holdout predictions and exact AUCs for a set of named models."""

    predictions: DataFrame
    ranking: Ranking
    areas: Mapping[str, float | None]

    @classmethod
    def of(
        cls, trials: Mapping[str, tuple[PipelineModel | None, Examples]]
    ) -> "Assessment":
        """Evaluate each model on its examples. AUC is None if the model or either class is missing."""
        prediction_dfs = [
            predict(model, examples.patterns.filter(F.lit(model is not None))).select(
                F.lit(name).alias("candidate"), "score", "predicted", *COUNT_COLUMNS
            )
            for name, (model, examples) in trials.items()
        ]
        predictions = checkpoint(union_by_name(prediction_dfs))
        ranking = Ranking.of(predictions, BY_CANDIDATE)
        aucs = dict(ranking.auc().select("candidate", "auc").collect())
        return cls(predictions, ranking, {name: aucs.get(name) for name in trials})

    @property
    def cells(self) -> DataFrame:
        return confusion_counts(self.predictions, BY_CANDIDATE)


def try_fit(candidate: Candidate, examples: Examples) -> PipelineModel | None:
    """Fit a candidate. On failure, log the error and return None so the others can continue."""
    try:
        return fit(candidate, examples)
    except Exception:
        log.exception("Candidate %s failed", candidate.name)
        return None


@dataclass(frozen=True)
class Comparison:
    """Candidates fitted on the same training set and evaluated on the same holdout set."""

    train: Examples
    test: Examples
    models: Mapping[str, PipelineModel | None]
    assessment: Assessment

    @classmethod
    def run(
        cls,
        train: Examples,
        test: Examples,
        candidates: Sequence[Candidate] = CANDIDATES,
    ) -> "Comparison":
        """Fit all candidates concurrently and evaluate them. A failed candidate's model is None."""
        fit_jobs = {
            candidate.name: partial(try_fit, candidate, train)
            for candidate in candidates
        }
        models = dict(
            zip(
                fit_jobs,
                run_concurrently(train.patterns.sparkSession, fit_jobs.values()),
            )
        )
        return cls(
            train,
            test,
            models,
            Assessment.of({n: (m, test) for n, m in models.items()}),
        )

    @classmethod
    def on_holdout(
        cls, examples: Examples, candidates: Sequence[Candidate] = CANDIDATES
    ) -> "Comparison":
        """Fit on the training split of ``examples`` and evaluate on the test split."""
        return cls.run(examples.on(TRAIN), examples.on(TEST), candidates)

    @property
    def areas(self) -> Mapping[str, float | None]:
        return self.assessment.areas

    @property
    def winner(self) -> str | None:
        index = get_best_candidate_index(list(self.areas.values()))
        return None if index is None else list(self.areas)[index]

    def save_winner(self, model_path: str, version: int | None = None) -> None:
        """Overwrite ``model_path`` with the best model, if there is one, without refitting it."""
        if name := self.winner:
            spark = self.train.patterns.sparkSession
            save_model(
                spark, self.models[name], model_path, name, self.areas[name], version
            )
            log.info("Saved %s (area %.4f) to %s", name, self.areas[name], model_path)
        else:
            log.warning("No candidate won, so %s is left as it was", model_path)

    def standings(self) -> list[tuple]:
        """Return one leaderboard row per candidate, without the study name."""
        train, test = self.train.total, self.test.total
        total = train + test
        counts = (
            total.rows,
            total.positives,
            train.rows,
            train.balanced.rows,
            test.rows,
        )
        rows = []
        for fit_order, (name, model) in enumerate(self.models.items(), start=1):
            status = "ok" if model else "failed" if total.rows else "empty"
            rows.append(
                (
                    name,
                    fit_order,
                    status,
                    *counts,
                    self.areas[name],
                    name == self.winner,
                )
            )
        return rows


def build_leaderboard(
    spark: SparkSession, comparisons: Mapping[Study, Comparison]
) -> DataFrame:
    """Return one row per study and candidate with its status, row counts, AUC and winner flag."""
    rows = [
        (s.name, *row)
        for s, result in comparisons.items()
        for row in result.standings()
    ]
    return create_summary_df(spark, rows, LEADERBOARD_SCHEMA)


def read_leaderboard(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the leaderboard written by the latest :func:`run_training`."""
    return spark.read.schema(LEADERBOARD_SCHEMA).parquet(f"{report_dir}/leaderboard")


def train_study(
    master: DataFrame,
    study: Study,
    model_dir: str,
    report_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
    version: int | None = None,
) -> Comparison:
    """Compare candidates on a 70/30 split and save the best model to ``model_dir/<study>``.

    Only the training set is oversampled. If ``report_dir`` is set, each candidate's confusion matrix,
    classification report and ROC curve are written to ``report_dir/<study>``. Nothing is written if
    ``master`` is empty.
    """
    examples = Examples.split(master, study)
    counts = examples.on(TRAIN).total
    log.info("%s trains on %s, oversampled to %s", study.name, counts, counts.balanced)
    comparison = Comparison.on_holdout(examples, candidates)
    write_jobs = [
        partial(comparison.save_winner, study_folder(model_dir, study), version)
    ]
    if report_dir and examples.total.rows:
        confusion_df = comparison.assessment.cells
        ranking = comparison.assessment.ranking
        write_jobs.append(
            partial(
                write_reports, confusion_df, ranking, study_folder(report_dir, study)
            )
        )
    run_concurrently(master.sparkSession, write_jobs)
    return comparison


def run_training(
    spark: SparkSession,
    master_dir: str,
    model_dir: str,
    report_dir: str,
    studies: Sequence[Study] = STUDIES,
    candidates: Sequence[Candidate] = CANDIDATES,
    version: int | None = None,
) -> DataFrame:
    """Train every study from its master CSV, then write and return the leaderboard."""
    readers = [
        partial(read_study_master, spark, master_dir, study) for study in studies
    ]
    masters = run_concurrently(spark, readers)
    jobs = [
        partial(train_study, master, study, model_dir, report_dir, candidates, version)
        for study, master in zip(studies, masters)
    ]
    leaderboard_df = build_leaderboard(
        spark, dict(zip(studies, run_concurrently(spark, jobs)))
    )
    leaderboard_df.write.mode("overwrite").parquet(f"{report_dir}/leaderboard")
    return leaderboard_df
