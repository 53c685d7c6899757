"""Evaluation job that builds report tables from stored test predictions."""

from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from hearthscore.operators.confusion import (
    ACCURACY_SQL,
    class_metrics_sql,
    classification_report,
    confusion_counts,
    confusion_matrix,
)
from hearthscore.operators.isotonic import apply_calibration, fit_isotonic_levels
from hearthscore.operators.predictions import to_scored_counts
from hearthscore.operators.ranking import Ranking
from hearthscore.operators.tallies import reaggregate_counts
from hearthscore.runtime import checkpoint, run_concurrently, stage

BY_MODEL = ("model_id",)


def write_reports(cells: DataFrame, ranking: Ranking, report_dir: str) -> None:
    """Overwrite the confusion matrices, classification reports and ROC curves in ``report_dir``."""
    reports = {
        "confusion_matrix": confusion_matrix(cells, ranking.by),
        "classification_report": classification_report(cells, ranking.by),
        "roc_curve": ranking.roc_curve(),
    }
    write_jobs = [
        partial(report_df.write.mode("overwrite").parquet, f"{report_dir}/{name}")
        for name, report_df in reports.items()
    ]
    run_concurrently(cells.sparkSession, write_jobs)


def compute_evaluator_auc(predictions_df: DataFrame, bins: int = 1000) -> float:
    """Compute one model's AUC with Spark ML's evaluator, for comparison with other tools.

    The evaluator downsamples the curve to about ``bins`` points. Pass 0 to disable downsampling.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="positives", numBins=bins
    )
    return evaluator.evaluate(to_scored_counts(predictions_df))


def compute_catalog_aucs(models_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Compute every catalog model's AUC in one grouped pass, matching the unbinned evaluator.

    The AUC is null unless the model has predictions for rows of both classes.
    """
    auc_df = (
        Ranking.of(to_scored_counts(predictions_df), BY_MODEL)
        .auc()
        .select(*BY_MODEL, "auc")
    )
    return models_df.select(*BY_MODEL).join(auc_df, list(BY_MODEL), "left")


def recalibrate(predictions_df: DataFrame, mapping_dir: str) -> DataFrame:
    """Overwrite ``mapping_dir`` with each model's isotonic levels, then apply the saved mapping.

    Returns the rows labelled 0 or 1 as class counts, with ``score`` and ``calibrated``.
    """
    counts_df = to_scored_counts(predictions_df)
    levels_df = fit_isotonic_levels(Ranking.of(counts_df, BY_MODEL))
    levels_df.write.mode("overwrite").parquet(mapping_dir)
    return apply_calibration(
        counts_df, counts_df.sparkSession.read.parquet(mapping_dir), BY_MODEL
    )


def run_evaluation(
    models_df: DataFrame, predictions_df: DataFrame, report_dir: str
) -> DataFrame:
    """Write the three report tables and return one summary row per row of ``models_df``.

    A model without predictions has zero counts and null metrics; one tested on a single class has
    a null AUC. The predictions are read once, and all results derive from their class counts.
    """
    counts_df = stage(
        reaggregate_counts(
            to_scored_counts(predictions_df), [*BY_MODEL, "score", "predicted"]
        ),
        "scores",
    )
    classified_df = counts_df.dropna(subset="predicted")
    confusion_df, ranking = run_concurrently(
        predictions_df.sparkSession,
        [
            partial(checkpoint, confusion_counts(classified_df, BY_MODEL)),
            partial(Ranking.of, counts_df, BY_MODEL),
        ],
    )
    write_reports(confusion_df, ranking, report_dir)
    metrics_df = confusion_df.selectExpr(
        *BY_MODEL,
        "tn + fp + fn + tp AS row_count",
        "fn + tp AS positives",
        f"{ACCURACY_SQL} AS accuracy",
        *(f"{sql} AS {name}" for name, sql in class_metrics_sql().items()),
    )
    auc_df = ranking.with_rows(classified_df).auc().select(*BY_MODEL, "auc")
    return (
        models_df.select(*BY_MODEL, "study", "candidate")
        .join(metrics_df, list(BY_MODEL), "left")
        .join(auc_df, list(BY_MODEL), "left")
        .fillna(0, ["row_count", "positives"])
    )
