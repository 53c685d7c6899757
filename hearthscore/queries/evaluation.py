"""Evaluation queries over the holdout predictions from previous training runs."""

from pyspark.sql import DataFrame, SparkSession

from hearthscore.operators import confusion, score_summaries
from hearthscore.operators.bootstrap import auc_interval
from hearthscore.operators.predictions import to_predicted_counts, to_scored_counts
from hearthscore.operators.ranking import Ranking
from hearthscore.operators.selection import mark_best_models
from hearthscore.plans.evaluation import (
    BY_MODEL,
    compute_catalog_aucs,
    recalibrate,
    run_evaluation,
)
from hearthscore.queries import sql_parts as sql
from hearthscore.runtime import new_scratch_path
from hearthscore.sources.tables import read_table


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_models")


def _compute_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.confusion_counts(
        to_predicted_counts(_read_predictions(spark, data_dir)), BY_MODEL
    )


def _build_ranking(spark: SparkSession, data_dir: str) -> Ranking:
    return Ranking.of(to_scored_counts(_read_predictions(spark, data_dir)), BY_MODEL)


def evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's confusion matrix, classification report and ROC curve; return a summary."""
    models = _read_models(spark, data_dir)
    predictions = _read_predictions(spark, data_dir)
    return run_evaluation(models, predictions, new_scratch_path(spark, "reports"))


EVALUATION_JOB_SQL = f"""
    SELECT model_id, study, candidate, coalesce(tn + fp + fn + tp, 0) AS row_count,
        coalesce(fn + tp, 0) AS positives, (tn + tp) / (tn + fp + fn + tp) AS accuracy,
        tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, auc
    FROM past_models LEFT JOIN {sql.cells(sql.CLASSIFIED_PREDICTIONS)} USING (model_id)
    LEFT JOIN {sql.areas(sql.CLASSIFIED_PREDICTIONS)} USING (model_id)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's test rows by true and predicted class."""
    return confusion.confusion_matrix(
        _compute_confusion_cells(spark, data_dir), BY_MODEL
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT model_id, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
        unnest([tn, fp, fn, tp]) AS row_count
    FROM {sql.cells(sql.CLASSIFIED_PREDICTIONS)}"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class, with their averages."""
    return confusion.classification_report(
        _compute_confusion_cells(spark, data_dir), BY_MODEL
    )


CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS (
        SELECT *, hits / greatest(claims, 1) AS p, hits / greatest(n, 1) AS r,
            if(hits = 0, 0, 2 * p * r / (p + r)) AS f
        FROM (
            SELECT model_id, unnest(['Negativo', 'Positivo']) AS entry, unnest([tn, tp]) AS hits,
                unnest([tn + fn, tp + fp]) AS claims, unnest([tn + fp, tp + fn]) AS n
            FROM {sql.cells(sql.CLASSIFIED_PREDICTIONS)}))
    SELECT model_id, entry, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
    UNION ALL
    SELECT model_id, 'accuracy', NULL, NULL, sum(hits) / sum(n), sum(n)::BIGINT
    FROM classes GROUP BY 1
    UNION ALL
    SELECT model_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY 1
    UNION ALL
    SELECT model_id, 'weighted avg', wavg(p, n), wavg(r, n), wavg(f, n), sum(n)::BIGINT
    FROM classes GROUP BY 1"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return _build_ranking(spark, data_dir).roc_curve()


ROC_CURVE_SQL = f"""
    WITH scores AS (
        SELECT model_id, score, count(*) FILTER (label = 0) AS n, count(*) FILTER (label = 1) AS p
        FROM {sql.SCORED_PREDICTIONS} GROUP BY model_id, score),
    points AS (
        SELECT model_id, score AS threshold, sum(n) OVER down AS fp, sum(p) OVER down AS tp
        FROM scores WINDOW down AS (PARTITION BY model_id ORDER BY score DESC)
        QUALIFY row_number() OVER down = 1
            OR (lead(n) OVER down = n AND lead(p) OVER down = p) IS NOT true
        UNION ALL
        SELECT DISTINCT model_id, NULL, 0, 0 FROM scores)
    SELECT model_id, threshold, fp::BIGINT AS fp, tp::BIGINT AS tp,
        fp / nullif(max(fp) OVER model, 0) AS fpr, tp / nullif(max(tp) OVER model, 0) AS tpr
    FROM points WINDOW model AS (PARTITION BY model_id)"""


def roc_curve_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to 101 points for plotting."""
    return _build_ranking(spark, data_dir).roc_by_percent()


ROC_CURVE_BINNED_SQL = f"""
    SELECT model_id, fpr_pct::INT AS fpr_pct, max(tpr) AS tpr
    FROM (SELECT *, unnest(range(101)) AS fpr_pct FROM (
        SELECT model_id, count(*) FILTER (label = 0) OVER down AS fp,
            count(*) FILTER (label = 0) OVER model AS negatives,
            sum(label) OVER down / nullif(sum(label) OVER model, 0) AS reached
        FROM {sql.SCORED_PREDICTIONS}
        WINDOW model AS (PARTITION BY model_id), down AS (model ORDER BY score DESC))),
        LATERAL (SELECT if(100 * fp <= fpr_pct * negatives, reached, 0) AS tpr)
    WHERE negatives > 0 AND reached IS NOT NULL GROUP BY model_id, fpr_pct"""


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return _build_ranking(spark, data_dir).auc()


ROC_AUC_EXACT_SQL = f"SELECT * FROM {sql.areas(sql.SCORED_PREDICTIONS)}"


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.002 using about 1,000 score bins."""
    return score_summaries.binned_auc(
        to_scored_counts(_read_predictions(spark, data_dir)), BY_MODEL
    )


def evaluator_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalogued model's AUC as reported by Spark ML's evaluator without binning."""
    return compute_catalog_aucs(
        _read_models(spark, data_dir), _read_predictions(spark, data_dir)
    )


EVALUATOR_AUC_SQL = f"""
    SELECT model_id, auc FROM past_models LEFT JOIN {sql.areas(sql.SCORED_PREDICTIONS)} USING (model_id)"""


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's AUC, to separate real gains from noise."""
    return auc_interval(_build_ranking(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision, which is most useful when positives are rare."""
    return _build_ranking(spark, data_dir).average_precision()


AVERAGE_PRECISION_SQL = f"""
    SELECT model_id, count(*) FILTER (label = 1) AS positives, avg(label) AS base_rate,
        avg(share) FILTER (label = 1) AS average_precision
    FROM (
        SELECT *, avg(label) OVER (PARTITION BY model_id ORDER BY score DESC) AS share
        FROM {sql.SCORED_PREDICTIONS})
    GROUP BY model_id"""


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each training run's best model by test AUC, keeping failed candidates in the output."""
    models = _read_models(spark, data_dir).select(
        "model_id", "run_id", "candidate", "fit_order"
    )
    return mark_best_models(models, _build_ranking(spark, data_dir).auc())


SELECT_BEST_MODEL_SQL = f"""
    SELECT model_id, run_id, candidate, fit_order,
        CASE WHEN positives * negatives > 0 THEN 'ok'
            WHEN positives + negatives > 0 THEN 'one_class' ELSE 'failed' END AS status,
        auc, coalesce(auc, 0) > 0 AND 1 = row_number() OVER (
            PARTITION BY run_id ORDER BY auc DESC NULLS LAST, fit_order, model_id) AS winner
    FROM past_models LEFT JOIN {sql.areas(sql.SCORED_PREDICTIONS)} USING (model_id)"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics across decision thresholds and flag the best F1."""
    return score_summaries.threshold_sweep(
        to_scored_counts(_read_predictions(spark, data_dir)), BY_MODEL
    )


THRESHOLD_SWEEP_SQL = f"""
    SELECT *, 1 = row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold_pct) AS best
    FROM (
        SELECT model_id, pct::INT AS threshold_pct,
            count(*) FILTER (label = 1 AND score > pct / 100) AS tp,
            count(*) FILTER (label = 0 AND score > pct / 100) AS fp,
            count(*) FILTER (label = 1) - tp AS fn, count(*) FILTER (label = 0) - fp AS tn,
            tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
            2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
        FROM (SELECT model_id, label, score, unnest(range(101)) AS pct FROM {sql.SCORED_PREDICTIONS})
        GROUP BY model_id, pct)"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed rates to show miscalibration from oversampling."""
    return score_summaries.compute_calibration(
        to_scored_counts(_read_predictions(spark, data_dir)), BY_MODEL
    )


SCORE_CALIBRATION_SQL = f"""
    SELECT model_id, least(greatest(floor(10 * score), 0), 9)::INT AS bin, count(*) AS row_count,
        count(*) FILTER (label = 1) AS positives, avg(score) AS mean_score,
        avg(label) AS positive_rate, avg((score - label) ** 2) AS brier
    FROM {sql.SCORED_PREDICTIONS} GROUP BY model_id, bin"""


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to match the observed positive rates."""
    calibrated_df = recalibrate(
        _read_predictions(spark, data_dir), new_scratch_path(spark, "calibration")
    )
    return calibrated_df.selectExpr(
        "model_id", "row_id", "int(positives) AS label", "score", "calibrated"
    )


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each model's scores within each true class."""
    return score_summaries.score_quantiles(
        to_scored_counts(_read_predictions(spark, data_dir)), BY_MODEL
    )


def candidate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of each run's candidates pairwise using McNemar's test statistic."""
    prediction_counts_df = to_predicted_counts(_read_predictions(spark, data_dir))
    return confusion.candidate_agreement(
        prediction_counts_df, _read_models(spark, data_dir)
    )


CANDIDATE_AGREEMENT_SQL = f"""
    WITH verdicts AS (
        SELECT DISTINCT run_id, row_id, model_id, fit_order, label = prediction AS correct
        FROM {sql.CLASSIFIED_PREDICTIONS} JOIN past_models USING (model_id))
    SELECT a.model_id AS first_model_id, b.model_id AS second_model_id, run_id,
        count(*) FILTER (a.correct AND b.correct) AS both_right,
        count(*) FILTER (a.correct > b.correct) AS only_first,
        count(*) FILTER (a.correct < b.correct) AS only_second,
        count(*) - both_right - only_first - only_second AS both_wrong,
        (only_first - only_second) ** 2 / nullif(only_first + only_second, 0) AS mcnemar
    FROM verdicts a JOIN verdicts b USING (run_id, row_id)
    WHERE a.fit_order < b.fit_order GROUP BY 1, 2, 3"""
