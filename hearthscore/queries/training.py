"""Queries that fit, compare, inspect and save models."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthscore.functions.text import to_number_or_zero
from hearthscore.operators import classifiers
from hearthscore.operators.candidates import (
    CANDIDATES,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
)
from hearthscore.operators.columns import clean_module, lowercase_column_names
from hearthscore.operators.confusion import CONFUSION_COLS
from hearthscore.operators.examples import Examples
from hearthscore.plans import experiments, inspection, retraining
from hearthscore.plans.scoring import describe_models
from hearthscore.plans.training import build_leaderboard, run_training, train_study
from hearthscore.queries.inputs import (
    union_study_reports,
    build_study_master,
    restore_raw_files,
    train_scratch_models,
)
from hearthscore.runtime import run_concurrently, new_scratch_path
from hearthscore.sources.layout import study_folder
from hearthscore.sources.master_csv import write_master
from hearthscore.sources.tables import read_table
from hearthscore.studies import CASE_ID, PREGNANCY, STUDIES, VIOLENCE, Study


def train_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both master tables as CSV, train on the exports and save each study's best model."""
    work_dir = new_scratch_path(spark, "training")

    def export_master(study: Study) -> None:
        write_master(
            build_study_master(spark, data_dir, study),
            study_folder(f"{work_dir}/masters", study),
        )

    run_concurrently(spark, [partial(export_master, study) for study in STUDIES])
    leaderboard = run_training(
        spark, f"{work_dir}/masters", f"{work_dir}/models", f"{work_dir}/reports"
    )
    return leaderboard.drop("fit_order", "total_positives")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GBT, random forest and logistic regression violence models, and save the best."""
    master = build_study_master(spark, data_dir, VIOLENCE)
    work_dir = new_scratch_path(spark, "comparison")
    candidates = (*CANDIDATES, LOGISTIC_REGRESSION)
    comparison = train_study(
        master, VIOLENCE, f"{work_dir}/models", f"{work_dir}/reports", candidates
    )
    return (
        build_leaderboard(spark, {VIOLENCE: comparison})
        .join(comparison.assessment.cells, "candidate", "left")
        .select(
            "candidate",
            "fit_order",
            "total_rows",
            "total_positives",
            *CONFUSION_COLS,
            "auc",
            "winner",
        )
    )


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the violence study and return a prediction per respondent."""
    master = build_study_master(spark, data_dir, VIOLENCE)
    return lowercase_column_names(
        inspection.fit_and_predict(master, VIOLENCE, GRADIENT_BOOSTING)
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the pregnancy study and return a prediction per birth."""
    master = build_study_master(spark, data_dir, PREGNANCY)
    return lowercase_column_names(
        inspection.fit_and_predict(master, PREGNANCY, RANDOM_FOREST)
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's odds ratio for reported violence."""
    return inspection.odds_ratios(
        build_study_master(spark, data_dir, VIOLENCE), VIOLENCE
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved model with a random forest, scoring before saving and after reloading."""
    master = build_study_master(spark, data_dir, VIOLENCE)
    model_dir = new_scratch_path(spark, "model")
    return lowercase_column_names(
        inspection.check_saved_model(master, VIOLENCE, model_dir)
    )


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a logistic regression model for each study, then load and describe the saved models."""
    return describe_models(
        spark,
        train_scratch_models(spark, data_dir, STUDIES, [LOGISTIC_REGRESSION]),
        STUDIES,
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict violence risk for every respondent, including those without a violence interview.

    The logistic regression uses only features available in ``respondents``. It is fitted without
    oversampling, so its mean predicted probability matches the observed positive rate.
    """
    respondents = clean_module(read_table(spark, data_dir, "respondents"))
    examples = Examples.whole(build_study_master(spark, data_dir, VIOLENCE), VIOLENCE)
    examples = replace(examples.using(respondents.columns), balance=False)
    model = classifiers.fit(LOGISTIC_REGRESSION, examples)
    features_df = respondents.withColumns(
        {name: to_number_or_zero(name) for name in examples.features}
    )
    scored_df = classifiers.predict(model, features_df)
    return scored_df.selectExpr(
        f"{CASE_ID} AS caseid", "score AS probability", "predicted"
    )


def retrain_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the violence model per year, first evaluating the previous model on the new year."""
    raw_dir = restore_raw_files(spark, data_dir)
    model_dir = new_scratch_path(spark, "models")
    return retraining.retrain_by_year(spark, raw_dir, model_dir, VIOLENCE)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's features by random forest feature importance."""
    return union_study_reports(spark, data_dir, inspection.feature_importance)


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violence model's loss per boosting iteration, to check the choice of 20 trees."""
    return inspection.boosting_curve(
        build_study_master(spark, data_dir, VIOLENCE), VIOLENCE
    )


def pregnancy_without_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by evaluating the pregnancy models without label-defining features."""
    return experiments.measure_leakage(
        build_study_master(spark, data_dir, PREGNANCY), PREGNANCY
    )


def zero_fill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each study's drop in model quality from zero-filling features that requests lack."""
    return union_study_reports(spark, data_dir, experiments.measure_zero_fill)


def cross_validate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation on the violence candidates to avoid relying on a single split."""
    return experiments.cross_validate(
        build_study_master(spark, data_dir, VIOLENCE), VIOLENCE
    )


def tune_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the violence random forest's depth on a validation set and evaluate it on a test set."""
    return experiments.tune_depth(
        build_study_master(spark, data_dir, VIOLENCE), VIOLENCE
    )


def metrics_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the best violence model's errors by residence and wealth."""
    master = build_study_master(spark, data_dir, VIOLENCE)
    return lowercase_column_names(
        experiments.errors_by_subgroup(master, VIOLENCE, ["V025", "V190"])
    )
