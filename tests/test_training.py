"""Tests for fitting, comparing and saving models, using small synthetic master tables."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hearthscore.operators.balancing import oversample_positives
from hearthscore.operators.candidates import LOGISTIC_REGRESSION
from hearthscore.operators.classifiers import (
    fit,
    get_model_features,
    predict,
    prepare_training_rows,
)
from hearthscore.operators.columns import build_assembler, prepare_numeric
from hearthscore.operators.examples import Examples
from hearthscore.operators.splits import split_by_content
from hearthscore.plans import experiments, inspection
from hearthscore.plans.training import build_leaderboard, train_study
from hearthscore.sources.journal import Journal
from hearthscore.sources.layout import study_folder
from hearthscore.sources.model_store import load_model, save_model
from hearthscore.studies import VIOLENCE
from tests.helpers import (
    FAST_CANDIDATES,
    FAST_BOOSTING,
    FAST_FOREST,
    assert_same_rows,
    max_partition_fraction,
    pairwise_auc,
    physical_plan,
    collect_sorted_rows,
)

FEATURES = ["V501", "D113", "V190"]
FAILING_CANDIDATE = replace(FAST_BOOSTING.with_settings(maxDepth=-1), name="Failing")


def make_master(spark, num_rows: int = 3000):
    """Build a master table where risk rises with all three features, with some NaNs and null keys."""
    features_df = spark.range(num_rows).selectExpr(
        "id", "id % 5 AS a", "id % 2 AS b", "id % 3 AS c"
    )
    return features_df.selectExpr(
        "if(id % 50 = 0, NULL, string(id DIV 2)) AS CASEID",
        "int(pmod(hash(id), 100) < 2 + 4 * a + 25 * b + 3 * c) AS TARGET_VIOLENCIA",
        "if(a = 0, 'NaN', string(a)) AS V501",
        "b AS D113",
        "nullif(c, 0) AS V190",
    )


@pytest.fixture(scope="module")
def master(spark):
    return make_master(spark)


@pytest.fixture(scope="module")
def prepared(master):
    return prepare_numeric(master, VIOLENCE)


@pytest.fixture(scope="module")
def boosted(master):
    return inspection.fit_and_predict(master, VIOLENCE, FAST_BOOSTING).toPandas()


def test_boosting_on_weighted_rows_matches_oversampled_rows(master, prepared):
    classifier = GBTClassifier(labelCol=VIOLENCE.label, **FAST_BOOSTING.settings)
    oversampled_df = oversample_positives(prepared, VIOLENCE.label)
    baseline_model = Pipeline(stages=[build_assembler(FEATURES), classifier]).fit(
        oversampled_df
    )
    weighted_model = fit(FAST_BOOSTING, Examples.whole(master, VIOLENCE))
    assert_same_rows(
        predict(weighted_model, prepared), predict(baseline_model, prepared)
    )


def test_forest_trains_on_oversampled_rows_with_unit_weights(master, prepared):
    train_df = prepare_training_rows(
        Examples.whole(master, VIOLENCE), FAST_FOREST.bundled
    )
    oversampled_df = oversample_positives(prepared, VIOLENCE.label)
    assert_same_rows(
        train_df, oversampled_df.select(*FEATURES, VIOLENCE.label, F.lit(1.0))
    )


def test_assembling_features_before_oversampling_gives_same_forest(master, prepared):
    examples = Examples.whole(master, VIOLENCE)
    assembled_df = prepare_training_rows(examples, False, build_assembler(FEATURES))
    assert "UDF" not in physical_plan(assembled_df).split("Generate")[0]
    classifier = FAST_FOREST.classifier(weightCol="weight", **FAST_FOREST.settings)
    baseline_model = Pipeline(stages=[build_assembler(FEATURES), classifier]).fit(
        prepare_training_rows(examples, False)
    )
    assert_same_rows(
        predict(fit(FAST_FOREST, examples), prepared), predict(baseline_model, prepared)
    )


def test_large_input_is_unweighted_for_forest_and_aggregation_preserves_counts(spark):
    master = spark.range(400_000).selectExpr(
        "int(id < 1000) AS TARGET_VIOLENCIA", "1 AS V501"
    )
    examples = Examples.whole(master, VIOLENCE)
    unweighted_df, weighted_df = (
        prepare_training_rows(examples, c.bundled) for c in (FAST_FOREST, FAST_BOOSTING)
    )
    assert collect_sorted_rows(unweighted_df.groupBy("label", "weight").count()) == [
        (0, 1, 399_000),
        (1, 1, 399_000),
    ]
    assert max_partition_fraction(unweighted_df) < 1.5 / 8
    assert collect_sorted_rows(weighted_df.select("label", "weight")) == [
        (0, 399_000),
        (1, 399_000),
    ]


def test_weighted_boosting_approximates_oversampling_with_sampled_split_thresholds(
    spark,
):
    master = spark.range(60_000).selectExpr(
        "int(pmod(hash(id), 100) < 5 + id % 35 + 20 * (id % 2)) AS TARGET_VIOLENCIA",
        "15 + id % 35 AS V501",
        "id % 2 AS D113",
        "id % 199 AS V190",
    )
    examples = Examples.whole(master, VIOLENCE)
    prepared_df = prepare_numeric(master, VIOLENCE)
    assert prepare_training_rows(examples, bundled=True).count() > 10_000
    classifier = GBTClassifier(labelCol=VIOLENCE.label, **FAST_BOOSTING.settings)
    oversampled_df = oversample_positives(prepared_df, VIOLENCE.label)
    baseline_model = Pipeline(stages=[build_assembler(FEATURES), classifier]).fit(
        oversampled_df
    )
    weighted_model = fit(FAST_BOOSTING, examples)
    actual, expected = (
        predict(model, prepared_df).toPandas().score
        for model in (weighted_model, baseline_model)
    )
    assert (actual - expected).abs().mean() < 0.01


def test_holdout_labels_do_not_leak_into_probabilities(master):
    duplicated_df = master.union(master.withColumn(VIOLENCE.label, F.lit(0)))
    split_df = split_by_content(
        prepare_numeric(duplicated_df, VIOLENCE), VIOLENCE.label
    )
    assert "Exchange" not in physical_plan(split_df)
    flipped_label = F.expr(f"abs({VIOLENCE.label} - int(side = 'test'))")
    flipped_df = split_df.withColumn(VIOLENCE.label, flipped_label)
    before_df, after_df = (
        inspection.fit_and_predict(df.drop("side"), VIOLENCE, FAST_BOOSTING).drop(
            "label"
        )
        for df in (split_df, flipped_df)
    )
    assert_same_rows(before_df, after_df)


def test_forest_distinguishes_rare_missing_value_from_lowest_code(spark):
    df = spark.range(30_000).selectExpr(
        "int(id % 2 = 1) AS TARGET_VIOLENCIA",
        "CASE WHEN id % 2 = 1 THEN 11 WHEN id % 500 = 0 THEN NULL ELSE 21 END AS V501",
    )
    examples = Examples.whole(df, VIOLENCE)
    missing_df = spark.sql("SELECT 0D AS V501")
    for seed in range(6):
        model = fit(FAST_FOREST.with_settings(numTrees=1, seed=seed), examples)
        assert predict(model, missing_df).first().score == 0


def test_forest_is_deterministic_across_partitioning_and_parallelism(
    spark, monkeypatch
):
    models = []
    for parallelism in (1, 8):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        examples = Examples.split(
            make_master(spark, 60_000).repartition(parallelism), VIOLENCE
        )
        models.append(fit(FAST_FOREST, examples.on("train")))
    assert_same_rows(*(predict(model, examples.patterns) for model in models))


def test_interrupted_save_preserves_previous_model(
    spark, model_dir, tmp_path, monkeypatch
):
    model = load_model(spark, study_folder(model_dir, VIOLENCE)).model
    model_path = f"{tmp_path}/model"
    model.save(model_path)
    assert load_model(spark, model_path).version is None
    save_model(spark, model, model_path, version=1)
    monkeypatch.setattr(Journal, "append", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        save_model(spark, model, model_path, version=2)
    assert load_model(spark, model_path).version == 1


def test_fitted_forest_scores_after_session_uses_observation(master, prepared):
    master.observe(Observation(), F.count("*")).collect()
    model = fit(FAST_FOREST, Examples.whole(master, VIOLENCE))
    assert len(predict(model, prepared).collect()) == 3000


def test_odds_ratios_match_maximum_likelihood_estimates(master, prepared):
    oversampled_pdf = oversample_positives(prepared, VIOLENCE.label).toPandas()
    x = np.column_stack([np.ones(len(oversampled_pdf)), oversampled_pdf[FEATURES]])
    y = oversampled_pdf[VIOLENCE.label].values
    coefficients = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (y - p))
    terms_pdf = inspection.odds_ratios(master, VIOLENCE).toPandas()
    assert list(terms_pdf.term) == ["INTERCEPT", *FEATURES]
    assert list(terms_pdf.coefficient) == pytest.approx(coefficients, rel=1e-3)
    assert list(terms_pdf.odds_ratio) == pytest.approx(np.exp(coefficients), rel=1e-3)
    assert set(terms_pdf.fitted_rows) == {len(oversampled_pdf)}


def test_boosting_curve_final_losses_match_full_model(master, boosted):
    losses = -np.log(
        np.where(boosted.label == 1, boosted.probability, 1 - boosted.probability)
    )
    train_mask = (boosted.side == "train").to_numpy()
    labels = boosted.label[train_mask]
    weights = np.where(labels == 1, (labels == 0).sum() // labels.sum(), 1)
    curve = inspection.boosting_curve(master, VIOLENCE, FAST_BOOSTING).collect()
    assert curve[-1].train_loss == pytest.approx(
        np.average(losses[train_mask], weights=weights)
    )
    assert curve[-1].test_loss == pytest.approx(losses[~train_mask].mean())
    assert [row for row in curve if row.best] == [
        min(curve, key=lambda row: row.test_loss)
    ]


def test_failed_candidate_does_not_block_reports_or_model_save(
    spark, master, boosted, tmp_path
):
    model_uri = f"file://{tmp_path}/models"
    report_dir = tmp_path / "reports"
    result = train_study(
        master,
        VIOLENCE,
        model_uri,
        str(report_dir),
        [FAILING_CANDIDATE, FAST_BOOSTING],
        7,
    )
    failed, winner = build_leaderboard(spark, {VIOLENCE: result}).collect()
    assert (failed.status, failed.auc, failed.winner) == ("failed", None, False)
    test_pdf = boosted[boosted.side == "test"]
    assert (winner.status, winner.winner) == ("ok", True)
    assert (winner.total_rows, winner.test_rows) == (3000, len(test_pdf))
    assert winner.auc == pytest.approx(
        pairwise_auc(test_pdf.label, test_pdf.probability)
    )

    matrix = spark.read.parquet(
        str(report_dir / VIOLENCE.name / "confusion_matrix")
    ).collect()
    expected_counts = test_pdf.groupby(["label", "predicted"]).size().to_dict()
    assert {
        (row.actual, row.predicted): row.row_count for row in matrix
    } == expected_counts
    report_names = {marker.parent.name for marker in report_dir.glob("*/*/_SUCCESS")}
    assert report_names == {"confusion_matrix", "classification_report", "roc_curve"}
    saved = load_model(spark, study_folder(model_uri, VIOLENCE))
    assert (saved.candidate, saved.auc, saved.version) == (
        "GradientBoosting",
        winner.auc,
        7,
    )
    assert get_model_features(saved.model) == FEATURES


@pytest.mark.parametrize(
    "kept, status", [("false", "empty"), ("TARGET_VIOLENCIA = 0", "ok")]
)
def test_previous_model_is_preserved_when_no_candidate_wins(
    spark, master, tmp_path, kept, status
):
    previous_model_dir = tmp_path / VIOLENCE.name / "older"
    previous_model_dir.mkdir(parents=True)
    candidates = [*FAST_CANDIDATES, LOGISTIC_REGRESSION]
    result = train_study(
        master.where(kept), VIOLENCE, str(tmp_path), candidates=candidates
    )
    leaderboard_df = build_leaderboard(spark, {VIOLENCE: result}).select(
        "status", "auc", "winner"
    )
    assert leaderboard_df.collect() == [(status, None, False)] * 3
    assert list(previous_model_dir.parent.iterdir()) == [previous_model_dir]


def test_cross_validation_folds_partition_master_table(master):
    rows = experiments.cross_validate(
        master, VIOLENCE, 3, [FAILING_CANDIDATE, FAST_FOREST]
    ).collect()
    failed_folds, fitted_folds = rows[:3], rows[3:]
    assert {(row.auc, row.mean_auc, row.winner) for row in failed_folds} == {
        (None, None, False)
    }
    assert sum(row.test_rows for row in fitted_folds) == 3000
    assert all(
        950 < row.test_rows < 1050 and row.auc > 0.65 and row.winner
        for row in fitted_folds
    )
    assert fitted_folds[0].mean_auc == pytest.approx(
        np.mean([row.auc for row in fitted_folds])
    )


def test_zero_fill_effect_matches_scoring_with_zeros(master):
    examples = Examples.split(master, VIOLENCE)
    model = fit(FAST_FOREST, examples.on("train"))
    test_df = examples.on("test").patterns
    baseline_pdf = predict(model, test_df).toPandas()
    zero_filled_pdf = predict(model, test_df.withColumn("V190", F.lit(0.0))).toPandas()
    row_counts = baseline_pdf.negatives + baseline_pdf.positives
    rows = experiments.measure_zero_fill(master, VIOLENCE, FAST_FOREST).collect()
    effects = {row.variant: (row.alerts, row.changed) for row in rows}
    assert effects["full"] == (row_counts @ baseline_pdf.predicted, 0)
    changed_count = row_counts @ (baseline_pdf.predicted != zero_filled_pdf.predicted)
    assert effects["zero_filled"] == (
        row_counts @ zero_filled_pdf.predicted,
        changed_count,
    )


def test_empty_master_returns_empty_or_default_metrics(master, tmp_path):
    empty_df = master.where("false")
    assert inspection.fit_and_predict(empty_df, VIOLENCE, FAST_FOREST).isEmpty()
    assert inspection.check_saved_model(empty_df, VIOLENCE, str(tmp_path)).isEmpty()
    assert experiments.errors_by_subgroup(empty_df, VIOLENCE, ["V190"]).isEmpty()
    assert collect_sorted_rows(inspection.feature_importance(empty_df, VIOLENCE))[
        1
    ] == ("V190", 2, 0.0, 3)
    assert collect_sorted_rows(inspection.boosting_curve(empty_df, VIOLENCE))[-1] == (
        20,
        0,
        None,
        None,
        False,
    )
    assert collect_sorted_rows(inspection.odds_ratios(empty_df, VIOLENCE))[0] == (
        "D113",
        None,
        None,
        0,
    )
    assert collect_sorted_rows(experiments.tune_depth(empty_df, VIOLENCE))[0] == (
        3,
        0,
        None,
        False,
        None,
    )
    assert collect_sorted_rows(experiments.measure_zero_fill(empty_df, VIOLENCE))[
        0
    ] == ("full", 0, 0, None, 0, 0)
    folds = collect_sorted_rows(experiments.cross_validate(empty_df, VIOLENCE))
    assert [row[2:] for row in folds] == [(0, 0, None, None, False)] * 6
