"""Test ranking metrics and estimates against brute force on edge-case score distributions."""

from datetime import date

import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from hearthscore.operators.bootstrap import auc_interval, sample_poisson
from hearthscore.operators.exploration import correlations
from hearthscore.operators.monitoring import top_alerts
from hearthscore.operators.predictions import to_scored_counts, with_positive_score
from hearthscore.operators.quality import delivery_lag, estimate_distinct_respondents
from hearthscore.operators.ranking import Ranking
from hearthscore.operators.score_summaries import binned_auc, score_quantiles
from hearthscore.operators.selection import get_best_candidate_index
from hearthscore.plans.evaluation import (
    compute_catalog_aucs,
    compute_evaluator_auc,
    run_evaluation,
)
from hearthscore.queries import evaluation
from hearthscore.runtime import create_summary_df
from hearthscore.sources.tables import read_table, read_tables
from hearthscore.studies import VIOLENCE
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    measured,
    pair_outcomes,
    pairwise_auc,
    physical_plan,
    collect_sorted_rows,
)

CLASS_COUNTS_SCHEMA = "model int, score double, negatives bigint, positives bigint"


def make_models() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(3)
    labels = (rng.random(4000) < 0.3).astype(float)
    imbalanced_labels = (np.arange(4000) < 3).astype(float)
    signal = labels + rng.normal(size=4000)
    return {
        "distinct": (labels, signal),
        "backwards": (labels, -signal),
        "tied": (labels, np.floor(signal)),
        "crowded": (labels, 0.5 + signal * 1e-12),
        "mostly_one_score": (labels, np.where(rng.random(4000) < 0.9, 0.5, signal)),
        "rare_positives": (imbalanced_labels, 0.5 + imbalanced_labels * 1e-9),
        "one_class": (0 * labels, signal),
    }


MODELS = make_models()


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (name, y, 0.0, [0.0, s])
        for name, model in MODELS.items()
        for y, s in zip(*model)
    ]
    schema = "model string, label double, prediction double, probability array<double>"
    return to_scored_counts(create_summary_df(spark, rows, schema))


@pytest.fixture(scope="module")
def ranking(scored):
    return Ranking.of(scored, ["model"])


def test_roc_curve_and_auc_match_known_example(spark):
    rows = [(1, 0.1, 1, 0), (1, 0.4, 1, 0), (1, 0.35, 0, 1), (1, 0.8, 0, 1)]
    ranking = Ranking.of(create_summary_df(spark, rows, CLASS_COUNTS_SCHEMA), ["model"])
    points = collect_sorted_rows(ranking.roc_curve().select("fpr", "tpr"))
    assert points == [(0, 0), (0, 0.5), (0.5, 0.5), (0.5, 1), (1, 1)]
    assert ranking.auc().first().auc == 0.75


def test_exact_auc_matches_pairwise_auc(ranking):
    aucs = {row.model: row.auc for row in ranking.auc().collect()}
    assert aucs == pytest.approx(
        {n: pairwise_auc(*m) for n, m in MODELS.items()}, abs=1e-12
    )


def test_exact_auc_matches_unbinned_spark_evaluator(scored):
    tied_df = scored.filter("model = 'tied'").selectExpr(
        "score", "double(positives) AS label"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        tied_df
    )
    assert auc == pytest.approx(pairwise_auc(*MODELS["tied"]))


def test_dropping_redundant_roc_points_preserves_auc(ranking):
    full, reduced = (
        collect_sorted_rows(
            ranking.roc_curve(drop).filter("model = 'distinct'").select("fpr", "tpr")
        )
        for drop in (False, True)
    )
    assert len(reduced) < len(full) == 4001
    fpr, tpr = zip(*reduced)
    assert np.trapezoid(tpr, fpr) == pytest.approx(pairwise_auc(*MODELS["distinct"]))


def test_auc_is_exact_when_pair_counts_exceed_64_bits(spark):
    rows = [(1, 0.9, 10**12, 3 * 10**12), (1, 0.1, 3 * 10**12, 10**12)]
    assert (
        Ranking.of(create_summary_df(spark, rows, CLASS_COUNTS_SCHEMA), ["model"])
        .auc()
        .first()
        .auc
        == 0.75
    )


def test_tightly_clustered_scores_are_distributed_across_bands(scored):
    ranking = Ranking.of(scored.filter("model = 'crowded'"), ["model"])
    assert (
        max(row["count"] for row in ranking.scores.groupBy("band").count().collect())
        < 400
    )


def test_bands_are_balanced_for_large_input_with_many_ties(spark, shuffled_joins):
    scores_df = spark.range(300_000).selectExpr(
        "1 AS model", "if(id % 3 = 0, 0.5, id / 3e5) AS score", "id % 2 AS negatives"
    )
    ranking = Ranking.of(
        scores_df.selectExpr("*", "1 - negatives AS positives"), ["model"]
    )
    assert (
        max(row["count"] for row in ranking.scores.groupBy("band").count().collect())
        < 20_000
    )
    assert ranking.auc().first() == (1, 150_000, 150_000, pytest.approx(0.5, abs=1e-4))


@pytest.mark.parametrize(
    "measure, shuffles", [(Ranking.auc, 3), (Ranking.roc_curve, 5)]
)
def test_ranking_scans_once_without_single_partition_shuffle(
    spark, small_dir, configure, shuffled_joins, measure, shuffles
):
    configure("spark.sql.adaptive.enabled", "false")
    scored_df = to_scored_counts(read_table(spark, small_dir, "holdout_scores"))
    plan = physical_plan(measure(Ranking.of(scored_df, ["model_id"])))
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (1, shuffles)
    assert "SinglePartition" not in plan


def test_binned_auc_is_within_error_bound(scored):
    rows = binned_auc(scored, ["model"]).collect()
    exact_aucs = {name: pairwise_auc(*model) for name, model in MODELS.items()}
    assert {row.model: row.auc for row in rows} == pytest.approx(exact_aucs, abs=0.002)
    for row in rows:
        assert (row.positives, row.negatives) == (
            sum(MODELS[row.model][0]),
            4000 - row.positives,
        )


def test_quantiles_are_observed_scores_within_rank_tolerance(scored):
    rows = score_quantiles(scored, ["model"]).collect()
    assert len(rows) == 6 * (2 * len(MODELS) - 1)
    for row in rows:
        labels, scores = MODELS[row.model]
        group = scores[labels == row.label]
        quantile = row.pct / 100
        assert row.row_count == len(group) and row.score in group
        assert (
            (group < row.score).mean() - 0.001
            <= quantile
            <= (group <= row.score).mean() + 0.001
        )


def test_bootstrap_matches_delong_standard_error(ranking):
    intervals = {row.model: row for row in auc_interval(ranking).collect()}
    assert intervals.keys() == MODELS.keys() - {"one_class"}
    for name, row in intervals.items():
        outcomes = pair_outcomes(*MODELS[name])
        placements = (outcomes.mean(axis=0), outcomes.mean(axis=1))
        std_error = np.sqrt(
            sum(values.var(ddof=1) / len(values) for values in placements)
        )
        assert row.auc == pytest.approx(outcomes.mean(), abs=1e-12)
        assert row.std_error == pytest.approx(std_error, rel=0.2)
        bounds = [row.auc - 1.96 * std_error, row.auc + 1.96 * std_error]
        assert [row.auc_low, row.auc_high] == pytest.approx(bounds, abs=0.7 * std_error)


def test_bootstrap_is_independent_of_banding_and_batch_size(scored, ranking, configure):
    expected = auc_interval(ranking, resamples=20).collect()
    rebanded = Ranking.of(scored.filter("model = 'tied'"), ["model"]).with_rows(scored)
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    assert_same_rows(auc_interval(rebanded, resamples=20), expected)


@pytest.mark.parametrize("mean", [1, 7, 10**9])
def test_poisson_samples_have_expected_mean_and_variance(mean):
    seeds = np.random.default_rng(1).integers(-(2**63), 2**63, 500)
    samples = sample_poisson(np.full(500, mean), seeds, 200)
    assert samples.mean() == pytest.approx(mean, abs=0.02 * np.sqrt(mean))
    assert samples.var() == pytest.approx(mean, rel=0.03)


@pytest.mark.parametrize(
    "areas, winner", [([0.8, 0.8], 0), ([None, 0.6], 1), ([0.0, 0.0], None), ([], None)]
)
def test_best_candidate_is_first_with_highest_positive_auc(areas, winner):
    assert get_best_candidate_index(areas) == winner


def test_positive_score_supports_ml_vectors(spark):
    arrays_df = create_summary_df(
        spark, [[[0.2, 0.8]], [[1.0]], [None]], "p array<double>"
    )
    vectors_df = arrays_df.select(
        F.when(F.isnotnull("p"), array_to_vector(arrays_df.p)).alias("probability")
    )
    assert [row.score for row in with_positive_score(vectors_df).collect()] == [
        0.8,
        0.0,
        0.0,
    ]


def test_evaluation_job_overwrites_output_tables(spark, odd_dir, tmp_path):
    models_df, predictions_df = read_tables(
        spark, odd_dir, ["past_models", "holdout_scores"]
    ).values()
    for input_df in (predictions_df.filter("row_id < 5"), predictions_df):
        run_evaluation(models_df, input_df, str(tmp_path))
    for name in ("confusion_matrix", "classification_report", "roc_curve"):
        statement = getattr(evaluation, f"{name.upper()}_SQL")
        expected = connect_duckdb(odd_dir).execute(statement).fetchall()
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected)


def test_catalog_aucs_use_constant_stage_count_and_match_evaluator(spark, medium_dir):
    models_df, scores_df = read_tables(
        spark, medium_dir, ["past_models", "holdout_scores"]
    ).values()
    model_id = scores_df.first().model_id
    model_scores_df = scores_df.filter(scores_df.model_id == model_id)
    with measured(spark) as single_model_metrics:
        compute_catalog_aucs(models_df, model_scores_df).collect()
    with measured(spark) as catalog_metrics:
        aucs = dict(compute_catalog_aucs(models_df, scores_df).collect())
    assert catalog_metrics.stages == single_model_metrics.stages
    assert compute_evaluator_auc(model_scores_df, bins=0) == pytest.approx(
        aucs[model_id]
    )
    assert compute_evaluator_auc(model_scores_df) == pytest.approx(
        aucs[model_id], abs=0.002
    )


def test_evaluation_job_reads_predictions_once(spark, odd_dir, tmp_path):
    predictions_df = spark.range(100_000).selectExpr(
        "1L model_id",
        "id % 2 label",
        "0 prediction",
        "array(0, id % 5 / 5) probability",
    )
    models_df = read_table(spark, odd_dir, "past_models")
    with measured(spark) as metrics:
        run_evaluation(models_df, predictions_df, str(tmp_path)).first()
    assert 100_000 <= metrics.read < 101_000


def test_constant_feature_has_null_correlation_across_partitions(spark):
    master_df = spark.range(49 * 8, numPartitions=8).selectExpr(
        "id % 2 AS TARGET_VIOLENCIA", "1 AS V501", "1e9 - id % 2 AS D113"
    )
    actual = [
        row.correlation for row in sorted(correlations(master_df, VIOLENCE).collect())
    ]
    assert actual == [pytest.approx(-1), None, None]
    assert (
        "Generate"
        not in physical_plan(correlations(master_df, VIOLENCE)).split("Exchange")[-1]
    )


def test_top_alerts_applies_partial_limit_before_shuffle(spark):
    responses_df = spark.range(1_000).selectExpr(
        "id % 2 AS caller_id",
        "id AS request_id",
        "id / 1000 AS probabilidad",
        "'NO' AS alerta",
    )
    responses_df = responses_df.selectExpr(
        "*", "if(request_id = 999, 'body', NULL) AS error"
    )
    top_df = top_alerts(responses_df, places=1)
    assert collect_sorted_rows(top_df) == [
        (0, 1, 998, 0.998, "NO", 500),
        (1, 1, 997, 0.997, "NO", 499),
    ]
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", physical_plan(top_df))


def test_respondent_delivery_lag_uses_latest_matching_record(spark):
    def make_deliveries(*days):
        rows = [("1", datetime(2024, 1, day)) for day in days]
        return create_summary_df(spark, rows, "caseid string, loaded_at timestamp_ntz")

    lags_df = delivery_lag(
        {"respondents": make_deliveries(1), "violence": make_deliveries(3, 20)},
        [VIOLENCE],
    )
    assert collect_sorted_rows(lags_df.drop("join_name")) == [
        ("respondents", 3, 1),
        ("violence", 0, 1),
    ]


def test_distinct_respondent_estimate_is_accurate_and_ignores_duplicates_and_padding(
    spark,
):
    deliveries_df = spark.range(150_000).selectExpr(
        "string(id % 100000) AS caseid",
        "make_timestamp_ntz(2024, 1 + int(id / 75000), 9, 0, 0, 0) AS loaded_at",
    )
    deliveries_df = deliveries_df.union(
        spark.sql(
            "SELECT explode(array('', ' ', NULL)), TIMESTAMP_NTZ '2023-12-31 23:59:59'"
        )
    )
    december, january, february = collect_sorted_rows(
        estimate_distinct_respondents({"births": deliveries_df})
    )
    assert december == ("births", date(2023, 12, 1), 3, 1, 1)
    assert january[2:] + february[2:] == pytest.approx(
        [75_000] * 5 + [100_000], rel=0.03
    )
    padded_df = deliveries_df.selectExpr(
        "concat(' ', caseid) AS caseid", "loaded_at"
    ).repartition(3)
    actual = collect_sorted_rows(
        estimate_distinct_respondents({"births": padded_df.union(deliveries_df)})
    )
    assert [row[3:] for row in actual] == [
        row[3:] for row in (december, january, february)
    ]
