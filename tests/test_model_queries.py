"""The queries that fit full-size models, checked by held-out accuracy and against SQL counts."""

from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest

from hearthscore.errors import NoWinnerError
from hearthscore.queries import masters, raw_files, scoring, streams, training
from hearthscore.studies import PREGNANCY, STUDIES, VIOLENCE
from tests.helpers import (
    connect_duckdb,
    run_jobs_concurrently,
    pairwise_auc,
    collect_sorted_rows,
)

pytestmark = pytest.mark.slow

QUERIES = [
    scoring.survey_to_alerts,
    scoring.explain_alerts,
    scoring.score_pregnancy,
    scoring.score_violence,
    scoring.top_alerts_per_caller,
    streams.score_stream,
    streams.score_stream_model_swap,
    training.train_studies,
    training.compare_models,
    training.train_gbt,
    training.train_random_forest,
    training.train_logistic_regression,
    training.model_save_load,
    training.model_load,
    training.predict,
    training.retrain_by_year,
    training.feature_importance,
    training.boosting_curve,
    training.pregnancy_without_leak,
    training.zero_fill_effect,
    training.cross_validate_candidates,
    training.tune_forest_depth,
    training.metrics_by_subgroup,
]
AUC_RANGE = {PREGNANCY: (0.97, 1.0), VIOLENCE: (0.70, 0.85)}
parametrize_studies = pytest.mark.parametrize(
    "study", STUDIES, ids=lambda study: study.route
)


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    def run(query):
        return query(spark, medium_dir).toPandas()

    finished = run_jobs_concurrently(
        {query.__name__: partial(run, query) for query in QUERIES}
    )
    return lambda name: finished[name].result()


@pytest.fixture(scope="module")
def master(medium_dir):
    statements = {
        PREGNANCY: masters.MASTER_PREGNANCY_SQL,
        VIOLENCE: masters.MASTER_VIOLENCE_SQL,
    }
    tables = {
        study: connect_duckdb(medium_dir).execute(sql).df()
        for study, sql in statements.items()
    }
    return {
        s: table.rename(columns={s.label.lower(): "label"})
        for s, table in tables.items()
    }


@pytest.fixture(scope="module")
def years(medium_dir):
    return (
        connect_duckdb(medium_dir)
        .execute(f"{raw_files.ETL_JOB_SQL} ORDER BY survey_year")
        .df()
    )


@pytest.fixture(scope="module")
def requests(medium_dir):
    callers = "(SELECT request_id, caller_id, sent_at FROM score_requests)"
    statement = (
        f"FROM ({scoring.VALIDATE_REQUESTS_SQL}) JOIN {callers} USING (request_id)"
    )
    return (
        connect_duckdb(medium_dir)
        .execute(statement)
        .df()
        .set_index("request_id")
        .sort_index()
    )


def index_by_request_id(answers: pd.DataFrame) -> pd.DataFrame:
    return answers.set_index("request_id").sort_index()


def get_batch_responses(result, study) -> pd.DataFrame:
    return index_by_request_id(
        result("score_pregnancy" if study is PREGNANCY else "score_violence")
    )


@parametrize_studies
def test_both_studies_have_an_accurate_winner(result, master, study):
    board = result("train_studies").query("study == @study.name")
    assert set(board.status) == {"ok"} and board.auc.between(*AUC_RANGE[study]).all()
    assert (
        set(board.total_rows)
        == set(board.train_rows + board.test_rows)
        == {len(master[study])}
    )
    assert (board.balanced_rows > board.train_rows).all()
    assert list(board.auc[board.winner]) == [board.auc.max()]


def test_three_candidates_are_tested_on_the_same_rows(result, master):
    board = result("compare_models")
    assert sorted(board.fit_order) == [1, 2, 3] and board.auc.between(0.70, 0.85).all()
    assert (board.tn + board.fp).nunique() == (board.fn + board.tp).nunique() == 1
    assert set(board.total_positives) == {master[VIOLENCE].label.sum()}
    assert list(board.auc[board.winner]) == [board.auc.max()]


@pytest.mark.parametrize(
    "name, study, candidate",
    [
        ("train_gbt", VIOLENCE, "GradientBoosting"),
        ("train_random_forest", PREGNANCY, "RandomForest"),
    ],
)
def test_every_row_is_predicted_by_the_model_that_training_reports(
    result, master, name, study, candidate
):
    rows, columns = result(name), ["caseid", "label"]
    assert collect_sorted_rows(rows[columns].values) == collect_sorted_rows(
        master[study][columns].values
    )
    assert 0.66 < (rows.side == "train").mean() < 0.74
    assert (rows.predicted == (rows.probability > 0.5)).all()
    tested = rows[rows.side == "test"]
    reported = (
        result("train_studies")
        .set_index(["study", "candidate"])
        .auc[study.name, candidate]
    )
    assert pairwise_auc(tested.label, tested.probability) == pytest.approx(
        reported, abs=1e-9
    )


def test_the_known_risk_factor_raises_the_odds_most(result):
    assert (
        result("train_logistic_regression").set_index("term").odds_ratio.idxmax()
        == "D113"
    )


def test_a_loaded_model_scores_as_the_fitted_one(result, master):
    rows = result("model_save_load")
    assert len(rows) == len(master[VIOLENCE])
    assert set(rows.features) == {",".join(VIOLENCE.features)}
    assert (rows.fitted_probability == rows.loaded_probability).all()
    assert 0.72 < pairwise_auc(rows.label, rows.loaded_probability) < 0.86


@parametrize_studies
def test_a_saved_model_describes_itself(result, study):
    line = result("model_load").set_index("study").loc[study.name]
    assert (line.status, line.candidate) == ("loaded", "LogisticRegression")
    assert line.features == ",".join(study.features) and line.auc > 0.7


def test_every_respondent_gets_an_estimate_that_ranks_the_interviewed(
    result, master, medium_dir
):
    rows = result("predict")
    assert len(rows) == len(
        connect_duckdb(medium_dir).execute("FROM respondents").fetchall()
    )
    interviewed = rows.merge(master[VIOLENCE], on="caseid")
    assert pairwise_auc(interviewed.label, interviewed.probability) > 0.62
    assert rows.probability.mean() == pytest.approx(
        master[VIOLENCE].label.mean(), abs=0.02
    )


def test_a_year_without_input_keeps_the_previous_model(result, years):
    rows = result("retrain_by_year")
    expected = years[years.study == VIOLENCE.name]
    counts = expected[["row_count", "positives"]].astype(float)
    np.testing.assert_array_equal(rows[["master_rows", "positives"]], counts)
    np.testing.assert_array_equal(
        rows.active_year, rows.survey_year.where(rows.auc > 0).ffill()
    )
    np.testing.assert_array_equal(rows.carried_year, rows.active_year.shift())
    assert (
        rows.winner.isna() == rows.master_rows.isna()
    ).all() and rows.winner.isna().any()
    assert (
        (rows.carried_auc > 0.65) == (rows.carried_year.notna() & rows.auc.notna())
    ).all()


def test_the_answers_behind_a_label_are_the_most_important(result):
    rows = result("feature_importance")
    assert list(rows.groupby("study").importance.sum()) == pytest.approx([1, 1])
    ranked = rows.sort_values("importance_rank").groupby("study").feature.agg(list)
    assert (
        set(ranked[PREGNANCY.name][:2]) == {"M14", "M15"}
        and ranked[VIOLENCE.name][0] == "D113"
    )


def test_boosting_lowers_the_training_loss(result):
    curve = result("boosting_curve")
    assert (
        list(curve.trees) == list(range(1, 21))
        and curve.train_loss.is_monotonic_decreasing
    )
    assert (
        curve.train_loss.between(0.45, 0.70).all()
        and curve.test_loss.between(0.45, 0.70).all()
    )


def test_the_pregnancy_models_owe_much_to_the_leak(result):
    rows = result("pregnancy_without_leak").set_index("feature_set")
    assert (rows.auc["all"] > 0.97).all() and rows.auc["no_leak"].between(
        0.60, 0.80
    ).all()
    assert set(rows.features["no_leak"]) == {"V012,V501,V714,V701,M13,V190"}


def test_zero_filling_costs_the_pregnancy_model_most(result):
    areas = result("zero_fill_effect").set_index(["study", "variant"]).auc.to_dict()
    assert areas.pop((PREGNANCY.name, "full")) > 0.97
    assert len(areas) == 5 and all(0.65 < area < 0.90 for area in areas.values())


def test_every_fold_gives_a_similar_area(result, master):
    folds = result("cross_validate_candidates")
    assert folds.auc.between(0.70, 0.85).all() and folds.winner.sum() == 3
    assert set(folds.groupby("candidate").test_rows.sum()) == {len(master[VIOLENCE])}


def test_only_the_chosen_depth_sees_the_test_rows(result):
    rows = result("tune_forest_depth")
    assert list(rows.validation_auc[rows.chosen]) == [rows.validation_auc.max()]
    assert rows.validation_auc.between(0.69, 0.86).all()
    assert (rows.test_auc.between(0.69, 0.86) == rows.chosen).all()


def test_subgroups_add_up_to_the_master(result, master):
    rows = result("metrics_by_subgroup")
    groups = (
        master[VIOLENCE]
        .groupby(["v025", "v190"])
        .label.agg(["size", "sum"])
        .reset_index()
    )
    assert collect_sorted_rows(rows.iloc[:, :4].values) == collect_sorted_rows(
        groups.values
    )
    tn, fp, fn, tp = rows[["tn", "fp", "fn", "tp"]].sum()
    assert 0.26 < (tn + fp + fn + tp) / len(master[VIOLENCE]) < 0.34
    assert tp / (tp + fn) - fp / (fp + tn) > 0.28


@pytest.mark.parametrize(
    "study, risky", [(PREGNANCY, "m14 < 4"), (VIOLENCE, "d113 == 1")]
)
def test_requests_with_a_risk_factor_get_higher_probabilities(
    result, requests, study, risky
):
    answers = get_batch_responses(result, study)
    asked = requests[requests.route == study.route]
    pd.testing.assert_series_equal(answers.error, asked.error)
    assert (answers.probabilidad.isna() == asked.error.notna()).all()
    means = answers.probabilidad.groupby(asked.eval(risky)).mean()
    assert means[True] - means[False] > 0.15

    explained = index_by_request_id(
        result("explain_alerts").query("route == @study.route")
    )
    np.testing.assert_allclose(
        explained.probability, answers.probabilidad.dropna(), atol=5.01e-5
    )
    assert explained[f"{risky.split()[0]}_effect"][asked.eval(risky)].mean() > 0.1


@parametrize_studies
def test_the_stream_answers_as_the_batch_job(result, requests, study):
    streamed = index_by_request_id(result("score_stream"))
    pd.testing.assert_series_equal(streamed.error, requests.error)
    own = streamed[streamed.route == study.route].rename(
        columns={"predicted": study.answer}
    )
    pd.testing.assert_frame_equal(
        own.drop(columns="route"), get_batch_responses(result, study)
    )


def test_only_later_requests_are_answered_by_the_retrained_model(result, requests):
    swapped = index_by_request_id(result("score_stream_model_swap"))
    final = get_batch_responses(result, VIOLENCE)
    early = requests.sent_at[final.index] < streams.MODEL_SWAP
    assert (swapped.model_version == 2 - early).all()
    pd.testing.assert_frame_equal(
        swapped[~early].drop(columns="model_version"), final[~early]
    )
    assert not swapped.probabilidad[early].equals(final.probabilidad[early])


def test_a_version_without_a_winner_stops_the_model_swap(spark, small_dir, monkeypatch):
    monkeypatch.setattr(streams, "LATE_DELIVERY", datetime(2000, 1, 1))
    with pytest.raises(NoWinnerError, match="version 1"):
        streams.score_stream_model_swap(spark, small_dir)


def test_top_alerts_are_the_highest_answers_of_each_caller(result, requests):
    answers = (
        get_batch_responses(result, VIOLENCE)
        .dropna(subset="probabilidad")
        .join(requests.caller_id)
    )
    ordered = answers.sort_values(
        ["probabilidad", "request_id"], ascending=[False, True]
    )
    expected = ordered.groupby("caller_id").head(10).index
    assert sorted(result("top_alerts_per_caller").request_id) == sorted(expected)


@parametrize_studies
def test_the_whole_run_accounts_for_every_row_and_request(
    result, years, requests, study
):
    line = result("survey_to_alerts").set_index("study").loc[study.name]
    written = years[years.study == study.name]
    asked = requests[requests.route == study.route]
    assert line.year_count == written.row_count.count()
    assert line.master_rows == written.row_count.sum()
    assert line.master_positives == written.positives.sum()
    assert (line.requests, line.rejected) == (len(asked), asked.error.count())
    assert 0 < line.alerts < line.requests - line.rejected
    low, high = AUC_RANGE[study]
    # The area of a small master is noisier.
    assert low - 0.02 * (line.master_rows < 5_000) < line.auc <= high
