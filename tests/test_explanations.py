"""Tests comparing feature effects with brute-force Shapley values over all feature permutations."""

import statistics
from itertools import permutations, product

import pytest

from hearthscore.errors import ModelUnavailableError
from hearthscore.operators.classifiers import with_score
from hearthscore.operators.columns import prepare_numeric
from hearthscore.operators.examples import Examples
from hearthscore.operators.requests import validate_requests
from hearthscore.plans.explanations import explain_requests, compute_field_medians
from hearthscore.queries import scoring
from hearthscore.queries.inputs import build_study_master
from hearthscore.runtime import create_summary_df
from hearthscore.sources.layout import study_folder
from hearthscore.sources.model_store import load_model
from hearthscore.sources.tables import read_table
from hearthscore.studies import STUDIES, VIOLENCE
from tests.helpers import physical_plan, collect_sorted_rows


def test_effects_match_brute_force_shapley_values(spark, small_dir, model_dir, caplog):
    caplog.set_level("INFO", "hearthscore")
    requests_df = read_table(spark, small_dir, "score_requests")
    masters = {study: build_study_master(spark, small_dir, study) for study in STUDIES}
    explanations_pdf = (
        explain_requests(requests_df, masters, model_dir)
        .toPandas()
        .set_index("request_id")
    )
    valid_pdf = (
        validate_requests(requests_df)
        .where("error IS NULL")
        .toPandas()
        .set_index("request_id")
    )
    assert sorted(explanations_pdf.index) == sorted(valid_pdf.index)

    for study, master_df in masters.items():
        fields, numeric_pdf = (
            list(study.request_fields),
            prepare_numeric(master_df, study).toPandas(),
        )
        medians = [statistics.median_low(numeric_pdf[name]) for name in fields]
        assert str(dict(zip(fields, medians))) in caplog.text
        sample_pdf = valid_pdf[valid_pdf.route == study.route][fields].head(20)
        vectors = {
            vector
            for values in sample_pdf.values.tolist()
            for vector in product(*zip(values, medians))
        }
        features_df = create_summary_df(
            spark, list(vectors), ", ".join(f"{name} double" for name in fields)
        )
        model = load_model(spark, study_folder(model_dir, study)).model
        scores = {
            row[:-1]: row.score for row in with_score(model, features_df).collect()
        }
        for request_id, values in sample_pdf.iterrows():
            effects = [0.0] * len(fields)
            for permutation in permutations(range(len(fields))):
                features = list(medians)
                for index in permutation:
                    previous_score, features[index] = (
                        scores[tuple(features)],
                        values.iloc[index],
                    )
                    effects[index] += (scores[tuple(features)] - previous_score) / 120
            columns = [
                "probability",
                "baseline",
                *(f"{name.lower()}_effect" for name in fields),
            ]
            expected = [scores[tuple(values)], scores[tuple(medians)], *effects]
            assert list(explanations_pdf.loc[request_id, columns]) == pytest.approx(
                expected, abs=1e-12
            )


def test_even_row_count_uses_lower_median(spark):
    master_df = spark.range(4).selectExpr("0 AS TARGET_VIOLENCIA", "id + 5 AS V501")
    assert list(compute_field_medians(master_df, VIOLENCE).values()) == [6, 0, 0, 0, 0]


def test_explain_requests_raises_when_model_is_missing(spark, small_dir, tmp_path):
    requests_df = read_table(spark, small_dir, "score_requests")
    with pytest.raises(ModelUnavailableError, match="missing"):
        explain_requests(requests_df, {VIOLENCE: spark.range(0)}, str(tmp_path))


def test_training_and_explanation_share_materialized_master(
    spark, small_dir, monkeypatch
):
    train_inputs = {}
    monkeypatch.setattr(
        scoring, "train_study", lambda df, key, _: train_inputs.update({key: df})
    )
    monkeypatch.setattr(scoring, "explain_requests", lambda _, masters, __: masters)
    explain_inputs = scoring.explain_alerts(spark, small_dir)
    for study in STUDIES:
        assert explain_inputs[study] is train_inputs[
            study
        ] and "Join" not in physical_plan(train_inputs[study])
        expected = Examples.split(build_study_master(spark, small_dir, study), study)
        assert collect_sorted_rows(
            Examples.split(train_inputs[study], study).patterns
        ) == collect_sorted_rows(expected.patterns)
