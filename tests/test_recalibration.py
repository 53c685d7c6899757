"""Test isotonic calibration against the min-max formula and on unseen scores."""

import numpy as np
import pytest

from hearthscore.operators.isotonic import apply_calibration
from hearthscore.plans.evaluation import recalibrate
from hearthscore.queries.evaluation import recalibrate_scores
from hearthscore.runtime import create_summary_df
from hearthscore.sources.tables import read_table
from tests.helpers import collect_sorted_rows

PREDICTIONS_SCHEMA = (
    "model_id bigint, label double, prediction double, probability array<double>"
)


def reference_isotonic_fit(scores):
    """Fit each score as the max over starts <= score of the min mean label over ends >= score."""
    counts = scores.groupby("score").label.agg(["sum", "size"])
    cum_positives, cum_rows = (np.append(0, counts[name].cumsum()) for name in counts)
    means = (cum_positives[1:] - cum_positives[:-1, None]) / (
        cum_rows[1:] - cum_rows[:-1, None]
    ).clip(min=1)
    suffix_min = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return scores.score.map(dict(zip(counts.index, np.triu(suffix_min).max(axis=0))))


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_calibrated_scores_match_reference_isotonic_fit_per_model(
    spark, request, configure, folder
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    data_dir = request.getfixturevalue(folder)
    scores = recalibrate_scores(spark, data_dir).toPandas()
    labelled_df = read_table(spark, data_dir, "holdout_scores").where("label IN (0, 1)")
    assert len(scores) == labelled_df.count()
    for _, model_scores in scores.groupby("model_id"):
        np.testing.assert_array_equal(
            model_scores.calibrated, reference_isotonic_fit(model_scores)
        )


def test_calibration_mapping_is_overwritten_and_applies_to_unlabelled_scores(
    spark, tmp_path
):
    labels = {0.2: 0.0, 0.4: 1.0, 0.5: 0.0, 0.8: 1.0}
    rows = [(1, label, 0.0, [1 - score, score]) for score, label in labels.items()]
    predictions_df = create_summary_df(spark, rows, PREDICTIONS_SCHEMA)
    mapping_dir = str(tmp_path / "mapping")
    assert recalibrate(predictions_df.limit(0), mapping_dir).isEmpty()
    recalibrate(predictions_df, mapping_dir)
    mapping_df = spark.read.parquet(mapping_dir)
    ranges_df = mapping_df.select("low_score", "high_score", "calibrated")
    assert collect_sorted_rows(ranges_df) == [
        (0.2, 0.2, 0.0),
        (0.4, 0.5, 0.5),
        (0.8, 0.8, 1.0),
    ]
    expected = [
        (1, -1.0, 0.0),
        (1, 0.4, 0.5),
        (1, 0.7, 0.5),
        (1, 9.0, 1.0),
        (2, 0.5, None),
    ]
    unlabelled_df = create_summary_df(spark, expected, "model_id bigint, score double")
    assert (
        collect_sorted_rows(apply_calibration(unlabelled_df, mapping_df, ["model_id"]))
        == expected
    )
