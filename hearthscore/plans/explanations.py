"""Prediction explanations: Shapley values of the request fields against a median baseline."""

import logging
import math
from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.text import quoted
from hearthscore.operators.classifiers import with_score
from hearthscore.operators.columns import align_features, union_by_name
from hearthscore.operators.exploration import feature_histogram
from hearthscore.operators.joins import skew_join
from hearthscore.operators.ranking import Ranking
from hearthscore.operators.requests import (
    filter_by_routes,
    request_fields,
    validate_requests,
)
from hearthscore.runtime import run_concurrently, get_shuffle_partitions, stage
from hearthscore.sources.layout import study_folder
from hearthscore.sources.model_store import load_model
from hearthscore.studies import Study

log = logging.getLogger(__name__)


def explain_requests(
    requests: DataFrame, masters: Mapping[Study, DataFrame], model_dir: str
) -> DataFrame:
    """Return the ``probability``, ``baseline`` and per-field Shapley values of each valid request.

    The baseline is the probability with every field at its study median, and the Shapley values sum
    to ``probability - baseline``. Raises ``ModelUnavailableError`` if a study has no usable model.
    """
    spark = requests.sparkSession
    studies = list(masters)
    loaders = [
        partial(load_model, spark, study_folder(model_dir, study)) for study in studies
    ]
    saved_models = dict(zip(studies, run_concurrently(spark, loaders)))
    validated_df = validate_requests(filter_by_routes(requests, studies), studies)
    valid_df = stage(
        validated_df.filter("error IS NULL").drop("error"), "valid-requests"
    )

    def explain_study(study: Study) -> DataFrame:
        medians = compute_field_medians(masters[study], study)
        study_df = filter_by_routes(valid_df, [study])
        log.info("Typical values of %s: %s", study.name, medians)
        shapley_df = stage(
            compute_shapley_values(saved_models[study].model, study_df, medians),
            "effects",
        )
        return skew_join(study_df, shapley_df, study.request_fields).drop(
            *request_fields(studies)
        )

    return union_by_name(
        run_concurrently(spark, [partial(explain_study, study) for study in studies])
    )


def compute_field_medians(master: DataFrame, study: Study) -> dict[str, float]:
    """Return the exact lower median of each request field, or 0 if it has no values in ``master``."""
    fields = study.request_fields
    histogram_df = feature_histogram(
        align_features(master, fields), study, fields
    ).selectExpr(
        "feature",
        "feature_value AS score",
        "row_count - positives AS negatives",
        "positives",
    )
    medians_df = Ranking.of(
        stage(histogram_df, "histogram"), ["feature"]
    ).lower_median()
    return dict.fromkeys(fields, 0.0) | dict(medians_df.collect())


def compute_shapley_values(
    model: PipelineModel, df: DataFrame, baseline_values: Mapping[str, float]
) -> DataFrame:
    """Compute exact Shapley values for the fields in ``baseline_values``, once per distinct input.

    The value of a subset of fields is the probability with all other fields at their baseline values.
    """
    fields = [quoted(name) for name in baseline_values]
    num_fields = len(baseline_values)
    patterns_df = (
        df.select(*fields)
        .distinct()
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    subsets_df = patterns_df.selectExpr(
        "struct(*) AS pattern", f"explode(sequence(0, {2**num_fields - 1})) AS subset"
    )
    in_subset = {
        name: F.getbit("subset", F.lit(bit)) == 1
        for bit, name in enumerate(baseline_values)
    }
    inputs = {
        n: F.when(in_subset[n], F.col("pattern")[n]).otherwise(baseline_values[n])
        for n in baseline_values
    }
    scored_df = with_score(model, subsets_df.withColumns(inputs))

    # Shapley weights, indexed by the number k of other fields in a subset: the fraction of
    # permutations in which exactly those fields precede the one being explained.
    weights = F.lit(
        [1 / (num_fields * math.comb(num_fields - 1, k)) for k in range(num_fields)]
    )
    subset_size = F.bit_count("subset")
    shapley_aggs = []
    for name in baseline_values:
        weight = F.when(in_subset[name], F.get(weights, subset_size - 1)).otherwise(
            -F.get(weights, subset_size)
        )
        shapley_aggs.append(
            F.sum(weight * F.col("score")).alias(f"{name.lower()}_effect")
        )
    score_aggs = F.expr("max_by(score, subset) probability"), F.expr(
        "min_by(score, subset) baseline"
    )
    return (
        scored_df.groupBy("pattern")
        .agg(*score_aggs, *shapley_aggs)
        .select("pattern.*", "*")
        .drop("pattern")
    )
