"""The scoring job: score a table of requests with the saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.operators.classifiers import get_model_features
from hearthscore.operators.requests import score_requests, filter_by_routes
from hearthscore.runtime import create_summary_df
from hearthscore.sources.layout import study_folder
from hearthscore.sources.model_store import load_model, load_models
from hearthscore.studies import STUDIES, Study

REQUEST_SCHEMA = "request_id bigint, caller_id bigint, sent_at timestamp_ntz, route string, body string"


def score_study(requests: DataFrame, model_dir: str, study: Study) -> DataFrame:
    """Score the requests on one study's route, using the prediction column name its callers expect.

    Raises ``ModelUnavailableError`` if the study has no usable model.
    """
    saved = load_model(requests.sparkSession, study_folder(model_dir, study))
    scored_df = score_requests(
        filter_by_routes(requests, [study]), {study: saved.model}
    )
    return scored_df.withColumnRenamed("predicted", study.answer)


def score_all(
    requests: DataFrame, model_dir: str, studies: Sequence[Study] = STUDIES
) -> DataFrame:
    """Score every request in a batch or streaming DataFrame and record the ``model_version`` used.

    Models are loaded once, at call time. Valid requests to a study whose model is missing or corrupt
    get the error ``model``; other studies are scored as usual.
    """
    saved_models = load_models(requests.sparkSession, model_dir, studies)
    scored_df = score_requests(
        requests, {study: saved.model for study, saved in saved_models.items()}
    )
    versions = [
        F.when(F.col("route") == s.route, saved.version)
        for s, saved in saved_models.items()
    ]
    return scored_df.withColumn("model_version", F.coalesce(*versions).cast("int"))


def run_scoring(
    requests: DataFrame,
    model_dir: str,
    output_dir: str,
    studies: Sequence[Study] = STUDIES,
) -> DataFrame:
    """Overwrite ``output_dir`` with one response per request, and return the written table."""
    scored_df = score_all(requests, model_dir, studies)
    scored_df.write.mode("overwrite").parquet(output_dir)
    return requests.sparkSession.read.schema(scored_df.schema).parquet(output_dir)


def describe_models(
    spark: SparkSession, model_dir: str, studies: Sequence[Study]
) -> DataFrame:
    """Return the load status and metadata of each study's saved model."""
    rows = []
    for study, saved in load_models(spark, model_dir, studies).items():
        features = ",".join(get_model_features(saved.model)) if saved.model else None
        rows.append(
            (
                study.name,
                saved.status,
                saved.candidate,
                saved.auc,
                saved.version,
                features,
            )
        )
    return create_summary_df(
        spark,
        rows,
        "study string, status string, candidate string, auc double, version int, features string",
    )
