"""Streaming job that scores incoming requests."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthscore.operators.requests import filter_by_routes
from hearthscore.plans.scoring import REQUEST_SCHEMA, score_all
from hearthscore.streaming.runner import FileStreamSource, create_append_writer, start
from hearthscore.studies import STUDIES, Study


def start_scoring(
    spark: SparkSession,
    request_dir: str,
    model_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    only: Sequence[Study] | None = None,
    every: str | None = None,
    max_files: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Score each request that arrives in ``request_dir`` exactly once, even across restarts.

    Models are loaded at startup. To swap one, stop the stream, overwrite its folder and restart
    from the same checkpoint; ``model_version`` identifies the model behind each response. With
    ``only``, the stream serves those studies' routes and leaves other requests to another stream.
    """
    requests_df = FileStreamSource(
        request_dir, REQUEST_SCHEMA, max_files, file_format
    ).stream(spark)
    if only:
        requests_df = filter_by_routes(requests_df, only)
    responses_df = score_all(requests_df, model_dir, only or STUDIES)
    return start(create_append_writer(responses_df, output_dir), checkpoint_dir, every)
