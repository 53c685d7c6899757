"""Streaming queries that process all available input and return the contents of their sink."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.errors import NoWinnerError
from hearthscore.operators.columns import lowercase_column_names
from hearthscore.operators.examples import Examples
from hearthscore.operators.masters import build_master
from hearthscore.operators.requests import RESPONSE_COLUMNS, filter_by_routes
from hearthscore.plans.deliveries import loaded_before
from hearthscore.plans.training import Comparison
from hearthscore.queries import sql_parts as sql
from hearthscore.queries.inputs import train_scratch_models
from hearthscore.queries.masters import (
    LATE_DELIVERY,
    MASTER_PREGNANCY_SQL,
    MASTER_VIOLENCE_SQL,
)
from hearthscore.runtime import run_concurrently, new_scratch_path
from hearthscore.sources.layout import study_folder
from hearthscore.sources.tables import read_table, read_tables, table_path
from hearthscore.sources.versioned import VersionedTable
from hearthscore.streaming.counters import start_confusion_counts, start_request_counts
from hearthscore.streaming.masters import (
    start_stream_static_join,
    start_stream_stream_join,
)
from hearthscore.streaming.runner import FileStreamSource
from hearthscore.streaming.scoring import start_scoring
from hearthscore.studies import PREGNANCY, STUDIES, VIOLENCE

# Requests sent at or after this time are scored by the new model version.
MODEL_SWAP = datetime(2025, 4, 15)


def _output_and_checkpoint(spark: SparkSession) -> tuple[str, str]:
    work_dir = new_scratch_path(spark, "stream")
    return f"{work_dir}/output", f"{work_dir}/checkpoint"


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then process each streamed scoring request exactly once."""
    output_dir, checkpoint_dir = _output_and_checkpoint(spark)
    model_dir = train_scratch_models(spark, data_dir, STUDIES)
    requests_path = table_path(data_dir, "score_requests")
    start_scoring(
        spark, requests_path, model_dir, output_dir, checkpoint_dir
    ).awaitTermination()
    return spark.read.parquet(output_dir).select(
        "request_id", "route", *RESPONSE_COLUMNS
    )


def score_stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score violence requests across a stream restart during which the model is replaced.

    Version 1 is trained on the initial load of the modules, and version 2 on both loads. If either
    has no winning candidate, ``NoWinnerError`` is raised before any request is scored.
    """
    modules = read_tables(spark, data_dir, VIOLENCE.modules)
    initial_load = {
        name: module.filter(loaded_before(LATE_DELIVERY))
        for name, module in modules.items()
    }

    def compare_candidates(tables: dict[str, DataFrame]) -> Comparison:
        return Comparison.on_holdout(
            Examples.split(build_master(VIOLENCE, tables), VIOLENCE)
        )

    comparisons = run_concurrently(
        spark,
        [partial(compare_candidates, tables) for tables in (initial_load, modules)],
    )
    for version, comparison in enumerate(comparisons, start=1):
        if not comparison.winner:
            raise NoWinnerError(
                f"No candidate won version {version}; it needs both classes"
            )
    requests = filter_by_routes(
        read_table(spark, data_dir, "score_requests"), [VIOLENCE]
    )
    before_swap = F.expr(f"(sent_at < TIMESTAMP_NTZ '{MODEL_SWAP}') IS TRUE")
    input_dir = new_scratch_path(spark, "requests")
    model_dir = new_scratch_path(spark, "models")
    output_dir, checkpoint_dir = _output_and_checkpoint(spark)
    for version, (comparison, predicate) in enumerate(
        zip(comparisons, (before_swap, ~before_swap)), start=1
    ):
        comparison.save_winner(study_folder(model_dir, VIOLENCE), version)
        requests.filter(predicate).write.mode("append").parquet(input_dir)
        start_scoring(
            spark, input_dir, model_dir, output_dir, checkpoint_dir, only=[VIOLENCE]
        ).awaitTermination()
    responses = spark.read.parquet(output_dir).select(
        "request_id", "model_version", *RESPONSE_COLUMNS
    )
    return responses.withColumnRenamed("predicted", VIOLENCE.answer)


def stream_master_pregnancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed births to the static ``birth_extra`` and ``respondents``, and label them."""
    output_dir, checkpoint_dir = _output_and_checkpoint(spark)
    static_tables = read_tables(spark, data_dir, PREGNANCY.modules)
    births = FileStreamSource(
        table_path(data_dir, "births"), static_tables.pop("births").schema
    )
    start_stream_static_join(
        spark, PREGNANCY, births, static_tables, output_dir, checkpoint_dir
    ).awaitTermination()
    return lowercase_column_names(spark.read.parquet(output_dir).drop("batch"))


STREAM_MASTER_PREGNANCY_SQL = MASTER_PREGNANCY_SQL


def stream_master_violence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled violence master with a stream-stream join, regardless of arrival order."""
    output_dir, checkpoint_dir = _output_and_checkpoint(spark)
    sources = {
        name: FileStreamSource(table_path(data_dir, name), module.schema)
        for name, module in read_tables(spark, data_dir, VIOLENCE.modules).items()
    }
    start_stream_stream_join(
        spark, VIOLENCE, sources, output_dir, checkpoint_dir
    ).awaitTermination()
    return lowercase_column_names(spark.read.parquet(output_dir))


STREAM_MASTER_VIOLENCE_SQL = MASTER_VIOLENCE_SQL


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly request and rejection counts per route, including late-arriving requests."""
    output_dir, checkpoint_dir = _output_and_checkpoint(spark)
    table = VersionedTable(spark, output_dir)
    requests_path = table_path(data_dir, "score_requests")
    start_request_counts(requests_path, table, checkpoint_dir).awaitTermination()
    return table.read()


STREAM_REQUEST_COUNTS_SQL = f"""
    SELECT date_trunc('hour', sent_at) AS hour_start, if(error = 'route', 'other', route) AS route,
        count(*) AS requests, count(error) AS rejected,
        count(*) FILTER (error = 'body') AS bad_bodies
    FROM {sql.VALIDATED_REQUESTS} WHERE sent_at IS NOT NULL GROUP BY 1, 2"""


def stream_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running confusion matrix per model, deduplicating redelivered predictions."""
    output_dir, checkpoint_dir = _output_and_checkpoint(spark)
    table = VersionedTable(spark, output_dir)
    predictions_path = table_path(data_dir, "holdout_scores")
    start_confusion_counts(predictions_path, table, checkpoint_dir).awaitTermination()
    return table.read()


STREAM_CONFUSION_MATRIX_SQL = f"""
    SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy
    FROM {sql.cells(f'(SELECT DISTINCT model_id, row_id, label, prediction FROM {sql.CLASSIFIED_PREDICTIONS})')}"""
