"""Streaming aggregations that maintain request and confusion matrix counts in versioned tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthscore.operators.confusion import (
    ACCURACY_SQL,
    CONFUSION_COLS,
    confusion_counts,
)
from hearthscore.operators.monitoring import hourly_counts
from hearthscore.operators.predictions import to_predicted_counts
from hearthscore.operators.requests import validate_requests
from hearthscore.operators.tallies import COUNT_COLUMNS
from hearthscore.plans.scoring import REQUEST_SCHEMA
from hearthscore.sources.versioned import VersionedTable
from hearthscore.streaming.runner import FileStreamSource, start, state_on_disk

PREDICTION_SCHEMA = "row_id bigint, model_id bigint, label double, prediction double, probability array<double>"


def start_request_counts(
    request_dir: str,
    table: VersionedTable,
    checkpoint_dir: str,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain hourly request and rejection counts per route in ``table``.

    Requests are counted by event time, however late they arrive. No watermark is needed, since the
    state is only three rows per hour. Each batch overwrites all counts, so replaying one after a
    restart is idempotent.
    """
    requests_df = FileStreamSource(request_dir, REQUEST_SCHEMA, max_files).stream(
        table.spark
    )
    counts_df = hourly_counts(validate_requests(requests_df))
    writer = counts_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, batch_id: table.publish(
            batch_df.repartition(1), f"batch-{batch_id}"
        )
    )
    return start(writer, checkpoint_dir, every)


def start_confusion_counts(
    prediction_dir: str,
    table: VersionedTable,
    checkpoint_dir: str,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain each model's confusion matrix in ``table``, deduplicating redelivered rows.

    The state tracks the first and last batch timestamp of each test row, and a row is new while
    they are equal. Unlike ``dropDuplicates``, an aggregation combines duplicates before the
    shuffle, so a heavily duplicated row doesn't cause skew. The table is tied to its checkpoint:
    reset both or neither.
    """
    predictions_df = FileStreamSource(
        prediction_dir, PREDICTION_SCHEMA, max_files
    ).stream(table.spark)
    deduplicated_df = (
        to_predicted_counts(predictions_df)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("model_id", "row_id", "predicted", *COUNT_COLUMNS)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
    )

    def merge_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        current_version = table.current()
        if current_version and current_version.tag == tag:
            # Counts were committed before a restart. The batch must still run to save its state.
            batch_df.write.format("noop").mode("append").save()
            return
        counts_df = confusion_counts(batch_df, ["model_id"])
        if current_version:
            combined_df = counts_df.unionByName(table.read().drop("accuracy"))
            counts_df = combined_df.groupBy("model_id").agg(
                *(F.sum(col).alias(col) for col in CONFUSION_COLS)
            )
        table.publish(counts_df.selectExpr("*", f"{ACCURACY_SQL} AS accuracy"), tag)

    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        merge_batch_counts
    )
    with state_on_disk(table.spark):
        return start(writer, checkpoint_dir, every)
