"""Reports on scoring service traffic, by caller and over time."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.operators.columns import union_by_name
from hearthscore.operators.exploration import feature_histogram
from hearthscore.operators.joins import skew_join
from hearthscore.operators.requests import BAD_BODY, UNKNOWN_ROUTE, request_fields
from hearthscore.runtime import run_concurrently, stage
from hearthscore.studies import Study

_MONTH_SQL = "trunc(date(sent_at), 'month')"
_ROUTE_SQL = f"if(error = '{UNKNOWN_ROUTE}', 'other', route)"


def first_rejections(validated: DataFrame) -> DataFrame:
    """Return each caller's request and rejection counts and its earliest rejected request.

    Null timestamps sort last, and ties are broken by the lowest request ID.
    """
    rejection_sql = "struct(sent_at IS NULL AS untimed, sent_at, request_id, error)"
    return (
        validated.groupBy("caller_id")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count(error) AS rejected"),
            F.expr(
                f"min({rejection_sql}) FILTER (WHERE error IS NOT NULL) AS earliest"
            ),
        )
        .selectExpr(
            "caller_id",
            "requests",
            "rejected",
            *(
                f"earliest.{name} AS first_{name}"
                for name in ("request_id", "sent_at", "error")
            ),
        )
    )


def top_alerts(responses: DataFrame, places: int = 10) -> DataFrame:
    """Return each caller's top ``places`` valid requests by probability, and its valid total.

    Traffic can be skewed towards one caller, so each task shuffles only its local top requests per
    caller. Spark applies this limit only to a standalone ``row_number`` window, so the counts are
    aggregated separately.
    """
    columns = ["caller_id", "request_id", "probabilidad", "alerta"]
    valid = stage(responses.filter("error IS NULL").select(columns), "valid-answers")
    rank_sql = "row_number() OVER (PARTITION BY caller_id ORDER BY probabilidad DESC, request_id)"
    top_requests = valid.selectExpr(f"{rank_sql} AS place", "*").filter(
        f"place <= {places}"
    )
    counts = valid.groupBy("caller_id").agg(F.expr("count(*) AS valid_requests"))
    return top_requests.join(counts, "caller_id")


def hourly_counts(validated: DataFrame) -> DataFrame:
    """Count requests and rejections per clock hour and route. Unknown routes count as ``other``."""
    # Unlike date_trunc, window doesn't shift a TIMESTAMP_NTZ when the session time zone has DST.
    hourly = validated.select(
        F.window("sent_at", "1 hour")["start"].alias("hour_start"),
        F.expr(f"{_ROUTE_SQL} AS route"),
        "error",
    )
    return hourly.groupBy("hour_start", "route").agg(
        F.expr("count(*) AS requests"),
        F.expr("count(error) AS rejected"),
        F.expr(f"count_if(error = '{BAD_BODY}') AS bad_bodies"),
    )


def rejection_reasons(validated: DataFrame) -> DataFrame:
    """Count rejected requests and distinct callers per month, route and reason.

    A request with several failing fields counts under each. Unknown routes count as ``other``.
    """
    return (
        validated.selectExpr(
            f"{_MONTH_SQL} AS month_start",
            f"{_ROUTE_SQL} AS route",
            "explode(split(error, ',')) AS reason",
            "caller_id",
        )
        .groupBy("month_start", "route", "reason")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count(DISTINCT caller_id) AS callers"),
        )
    )


def unseen_codes(validated: DataFrame, masters: Mapping[Study, DataFrame]) -> DataFrame:
    """List the field values in valid requests that are absent from the study's master table.

    Validation has no range checks, so a model scores these values despite not being trained on them.
    """
    request_counts, master_counts = _value_counts(validated, masters)
    return (
        skew_join(
            request_counts, master_counts, ["route", "field", "value"], "left_anti"
        )
        .groupBy("route", "field", F.col("value").alias("field_value"))
        .agg(
            F.expr("sum(asked) AS requests"), F.expr("min(month_start) AS first_month")
        )
    )


def _value_counts(
    validated: DataFrame, masters: Mapping[Study, DataFrame]
) -> list[DataFrame]:
    """Stage field value counts for monthly requests (``asked``) and master tables (``learned``)."""
    request_counts = (
        validated.withColumn("month_start", F.expr(_MONTH_SQL))
        .unpivot(
            ["route", "month_start"], request_fields(list(masters)), "field", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("route", "month_start", "field", "value")
        .agg(F.expr("count(*) AS asked"))
    )
    master_counts = union_by_name(
        feature_histogram(master, study, study.request_fields).selectExpr(
            f"'{study.route}' AS route",
            "feature AS field",
            "feature_value AS value",
            "row_count AS learned",
        )
        for study, master in masters.items()
    )
    jobs = [
        partial(stage, request_counts, "request-values"),
        partial(stage, master_counts, "master-values"),
    ]
    return run_concurrently(validated.sparkSession, jobs)


def request_drift(
    validated: DataFrame, masters: Mapping[Study, DataFrame]
) -> DataFrame:
    """Measure per-field drift between each month's valid requests and the study's master table.

    ``distance`` is the total variation distance. Both distributions sum to 1, so it equals the sum
    of the positive differences between request and master proportions, and values found only in
    the master table can be omitted.
    """
    request_counts, master_counts = _value_counts(
        validated.filter("sent_at IS NOT NULL"), masters
    )
    month_keys = ["route", "month_start", "field"]
    field_keys = ["route", "field"]
    month_totals = request_counts.groupBy(*month_keys).agg(
        F.expr("sum(asked) AS requests")
    )
    master_totals = master_counts.groupBy(*field_keys).agg(
        F.expr("sum(learned) AS master_rows"),
        F.expr("sum(value * learned) / sum(learned) AS master_mean"),
    )
    excess_sql = "greatest(asked / requests - coalesce(learned, 0) / master_rows, 0)"
    # The totals are safe to broadcast: one row per required field and month at any request volume.
    return (
        skew_join(request_counts, master_counts, [*field_keys, "value"], "left")
        .join(F.broadcast(month_totals), month_keys)
        .join(F.broadcast(master_totals), field_keys, "left")
        .groupBy(*month_keys)
        .agg(
            F.expr("sum(asked) AS requests"),
            F.expr("sum(value * asked) / sum(asked) AS request_mean"),
            F.expr("max(master_mean) AS master_mean"),
            F.expr(
                f"if(max(master_rows) > 0, least(sum({excess_sql}), 1), NULL) AS distance"
            ),
        )
    )
