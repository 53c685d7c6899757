"""Queries that validate, score and monitor requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.operators import columns, monitoring, predictions, requests
from hearthscore.operators.columns import lowercase_column_names, prepare_numeric
from hearthscore.operators.masters import build_master
from hearthscore.plans.end_to_end import run_all
from hearthscore.plans.explanations import explain_requests
from hearthscore.plans.scoring import score_study
from hearthscore.plans.training import train_study
from hearthscore.queries import sql_parts as sql
from hearthscore.queries.inputs import (
    build_study_master,
    restore_raw_files,
    train_scratch_models,
)
from hearthscore.runtime import run_concurrently, new_scratch_path, stage
from hearthscore.sources.tables import read_table, read_tables
from hearthscore.studies import MODULE_KEYS, PREGNANCY, STUDIES, VIOLENCE, Study


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def _train_and_score(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return score_study(
        _read_requests(spark, data_dir),
        train_scratch_models(spark, data_dir, [study]),
        study,
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its study's five required numeric fields, or a validation error."""
    validated_df = requests.validate_requests(_read_requests(spark, data_dir))
    return lowercase_column_names(validated_df.drop("caller_id", "sent_at"))


VALIDATE_REQUESTS_SQL = (
    f"SELECT * EXCLUDE (caller_id, sent_at) FROM {sql.VALIDATED_REQUESTS}"
)


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align valid pregnancy requests to the model's input schema, zero-filling missing features."""
    requests_df = requests.filter_by_routes(
        _read_requests(spark, data_dir), [PREGNANCY]
    )
    valid_df = requests.validate_requests(requests_df, [PREGNANCY]).filter(
        "error IS NULL"
    )
    missing_features = ",".join(
        name for name in PREGNANCY.features if name not in valid_df.columns
    )
    aligned_df = columns.align_features(valid_df, PREGNANCY.features)
    return lowercase_column_names(
        aligned_df.select(
            "request_id",
            *PREGNANCY.features,
            F.lit(missing_features).alias("zero_filled"),
        )
    )


ALIGN_FEATURES_SQL = f"""
    SELECT request_id, 0::DOUBLE AS v012, v501, v714, v701, m13, m14, 0::DOUBLE AS m15,
        0::DOUBLE AS v190, 'V012,M15,V190' AS zero_filled
    FROM {sql.VALIDATED_REQUESTS} WHERE route = 'embarazo' AND error IS NULL"""


def format_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format stored predictions as a class, a four-decimal probability and an alert flag."""
    alerts_df = predictions.format_alerts(read_table(spark, data_dir, "holdout_scores"))
    return alerts_df.select(
        "model_id", "row_id", "predicted", "score", "probabilidad", "alerta"
    )


FORMAT_ALERTS_SQL = f"""
    SELECT model_id, row_id, prediction::INT AS predicted, {sql.SCORE} AS score,
        printf('%.4f', score)::DOUBLE AS probabilidad, if(prediction = 1, 'SI', 'NO') AS alerta
    FROM holdout_scores WHERE prediction IN (0, 1)"""


def score_pregnancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the pregnancy model, then load it to score all pregnancy requests."""
    return _train_and_score(spark, data_dir, PREGNANCY).drop(
        "caller_id", "sent_at", "route"
    )


def score_violence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the violence model, then load it to score all violence requests."""
    return _train_and_score(spark, data_dir, VIOLENCE).drop(
        "caller_id", "sent_at", "route"
    )


def top_alerts_per_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's top ten violence requests by predicted probability, for follow-up."""
    return monitoring.top_alerts(_train_and_score(spark, data_dir, VIOLENCE))


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's contribution to a request's probability, relative to a typical case."""
    requests_df = _read_requests(spark, data_dir).select("request_id", "route", "body")
    model_dir = new_scratch_path(spark, "models")

    def stage_and_train(study: Study) -> DataFrame:
        # Training and the baseline values both read the master, so stage it to join and parse once.
        master_df = stage(
            prepare_numeric(build_study_master(spark, data_dir, study), study), "master"
        )
        train_study(master_df, study, model_dir)
        return master_df

    masters = run_concurrently(
        spark, [partial(stage_and_train, study) for study in STUDIES]
    )
    return explain_requests(requests_df, dict(zip(STUDIES, masters)), model_dir)


def survey_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from all years' raw files to scored requests, and summarize each study."""
    work_dir = new_scratch_path(spark, "end-to-end")
    return run_all(
        _read_requests(spark, data_dir), restore_raw_files(spark, data_dir), work_dir
    )


def first_rejection_per_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's rejection count and earliest rejected request."""
    return monitoring.first_rejections(
        requests.validate_requests(_read_requests(spark, data_dir))
    )


FIRST_REJECTION_PER_CALLER_SQL = f"""
    SELECT caller_id, count(*) OVER caller AS requests, count(error) OVER caller AS rejected,
        if(error IS NULL, NULL, request_id) AS first_request_id,
        if(error IS NULL, NULL, sent_at) AS first_sent_at, error AS first_error
    FROM {sql.VALIDATED_REQUESTS} WINDOW caller AS (PARTITION BY caller_id)
    QUALIFY 1 = row_number() OVER (caller ORDER BY error IS NULL, sent_at NULLS LAST, request_id)"""


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests and distinct callers by month, route and rejection reason."""
    return monitoring.rejection_reasons(
        requests.validate_requests(_read_requests(spark, data_dir))
    )


REJECTION_REASONS_SQL = f"""
    SELECT date_trunc('month', sent_at)::DATE AS month_start,
        if(route IN ('embarazo', 'violencia'), route, 'other') AS route, reason,
        count(*) AS requests, count(DISTINCT caller_id) AS callers
    FROM (SELECT *, unnest(string_split(error, ',')) AS reason FROM {sql.VALIDATED_REQUESTS})
    GROUP BY 1, 2, 3"""


def _load_requests_and_masters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[Study, DataFrame]]:
    tables = read_tables(spark, data_dir, [*MODULE_KEYS, "score_requests"])
    masters = {study: build_master(study, tables) for study in STUDIES}
    return requests.validate_requests(tables["score_requests"]), masters


def unseen_request_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feature values in valid requests that do not appear in the training data."""
    return monitoring.unseen_codes(*_load_requests_and_masters(spark, data_dir))


UNSEEN_REQUEST_CODES_SQL = f"""
    SELECT route, feature AS field, value AS field_value, count(*) AS requests,
        date_trunc('month', min(sent_at))::DATE AS first_month
    FROM (
        SELECT *, upper(name) AS feature
        FROM {sql.VALIDATED_REQUESTS} UNPIVOT (value FOR name IN ({', '.join(sql.REQUEST_FIELDS)})))
    ANTI JOIN {sql.FEATURE_VALUES} USING (route, feature, value)
    GROUP BY 1, 2, 3"""


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift between the requests and the training data."""
    return monitoring.request_drift(*_load_requests_and_masters(spark, data_dir))


REQUEST_DRIFT_SQL = f"""
    WITH asked AS MATERIALIZED (
        SELECT route, date_trunc('month', sent_at)::DATE AS month_start, upper(name) AS field,
            value, count(*) AS n, n / sum(n) OVER (PARTITION BY route, month_start, field) AS share
        FROM {sql.VALIDATED_REQUESTS} UNPIVOT (value FOR name IN ({', '.join(sql.REQUEST_FIELDS)}))
        WHERE sent_at IS NOT NULL GROUP BY 1, 2, 3, 4),
    learned AS (
        SELECT route, feature AS field, value,
            count(*) / sum(count(*)) OVER (PARTITION BY route, feature) AS master_share
        FROM {sql.FEATURE_VALUES} GROUP BY route, feature, value)
    SELECT route, month_start, field, sum(n)::BIGINT AS requests,
        sum(value * share) AS request_mean, sum(value * master_share) AS master_mean,
        if(master_mean IS NULL, NULL, sum(abs(coalesce(share, 0) - coalesce(master_share, 0))) / 2)
            AS distance
    FROM asked FULL JOIN (
        FROM (SELECT DISTINCT route, month_start, field FROM asked)
        JOIN learned USING (route, field)
    ) USING (route, month_start, field, value)
    GROUP BY route, month_start, field"""
