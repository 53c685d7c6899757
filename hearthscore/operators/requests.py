"""Validate and score requests, given as rows with a ``route`` and a JSON ``body``.

Every step keeps one row per request and needs no shuffle, so batch and streaming share this code.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.scores import predicted_class
from hearthscore.functions.text import quoted
from hearthscore.operators.classifiers import without_missing_feature_filter, with_score
from hearthscore.operators.json_numbers import parse_bodies
from hearthscore.operators.predictions import with_alert
from hearthscore.studies import STUDIES, Study

RESPONSE_COLUMNS = ("predicted", "probabilidad", "alerta", "error")

# Values of ``error`` other than a list of invalid fields.
UNKNOWN_ROUTE = "route"
BAD_BODY = "body"
NO_MODEL = "model"


def request_fields(studies: Sequence[Study]) -> list[str]:
    """Return the distinct request fields required by the given studies."""
    return list(
        dict.fromkeys(name for study in studies for name in study.request_fields)
    )


def filter_by_routes(requests_df: DataFrame, studies: Sequence[Study]) -> DataFrame:
    """Filter requests to the studies' routes without parsing their bodies."""
    return requests_df.filter(F.col("route").isin([study.route for study in studies]))


def validate_requests(
    requests_df: DataFrame, studies: Sequence[Study] = STUDIES
) -> DataFrame:
    """Replace ``body`` with ``error`` and one column per request field.

    ``error`` is ``route`` if the route matches no study, or ``body`` if the body is not a single
    standard JSON object. Otherwise it is a comma-separated list of invalid fields, or null if there
    are none. A field is populated only if the request is valid and its study requires that field.
    """
    fields = request_fields(studies)
    cases_sql = " ".join(
        f"WHEN '{study.route}' THEN {_error_sql(study)}" for study in studies
    )
    validated_df = parse_bodies(requests_df, fields).selectExpr(
        "*", f"CASE route {cases_sql} ELSE '{UNKNOWN_ROUTE}' END AS error"
    )
    field_exprs = []
    for name in fields:
        routes = ", ".join(
            f"'{study.route}'" for study in studies if name in study.request_fields
        )
        value_sql = f"if(error IS NULL AND route IN ({routes}), {quoted(name)}, NULL)"
        field_exprs.append(f"{value_sql} AS {quoted(name)}")
    return validated_df.selectExpr(
        *_passthrough_columns(requests_df), "error", *field_exprs
    )


def _passthrough_columns(requests_df: DataFrame) -> list[str]:
    return [quoted(name) for name in requests_df.columns if name != "body"]


def _error_sql(study: Study) -> str:
    null_checks = ", ".join(
        f"if({quoted(n)} IS NULL, '{n}', NULL)" for n in study.request_fields
    )
    return f"if(is_object, nullif(concat_ws(',', {null_checks}), ''), '{BAD_BODY}')"


def score_requests(
    requests_df: DataFrame, models: Mapping[Study, PipelineModel | None]
) -> DataFrame:
    """Replace ``body`` with a prediction or an error, for any number of studies in one pass.

    Model features that are not among the study's request fields default to 0. A valid request for
    a study whose model is None gets the error ``model``.
    """
    fields = request_fields(list(models))
    # Models need non-null features in every row, even though only valid requests are scored.
    scored_df = validate_requests(requests_df, list(models)).fillna(0.0, fields)
    scored_df = scored_df.withColumn("score", F.expr("double(NULL)"))
    for study, model in models.items():
        is_valid = f"route = '{study.route}' AND error IS NULL"
        if model is None:
            scored_df = scored_df.withColumn(
                "error", F.expr(f"if({is_valid}, '{NO_MODEL}', error)")
            )
        else:
            scored_df = with_score(
                without_missing_feature_filter(model), scored_df, "own_score"
            )
            scored_df = scored_df.withColumn(
                "score", F.expr(f"if({is_valid}, own_score, score)")
            )
            scored_df = scored_df.drop("own_score")
    scored_df = with_alert(scored_df.withColumn("predicted", predicted_class("score")))
    return scored_df.select(*_passthrough_columns(requests_df), *RESPONSE_COLUMNS)
