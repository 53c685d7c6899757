"""Transform stored model output with ``label``, ``prediction`` and ``probability`` columns."""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.scores import alert_label, four_decimals, positive_score


def with_positive_score(predictions: DataFrame) -> DataFrame:
    """Replace ``probability`` (an array or ML vector) with ``score``, the class 1 probability."""
    if isinstance(predictions.schema["probability"].dataType, VectorUDT):
        vector = F.col("probability")
        as_array = F.when(vector.isNotNull(), vector_to_array(vector))
        predictions = predictions.withColumn("probability", as_array)
    return predictions.withColumn("score", positive_score("probability")).drop(
        "probability"
    )


def to_scored_counts(predictions: DataFrame) -> DataFrame:
    """Convert rows labelled 0 or 1 to per-row class counts with ``score`` and ``predicted``.

    ``predicted`` is null where the stored prediction is neither 0 nor 1.
    """
    return (
        with_positive_score(predictions.filter("label IN (0, 1)"))
        .selectExpr(
            "*",
            "CASE prediction WHEN 0 THEN 0 WHEN 1 THEN 1 END AS predicted",
            "bigint(label = 0) AS negatives",
            "bigint(label = 1) AS positives",
        )
        .drop("label", "prediction")
    )


def to_predicted_counts(predictions: DataFrame) -> DataFrame:
    """Apply :func:`to_scored_counts` to the rows whose prediction is 0 or 1."""
    return to_scored_counts(predictions.filter("prediction IN (0, 1)"))


def with_alert(scored: DataFrame) -> DataFrame:
    """Add the response columns: ``probabilidad`` to four decimals and ``alerta`` from the class."""
    return scored.withColumns(
        {"probabilidad": four_decimals("score"), "alerta": alert_label("predicted")}
    )


def format_alerts(predictions: DataFrame) -> DataFrame:
    """Format rows with a prediction of 0 or 1 as responses, regardless of their label."""
    scored = with_positive_score(predictions.filter("prediction IN (0, 1)"))
    alerts = with_alert(scored.selectExpr("*", "int(prediction) AS predicted"))
    return alerts.drop("label", "prediction")
