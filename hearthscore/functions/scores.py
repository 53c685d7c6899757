"""Arithmetic on class probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthscore.functions.text import finite_or_null_sql, quoted

ALERT_THRESHOLD = 0.5


def positive_score(probability_col: str) -> Column:
    """Return the probability of class 1 from an array, or 0 if it is missing or not finite."""
    return F.expr(
        f"coalesce({finite_or_null_sql(f'get({quoted(probability_col)}, 1)')}, 0D)"
    )


def predicted_class(score: str) -> Column:
    """Return 1 if the score exceeds the alert threshold, otherwise 0. Nulls are preserved."""
    return F.expr(f"int({quoted(score)} > {ALERT_THRESHOLD}D)")


def alert_label(prediction_col: str) -> Column:
    """Map a predicted class to its user-facing label. Nulls are preserved."""
    return F.expr(
        f"CASE {quoted(prediction_col)} WHEN 1 THEN 'SI' WHEN 0 THEN 'NO' END"
    )


def four_decimals(score: str) -> Column:
    """Round to four decimal places using half-even rounding.

    A value such as 0.12345 is not an exact tie: its double is slightly larger. Multiplying by
    10,000 loses that difference, so the rounding error is recovered from the high and low bits,
    whose products are exact (Dekker, 1971). The result matches Python's ``round(score, 4)``.
    """
    value = quoted(score)
    scaled = f"({value} * 1e4)"
    high = f"double(float({value}))"
    rounding_error = f"(({high} * 1e4 - {scaled}) + ({value} - {high}) * 1e4)"
    return F.expr(f"""
        CASE
            WHEN abs({value}) >= 1e11 THEN {value}
            WHEN abs({scaled} - rint({scaled})) = 0.5
                THEN rint({scaled} + sign({rounding_error}) / 4) / 1e4
            ELSE rint({scaled}) / 1e4
        END""")


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator`` that yields 0 on division by zero or null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
