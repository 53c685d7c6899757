"""Classification metrics: confusion matrices, classification reports and pairwise agreement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.scores import safe_divide_sql
from hearthscore.operators.joins import skew_join

CONFUSION_COLS = ("tn", "fp", "fn", "tp")

ACCURACY_SQL = "try_divide(tn + tp, tn + fp + fn + tp)"


def confusion_aggregates(prediction_col: str = "predicted") -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates. Null predictions are not counted."""
    cell_specs = (
        ("negatives", 0),
        ("negatives", 1),
        ("positives", 0),
        ("positives", 1),
    )
    return [
        F.expr(f"sum(if({prediction_col} = {prediction}, {count_col}, 0L)) AS {cell}")
        for cell, (count_col, prediction) in zip(CONFUSION_COLS, cell_specs)
    ]


def confusion_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate class counts with ``predicted`` to one row of confusion counts per group."""
    return counts_df.groupBy(*by).agg(*confusion_aggregates())


def class_metrics_sql(
    tp_col: str = "tp", fp_col: str = "fp", fn_col: str = "fn"
) -> dict[str, str]:
    """Return SQL for a class's precision, recall and F1 from its confusion count columns."""
    return {
        "precision": safe_divide_sql(tp_col, f"{tp_col} + {fp_col}"),
        "recall": safe_divide_sql(tp_col, f"{tp_col} + {fn_col}"),
        "f1": safe_divide_sql(f"2 * {tp_col}", f"2 * {tp_col} + {fp_col} + {fn_col}"),
    }


def confusion_matrix(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot each group's counts into four rows by ``actual`` and ``predicted`` class."""
    stack_sql = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, row_count)"
    return confusion_df.selectExpr(*by, stack_sql)


def classification_report(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return five rows per group: both classes, accuracy, and the macro and weighted averages."""
    neg_metrics = class_metrics_sql("tn", "fn", "fp").values()
    pos_metrics = class_metrics_sql().values()
    pairs = list(zip(neg_metrics, pos_metrics))
    total = "tn + fp + fn + tp"
    weighted_avgs = [
        safe_divide_sql(f"{n} * (tn + fp) + {p} * (fn + tp)", total) for n, p in pairs
    ]
    entries = [
        ("'Negativo'", *neg_metrics, "tn + fp"),
        ("'Positivo'", *pos_metrics, "fn + tp"),
        ("'accuracy'", "NULL", "NULL", ACCURACY_SQL, total),
        ("'macro avg'", *(f"({n} + {p}) / 2" for n, p in pairs), total),
        ("'weighted avg'", *weighted_avgs, total),
    ]
    values = ", ".join(value for entry in entries for value in entry)
    return confusion_df.selectExpr(
        *by, f"stack(5, {values}) AS (entry, precision, recall, f1, support)"
    )


def candidate_agreement(predictions_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compare each pair of models in a run on their shared test rows, with McNemar's statistic.

    ``predictions_df`` holds per-row class counts with ``model_id`` and ``row_id``; duplicates count
    once. Each test row is first aggregated to an outcome: which of the run's models were correct.
    Model pairs are generated once per distinct outcome rather than per test row.
    """
    correctness_df = skew_join(
        predictions_df.selectExpr(
            "model_id", "row_id", "predicted = positives AS correct"
        ),
        models_df.select("model_id", "run_id", "fit_order"),
        ["model_id"],
    )
    outcomes_df = (
        correctness_df.groupBy("run_id", "row_id")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(fit_order, model_id, correct))) AS outcome"
            )
        )
        .groupBy("run_id", "outcome")
        .agg(F.expr("count(*) AS test_rows"))
    )
    pairs_df = (
        outcomes_df.selectExpr("*", "explode(outcome) AS a")
        .selectExpr(
            "*", "explode(filter(outcome, m -> m.fit_order > a.fit_order)) AS b"
        )
        .selectExpr(
            "*", "a.model_id AS first_model_id", "b.model_id AS second_model_id"
        )
    )
    return (
        pairs_df.groupBy("first_model_id", "second_model_id", "run_id")
        .agg(
            F.expr("sum(if(a.correct AND b.correct, test_rows, 0)) AS both_right"),
            F.expr("sum(if(a.correct AND NOT b.correct, test_rows, 0)) AS only_first"),
            F.expr("sum(if(b.correct AND NOT a.correct, test_rows, 0)) AS only_second"),
            F.expr("sum(if(a.correct OR b.correct, 0, test_rows)) AS both_wrong"),
        )
        .selectExpr(
            "*",
            "try_divide(pow(only_first - only_second, 2), only_first + only_second) AS mcnemar",
        )
    )
