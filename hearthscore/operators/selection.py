"""Model selection: choose the highest ROC AUC above 0, breaking ties by the earliest candidate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def get_best_candidate_index(aucs: Sequence[float | None]) -> int | None:
    """Return the index of a run's best candidate, or None if no AUC is above 0."""
    eligible_indices = [index for index, auc in enumerate(aucs) if auc]
    return max(eligible_indices, key=aucs.__getitem__, default=None)


def mark_best_models(models_df: DataFrame, auc_df: DataFrame) -> DataFrame:
    """Flag the best model of each run.

    ``models_df`` has ``model_id``, ``run_id`` and ``fit_order``, and ``auc_df`` is the matching
    ``Ranking.auc`` output. Adds ``status`` (failed, one_class or ok), ``auc`` and ``winner``.
    """
    rank_sql = (
        "row_number() OVER (PARTITION BY run_id ORDER BY auc DESC, fit_order, model_id)"
    )
    return models_df.join(auc_df, "model_id", "left").selectExpr(
        *models_df.columns,
        """CASE WHEN positives IS NULL THEN 'failed' WHEN auc IS NULL THEN 'one_class' ELSE 'ok' END
           AS status""",
        "auc",
        f"(auc > 0 AND {rank_sql} = 1) IS TRUE AS winner",
    )
