"""Single-pass score summaries with a bounded shuffle size per model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.operators.confusion import class_metrics_sql
from hearthscore.operators.tallies import reaggregate_counts, sum_counts
from hearthscore.runtime import coalesce_for_sketches

PERCENTILES = (5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 20_000
# The binned AUC error is at most 1 / BINS_PER_CLASS + 2 / SKETCH_ACCURACY, which is under 0.002.
BINS_PER_CLASS = 550


def threshold_sweep(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics for alerting above each threshold from 0 to 100%.

    ``best`` marks each group's highest F1, with ties broken by the lowest threshold.
    """
    # Floating-point scaling can move a score across a threshold, so compare the unscaled score.
    nearest_pct = "int(rint(100 * least(greatest(score, 0D), 1D)))"
    cutoff_pct = F.expr(f"{nearest_pct} + int(score > {nearest_pct} / 100D)")
    histogram_df = reaggregate_counts(
        counts_df.withColumn("silent_from", cutoff_pct), [*by, "silent_from"]
    )
    # A group has at most 102 bins: one per threshold at which rows stop alerting, plus one for
    # rows that always alert.
    bins_df = histogram_df.groupBy(*by).agg(
        *sum_counts(),
        F.expr("collect_list(struct(silent_from, negatives, positives)) AS slots"),
    )
    alerts_sql = "aggregate(slots, 0L, (n, s) -> n + if(s.silent_from > threshold_pct, s.{}, 0L))"
    window = f"PARTITION BY {', '.join(by)} ORDER BY f1 DESC, threshold_pct"
    return (
        bins_df.selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .selectExpr(
            "*",
            f"{alerts_sql.format('positives')} AS tp",
            f"{alerts_sql.format('negatives')} AS fp",
        )
        .selectExpr(
            *by,
            "threshold_pct",
            "tp",
            "fp",
            "positives - tp AS fn",
            "negatives - fp AS tn",
        )
        .selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in class_metrics_sql().items())
        )
        .selectExpr("*", f"row_number() OVER ({window}) = 1 AS best")
    )


def compute_calibration(
    counts_df: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed positive rate and Brier score in equal-width bins."""
    row_count_sql = "sum(negatives + positives)"
    squared_error_sql = (
        "negatives * score * score + positives * (1 - score) * (1 - score)"
    )
    return (
        counts_df.withColumn(
            "bin", F.expr(f"int(least(greatest({bins} * score, 0), {bins - 1}))")
        )
        .groupBy(*by, "bin")
        .agg(
            F.expr(f"{row_count_sql} AS row_count"),
            F.expr("sum(positives) AS positives"),
            F.expr(
                f"sum(score * (negatives + positives)) / {row_count_sql} AS mean_score"
            ),
            F.expr(f"sum(positives) / {row_count_sql} AS positive_rate"),
            F.expr(f"sum({squared_error_sql}) / {row_count_sql} AS brier"),
        )
    )


def score_quantiles(
    df: DataFrame, by: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate score percentiles per true class. ``df`` holds unaggregated class counts."""
    percentiles_sql = ", ".join(map(str, percentiles))
    return (
        _class_quantiles(df, by, [pct / 100 for pct in percentiles])
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({percentiles_sql}), quantiles)) AS (pct, score)",
        )
        .select(*by, "label", "pct", "row_count", "score")
    )


def binned_auc(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the ROC AUC without sorting the input. ``df`` holds unaggregated class counts.

    A quantile sketch groups each class's scores into equal-frequency bins, each represented by its
    median. The bins adapt to each class's distribution, so the error bound also holds for ties,
    clustered scores and rare positives.
    """
    midpoints = [(i + 0.5) / BINS_PER_CLASS for i in range(BINS_PER_CLASS)]
    bins_df = _class_quantiles(df, by, midpoints).selectExpr(
        *by, "label", "row_count", "explode(quantiles) AS score"
    )
    group_sql = ", ".join(by)
    at_or_above = f"sum(label) OVER (PARTITION BY {group_sql} ORDER BY score DESC)"
    tied = f"sum(label) OVER (PARTITION BY {group_sql}, score)"
    return (
        bins_df.selectExpr(
            "*", f"({at_or_above} - {tied} / 2) / {BINS_PER_CLASS} AS share_above"
        )
        .groupBy(*by)
        .agg(
            F.expr("max(if(label = 1, row_count, 0)) AS positives"),
            F.expr("max(if(label = 0, row_count, 0)) AS negatives"),
            F.expr(
                "if(max(label) = 1, avg(share_above) FILTER (WHERE label = 0), NULL) AS auc"
            ),
        )
    )


def _class_quantiles(
    df: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    probs_sql = ", ".join(f"{prob!r}D" for prob in probabilities)
    return (
        coalesce_for_sketches(df)
        .groupBy(*by, F.expr("int(positives) AS label"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"percentile_approx(score, array({probs_sql}), {SKETCH_ACCURACY}) AS quantiles"
            ),
        )
    )
