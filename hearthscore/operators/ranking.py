"""Exact ranking metrics for binary classifiers: ROC curves, AUC and average precision.

These metrics need cumulative sums ordered by score, and the data may be skewed towards one model.
Rows are therefore pre-aggregated by score, and the distinct scores are bucketed into quantile
bands. Cumulative sums run within each band, so per-model windows only sort one row per band.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.operators.tallies import reaggregate_counts, sum_counts
from hearthscore.runtime import fits_broadcast, get_shuffle_partitions

BANDS_PER_TASK = 4
MIN_BANDS, MAX_BANDS = 16, 20_000
MIN_ROWS_PER_BAND = 10_000
SAMPLE_ROWS_PER_BAND = 200

# A (positive, negative) pair adds 2 to half_wins if the positive scores higher, and 1 on a tie.
# Use decimals: pair counts overflow 64 bits at a few billion rows, and equal AUCs must stay equal.
TIED_HALF_WINS_SQL = "CAST(positives AS DECIMAL(19)) * negatives"
AREA_SQL = "try_divide(double(half_wins), double(CAST(positives AS DECIMAL(19)) * negatives * 2))"


@dataclass(frozen=True)
class Ranking:
    """Class counts ranked by score within each ``by`` group."""

    counted: DataFrame
    by: Sequence[str]
    banding: Bucketizer

    @classmethod
    def of(cls, counts_df: DataFrame, by: Sequence[str]) -> "Ranking":
        """Create a ranking from class counts with a finite ``score`` column.

        Band boundaries are approximate quantiles of the scores and only balance the workload.
        Every row is ranked, so the boundaries do not affect the results.
        """
        splits = [
            -math.inf,
            *sorted({0.0, *_estimate_band_boundaries(counts_df)}),
            math.inf,
        ]
        bucketizer = Bucketizer(splits=splits, inputCol="score", outputCol="band")
        return cls(counts_df, by, bucketizer)

    def with_rows(self, counts_df: DataFrame) -> "Ranking":
        """Rank similarly distributed data with the same bands to avoid estimating them again."""
        return replace(self, counted=counts_df)

    @cached_property
    def scores(self) -> DataFrame:
        """One row per group and distinct ``score``, with its class counts and its ``band``."""
        banded_df = self.banding.transform(
            reaggregate_counts(self.counted, [*self.by, "score"])
        )
        # Spark does not preserve partitioning on double columns across operators. A nullable band
        # would also add a null filter to one side of the join, preventing shuffle reuse.
        return banded_df.withColumn("band", F.expr("coalesce(int(band), 0)"))

    def auc(self) -> DataFrame:
        """Return ``positives``, ``negatives`` and the ROC AUC (null if a class is missing)."""
        ties_df = self.scores.withColumn("half_wins", F.expr(TIED_HALF_WINS_SQL))
        return merge_score_runs(ties_df, self.by).selectExpr(
            *self.by, "positives", "negatives", f"{AREA_SQL} AS auc"
        )

    def roc_curve(self, drop_redundant: bool = True) -> DataFrame:
        """Return the origin and one ROC point per distinct score, with counts and rates.

        A point is redundant if the next lower score has the same class counts, since it then lies
        midway between its neighbours. The highest and lowest scores are always kept.
        """
        points_df = self._running_totals().selectExpr(
            "*", "fp + tp = negatives + positives AS highest"
        )
        if drop_redundant:
            points_df = points_df.filter(
                "highest OR NOT next_counts <=> struct(negatives, positives)"
            )
        point = "struct(score, fp, tp)"
        origin = "struct(double(NULL) AS score, 0L AS fp, 0L AS tp)"
        return points_df.selectExpr(
            *self.by,
            "all_negatives",
            "all_positives",
            f"inline(if(highest, array({origin}, {point}), array({point})))",
        ).selectExpr(
            *self.by,
            "score AS threshold",
            "fp",
            "tp",
            "try_divide(fp, all_negatives) AS fpr",
            "try_divide(tp, all_positives) AS tpr",
        )

    def roc_by_percent(self) -> DataFrame:
        """Return the maximum TPR at each FPR limit from 0 to 100%."""
        steps_df = (
            self._running_totals()
            .filter("all_negatives > 0 AND all_positives > 0")
            .selectExpr(
                *self.by,
                "int((100 * fp + all_negatives - 1) DIV all_negatives) AS cost_pct",
                "tp / all_positives AS tpr",
            )
            .groupBy(*self.by, "cost_pct")
            .agg(F.expr("max(tpr) AS tpr"))
        )
        max_tpr_sql = (
            "array_max(transform(steps, s -> if(s.cost_pct <= fpr_pct, s.tpr, 0D)))"
        )
        # The collected list is bounded: each group has at most 101 steps.
        return (
            steps_df.groupBy(*self.by)
            .agg(F.expr("collect_list(struct(cost_pct, tpr)) AS steps"))
            .selectExpr("*", "explode(sequence(0, 100)) AS fpr_pct")
            .selectExpr(*self.by, "fpr_pct", f"{max_tpr_sql} AS tpr")
        )

    def average_precision(self) -> DataFrame:
        """Return the precision at each positive row's score, averaged over the positive rows."""
        return (
            self._running_totals()
            .groupBy(*self.by)
            .agg(
                *sum_counts(), F.expr("sum(positives * (tp / (tp + fp))) AS precisions")
            )
            .selectExpr(
                *self.by,
                "positives",
                "positives / (negatives + positives) AS base_rate",
                "try_divide(precisions, positives) AS average_precision",
            )
        )

    def lower_median(self) -> DataFrame:
        """Return each group's lowest score that has at most half of the rows above it."""
        return (
            self._running_totals()
            .filter(
                "2 * (fp + tp - negatives - positives) <= all_negatives + all_positives"
            )
            .groupBy(*self.by)
            .agg(F.expr("min(score) AS median"))
        )

    def _running_totals(self) -> DataFrame:
        """Add cumulative ``fp`` and ``tp``, the group totals and the next score's class counts."""
        group_sql = ", ".join(self.by)
        band_window = f"OVER (PARTITION BY {group_sql} ORDER BY band DESC)"
        score_window = f"OVER (PARTITION BY {group_sql}, band ORDER BY score DESC)"
        band_totals_df = (
            self.scores.groupBy(*self.by, "band")
            .agg(
                *sum_counts(),
                F.expr("max_by(negatives, score) AS top_negatives"),
                F.expr("max_by(positives, score) AS top_positives"),
            )
            .selectExpr(
                *self.by,
                "band",
                f"sum(negatives) {band_window} - negatives AS negatives_above",
                f"sum(positives) {band_window} - positives AS positives_above",
                f"sum(negatives) OVER (PARTITION BY {group_sql}) AS all_negatives",
                f"sum(positives) OVER (PARTITION BY {group_sql}) AS all_positives",
                "lead(struct(top_negatives AS negatives, top_positives AS positives))"
                f" {band_window} AS next_band_top",
            )
        )
        return self.scores.join(band_totals_df, [*self.by, "band"]).selectExpr(
            "*",
            f"negatives_above + sum(negatives) {score_window} AS fp",
            f"positives_above + sum(positives) {score_window} AS tp",
            f"coalesce(lead(struct(negatives, positives)) {score_window}, next_band_top)"
            " AS next_counts",
        )


def _estimate_band_boundaries(counts_df: DataFrame) -> list[float]:
    sample_df, n_bands = counts_df.select("score"), MIN_BANDS
    n_rows = 0 if fits_broadcast(counts_df) else sample_df.count()
    if n_rows > MIN_BANDS * MIN_ROWS_PER_BAND:
        n_tasks = get_shuffle_partitions(counts_df.sparkSession)
        n_bands = max(
            n_bands,
            min(BANDS_PER_TASK * n_tasks, n_rows // MIN_ROWS_PER_BAND, MAX_BANDS),
        )
        # The sample is bounded, so one quantile sketch is cheaper than merging one per input split.
        sample_df = sample_df.sample(
            SAMPLE_ROWS_PER_BAND * n_bands / n_rows, seed=0
        ).repartition(1)
    return sample_df.approxQuantile(
        "score", [i / n_bands for i in range(1, n_bands)], 0.25 / n_bands
    )


def merge_score_runs(runs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge runs of adjacent scores into one row per group, first within and then across bands.

    Each run has a ``band``, a representative ``score``, class counts and the ``half_wins`` of the
    pairs within it. Merging adds the pairs of its negatives with all positives in higher runs.
    """
    for keys, order_col in (([*by, "band"], "score"), (by, "band")):
        window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_col} DESC)"
        runs_df = (
            runs_df.selectExpr("*", f"sum(positives) {window} - positives AS above")
            .groupBy(*keys)
            .agg(
                *sum_counts(),
                F.expr(
                    "sum(half_wins + CAST(2 * above AS DECIMAL(19)) * negatives) AS half_wins"
                ),
            )
        )
    return runs_df
