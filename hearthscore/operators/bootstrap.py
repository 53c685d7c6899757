"""Bootstrap confidence intervals for ROC AUC.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each row appears Poisson(1) times in a
resample, so ``n`` tied rows appear Poisson(n) times. Resamples are never materialized.
Each Arrow batch of consecutive scores is aggregated to one summary row per resample.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.operators.ranking import AREA_SQL, Ranking, merge_score_runs
from hearthscore.operators.splits import SEED
from hearthscore.runtime import get_shuffle_partitions

RESAMPLES = 200
_QUANTIZATION_LEVELS = 1 << 16

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def auc_interval(
    ranking: Ranking, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return each group's exact ``auc`` with its ``std_error`` and a 95% percentile interval.

    Groups and resamples with only one class are excluded.
    """
    keys = [*ranking.by, "band"]
    scores_df = ranking.scores.withColumn(
        "stream", F.xxhash64(F.lit(seed), *ranking.by, "score")
    )
    schema = (
        f"{scores_df.select(*keys, 'score').schema.toDDL()},"
        " resample int, negatives bigint, positives bigint, half_wins double"
    )
    runs_df = (
        scores_df.repartition(get_shuffle_partitions(scores_df.sparkSession), *keys)
        .sortWithinPartitions(*keys, F.desc("score"))
        .mapInPandas(partial(_summarize_runs, keys=keys, resamples=resamples), schema)
        .withColumn("half_wins", F.expr("CAST(half_wins AS DECIMAL(38))"))
    )
    auc_df = merge_score_runs(runs_df, [*ranking.by, "resample"]).selectExpr(
        *ranking.by,
        f"if(resample = 0, {AREA_SQL}, NULL) AS observed",
        f"if(resample > 0, {AREA_SQL}, NULL) AS resampled",
    )
    return (
        auc_df.groupBy(*ranking.by)
        .agg(
            F.expr("max(observed) AS auc"),
            F.expr("stddev(resampled) AS std_error"),
            F.expr("percentile(resampled, 0.025) AS auc_low"),
            F.expr("percentile(resampled, 0.975) AS auc_high"),
        )
        .where("auc IS NOT NULL")
    )


def sample_poisson(means: np.ndarray, seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Draw ``n_draws`` Poisson samples for each positive mean, using only its own 64-bit seed.

    A shared generator would make the samples depend on batch boundaries, which vary between runs.
    """
    levels = _random_uint16(seeds, n_draws)
    samples = np.empty(levels.shape)
    for mean in np.unique(means):
        half_width = int(6 * np.sqrt(mean)) + 6
        counts = np.arange(max(0, mean - half_width), mean + half_width)
        cdf = np.cumsum(np.exp(np.cumsum(np.log(mean / np.maximum(counts, 1)))))
        levels_per_count = np.diff(
            np.rint(cdf / cdf[-1] * _QUANTIZATION_LEVELS), prepend=0
        ).astype(int)
        mask = means == mean
        samples[mask] = np.repeat(counts, levels_per_count)[levels[mask]]
    return samples


def _random_uint16(seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Generate 16-bit random numbers per seed with SplitMix64 (Steele, Lea and Flood, 2014)."""
    steps = np.arange(1, n_draws // 4 + 2, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = seeds.astype(np.uint64)[:, None] + steps
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.uint16)[:, :n_draws]


def _resample_counts(
    counts: np.ndarray, seeds: np.ndarray, resamples: int
) -> np.ndarray:
    """Return a row per non-zero count and a column per resample. Resample 0 is the observed data."""
    nonzero = counts > 0
    samples = sample_poisson(counts[nonzero], seeds[nonzero], resamples)
    return np.column_stack([counts[nonzero], samples])


def _summarize_run(run: pd.DataFrame, resamples: int) -> dict[str, np.ndarray]:
    """Compute each resample's class counts and ``half_wins`` for a run of descending scores."""
    seeds, negative_counts, positive_counts = (
        run[name].to_numpy() for name in ("stream", "negatives", "positives")
    )
    negatives = _resample_counts(negative_counts, seeds, resamples)
    positives = _resample_counts(positive_counts, ~seeds, resamples)
    # Row n is the cumulative positive count over the n highest scores that have positives.
    cum_positives = np.vstack([np.zeros(resamples + 1), positives]).cumsum(axis=0)
    at_or_above = np.cumsum(positive_counts > 0)
    above = at_or_above - (positive_counts > 0)
    half_wins = (
        cum_positives[above[negative_counts > 0]]
        + cum_positives[at_or_above[negative_counts > 0]]
    )
    return {
        "resample": np.arange(resamples + 1),
        "negatives": negatives.sum(axis=0).astype(np.int64),
        "positives": cum_positives[-1].astype(np.int64),
        "half_wins": np.einsum("ij,ij->j", negatives, half_wins),
    }


def _summarize_runs(
    batches: Iterator[pd.DataFrame], keys: list[str], resamples: int
) -> Iterator[pd.DataFrame]:
    """Aggregate each score band within a batch to one row per resample."""
    for batch in batches:
        for _, run in batch.groupby(keys, sort=False):
            run_key = {name: run[name].iat[0] for name in (*keys, "score")}
            yield pd.DataFrame(run_key | _summarize_run(run, resamples))
