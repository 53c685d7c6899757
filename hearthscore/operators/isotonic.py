"""Isotonic regression: fit a non-decreasing step function of the score to the labels.

Adjacent scores with non-increasing positive rates are pooled into one level regardless of the
surrounding scores. Each score range can therefore be pooled independently, and the much smaller
set of resulting levels is then pooled again.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.operators.joins import skew_join
from hearthscore.operators.ranking import Ranking
from hearthscore.runtime import get_shuffle_partitions, stage

BANDS_PER_MERGE = 128
MAX_LOOKUP_BANDS = 2_000

_LEVEL_COLS = ["low_score", "high_score", "negatives", "positives"]

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_isotonic_levels(ranking: Ranking) -> DataFrame:
    """Fit each group's levels, returning score range, class counts and ``calibrated`` value."""
    levels = ranking.scores.selectExpr(
        *ranking.by,
        "band",
        "score AS low_score",
        "score AS high_score",
        "negatives",
        "positives",
    )
    keys = [*ranking.by, "band"]
    schema = levels.schema
    for band_sql in ("band", f"int(band DIV {BANDS_PER_MERGE})", "0"):
        levels = (
            levels.withColumn("band", F.expr(band_sql))
            .repartition(get_shuffle_partitions(levels.sparkSession), *keys)
            .sortWithinPartitions(*keys, "low_score")
            .mapInPandas(partial(_pool_adjacent_violators, keys=keys), schema)
        )
    return levels.drop("band").selectExpr(
        "*", "positives / (negatives + positives) AS calibrated"
    )


def apply_calibration(
    df: DataFrame, levels: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the ``calibrated`` value for each row's finite ``score``; no label is required.

    A score between two levels uses the lower level, and an out-of-range score uses the nearest.
    Groups with no levels get null.
    """
    num_levels, num_groups = levels.agg(
        F.count("*"), F.count_distinct(F.struct(*group_cols))
    ).first()
    # Use about one band per level in a group, so each row searches only a few candidate levels.
    num_bands = min(max(num_levels // max(num_groups, 1), 2), MAX_LOOKUP_BANDS)
    edges = levels.approxQuantile(
        "low_score", [i / num_bands for i in range(1, num_bands)], 0.25 / num_bands
    )
    make_bucketizer = partial(
        Bucketizer, splits=[-math.inf, *sorted({0.0, *edges}), math.inf]
    )

    window_sql = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY low_score)"
    steps = levels.selectExpr(
        *group_cols,
        "calibrated",
        f"if(row_number() {window_sql} = 1, double('-inf'), low_score) AS start",
        f"lead(low_score, 1, double('inf')) {window_sql} AS stop",
    )
    for bound in ("start", "stop"):
        steps = make_bucketizer(inputCol=bound, outputCol=f"{bound}_band").transform(
            steps
        )
    steps = (
        steps.selectExpr(
            "*", "explode(sequence(int(start_band), int(stop_band))) AS _band"
        )
        .groupBy(*group_cols, "_band")
        .agg(F.expr("collect_list(struct(start, calibrated)) AS _steps"))
    )
    banded = make_bucketizer(inputCol="score", outputCol="_band").transform(df)
    banded = banded.withColumn("_band", F.expr("int(_band)"))
    joined = skew_join(banded, stage(steps, "steps"), [*group_cols, "_band"], "left")
    calibrated = F.expr(
        "array_max(filter(_steps, step -> step.start <= score)).calibrated"
    )
    return joined.withColumn("calibrated", calibrated).drop("_band", "_steps")


def _pool_adjacent_violators(
    batches: Iterable[pd.DataFrame], keys: list[str]
) -> Iterator[pd.DataFrame]:
    """Pool sorted rows within each key, buffering only the levels that may still be merged."""
    levels: list[tuple] = []
    for batch in batches:
        finished = []
        for *key, low, high, negatives, positives in zip(
            *(batch[name].tolist() for name in batch)
        ):
            if levels and list(levels[-1][: len(keys)]) != key:
                finished += levels
                levels = []
            # Cross-multiply to compare the rates exactly.
            while levels and levels[-1][-1] * negatives >= positives * levels[-1][-2]:
                *_, low, _, prev_negatives, prev_positives = levels.pop()
                negatives = negatives + prev_negatives
                positives = positives + prev_positives
            levels.append((*key, low, high, negatives, positives))
        yield pd.DataFrame(finished, columns=keys + _LEVEL_COLS)
    yield pd.DataFrame(levels, columns=keys + _LEVEL_COLS)
