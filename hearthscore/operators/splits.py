"""Deterministic train/test splits for labelled rows.

Splits are assigned by hashing the seed and the row's content, so they do not depend on row order,
partitioning or cluster size, and are stable across task retries.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.text import quoted
from hearthscore.operators.tallies import COPIES_COLUMN, replicate_rows, count_by_class

SEED = 42
SPLIT_COLUMN = "side"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
HOLDOUT_FRACTIONS = {TRAIN: 0.7, TEST: 0.3}

KEY_BUCKETS = 10_000
_RANDOM_RESOLUTION = 1 << 20


def split_by_content(
    df: DataFrame,
    label: str,
    weights: Mapping[str, float] = HOLDOUT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Assign ``side`` in proportion to ``weights`` by hashing all columns except the label.

    No shuffle is needed. Rows that are identical apart from the label go to the same split, which
    prevents test labels from leaking into the training set.
    """
    # Hash keys in their CSV representation so that the CSV export to training preserves the split.
    hash_inputs = ", ".join(
        quoted(name) if dtype == "double" else f"nullif(string({quoted(name)}), '')"
        for name, dtype in df.dtypes
        if name != label
    )
    rand_sql = f"pmod(xxhash64({seed}, {hash_inputs}), {_RANDOM_RESOLUTION}) / {_RANDOM_RESOLUTION}"
    bounds = list(accumulate(weights.values()))
    cases = (
        f"WHEN _draw < {b / bounds[-1]!r}D THEN '{split}'"
        for split, b in zip(weights, bounds)
    )
    return df.selectExpr("*", f"{rand_sql} AS _draw").selectExpr(
        *map(quoted, df.columns), f"CASE {' '.join(cases)} END AS {SPLIT_COLUMN}"
    )


def random_split(
    df: DataFrame,
    label: str,
    weights: Mapping[str, float] = HOLDOUT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Assign ``side`` to each row independently, in proportion to ``weights``.

    Rows that are identical apart from the label are counted and numbered, so duplicates hash
    differently and even a large group of them cannot skew the split. This requires a shuffle, and
    the label must be 0 or 1. To train and test a model, use :func:`split_by_content`.
    """
    dtypes = dict(df.dtypes)
    label_type = dtypes.pop(label)
    counts_df = count_by_class(df, label, list(dtypes)).withColumn(
        COPIES_COLUMN, F.expr("negatives + positives")
    )
    numbered_df = (
        replicate_rows(counts_df, number_as="_copy")
        .selectExpr("*", f"{label_type}(_copy < positives) AS {quoted(label)}")
        .selectExpr(*map(quoted, df.columns), "_copy")
    )
    return split_by_content(numbered_df, label, weights, seed).drop("_copy")


def key_bucket(key: str, n_buckets: int = KEY_BUCKETS, seed: int = SEED) -> Column:
    """Hash a key into one of ``n_buckets``, using MD5 so that other tools can reproduce it."""
    digest = f"md5(concat_ws(':', '{seed}', {quoted(key)}))"
    return F.expr(f"int(bigint(conv(left({digest}, 8), 16, 10)) % {n_buckets})")


def split_by_key(
    df: DataFrame,
    key: str,
    train_fraction: float = HOLDOUT_FRACTIONS[TRAIN],
    seed: int = SEED,
) -> DataFrame:
    """Add ``bucket`` and ``side`` from the key alone, so new data never reassigns existing rows."""
    split = F.expr(
        f"if(bucket < {round(train_fraction * KEY_BUCKETS)}, '{TRAIN}', '{TEST}')"
    )
    return df.withColumn("bucket", key_bucket(key, seed=seed)).withColumn(
        SPLIT_COLUMN, split
    )


def assign_buckets_to_folds(sizes: Mapping[int, int], n_folds: int) -> list[list[int]]:
    """Greedily assign key buckets, largest first, to the fold with the fewest rows.

    Hashing keys directly to folds would leave the folds unbalanced when keys are skewed.
    """
    folds: list[list[int]] = [[] for _ in range(n_folds)]
    for bucket in sorted(sizes, key=lambda bucket: (-sizes[bucket], bucket)):
        min(folds, key=lambda fold: sum(sizes[member] for member in fold)).append(
            bucket
        )
    return folds
