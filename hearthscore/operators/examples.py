"""A master table aggregated to class counts for model training and evaluation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.operators.balancing import ClassCounts
from hearthscore.operators.columns import get_feature_names, prepare_numeric
from hearthscore.operators.splits import (
    HOLDOUT_FRACTIONS,
    SPLIT_COLUMN,
    TRAIN,
    split_by_content,
)
from hearthscore.operators.tallies import reaggregate_counts, sum_counts, count_by_class
from hearthscore.runtime import checkpoint
from hearthscore.studies import Study


@dataclass(frozen=True)
class Examples:
    """A study's rows as checkpointed class counts per feature vector and named split.

    ``counts`` and ``distinct`` hold each split's class counts and its number of distinct (features,
    label) pairs. The splits are usually train and test. If ``balance`` is false, positives are not
    oversampled, so predicted probabilities reflect the true base rate.
    """

    patterns: DataFrame
    features: Sequence[str]
    counts: Mapping[Any, ClassCounts]
    distinct: Mapping[Any, int]
    balance: bool = True

    @classmethod
    def of(cls, df: DataFrame, study: Study) -> "Examples":
        """Aggregate a numeric master table by its features and ``side`` column, in one pass."""
        features = get_feature_names(df.drop(SPLIT_COLUMN), study)
        counts_df = checkpoint(
            count_by_class(df, study.label, [*features, SPLIT_COLUMN])
        )
        n_distinct = F.expr(
            "count_if(negatives > 0) + count_if(positives > 0) AS patterns"
        )
        split_stats = (
            counts_df.groupBy(SPLIT_COLUMN).agg(*sum_counts(), n_distinct).collect()
        )
        return cls(
            counts_df,
            features,
            {
                row[SPLIT_COLUMN]: ClassCounts(row.negatives, row.positives)
                for row in split_stats
            },
            {row[SPLIT_COLUMN]: row.patterns for row in split_stats},
        )

    @classmethod
    def split(
        cls,
        master: DataFrame,
        study: Study,
        fractions: Mapping[str, float] = HOLDOUT_FRACTIONS,
    ) -> "Examples":
        """Cast a master table to numeric and split it randomly."""
        return cls.of(
            split_by_content(prepare_numeric(master, study), study.label, fractions),
            study,
        )

    @classmethod
    def whole(cls, master: DataFrame, study: Study) -> "Examples":
        """Cast a master table to numeric and assign every row to the training split."""
        return cls.of(
            prepare_numeric(master, study).withColumn(SPLIT_COLUMN, F.lit(TRAIN)), study
        )

    @property
    def total(self) -> ClassCounts:
        return sum(self.counts.values(), ClassCounts())

    @property
    def positive_copies(self) -> int:
        return self.total.positive_copies if self.balance else 1

    def on(self, *splits: Any) -> "Examples":
        """Filter to the given splits."""
        selected_splits = [split for split in splits if split in self.counts]
        return replace(
            self,
            patterns=self.patterns.filter(F.col(SPLIT_COLUMN).isin(selected_splits)),
            counts={split: self.counts[split] for split in selected_splits},
            distinct={split: self.distinct[split] for split in selected_splits},
        )

    def using(self, features: Sequence[str]) -> "Examples":
        """Restrict the feature list to those in ``features``, preserving schema order."""
        return replace(
            self, features=[name for name in self.features if name in features]
        )

    def oversampled(self) -> DataFrame:
        """Return class counts per feature vector, oversampled as in ``oversample_positives``."""
        scaled_positives = F.expr(f"positives * {self.positive_copies}L")
        return reaggregate_counts(self.patterns, self.features).withColumn(
            "positives", scaled_positives
        )
