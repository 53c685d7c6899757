"""Class balancing by oversampling positive rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.text import quoted
from hearthscore.operators.tallies import COPIES_COLUMN, replicate_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClassCounts:
    """The number of rows labelled 0 and 1."""

    negatives: int = 0
    positives: int = 0

    def __add__(self, other: "ClassCounts") -> "ClassCounts":
        return ClassCounts(
            self.negatives + other.negatives, self.positives + other.positives
        )

    @property
    def rows(self) -> int:
        return self.negatives + self.positives

    @property
    def ratio(self) -> int | None:
        """The negative-to-positive ratio rounded down, or None if there are no positives."""
        return self.negatives // self.positives if self.positives else None

    @property
    def imbalanced(self) -> bool:
        return self.negatives > self.positives > 0

    @property
    def positive_copies(self) -> int:
        """The number of times each positive row appears after oversampling."""
        return self.negatives // self.positives if self.imbalanced else 1

    @property
    def balanced(self) -> "ClassCounts":
        """The class counts after oversampling."""
        return ClassCounts(self.negatives, self.positives * self.positive_copies)


def count_classes(df: DataFrame, label_col: str) -> ClassCounts:
    """Count both classes in one pass."""
    counts_df = df.selectExpr(
        *(f"count_if({quoted(label_col)} = {value})" for value in (0, 1))
    )
    return ClassCounts(*counts_df.first())


def filter_by_class(df: DataFrame, label_col: str, *classes: int) -> DataFrame:
    """Keep the rows whose label is one of ``classes``."""
    return df.filter(F.col(quoted(label_col)).isin(*classes))


def oversample_positives(df: DataFrame, label_col: str) -> DataFrame:
    """Replicate each positive row by the negative-to-positive ratio, rounded down.

    Negatives are never replicated or dropped. If positives are absent or not the minority class,
    the input is returned unchanged; otherwise rows not labelled 0 or 1 are dropped.
    """
    counts = count_classes(df, label_col)
    log.info("Oversampling %s: %s before, %s after", label_col, counts, counts.balanced)
    if not counts.imbalanced:
        return df
    copies = F.expr(f"if({quoted(label_col)} = 1, {counts.positive_copies}L, 1L)")
    with_copies_df = filter_by_class(df, label_col, 0, 1).withColumn(
        COPIES_COLUMN, copies
    )
    return replicate_rows(with_copies_df, most=counts.positive_copies)
