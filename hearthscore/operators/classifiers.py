"""Training Spark ML classifiers on aggregated class counts, and scoring with them."""

import math

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.functions.scores import predicted_class
from hearthscore.functions.text import quoted
from hearthscore.operators.candidates import Candidate
from hearthscore.operators.columns import align_features, build_assembler
from hearthscore.operators.examples import Examples
from hearthscore.operators.tallies import (
    COPIES_COLUMN,
    unpivot_class_counts,
    chunk_copies,
)
from hearthscore.runtime import checkpoint

LABEL_COL = "label"
WEIGHT_COL = "weight"

# The task count depends only on the row count, never on the cluster. Each tree level is one job, so
# tiny tasks only add overhead; beyond the initial tasks, one is added only when all are full.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 250_000
_INITIAL_TASKS = 8
_ROWS_PER_CHUNK = 1_000
# Maximum row weight, as a multiple of the mean count per distinct row. Trees pick split candidates
# from a sample of the training rows, which one heavily weighted row would skew.
MAX_BUNDLE_PATTERNS = 4

# When Spark ML samples rows for split candidates, it skips zeros and infers their count from the
# expected sample size. This can randomly hide a rare 0 (here "no answer"), so the trees cannot
# separate it from the lowest code. The nearest double below 0 is not skipped and splits like 0.
_ZERO_SENTINEL_SQL = "double('-4.9E-324')"

# Tells Spark ML that there are two classes, even when the training data contains only one.
_BINARY_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def fit(candidate: Candidate, examples: Examples) -> PipelineModel | None:
    """Oversample the positives in ``examples`` and fit a model that stores its feature list.

    Returns None if there are no examples.
    """
    if not examples.total.rows:
        return None
    classifier = candidate.classifier(
        labelCol=LABEL_COL, weightCol=WEIGHT_COL, **candidate.settings
    )
    assembler = build_assembler(examples.features)
    model = classifier.fit(
        prepare_training_rows(examples, candidate.bundled, assembler)
    )
    _drop_training_summary(examples.patterns.sparkSession, model)
    return PipelineModel([assembler, model])


def _drop_training_summary(spark: SparkSession, model: Model) -> None:
    """Drop the training summary, which would otherwise be serialized with every scoring task.

    It references the Spark session, which in Spark 4.1 is not serializable once anything in the
    application has used an ``Observation``.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())


def to_weighted_rows(counts_df: DataFrame) -> DataFrame:
    """Unpivot class counts into rows with ``label`` and ``weight``."""
    return unpivot_class_counts(counts_df, LABEL_COL).withColumnRenamed(
        COPIES_COLUMN, WEIGHT_COL
    )


def prepare_training_rows(
    examples: Examples, bundled: bool, assembler: Transformer | None = None
) -> DataFrame:
    """Partition the oversampled rows evenly, in an order that depends only on their content.

    Spark ML seeds its sampling per partition, so a fixed layout makes training reproducible.
    ``assembler`` adds the feature vector before replication, so it is not rebuilt for every copy.
    """
    n_rows = (
        examples.total.negatives + examples.total.positives * examples.positive_copies
    )
    n_distinct = sum(examples.distinct.values())
    max_weight = (
        math.ceil(min(n_rows, MAX_BUNDLE_PATTERNS * n_rows / n_distinct))
        if bundled
        else 1
    )
    n_train_rows = min(n_rows, n_distinct + n_rows // max_weight)
    n_partitions = math.ceil(
        max(
            min(_INITIAL_TASKS, n_train_rows / MIN_ROWS_PER_TASK),
            n_train_rows / MAX_ROWS_PER_TASK,
        )
    )
    features = [quoted(name) for name in examples.features]
    sort_cols = [*features, LABEL_COL, "piece"]
    chunks_df = chunk_copies(
        unpivot_class_counts(examples.oversampled(), LABEL_COL),
        max_weight * _ROWS_PER_CHUNK,
    )
    partitioned_df = checkpoint(
        chunks_df.repartition(n_partitions, *sort_cols).sortWithinPartitions(*sort_cols)
    )
    encoded_df = partitioned_df.select(
        *(
            F.expr(f"if({name} = 0, {_ZERO_SENTINEL_SQL}, {name}) AS {name}")
            for name in features
        ),
        F.expr(f"double({LABEL_COL})").alias(LABEL_COL, metadata=_BINARY_METADATA),
        COPIES_COLUMN,
    )
    train_df = chunk_copies(
        assembler.transform(encoded_df) if assembler else encoded_df, max_weight
    )
    return train_df.withColumn(WEIGHT_COL, F.expr(f"double({COPIES_COLUMN})")).drop(
        COPIES_COLUMN, "piece"
    )


def get_model_features(model: PipelineModel) -> list[str]:
    """Return the ordered feature list that a model was fitted with."""
    return model.stages[0].getInputCols()


def without_missing_feature_filter(model: PipelineModel) -> PipelineModel:
    """Return the model without its missing-feature filter, for input with no missing features.

    Predicate pushdown inlines each feature's full expression into that filter. The generated code
    can then be too long for the JVM to compile, and runs several times slower.
    """
    return PipelineModel(
        [model.stages[0].copy().setHandleInvalid("keep"), *model.stages[1:]]
    )


def with_score(
    model: PipelineModel, df: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add the probability of class 1. Feature columns missing from ``df`` default to 0."""
    probabilities = vector_to_array(F.col(model.stages[-1].getProbabilityCol()))
    scored_df = model.transform(align_features(df, get_model_features(model)))
    return scored_df.select(
        *map(quoted, df.columns), F.get(probabilities, 1).alias(output_col)
    )


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``score`` and the resulting ``predicted`` class. Both are null if there is no model."""
    scored_df = (
        with_score(model, df) if model else df.selectExpr("*", "double(NULL) AS score")
    )
    return scored_df.withColumn("predicted", predicted_class("score"))
