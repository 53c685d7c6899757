"""Candidate classifiers for a study, with their hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from hearthscore.operators.splits import SEED


@dataclass(frozen=True)
class Candidate:
    """A named classifier with its hyperparameters.

    Boosting and regression minimise the same loss when duplicate rows are collapsed into weighted
    rows, so they set ``bundled`` and their cost scales with the number of distinct feature vectors.
    A random forest bootstraps per input row, so it trains on fully replicated rows at any scale.
    """

    name: str
    classifier: type
    settings: Mapping[str, Any]
    bundled: bool = True

    def with_settings(self, **overrides: Any) -> "Candidate":
        return replace(self, settings={**self.settings, **overrides})


GRADIENT_BOOSTING = Candidate(
    "GradientBoosting",
    GBTClassifier,
    {
        "maxIter": 20,
        "maxDepth": 5,
        "stepSize": 0.1,
        "lossType": "logistic",
        "seed": SEED,
    },
)
RANDOM_FOREST = Candidate(
    "RandomForest",
    RandomForestClassifier,
    {"numTrees": 50, "maxDepth": 5, "impurity": "gini", "seed": SEED},
    bundled=False,
)
LOGISTIC_REGRESSION = Candidate(
    "LogisticRegression",
    LogisticRegression,
    {"maxIter": 100, "regParam": 0.0, "fitIntercept": True, "tol": 1e-10},
)

# The default candidates compared during training. Ties go to the one listed first.
CANDIDATES = (GRADIENT_BOOSTING, RANDOM_FOREST)
