"""Single-model inspection: predictions, loss curves, coefficients and feature importances."""

from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.operators.candidates import (
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Candidate,
)
from hearthscore.operators.classifiers import (
    LABEL_COL,
    fit,
    get_model_features,
    predict,
    to_weighted_rows,
)
from hearthscore.operators.columns import prepare_numeric
from hearthscore.operators.examples import Examples
from hearthscore.operators.splits import SPLIT_COLUMN, TEST, TRAIN, split_by_content
from hearthscore.runtime import (
    run_concurrently,
    stage,
    create_summary_df,
    repartition_small_scan,
)
from hearthscore.sources.model_store import load_model, save_model
from hearthscore.studies import Study


def fit_and_predict(master: DataFrame, study: Study, candidate: Candidate) -> DataFrame:
    """Fit on the training set and return each master row's split, probability and predicted class."""
    split_df = stage(
        split_by_content(prepare_numeric(master, study), study.label), "split"
    )
    model = fit(candidate, Examples.of(split_df, study).on(TRAIN))
    return predict(model, repartition_small_scan(split_df)).selectExpr(
        *study.keys,
        f"int({study.label}) AS {LABEL_COL}",
        SPLIT_COLUMN,
        "score AS probability",
        "predicted",
    )


def check_saved_model(
    master: DataFrame,
    study: Study,
    model_path: str,
    candidate: Candidate = RANDOM_FOREST,
) -> DataFrame:
    """Fit on all of ``master``, save to ``model_path``, and score each row before and after reloading.

    A decision stump with a different feature list is saved there first, so the check also shows
    that saving fully overwrites an existing model.
    """
    spark = master.sparkSession
    master = stage(master, "master")
    examples = Examples.whole(master, study)

    def save_baseline() -> None:
        stump = RANDOM_FOREST.with_settings(numTrees=1, maxDepth=1)
        if baseline_model := fit(stump, examples.using(study.request_fields)):
            save_model(spark, baseline_model, model_path, version=1)

    fitted_model, _ = run_concurrently(
        spark, [partial(fit, candidate, examples), save_baseline]
    )
    loaded_model = None
    if fitted_model:
        save_model(spark, fitted_model, model_path, candidate.name, version=2)
        loaded_model = load_model(spark, model_path).model
    numeric_df = prepare_numeric(repartition_small_scan(master), study)
    scored_df = predict(fitted_model, numeric_df).withColumnRenamed(
        "score", "fitted_probability"
    )
    return predict(loaded_model, scored_df).select(
        *study.keys,
        F.expr(f"int({study.label}) AS {LABEL_COL}"),
        F.lit(",".join(get_model_features(loaded_model)) if loaded_model else "").alias(
            "features"
        ),
        "fitted_probability",
        F.expr("score AS loaded_probability"),
    )


def odds_ratios(master: DataFrame, study: Study) -> DataFrame:
    """Fit a logistic regression on all rows, oversampled, and return coefficients and odds ratios."""
    examples = Examples.whole(master, study)
    terms = ["INTERCEPT", *examples.features]
    coefficients = [None] * len(terms)
    if model := fit(LOGISTIC_REGRESSION, examples):
        coefficients = [
            model.stages[-1].intercept,
            *model.stages[-1].coefficients.toArray(),
        ]
    coefficients_df = create_summary_df(
        master.sparkSession,
        list(zip(terms, coefficients)),
        "term string, coefficient double",
    )
    return coefficients_df.selectExpr(
        "*",
        "exp(coefficient) AS odds_ratio",
        f"{examples.total.balanced.rows}L AS fitted_rows",
    )


def feature_importance(
    master: DataFrame, study: Study, candidate: Candidate = RANDOM_FOREST
) -> DataFrame:
    """Rank the features of a tree model by impurity-based importance."""
    examples = Examples.split(master, study)
    importances = np.zeros(len(examples.features))
    if model := fit(candidate, examples.on(TRAIN)):
        importances = model.stages[-1].featureImportances.toArray()
    ranked_indices = np.argsort(-importances, kind="stable")
    return create_summary_df(
        master.sparkSession,
        [
            (examples.features[i], i, importances[i], rank)
            for rank, i in enumerate(ranked_indices, start=1)
        ],
        "feature string, feature_index int, importance double, importance_rank int",
    )


def boosting_curve(
    master: DataFrame, study: Study, candidate: Candidate = GRADIENT_BOOSTING
) -> DataFrame:
    """Compute mean log loss per boosting iteration on the oversampled training set and the test set.

    ``best`` marks the lowest test loss, with ties going to the fewest trees.
    """
    examples = Examples.split(master, study)
    train = examples.on(TRAIN)
    test = examples.on(TEST)
    train_losses = test_losses = [None] * candidate.settings["maxIter"]
    best_num_trees = None
    if model := fit(candidate, train):
        train_losses = _losses_by_tree(model, train.oversampled())
        if test.total.rows:
            test_losses = _losses_by_tree(model, test.patterns)
            best_num_trees = 1 + test_losses.index(min(test_losses))
    rows = [
        (num_trees, examples.total.rows, *losses, num_trees == best_num_trees)
        for num_trees, losses in enumerate(zip(train_losses, test_losses), start=1)
    ]
    return create_summary_df(
        master.sparkSession,
        rows,
        "trees int, total_rows bigint, train_loss double, test_loss double, best boolean",
    )


def _losses_by_tree(model: PipelineModel, counts_df: DataFrame) -> list[float]:
    assembler, gbt_model = model.stages
    deviances = gbt_model.evaluateEachIteration(
        assembler.transform(to_weighted_rows(counts_df))
    )
    # Spark reports the deviance, which is twice the negative log-likelihood.
    return [deviance / 2 for deviance in deviances]
