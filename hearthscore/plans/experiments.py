"""Experiments that evaluate a study's data split, feature set and hyperparameters."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.operators.candidates import CANDIDATES, RANDOM_FOREST, Candidate
from hearthscore.operators.classifiers import fit, predict
from hearthscore.operators.columns import prepare_numeric, union_by_name
from hearthscore.operators.confusion import confusion_aggregates
from hearthscore.operators.examples import Examples
from hearthscore.operators.ranking import Ranking
from hearthscore.operators.selection import get_best_candidate_index
from hearthscore.operators.splits import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    VALIDATION,
    assign_buckets_to_folds,
    key_bucket,
)
from hearthscore.operators.tallies import COUNT_COLUMNS
from hearthscore.plans.training import Assessment, Comparison
from hearthscore.runtime import checkpoint, run_concurrently, create_summary_df
from hearthscore.studies import CASE_ID, Study

BUCKETS_PER_FOLD = 32
TUNING_FRACTIONS = {TRAIN: 0.5, VALIDATION: 0.2, TEST: 0.3}


def cross_validate(
    master: DataFrame,
    study: Study,
    num_folds: int = 3,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Compare candidates by mean AUC using k-fold cross-validation grouped by case ID."""
    spark = master.sparkSession
    case_bucket = key_bucket(CASE_ID, num_folds * BUCKETS_PER_FOLD)
    examples = Examples.of(
        prepare_numeric(master, study).withColumn(SPLIT_COLUMN, case_bucket), study
    )
    bucket_sizes = {bucket: counts.rows for bucket, counts in examples.counts.items()}

    def evaluate_fold(fold: list[int]) -> Comparison:
        return Comparison.run(
            examples.on(*bucket_sizes.keys() - fold), examples.on(*fold), candidates
        )

    results = run_concurrently(
        spark,
        [
            partial(evaluate_fold, f)
            for f in assign_buckets_to_folds(bucket_sizes, num_folds)
        ],
    )
    aucs = [
        [result.areas[candidate.name] for result in results] for candidate in candidates
    ]
    valid_aucs = [[auc for auc in fold_aucs if auc is not None] for fold_aucs in aucs]
    mean_aucs = [fmean(fold_aucs) if fold_aucs else None for fold_aucs in valid_aucs]
    best_index = get_best_candidate_index(mean_aucs)
    total_rows = examples.total.rows
    rows = [
        (
            candidate.name,
            fold,
            total_rows,
            result.test.total.rows,
            auc,
            mean_aucs[i],
            i == best_index,
        )
        for i, candidate in enumerate(candidates)
        for fold, (result, auc) in enumerate(zip(results, aucs[i]), start=1)
    ]
    return create_summary_df(
        spark,
        rows,
        "candidate string, fold int, total_rows bigint, test_rows bigint, auc double,"
        " mean_auc double, winner boolean",
    )


def tune_depth(
    master: DataFrame,
    study: Study,
    depths: Sequence[int] = (3, 5, 7),
    candidate: Candidate = RANDOM_FOREST,
) -> DataFrame:
    """Select ``maxDepth`` on the validation set and evaluate it on a separate test set.

    Ties go to the smallest depth.
    """
    examples = Examples.split(master, study, TUNING_FRACTIONS)
    variants = [
        replace(candidate.with_settings(maxDepth=d), name=str(d))
        for d in sorted(depths)
    ]
    comparison = Comparison.run(examples.on(TRAIN), examples.on(VALIDATION), variants)
    validation_aucs = {
        name: auc for name, auc in comparison.areas.items() if auc is not None
    }
    best_name = max(validation_aucs, key=validation_aucs.get, default=None)
    test_aucs = {}
    if best_name:
        test_aucs = Assessment.of(
            {best_name: (comparison.models[best_name], examples.on(TEST))}
        ).areas
    rows = [
        (int(name), examples.total.rows, auc, name == best_name, test_aucs.get(name))
        for name, auc in comparison.areas.items()
    ]
    return create_summary_df(
        master.sparkSession,
        rows,
        "max_depth int, total_rows bigint, validation_auc double, chosen boolean, test_auc double",
    )


def measure_leakage(
    master: DataFrame, study: Study, candidates: Sequence[Candidate] = CANDIDATES
) -> DataFrame:
    """Measure target leakage by training with and without the features the label is derived from."""
    examples = Examples.split(master, study)
    leaky_features = study.label_inputs(examples.features)
    non_leaky_features = [
        name for name in examples.features if name not in leaky_features
    ]
    variants = {"all": examples, "no_leak": examples.using(non_leaky_features)}
    jobs = [
        partial(Comparison.on_holdout, variant, candidates)
        for variant in variants.values()
    ]
    results = run_concurrently(master.sparkSession, jobs)
    row_counts = (examples.total.rows, examples.on(TEST).total.rows)
    rows = [
        (name, candidate, ",".join(variant.features), *row_counts, auc)
        for (name, variant), result in zip(variants.items(), results)
        for candidate, auc in result.areas.items()
    ]
    return create_summary_df(
        master.sparkSession,
        rows,
        "feature_set string, candidate string, features string, total_rows bigint,"
        " test_rows bigint, auc double",
    )


def measure_zero_fill(
    master: DataFrame, study: Study, candidate: Candidate = RANDOM_FOREST
) -> DataFrame:
    """Measure the impact of zero-filling the features that scoring requests don't provide.

    The same test rows are scored with all features (``full``), by the same model with non-request
    features set to 0 (``zero_filled``), and by a model trained only on the request fields
    (``refitted``). ``changed`` counts the rows whose predicted class differs from ``full``.
    """
    spark = master.sparkSession
    examples = Examples.split(master, study)
    train = examples.on(TRAIN)
    test = examples.on(TEST)
    fit_jobs = [
        partial(fit, candidate, dataset)
        for dataset in (train, train.using(study.request_fields))
    ]
    full_model, refitted_model = run_concurrently(spark, fit_jobs)
    baseline_df = predict(full_model, test.patterns).withColumn(
        "baseline", F.col("predicted")
    )
    non_request_features = [
        name for name in examples.features if name not in study.request_fields
    ]
    requests_df = baseline_df.drop("score", "predicted", *non_request_features)
    variants = {
        "full": baseline_df,
        "zero_filled": predict(full_model, requests_df),
        "refitted": predict(refitted_model, requests_df),
    }
    scored_df = checkpoint(
        union_by_name(
            df.select(
                F.lit(name).alias("variant"),
                "score",
                "predicted",
                "baseline",
                *COUNT_COLUMNS,
            )
            for name, df in variants.items()
        )
    )
    impact_df = scored_df.groupBy("variant").agg(
        F.expr("sum(predicted * (negatives + positives)) AS alerts"),
        F.expr("sum(if(predicted <> baseline, negatives + positives, 0)) AS changed"),
    )
    summary_df = create_summary_df(
        spark,
        [(name, examples.total.rows, test.total.rows) for name in variants],
        "variant string, total_rows bigint, test_rows bigint",
    )
    auc_df = (
        Ranking.of(scored_df.dropna(subset="score"), ["variant"])
        .auc()
        .select("variant", "auc")
    )
    metrics_df = summary_df.join(auc_df, "variant", "left").join(
        impact_df, "variant", "left"
    )
    return metrics_df.fillna(0, ["alerts", "changed"])


def errors_by_subgroup(
    master: DataFrame,
    study: Study,
    group_cols: Sequence[str],
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Compute the best model's test error metrics, grouped by the integer features ``group_cols``."""
    examples = Examples.split(master, study)
    comparison = Comparison.on_holdout(examples, candidates)
    return (
        predict(comparison.models.get(comparison.winner), examples.patterns)
        .groupBy(*(F.col(name).cast("int").alias(name) for name in group_cols))
        .agg(
            F.expr("sum(negatives + positives) AS total_rows"),
            F.expr("sum(positives) AS total_positives"),
            *confusion_aggregates(f"if({SPLIT_COLUMN} = '{TEST}', predicted, NULL)"),
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fn) AS recall",
            "try_divide(fp, fp + tn) AS false_alarm_rate",
        )
    )
