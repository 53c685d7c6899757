"""Exploratory analysis of the master tables: how labels, answers and the two studies relate."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.rules import ColumnPrefixRule
from hearthscore.functions.text import quoted, to_number
from hearthscore.operators.columns import (
    clean_module,
    get_feature_names,
    prepare_numeric,
    union_by_name,
)
from hearthscore.runtime import checkpoint, repartition_small_scan
from hearthscore.studies import (
    CASE_ID,
    FEW_VISITS,
    OUTSIDE_FACILITY,
    PREGNANCY,
    REPORTED_VIOLENCE,
    VIOLENCE,
    Study,
)


def family_counts(
    module: DataFrame, rule: ColumnPrefixRule = REPORTED_VIOLENCE
) -> DataFrame:
    """Count each interview's matching answers, per prefix and in total, and questions answered."""
    module = clean_module(repartition_small_scan(module))
    prefix_counts = {
        f"{prefix.lower()}_count": ColumnPrefixRule((prefix,), rule.codes).count(
            module.columns
        )
        for prefix in rule.prefixes
    }
    answered_count = ColumnPrefixRule(rule.prefixes).count(module.columns)
    return module.withColumns({**prefix_counts, "answered": answered_count}).selectExpr(
        CASE_ID,
        *prefix_counts,
        f"{' + '.join(prefix_counts)} AS match_count",
        "answered",
    )


def feature_histogram(
    master: DataFrame, study: Study, features: Sequence[str]
) -> DataFrame:
    """Count the rows and positives for each numeric value of each feature, in one pass."""
    features_sql = ", ".join(map(quoted, features))
    return (
        prepare_numeric(master, study)
        .selectExpr(
            study.label,
            f"posexplode(array({features_sql})) AS (feature, feature_value)",
        )
        .groupBy("feature", "feature_value")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({study.label} = 1) AS positives"),
        )
        .withColumn("feature", F.lit(list(features))[F.col("feature")])
    )


def prevalence(master: DataFrame, study: Study) -> DataFrame:
    """Compute the frequency and positive rate of each feature value."""
    histogram_df = checkpoint(
        feature_histogram(master, study, get_feature_names(master, study))
    )
    # The totals have one row per feature, so they are safe to broadcast.
    totals_df = histogram_df.groupBy("feature").agg(
        F.expr("sum(row_count) AS all_rows")
    )
    return histogram_df.join(F.broadcast(totals_df), "feature").selectExpr(
        "feature",
        "feature_value",
        "row_count",
        "row_count / all_rows AS row_share",
        "positives",
        "positives / row_count AS positive_rate",
    )


def correlations(master: DataFrame, study: Study) -> DataFrame:
    """Compute pairwise Pearson correlations of the label and features; null for constant columns."""
    columns = [study.label, *get_feature_names(master, study)]
    # corr() raises on a constant column in ANSI mode, and merging partial moments can give such a
    # column a tiny non-zero variance, so detect constants by comparing min and max.
    stddevs = {
        name: F.when(F.min(column) < F.max(column), F.stddev_pop(column))
        for name, column in zip(columns, map(quoted, columns))
    }
    pairs = [
        F.struct(
            F.lit(a),
            F.lit(b),
            F.try_divide(F.covar_pop(quoted(a), quoted(b)), stddevs[a] * stddevs[b]),
        )
        for a, b in combinations(columns, 2)
    ]
    pairs_type = (
        "array<struct<column_a: string, column_b: string, correlation: double>>"
    )
    pairs_df = prepare_numeric(master, study).agg(
        F.array(*pairs).cast(pairs_type).alias("pairs")
    )
    return pairs_df.select(F.inline("pairs"))


def risk_reasons(births: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the births in a pregnancy master table by risk reason.

    ``unknown_visits`` counts births that have a missing visit count and are not otherwise flagged.
    """
    flagged_df = births.withColumns(
        {
            "few": FEW_VISITS.holds(births.columns),
            "outside": OUTSIDE_FACILITY.holds(births.columns),
            "visits": to_number(FEW_VISITS.column),
        }
    )
    return flagged_df.groupBy(*by).agg(
        F.expr("count(*) AS birth_count"),
        F.expr("count_if(few AND NOT outside) AS few_visits_only"),
        F.expr("count_if(outside AND NOT few) AS outside_only"),
        F.expr("count_if(few AND outside) AS both_reasons"),
        F.expr("count_if(visits IS NULL AND NOT outside) AS unknown_visits"),
        F.expr("count_if(few OR outside) / count(*) AS risk_rate"),
    )


def study_overlap(
    births: DataFrame, respondents: DataFrame, violence: DataFrame
) -> DataFrame:
    """Count women by their status in both studies: positive, negative or absent.

    No master table is built. Every birth is in the pregnancy master, and an interview is in the
    violence master if the woman is a respondent, so one aggregation by case ID replaces all three
    joins.
    """
    births, respondents, violence = map(clean_module, (births, respondents, violence))
    flags_df = union_by_name(
        [
            births.select(CASE_ID, PREGNANCY.flags(births.columns).alias("at_risk")),
            respondents.select(CASE_ID, F.lit(True).alias("responded")),
            violence.select(
                CASE_ID, VIOLENCE.flags(violence.columns).alias("reported")
            ),
        ]
    )
    women_df = (
        flags_df.filter(f"{CASE_ID} <> ''")
        .groupBy(CASE_ID)
        .agg(
            F.expr("bool_or(at_risk) AS pregnancy"),
            F.expr("if(bool_or(responded), bool_or(reported), NULL) AS violence"),
        )
    )
    crosstab_df = (
        women_df.groupBy("pregnancy", "violence")
        .agg(F.expr("count(*) AS women"))
        .filter("pregnancy IS NOT NULL OR violence IS NOT NULL")
    )
    status_exprs = (
        f"CASE {name} WHEN true THEN 'positive' WHEN false THEN 'negative' ELSE 'absent' END"
        f" AS {name}_status"
        for name in ("pregnancy", "violence")
    )
    # The crosstab has at most eight rows, so collect_list is safe.
    return (
        crosstab_df.selectExpr(
            "sum(women) AS all_women", "collect_list(struct(*)) AS cells"
        )
        .selectExpr("all_women", "inline(cells)")
        .selectExpr(*status_exprs, "women", "women / all_women AS share")
    )
