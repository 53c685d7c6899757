"""Exploratory queries on the two studies' master tables."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from hearthscore.operators import exploration
from hearthscore.operators.columns import lowercase_column_names
from hearthscore.queries import sql_parts as sql
from hearthscore.queries.inputs import union_study_reports, build_study_master
from hearthscore.sources.tables import read_tables
from hearthscore.studies import PREGNANCY


def prevalence_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and positive rate of each feature value per study."""
    return union_study_reports(spark, data_dir, exploration.prevalence)


PREVALENCE_BY_FEATURE_SQL = f"""
    SELECT study, feature, value AS feature_value, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY study, feature) AS row_share,
        sum(label)::BIGINT AS positives, avg(label) AS positive_rate
    FROM {sql.FEATURE_VALUES} GROUP BY study, feature, value"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each study's features and label to detect redundancy and target leakage."""
    return union_study_reports(spark, data_dir, exploration.correlations)


def _correlation_pairs_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(
        f"""{{column_a: upper('{a}'), column_b: upper('{b}'),
            correlation: nullif(corr({a}, {b}), 'NaN')}}"""
        for a, b in combinations(columns, 2)
    )


FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{study}' AS study, unnest([{_correlation_pairs_sql(columns)}], recursive := true)
    FROM (SELECT {sql.zero_filled(columns)} FROM {master})"""
    for study, master, columns in (
        (
            "RIESGO_EMBARAZO",
            sql.MASTER_PREGNANCY,
            ("target_riesgo", *sql.PREGNANCY_FEATURES),
        ),
        (
            "VIOLENCIA_FAMILIAR",
            sql.MASTER_VIOLENCE,
            ("target_violencia", *sql.VIOLENCE_FEATURES),
        ),
    )
)


def risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count at-risk births by reason, residence (``v025``) and wealth (``v190``)."""
    births_df = build_study_master(spark, data_dir, PREGNANCY, carry=["V025"])
    return lowercase_column_names(exploration.risk_reasons(births_df, ["V025", "V190"]))


RISK_REASONS_SQL = f"""
    SELECT coalesce(v025, 0) AS v025, coalesce(v190, 0) AS v190, count(*) AS birth_count,
        count(*) FILTER (visits < 4 AND outside IS NOT true) AS few_visits_only,
        count(*) FILTER ((visits < 4) IS NOT true AND outside) AS outside_only,
        count(*) FILTER (visits < 4 AND outside) AS both_reasons,
        count(*) FILTER (visits IS NULL AND label = 0) AS unknown_visits, avg(label) AS risk_rate
    FROM (
        SELECT *, {sql.number('m14')} AS visits, m15 IN (11, 12, 96) AS outside,
            {sql.AT_RISK} AS label
        FROM {sql.with_normalized_key('births')}) b
    LEFT JOIN {sql.with_normalized_key('birth_extra')} e ON b.caseid = e.caseid AND midx = idx94
    LEFT JOIN {sql.with_normalized_key('respondents')} r ON b.caseid = r.caseid
    GROUP BY 1, 2"""


def study_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate respondents by pregnancy risk and reported violence."""
    modules = read_tables(spark, data_dir, ["births", "respondents", "violence"])
    return exploration.study_overlap(**modules)


STUDY_OVERLAP_SQL = f"""
    SELECT coalesce(p.status, 'absent') AS pregnancy_status,
        coalesce(v.status, 'absent') AS violence_status,
        count(*) AS women, count(*) / sum(count(*)) OVER () AS share
    FROM (
        SELECT caseid, if(max(target_riesgo) = 1, 'positive', 'negative') AS status
        FROM {sql.MASTER_PREGNANCY} WHERE caseid <> '' GROUP BY caseid) p
    FULL JOIN (
        SELECT caseid, if(max(target_violencia) = 1, 'positive', 'negative') AS status
        FROM {sql.MASTER_VIOLENCE} WHERE caseid <> '' GROUP BY caseid) v USING (caseid)
    GROUP BY 1, 2"""
