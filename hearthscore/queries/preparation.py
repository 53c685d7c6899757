"""Preprocessing queries: numeric casting, feature assembly, splitting and class balancing."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.operators import balancing, columns
from hearthscore.operators.columns import (
    FEATURES_COL,
    clean_module,
    lowercase_column_names,
)
from hearthscore.operators.splits import random_split, split_by_key
from hearthscore.queries import sql_parts as sql
from hearthscore.queries.inputs import union_study_reports, build_study_master
from hearthscore.runtime import stage, create_summary_df
from hearthscore.sources.tables import read_table
from hearthscore.studies import CASE_ID, PREGNANCY, Study

RESPONDENT_FEATURES = ("V501", "V701", "V714", "V743A", "V025", "V190")


def prepare_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the pregnancy master's label and features to numeric, filling missing values with 0."""
    master_df = build_study_master(spark, data_dir, PREGNANCY)
    return lowercase_column_names(columns.prepare_numeric(master_df, PREGNANCY))


PREPARE_NUMERIC_SQL = f"""
    SELECT caseid, midx, {sql.zero_filled(('target_riesgo', *sql.PREGNANCY_FEATURES))}
    FROM {sql.MASTER_PREGNANCY}"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector per complete respondent row and return its elements as columns."""
    respondents_df = clean_module(read_table(spark, data_dir, "respondents"))
    assembled_df = columns.assemble_features(respondents_df, RESPONDENT_FEATURES)
    return assembled_df.withColumn(
        "entries", vector_to_array(F.col(FEATURES_COL))
    ).selectExpr(
        f"{CASE_ID} AS caseid",
        *(f"entries[{i}] AS f{i}" for i in range(len(RESPONDENT_FEATURES))),
        "size(array_remove(entries, 0D)) AS nonzeros",
    )


ASSEMBLE_FEATURES_SQL = f"""
    SELECT caseid, v[1] AS f0, v[2] AS f1, v[3] AS f2, v[4] AS f3, v[5] AS f4, v[6] AS f5,
        len(list_filter(v, lambda x: x <> 0))::INT AS nonzeros
    FROM (
        SELECT caseid, [{', '.join(map(sql.number, RESPONDENT_FEATURES))}] AS v
        FROM {sql.with_normalized_key('respondents')})
    WHERE list_count(v) = 6"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's class imbalance and its row count after oversampling."""

    def summarize_imbalance(master_df: DataFrame, study: Study) -> DataFrame:
        counts = balancing.count_classes(master_df, study.label)
        return create_summary_df(
            spark,
            [
                (
                    counts.rows,
                    counts.negatives,
                    counts.positives,
                    counts.ratio,
                    counts.balanced.rows,
                )
            ],
            "row_count bigint, negatives bigint, positives bigint, ratio bigint,"
            " balanced_rows bigint",
        )

    return union_study_reports(spark, data_dir, summarize_imbalance)


CLASS_COUNTS_SQL = f"""
    WITH counts AS (
        SELECT 'RIESGO_EMBARAZO' AS study, count(*) AS row_count,
            count(*) FILTER (target_riesgo = 1) AS positives FROM {sql.MASTER_PREGNANCY}
        UNION ALL
        SELECT 'VIOLENCIA_FAMILIAR', count(*), count(*) FILTER (target_violencia = 1)
        FROM {sql.MASTER_VIOLENCE})
    SELECT study, row_count, row_count - positives AS negatives, positives,
        negatives // nullif(positives, 0) AS ratio,
        negatives + positives * greatest(ratio, 1) AS balanced_rows
    FROM counts"""


def oversample_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample positive rows in the pregnancy master to roughly balance the classes."""
    master_df = stage(build_study_master(spark, data_dir, PREGNANCY), "master")
    return lowercase_column_names(
        balancing.oversample_positives(master_df, PREGNANCY.label)
    )


OVERSAMPLE_POSITIVES_SQL = f"""
    SELECT * EXCLUDE (ratio, copy) FROM (
        SELECT *, unnest(range(if(target_riesgo = 1, greatest(ratio, 1)::BIGINT, 1))) AS copy
        FROM (
            SELECT *, sum(1 - target_riesgo) OVER () // nullif(sum(target_riesgo) OVER (), 0)
                AS ratio
            FROM {sql.MASTER_PREGNANCY}))"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled births into train and test sets (approximately 70/30)."""
    births_df = build_study_master(spark, data_dir, PREGNANCY).select(
        *PREGNANCY.keys, PREGNANCY.label
    )
    return lowercase_column_names(random_split(births_df, PREGNANCY.label))


def split_by_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled births by case ID hash, keeping each respondent in a single split."""
    births_df = build_study_master(spark, data_dir, PREGNANCY).select(
        *PREGNANCY.keys, PREGNANCY.label
    )
    return lowercase_column_names(split_by_key(births_df, CASE_ID))


SPLIT_BY_RESPONDENT_SQL = f"""
    SELECT caseid, midx, target_riesgo,
        (('0x' || md5(coalesce('42:' || caseid, '42'))[:8])::BIGINT % 10000)::INT AS bucket,
        if(bucket < 7000, 'train', 'test') AS side
    FROM {sql.MASTER_PREGNANCY}"""
