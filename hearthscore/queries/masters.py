"""Queries that join and label the modules and incrementally update stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.operators.columns import clean_module, lowercase_column_names
from hearthscore.operators.exploration import family_counts
from hearthscore.operators.joins import skew_join
from hearthscore.plans.deliveries import (
    loaded_before,
    read_stored_master,
    refresh_master,
    store_master,
    upsert_latest,
)
from hearthscore.plans.etl import export_master
from hearthscore.queries import sql_parts as sql
from hearthscore.queries.inputs import build_study_master
from hearthscore.runtime import new_scratch_path
from hearthscore.sources.master_csv import read_master, write_master
from hearthscore.sources.tables import read_table, read_tables
from hearthscore.sources.versioned import VersionedTable
from hearthscore.studies import BIRTH_INDEX, CASE_ID, PREGNANCY, VIOLENCE, Study

# Module rows loaded at or after this cutoff belong to the second, late-arriving batch.
LATE_DELIVERY = datetime(2024, 10, 1)


def master_pregnancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the births, labelled by too few visits or delivery outside a facility."""
    return _build_and_export_master(spark, data_dir, PREGNANCY)


MASTER_PREGNANCY_SQL = f"SELECT * FROM {sql.MASTER_PREGNANCY}"


def master_violence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the respondents, labelled by whether they reported violence."""
    return _build_and_export_master(spark, data_dir, VIOLENCE)


MASTER_VIOLENCE_SQL = f"SELECT * FROM {sql.MASTER_VIOLENCE}"


def _build_and_export_master(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    modules = read_tables(spark, data_dir, study.modules)
    return lowercase_column_names(
        export_master(study, modules, new_scratch_path(spark, "master"))
    )


def csv_master_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pregnancy master to CSV and read it back as strings, as training receives it."""
    master_dir = new_scratch_path(spark, "master")
    write_master(build_study_master(spark, data_dir, PREGNANCY), master_dir)
    return lowercase_column_names(read_master(spark, master_dir))


CSV_MASTER_ROUNDTRIP_SQL = f"""
    SELECT nullif({sql.trimmed('COLUMNS(*)')}, '') FROM {sql.MASTER_PREGNANCY}"""


def births_with_supplement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join births to the supplement's answers and remarks, adding a ``matched`` flag."""
    modules = read_tables(spark, data_dir, ["births", "birth_extra"])
    births_df, supplement_df = map(clean_module, modules.values())
    join_keys = [CASE_ID, BIRTH_INDEX]
    joined_df = skew_join(
        births_df.select(*join_keys, "M13", "M14", "M15"),
        supplement_df.select(
            *join_keys, "S410", "S411", "OBS", F.lit(True).alias("matched")
        ),
        join_keys,
        "left",
    )
    return lowercase_column_names(joined_df.fillna({"matched": False}))


BIRTHS_WITH_SUPPLEMENT_SQL = f"""
    SELECT b.caseid, midx, m13, m14, m15, s410, s411, obs, idx94 IS NOT NULL AS matched
    FROM {sql.with_normalized_key('births')} b
    LEFT JOIN {sql.with_normalized_key('birth_extra')} e ON b.caseid = e.caseid AND midx = idx94"""


def row_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each interview's reports of violence per question group, as a measure of severity."""
    return lowercase_column_names(
        family_counts(read_table(spark, data_dir, "violence"))
    )


ROW_MATCH_COUNT_SQL = f"""
    SELECT caseid, {sql.violence_report_count(sql.D101)} AS d101_count, {sql.violence_report_count(sql.D105)} AS d105_count,
        d101_count + d105_count AS match_count,
        list_count([{', '.join(map(sql.number, sql.D101 + sql.D105))}])::INT AS answered
    FROM {sql.with_normalized_key('violence')}"""


def master_pregnancy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pregnancy master for the initial batch, then merge in the late-arriving batch."""
    modules = read_tables(spark, data_dir, PREGNANCY.modules)
    initial_modules = {
        name: df.filter(loaded_before(LATE_DELIVERY)) for name, df in modules.items()
    }
    table = VersionedTable(spark, new_scratch_path(spark, "master"))
    store_master(table, PREGNANCY, initial_modules)
    refresh_master(table, PREGNANCY, modules, LATE_DELIVERY)
    return lowercase_column_names(read_stored_master(table))


MASTER_PREGNANCY_REFRESH_SQL = f"""
    WITH late AS (
        SELECT {sql.normalized_key('caseid')} AS caseid
        FROM (FROM births UNION ALL BY NAME FROM birth_extra UNION ALL BY NAME FROM respondents)
        WHERE loaded_at >= '2024-10-01' AND caseid IS NOT NULL)
    SELECT *, caseid IN (FROM late) AS refreshed
    FROM {sql.MASTER_PREGNANCY} WHERE caseid IS NOT NULL
    UNION ALL
    SELECT caseid, coalesce(midx, 0), {sql.AT_RISK}, 0, 0, 0, NULL, m13, m14, coalesce(m15, 0), 0,
        loaded_at >= '2024-10-01'
    FROM births WHERE caseid IS NULL"""


def respondents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both respondent batches, keeping the latest record per respondent."""
    respondents_df = read_table(spark, data_dir, "respondents")
    is_initial_batch = loaded_before(LATE_DELIVERY)
    table = VersionedTable(spark, new_scratch_path(spark, "respondents"))
    for batch_df in (
        respondents_df.filter(is_initial_batch),
        respondents_df.filter(~is_initial_batch),
    ):
        upsert_latest(table, batch_df, [CASE_ID])
    return lowercase_column_names(table.read())


RESPONDENTS_UPSERT_SQL = f"""
    SELECT * FROM {sql.with_normalized_key('respondents')} WHERE caseid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY caseid ORDER BY loaded_at DESC, v012 DESC, v025 DESC,
        v190 DESC, v501 DESC, v701 DESC, v714 DESC, v743a DESC, v743b DESC)"""
