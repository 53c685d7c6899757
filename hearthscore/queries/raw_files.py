"""Queries on archived raw files from previous survey years."""

from pyspark.sql import DataFrame, SparkSession

from hearthscore.operators.columns import lowercase_column_names
from hearthscore.plans.etl import run_etl
from hearthscore.plans.intake import (
    load_module_across_years,
    profile_raw_files,
    quarantine_bad_lines,
)
from hearthscore.queries import sql_parts as sql
from hearthscore.queries.inputs import read_line_archive, restore_raw_files
from hearthscore.runtime import new_scratch_path


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write both master tables for every year, and return a summary of each output."""
    return run_etl(
        spark, restore_raw_files(spark, data_dir), new_scratch_path(spark, "masters")
    )


ETL_JOB_SQL = f"""
    WITH lines AS MATERIALIZED (
        SELECT survey_year, module_name, {sql.normalized_key(sql.cell_by_header('CASEID'))} AS caseid,
            {sql.number(f"coalesce({sql.cell_by_header('MIDX')}, {sql.cell_by_header('IDX94')})")} AS midx,
            {sql.number(sql.cell_by_header('M14'))} < 4
                OR {sql.number(sql.cell_by_header('M15'))} IN (11, 12, 96) AS at_risk,
            len(list_filter(names, lambda name, place: regexp_matches(name, '^D10[15]')
                AND trunc({sql.number('cells[place]')}) IN (1, 2))) > 0 AS reported
        FROM {sql.RAW_LINES}),
    masters AS (
        SELECT b.survey_year, 'RIESGO_EMBARAZO' AS study, b.caseid, b.at_risk AS positive
        FROM (FROM lines WHERE module_name = 'births') b
        LEFT JOIN (FROM lines WHERE module_name = 'birth_extra') USING (survey_year, caseid, midx)
        LEFT JOIN (FROM lines WHERE module_name = 'respondents') USING (survey_year, caseid)
        UNION ALL
        SELECT survey_year, 'VIOLENCIA_FAMILIAR', caseid, v.reported
        FROM (FROM lines WHERE module_name = 'violence') v
        JOIN (FROM lines WHERE module_name = 'respondents') USING (survey_year, caseid)),
    years AS (
        SELECT survey_year, flatten(list(names)) AS present,
            count(DISTINCT module_name) = 4 AND list_has_all(present, ['M14', 'M15']) AS complete
        FROM {sql.RAW_HEADERS} GROUP BY survey_year),
    outputs AS (
        SELECT *, 'RIESGO_EMBARAZO' AS study, ['CASEID', 'MIDX', 'TARGET_RIESGO'] AS fixed,
            {[name.upper() for name in sql.PREGNANCY_FEATURES]} AS features FROM years
        UNION ALL
        SELECT *, 'VIOLENCIA_FAMILIAR', ['CASEID', 'TARGET_VIOLENCIA'],
            {[name.upper() for name in sql.VIOLENCE_FEATURES]} FROM years)
    SELECT survey_year, study, if(complete, 'written', 'missing_input') AS status,
        if(complete, array_to_string(fixed || list_filter(features, lambda f: f IN present), ','),
            NULL) AS header,
        if(complete, count(masters.study), NULL) AS row_count,
        if(complete, count(*) FILTER (positive), NULL) AS positives,
        if(complete, count(DISTINCT nullif(caseid, '')), NULL) AS women
    FROM outputs LEFT JOIN masters USING (survey_year, study)
    GROUP BY survey_year, study, complete, header"""


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw file's normalized column names, inferred types and non-null counts."""
    return profile_raw_files(spark, restore_raw_files(spark, data_dir))


CSV_SCAN_INFERRED_SQL = rf"""
    SELECT file_id, ordinal::INT AS ordinal, column_name,
        CASE
            WHEN column_name = 'CASEID' OR count(cell) = 0 THEN 'string'
            WHEN count(try_cast(whole AS INT)) = count(cell) THEN 'int'
            WHEN count(try_cast(whole AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match({sql.trimmed('cell')}, '{sql.DECIMAL_PATTERN}|NaN'))
                THEN 'double'
            ELSE 'string'
        END AS inferred_type,
        count(line_id) AS row_count, count(cell) AS filled
    FROM (
        SELECT *, nullif(cells[ordinal], '') AS cell, regexp_extract(cell, '^[+-]?\d+$') AS whole
        FROM (
            SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal
            FROM {sql.RAW_HEADERS})
        LEFT JOIN {sql.RAW_LINES} USING (file_id))
    GROUP BY file_id, ordinal, column_name"""


def pool_birth_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the birth files from all survey years by column name."""
    raw_dir = restore_raw_files(spark, data_dir, "births")
    output_dir = new_scratch_path(spark, "births")
    births_df = load_module_across_years(
        spark, raw_dir, output_dir, "births", ["MIDX", "M13", "M14", "M15"]
    )
    return lowercase_column_names(births_df)


POOL_BIRTH_FILES_SQL = f"""
    SELECT survey_year, {sql.normalized_key(sql.cell_by_header('CASEID'))} AS caseid,
        {sql.number(sql.cell_by_header('MIDX'))} AS midx, {sql.number(sql.cell_by_header('M13'))} AS m13,
        {sql.number(sql.cell_by_header('M14'))} AS m14, {sql.number(sql.cell_by_header('M15'))} AS m15
    FROM {sql.RAW_LINES} WHERE module_name = 'births'"""


def validate_module_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list raw lines with the wrong number of fields or a missing key."""
    quarantined_df = quarantine_bad_lines(
        *read_line_archive(spark, data_dir), new_scratch_path(spark, "line-checks")
    )
    return quarantined_df.select(
        "line_id", "file_id", "reason", "cells", "expected_cells"
    )


VALIDATE_MODULE_FILES_SQL = f"""
    SELECT line_id, file_id,
        CASE
            WHEN len(cells) < len(names) THEN 'short'
            WHEN len(cells) > len(names) THEN 'long'
            WHEN coalesce({sql.normalized_key(sql.cell_by_header('CASEID'))}, '') = '' THEN 'no_key'
        END AS reason,
        len(cells)::INT AS cells, len(names)::INT AS expected_cells
    FROM {sql.RAW_LINES} WHERE reason IS NOT NULL"""
