"""Individual pipeline steps exposed as standalone queries, for tracing how a row was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.functions.text import clean_key
from hearthscore.operators import balancing, columns, tallies
from hearthscore.operators.columns import clean_module, lowercase_column_names
from hearthscore.operators.joins import skew_join
from hearthscore.operators.json_numbers import parse_bodies
from hearthscore.operators.predictions import with_positive_score
from hearthscore.operators.requests import request_fields
from hearthscore.queries import sql_parts as sql
from hearthscore.queries.inputs import union_study_reports, build_study_master
from hearthscore.runtime import new_scratch_path
from hearthscore.sources.master_csv import read_master, write_master
from hearthscore.sources.tables import read_table, read_tables
from hearthscore.studies import (
    BIRTH_INDEX,
    CASE_ID,
    MODULE_KEYS,
    PREGNANCY,
    REPORTED_VIOLENCE,
    STUDIES,
    VIOLENCE,
)


def _read_clean_module(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return clean_module(read_table(spark, data_dir, name))


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's raw key alongside the key with whitespace removed."""
    respondents = read_table(spark, data_dir, "respondents")
    return respondents.select(
        F.col(CASE_ID).alias("delivered"), clean_key(CASE_ID).alias("caseid")
    )


NORMALIZE_KEY_SQL = f"SELECT caseid AS delivered, {sql.normalized_key('caseid')} AS caseid FROM respondents"


def rename_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``birth_extra`` with its birth index column renamed to match ``births``."""
    return lowercase_column_names(
        columns.apply_standard_names(read_table(spark, data_dir, "birth_extra"))
    )


RENAME_IF_PRESENT_SQL = "SELECT * RENAME (idx94 AS midx) FROM birth_extra"


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pregnancy master columns present in ``respondents``, in master column order."""
    respondents = _read_clean_module(spark, data_dir, "respondents")
    return lowercase_column_names(
        columns.select_existing(respondents, PREGNANCY.columns)
    )


SELECT_EXISTING_SQL = f"""
    SELECT caseid, v012, v501, v714, v701, v190 FROM {sql.with_normalized_key('respondents')}"""


def select_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each interview's key and the two column groups that its label is derived from."""
    interviews = _read_clean_module(spark, data_dir, "violence")
    label_input_cols = REPORTED_VIOLENCE.inputs(interviews.columns)
    return lowercase_column_names(interviews.select(CASE_ID, *label_input_cols))


SELECT_BY_PREFIX_SQL = (
    f"SELECT caseid, COLUMNS('^d10[15]') FROM {sql.with_normalized_key('violence')}"
)


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the numeric columns of ``births`` with 0, leaving string columns unchanged."""
    return lowercase_column_names(
        _read_clean_module(spark, data_dir, "births").fillna(0)
    )


FILL_NUMERIC_NULLS_SQL = f"""
    SELECT caseid, coalesce(midx, 0) AS midx, m13, m14, coalesce(COLUMNS('m1[579]'), 0), loaded_at
    FROM {sql.with_normalized_key('births')}"""


def rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each birth from its ``M14`` and ``M15`` values, before any join or null filling."""
    births = _read_clean_module(spark, data_dir, "births").select(
        *PREGNANCY.keys, "M14", "M15"
    )
    label = PREGNANCY.flags(births.columns).cast("int")
    return lowercase_column_names(births.withColumn(PREGNANCY.label, label))


RULE_LABEL_SQL = f"""
    SELECT caseid, midx, m14, m15, {sql.AT_RISK} AS target_riesgo FROM {sql.with_normalized_key('births')}"""


def any_match_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every violence interview, including those that the respondents join would drop."""
    interviews = _read_clean_module(spark, data_dir, "violence")
    label = VIOLENCE.flags(interviews.columns).cast("int")
    return lowercase_column_names(
        interviews.select(CASE_ID, label.alias(VIOLENCE.label))
    )


ANY_MATCH_LABEL_SQL = f"""
    SELECT caseid, ({sql.violence_report_count(sql.D101 + sql.D105)} > 0)::INT AS target_violencia
    FROM {sql.with_normalized_key('violence')}"""


def join_left_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each birth to the mother's age, residence and wealth, with nulls if unmatched."""
    births = _read_clean_module(spark, data_dir, "births").select(CASE_ID, BIRTH_INDEX)
    mothers = _read_clean_module(spark, data_dir, "respondents").select(
        CASE_ID, "V012", "V025", "V190"
    )
    return lowercase_column_names(skew_join(births, mothers, [CASE_ID], "left"))


JOIN_LEFT_PARENT_SQL = f"""
    SELECT caseid, midx, v012, v025, v190
    FROM {sql.with_normalized_key('births')} LEFT JOIN {sql.with_normalized_key('respondents')} USING (caseid)"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join violence interviews to respondents, before any labelling or null filling."""
    interviews = _read_clean_module(spark, data_dir, "violence").select(CASE_ID, "D113")
    respondents = _read_clean_module(spark, data_dir, "respondents").select(
        CASE_ID, "V012", "V025", "V190"
    )
    return lowercase_column_names(skew_join(interviews, respondents, [CASE_ID]))


JOIN_INNER_SQL = f"""
    SELECT caseid, d113, v012, v025, v190
    FROM {sql.with_normalized_key('violence')} JOIN {sql.with_normalized_key('respondents')} USING (caseid)"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the keys and load timestamps of all four modules into one load log."""
    load_log = columns.union_by_name(
        clean_module(module).selectExpr(
            f"'{name}' AS module_name", "loaded_at", *MODULE_KEYS[name]
        )
        for name, module in read_tables(spark, data_dir, MODULE_KEYS).items()
    )
    return lowercase_column_names(load_log)


UNION_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS module_name, loaded_at, caseid, {index} AS midx FROM {sql.with_normalized_key(name)}"
    for name, index in zip(sql.MODULES, ("midx", "idx94", "NULL", "NULL"))
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each study's master table."""
    return union_study_reports(
        spark, data_dir, lambda df, _: df.selectExpr("count(*) AS row_count")
    )


ROW_COUNT_SQL = f"""
    SELECT 'RIESGO_EMBARAZO' AS study, count(*) AS row_count FROM {sql.MASTER_PREGNANCY}
    UNION ALL SELECT 'VIOLENCIA_FAMILIAR', count(*) FROM {sql.MASTER_VIOLENCE}"""


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the violence master as CSV and read it back as strings, as the training job does."""
    folder = new_scratch_path(spark, "master")
    write_master(build_study_master(spark, data_dir, VIOLENCE), folder)
    return lowercase_column_names(read_master(spark, folder))


CSV_SCAN_STRINGS_SQL = (
    f"SELECT nullif({sql.trimmed('COLUMNS(*)')}, '') FROM {sql.MASTER_VIOLENCE}"
)


def features_by_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violence features: all columns except the key and label, cast to numeric."""
    master = columns.prepare_numeric(
        build_study_master(spark, data_dir, VIOLENCE), VIOLENCE
    )
    return lowercase_column_names(
        master.select(*columns.get_feature_names(master, VIOLENCE))
    )


FEATURES_BY_EXCLUSION_SQL = f"""
    SELECT {sql.zero_filled(sql.VIOLENCE_FEATURES)} FROM {sql.MASTER_VIOLENCE}"""


def filter_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the births that are labelled as at risk."""
    master = build_study_master(spark, data_dir, PREGNANCY)
    return lowercase_column_names(balancing.filter_by_class(master, PREGNANCY.label, 1))


FILTER_BY_CLASS_SQL = f"SELECT * FROM {sql.MASTER_PREGNANCY} WHERE target_riesgo = 1"


def replicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the positive rows of the violence master by the oversampling factor."""
    master = build_study_master(spark, data_dir, VIOLENCE)
    num_copies = balancing.count_classes(master, VIOLENCE.label).positive_copies
    positives = balancing.filter_by_class(master, VIOLENCE.label, 1)
    weighted_df = positives.withColumn(tallies.COPIES_COLUMN, F.lit(num_copies))
    return lowercase_column_names(tallies.replicate_rows(weighted_df, most=num_copies))


REPLICATE_ROWS_SQL = f"""
    SELECT * EXCLUDE (ratio, copy) FROM (
        SELECT *, unnest(range(greatest(ratio, 1)::BIGINT)) AS copy
        FROM (
            SELECT *, count(*) OVER () // nullif(sum(target_violencia) OVER (), 0) - 1 AS ratio
            FROM {sql.MASTER_VIOLENCE})
        WHERE target_violencia = 1)"""


def records_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields parsed from each request body, including those of rejected requests."""
    parsed_df = parse_bodies(
        read_table(spark, data_dir, "score_requests"), request_fields(STUDIES)
    )
    return lowercase_column_names(parsed_df)


RECORDS_SOURCE_SQL = f"SELECT * FROM {sql.PARSED_REQUESTS}"


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest scoring request, breaking ties by the lowest request ID."""
    requests = read_table(spark, data_dir, "score_requests")
    return requests.orderBy(F.asc_nulls_last("sent_at"), "request_id").limit(1)


FIRST_ROW_SQL = (
    "SELECT * FROM score_requests ORDER BY sent_at NULLS LAST, request_id LIMIT 1"
)


def positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the positive-class probability from each stored prediction, defaulting to 0."""
    scored_df = with_positive_score(read_table(spark, data_dir, "holdout_scores"))
    return scored_df.select("model_id", "row_id", "score")


POSITIVE_PROBABILITY_SQL = (
    f"SELECT model_id, row_id, {sql.SCORE} AS score FROM holdout_scores"
)
