"""Data quality checks on the source modules before they are joined."""

from pyspark.sql import DataFrame, SparkSession

from hearthscore.operators import quality
from hearthscore.queries import sql_parts as sql
from hearthscore.sources.tables import read_tables
from hearthscore.studies import MODULE_KEYS


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct respondent keys that collide after whitespace is removed."""
    return quality.find_key_collisions(read_tables(spark, data_dir, MODULE_KEYS))


KEY_COLLISIONS_SQL = f"""
    SELECT replace(spelling, ' ', '') AS caseid, count(DISTINCT spelling) AS spellings,
        min(spelling) AS first_spelling, max(spelling) AS last_spelling, count(*) AS row_count
    FROM (
        SELECT regexp_replace({sql.trimmed('caseid')}, '{sql.WHITESPACE_PATTERN}+', ' ', 'g') AS spelling
        FROM ({' UNION ALL '.join(f'SELECT caseid FROM {module}' for module in sql.MODULES)}))
    WHERE contains(spelling, ' ') GROUP BY 1 HAVING spellings > 1"""


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would cause join fan-out, distinguishing duplicates from conflicting rows."""
    return quality.find_duplicate_keys(read_tables(spark, data_dir, MODULE_KEYS))


REPEATED_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{module}' AS module_name, caseid, idx AS midx, count(*) AS row_count,
        count(DISTINCT content) AS versions, max(loaded_at) AS last_loaded_at
    FROM (
        SELECT caseid, {index_expr} AS idx, loaded_at, row(*COLUMNS(* EXCLUDE loaded_at)) AS content
        FROM {sql.with_normalized_key(module)})
    WHERE caseid IS NOT NULL AND idx IS NOT NULL GROUP BY caseid, idx HAVING row_count > 1"""
    for module, index_expr in zip(sql.MODULES, ("midx", "idx94", "0", "0"))
)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each join's matches before and after key normalization, and the rows that fan out."""
    return quality.join_coverage(read_tables(spark, data_dir, MODULE_KEYS))


JOIN_COVERAGE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{join_name}' AS join_name, count(*) AS left_rows,
        count(*) FILTER (caseid IS NULL OR idx IS NULL) AS null_key_rows,
        count(*) FILTER (raw_matches > 0) AS raw_matched, count(*) FILTER (matches > 0) AS matched,
        count(*) FILTER (matches > 1) AS multiplied,
        coalesce(sum(matches), 0)::BIGINT AS matched_pairs
    FROM (
        SELECT *,
            (SELECT count(*) FROM {right} r WHERE r.caseid = l.caseid AND {right_index} = l.idx)
                AS raw_matches,
            (SELECT count(*) FROM {sql.with_normalized_key(right)} r
                WHERE r.caseid = l.key AND {right_index} = l.idx) AS matches
        FROM (SELECT caseid, {sql.normalized_key('caseid')} AS key, {left_index} AS idx FROM {left}) l)"""
    for join_name, left, left_index, right, right_index in sql.JOIN_SPECS
)


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys per join and side by the lag in weeks until their last matching row arrives."""
    return quality.delivery_lag(read_tables(spark, data_dir, MODULE_KEYS))


def _deliveries_sql(module: str, index_expr: str) -> str:
    return f"""(
        SELECT caseid, {index_expr} AS idx, min(loaded_at)::DATE AS first, max(loaded_at)::DATE AS last
        FROM {sql.with_normalized_key(module)} WHERE caseid IS NOT NULL AND idx IS NOT NULL GROUP BY 1, 2)"""


DELIVERY_LAG_SQL = " UNION ALL ".join(
    f"""
    SELECT '{join_name}' AS join_name, '{waiting_side[0]}' AS waiting_module,
        if(p.last < w.first, 0, ceil((p.last - w.first) / 7))::INT AS lag_weeks,
        count(*) AS key_count
    FROM {_deliveries_sql(*waiting_side)} w LEFT JOIN {_deliveries_sql(*other_side)} p USING (caseid, idx)
    GROUP BY lag_weeks"""
    for join_name, *sides in sql.JOIN_SPECS
    for waiting_side, other_side in ((sides[:2], sides[2:]), (sides[2:], sides[:2]))
)


def module_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each survey column to show how much missing or invalid data zero-filling masks."""
    return quality.profile_modules(read_tables(spark, data_dir, MODULE_KEYS))


MODULE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{module}' AS module_name, column_name, count(*) - count(cell) AS null_cells,
        count(*) FILTER ({sql.normalized_key('cell')} = '') AS blank_cells, count(number) AS number_cells,
        count(cell) - blank_cells - number_cells AS unreadable_cells,
        count(DISTINCT number) AS distinct_numbers, min(number) AS min_value,
        max(number) AS max_value, avg(number) AS mean_value
    FROM (
        SELECT *, {sql.number('cell')} AS number FROM (SELECT COLUMNS(*)::VARCHAR FROM {module})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
    WHERE column_name NOT IN ('caseid', 'obs', 'loaded_at') GROUP BY column_name"""
    for module in sql.MODULES
)


def distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct respondent counts per module."""
    return quality.estimate_distinct_respondents(
        read_tables(spark, data_dir, MODULE_KEYS)
    )
