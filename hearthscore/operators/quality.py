"""Data quality checks on delivered modules: join key integrity and values masked by zero filling.

Every check aggregates before the shuffle and none joins individual rows, so a hot key costs only
one row per task.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.text import clean_key, is_blank, quoted, to_number
from hearthscore.operators.columns import (
    clean_module,
    union_by_name,
    apply_standard_names,
)
from hearthscore.operators.grouping import summarize_by_key
from hearthscore.operators.key_filter import KeyFilter
from hearthscore.operators.masters import Modules
from hearthscore.runtime import (
    coalesce_for_sketches,
    run_concurrently,
    create_summary_df,
    repartition_small_scan,
)
from hearthscore.studies import BIRTH_INDEX, CASE_ID, MODULE_KEYS, STUDIES, Study

# Columns that are not survey answers: the key, the interviewer's remark and the load timestamp.
NON_ANSWERS = ("caseid", "obs", "loaded_at")

# Distinct counts are exact up to 2 ** SKETCH_BITS keys, with a typical error of 0.8% beyond that.
SKETCH_BITS = 14

# A module's duplicate key filter is broadcast. At 64 bytes per word, this keeps it within 32 MB.
REPEAT_FILTER_WORDS = 1 << 19


def find_key_collisions(modules: Modules) -> DataFrame:
    """Find different respondents' keys that collide when normalized, such as ``1 12`` and ``11 2``.

    A ``spelling`` is a trimmed key with each run of inner whitespace collapsed to one space. Keys
    delivered without inner whitespace are ignored because the separator position is unknown.
    """
    keys = union_by_name(
        apply_standard_names(module).select(CASE_ID) for module in modules.values()
    )
    return (
        keys.selectExpr(rf"trim(regexp_replace({CASE_ID}, r'\s+', ' ')) AS spelling")
        .groupBy("spelling")
        .agg(F.expr("count_if(contains(spelling, ' ')) AS row_count"))
        .filter("row_count > 0")
        .groupBy(F.expr("replace(spelling, ' ') AS caseid"))
        .agg(
            F.expr("count(*) AS spellings"),
            F.expr("min(spelling) AS first_spelling"),
            F.expr("max(spelling) AS last_spelling"),
            F.expr("sum(row_count) AS row_count"),
        )
        .filter("spellings > 1")
    )


def find_duplicate_keys(modules: Modules) -> DataFrame:
    """List each module's duplicate keys with their number of distinct row versions.

    The keys alone are counted first. Full rows are then shuffled only if they pass a Bloom filter
    of the duplicate keys, and those rows are counted exactly.
    """
    spark = next(iter(modules.values())).sparkSession
    checks = [
        partial(_find_module_duplicates, name, clean_module(module))
        for name, module in modules.items()
    ]
    return union_by_name(run_concurrently(spark, checks))


def _find_module_duplicates(name: str, module: DataFrame) -> DataFrame:
    keys = list(MODULE_KEYS[name])
    content_cols = [
        quoted(column) for column in module.columns if column != "LOADED_AT"
    ]
    keyed = module.dropna(subset=keys)
    duplicate_keys = keyed.groupBy(*keys).count().filter("count > 1")
    return (
        KeyFilter.of(duplicate_keys, keys, REPEAT_FILTER_WORDS)
        .narrow(keyed)
        .groupBy(*content_cols)
        .agg(F.expr("count(*) AS copies"), F.expr("max(loaded_at) AS loaded_at"))
        .groupBy(*keys)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) AS versions"),
            F.expr("max(loaded_at) AS last_loaded_at"),
        )
        .filter("row_count > 1")
        .selectExpr(
            f"'{name}' AS module_name",
            f"{CASE_ID} AS caseid",
            f"{_index_sql(keys)} AS midx",
            "row_count",
            "versions",
            "last_loaded_at",
        )
    )


def _index_sql(keys: Sequence[str]) -> str:
    return BIRTH_INDEX if BIRTH_INDEX in keys else "0"


def _union_join_keys(
    modules: Modules, studies: Sequence[Study]
) -> tuple[DataFrame, DataFrame]:
    """Return the raw and normalized keys from both sides of every join, and a join name lookup."""
    joins = [(study.base, join) for study in studies for join in study.links]
    keys = union_by_name(
        apply_standard_names(modules[module]).selectExpr(
            f"{join_id} AS link",
            f"{CASE_ID} AS raw_key",
            f"{_index_sql(join.on)} AS idx",
            f"{on_left} AS on_left",
            "loaded_at",
        )
        for join_id, (base, join) in enumerate(joins)
        for module, on_left in ((base, True), (join.module, False))
    ).withColumn("key", clean_key("raw_key"))
    join_names = [(join_id, join.name) for join_id, (_, join) in enumerate(joins)]
    return keys, create_summary_df(
        keys.sparkSession, join_names, "link int, join_name string"
    )


def _count_matches_per_key(keys: DataFrame) -> DataFrame:
    return (
        keys.groupBy("link", "key", "raw_key", "idx")
        .agg(
            F.expr("count_if(on_left) AS lefts"),
            F.expr(
                "count_if(NOT on_left AND raw_key IS NOT NULL AND idx IS NOT NULL) AS rights"
            ),
        )
        .groupBy("link", "key", "idx")
        .agg(
            F.expr("sum(if(rights > 0, lefts, 0)) AS raw_matched"),
            F.expr("sum(lefts) AS lefts"),
            F.expr("sum(rights) AS rights"),
        )
    )


def join_coverage(modules: Modules, studies: Sequence[Study] = STUDIES) -> DataFrame:
    """For each join, count the left rows that match, match on the raw key, or would fan out."""
    keys, join_names = _union_join_keys(modules, studies)
    key_counts = summarize_by_key(keys, "key", _count_matches_per_key)
    metrics = {
        "left_rows": "lefts",
        "null_key_rows": "if(key IS NULL OR idx IS NULL, lefts, 0)",
        "raw_matched": "raw_matched",
        "matched": "if(rights > 0, lefts, 0)",
        "multiplied": "if(rights > 1, lefts, 0)",
        "matched_pairs": "lefts * rights",
    }
    agg_exprs = [F.expr(f"sum({sql}) AS {name}") for name, sql in metrics.items()]
    return (
        join_names.join(key_counts.groupBy("link").agg(*agg_exprs), "link", "left")
        .drop("link")
        .fillna(0)
    )


def delivery_lag(modules: Modules, studies: Sequence[Study] = STUDIES) -> DataFrame:
    """Count the keys on each side of each join by the other side's arrival lag in weeks.

    Lag runs from a key's first row in ``waiting_module`` to its last match on the other side.
    ``lag_weeks`` is 0 if all matches had already arrived, and null if there are none. This shows how
    stale a master table gets between refreshes, and how long a stream must retain each side's state.
    """
    arrivals, join_names = _union_join_keys(modules, studies)
    lag_exprs = [
        f"datediff(max(if(on_left = {side}, NULL, loaded_at)),"
        f" min(if(on_left = {side}, loaded_at, NULL))) AS days,"
        f" bool_or(on_left = {side}) AS present"
        for side in (True, False)
    ]
    side_lags = F.expr(
        f"array(struct({lag_exprs[0]}), struct({lag_exprs[1]})) AS waits"
    )
    keyed = arrivals.dropna(subset=["raw_key", "idx"])
    lag_counts = (
        summarize_by_key(
            keyed, "key", lambda df: df.groupBy("link", "key", "idx").agg(side_lags)
        )
        .selectExpr("link", "posexplode(waits) AS (side, wait)")
        .filter("wait.present")
        .groupBy(
            "link",
            "side",
            F.expr("int(if(wait.days < 0, 0, ceil(wait.days / 7))) lag_weeks"),
        )
        .agg(F.expr("count(*) AS key_count"))
    )
    module_pairs = F.lit(
        [[study.base, join.module] for study in studies for join in study.links]
    )
    waiting_module = module_pairs[F.col("link")][F.col("side")].alias("waiting_module")
    return join_names.join(lag_counts, "link").select(
        "join_name", waiting_module, "lag_weeks", "key_count"
    )


def profile_modules(modules: Modules) -> DataFrame:
    """Count null, blank, numeric and unparseable cells per answer column, with summary statistics.

    Cells are grouped by raw value first, so each distinct string is parsed only once per column.
    """
    answer_cols = {
        name: [column for column in module.columns if column.lower() not in NON_ANSWERS]
        for name, module in modules.items()
    }
    catalog = [
        (name, column.lower())
        for name, columns in answer_cols.items()
        for column in columns
    ]
    cell_dfs, id_offset = [], 0
    for name, columns in answer_cols.items():
        casts_sql = ", ".join(f"string({quoted(column)})" for column in columns)
        cells = repartition_small_scan(modules[name]).selectExpr(
            f"posexplode(array({casts_sql}))"
        )
        cell_dfs.append(
            cells.selectExpr(f"{id_offset} + pos AS column_id", "col AS cell")
        )
        id_offset += len(columns)
    value_counts = (
        union_by_name(cell_dfs)
        .groupBy("column_id", "cell")
        .agg(F.expr("count(*) AS cells"))
        .withColumns({"number": to_number("cell"), "blank": is_blank(F.col("cell"))})
    )
    conditions = {
        "null_cells": "cell IS NULL",
        "blank_cells": "blank",
        "number_cells": "number IS NOT NULL",
        "unreadable_cells": "number IS NULL AND NOT blank",
    }
    stats = value_counts.groupBy("column_id").agg(
        *(
            F.expr(f"sum(if({condition}, cells, 0)) AS {name}")
            for name, condition in conditions.items()
        ),
        F.expr("count(DISTINCT number) AS distinct_numbers"),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
        F.expr(
            "sum(number * cells) / sum(cells) FILTER (WHERE number IS NOT NULL) AS mean_value"
        ),
    )
    column_names = create_summary_df(
        stats.sparkSession,
        [(column_id, *entry) for column_id, entry in enumerate(catalog)],
        "column_id int, module_name string, column_name string",
    )
    profile = column_names.join(stats, "column_id", "left").drop("column_id")
    return profile.fillna(0, [*conditions, "distinct_numbers"])


def estimate_distinct_respondents(modules: Modules) -> DataFrame:
    """Estimate monthly and cumulative distinct respondent counts for each module.

    Theta sketches merge across months without a second pass, and their estimates depend only on the
    set of keys. The keys are hashed first, because a sketch ignores empty strings.
    """
    deliveries = union_by_name(
        clean_module(module).selectExpr(
            f"'{name}' AS module_name",
            "trunc(date(loaded_at), 'month') AS month_start",
            CASE_ID,
        )
        for name, module in modules.items()
    )
    respondent_hash = f"if({CASE_ID} IS NULL, NULL, xxhash64({CASE_ID}))"
    cumulative_sketch = f"""theta_union_agg(sketch, {SKETCH_BITS})
        OVER (PARTITION BY module_name ORDER BY month_start)"""
    return (
        coalesce_for_sketches(deliveries)
        .groupBy("module_name", "month_start")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"theta_sketch_agg({respondent_hash}, {SKETCH_BITS}) AS sketch"),
        )
        .selectExpr(
            "module_name",
            "month_start",
            "row_count",
            "theta_sketch_estimate(sketch) AS women",
            f"theta_sketch_estimate({cumulative_sketch}) AS women_so_far",
        )
    )
