"""Incrementally merge late-arriving and corrected data into stored tables.

Both merges scan the stored data, but only shuffle and write rows for the keys in the new batch.
They are idempotent and atomic, so an interrupted merge can safely be rerun.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.text import quoted
from hearthscore.operators.columns import clean_module, union_by_name
from hearthscore.operators.joins import skew_join
from hearthscore.operators.key_filter import KeyFilter
from hearthscore.operators.masters import build_master, get_used_columns
from hearthscore.runtime import run_concurrently, stage
from hearthscore.sources.versioned import VersionedTable
from hearthscore.studies import CASE_ID, Study

LOADED_AT = "LOADED_AT"
REFRESHED = "REFRESHED"

# Stored master rows are replaced by case ID, or by load time if the ID is null. Cleaned keys
# contain no spaces, so the two cannot collide.
_UNIT = "_UNIT"
_UNIT_SQL = f"coalesce({CASE_ID}, concat(' ', {LOADED_AT})) AS {_UNIT}"


def loaded_before(cutoff: datetime) -> Column:
    """Return a predicate for rows loaded before ``cutoff``, ignoring the session time zone."""
    return F.expr(f"{LOADED_AT} < TIMESTAMP_NTZ '{cutoff.isoformat()}'")


def upsert_latest(
    table: VersionedTable, batch_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert a batch into a table that holds the latest record for each cleaned key.

    Ties on load time are broken by the remaining columns in order, with nulls lowest. This is a
    total order, so the result doesn't depend on how rows are batched. Null keys are dropped.
    """
    updates_df = clean_module(batch_df).dropna(subset=list(keys))
    if not table.current():
        table.publish(_get_latest_records(updates_df, keys), "upsert")
        return
    # The key filter's few false positives are rewritten unchanged.
    existing_df = table.read_keys(KeyFilter.of(updates_df, keys))
    table.patch(
        _get_latest_records(union_by_name([existing_df, updates_df]), keys),
        keys,
        "upsert",
    )


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [quoted(name) for name in df.columns if name not in (*keys, LOADED_AT)]
    # Unlike a window, max() partially aggregates hot keys within each task before the shuffle.
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(LOADED_AT, *value_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*map(quoted, df.columns))


def store_master(
    table: VersionedTable, study: Study, modules: Mapping[str, DataFrame]
) -> None:
    """Build and store a study's full master table, ready for :func:`refresh_master`."""
    base_df = clean_module(modules[study.base]).selectExpr("*", _UNIT_SQL)
    table.publish(build_master(study, {**modules, study.base: base_df}, [_UNIT]))


def read_stored_master(table: VersionedTable) -> DataFrame:
    """Read a stored master table, with ``REFRESHED`` true for rows from the latest refresh."""
    return table.read(patched_as=REFRESHED).drop(_UNIT)


def refresh_master(
    table: VersionedTable,
    study: Study,
    modules: Mapping[str, DataFrame],
    since: datetime,
) -> None:
    """Incrementally refresh a stored master table with rows loaded at or after ``since``.

    ``modules`` must hold all data loaded so far. Only case IDs with a new row in any module are
    joined again. Base module rows with a null key identify no respondent, so they are appended as
    they arrive.
    """
    cleaned = {name: clean_module(modules[name]) for name in study.modules}
    is_new = ~loaded_before(since)
    join_keys = [CASE_ID]
    new_keys_df = union_by_name(
        df.filter(is_new).select(CASE_ID) for df in cleaned.values()
    )
    changed_keys_df = stage(new_keys_df.dropna().distinct(), "touched-keys")
    key_filter = KeyFilter.of(changed_keys_df, join_keys)

    def stage_changes(name: str) -> DataFrame:
        module_df = cleaned[name].select(
            *get_used_columns(study, cleaned[name].columns), LOADED_AT
        )
        df = key_filter.narrow(module_df.dropna(subset=CASE_ID))
        if name == study.base:
            null_key_df = module_df.filter(is_new & F.col(CASE_ID).isNull())
            df = union_by_name(
                [skew_join(df, changed_keys_df, join_keys, "left_semi"), null_key_df]
            )
            df = df.selectExpr("*", _UNIT_SQL)
        return stage(df, name)

    changes = run_concurrently(
        table.spark, [partial(stage_changes, name) for name in cleaned]
    )
    table.patch(
        build_master(study, dict(zip(cleaned, changes)), [_UNIT]), [_UNIT], "refresh"
    )
