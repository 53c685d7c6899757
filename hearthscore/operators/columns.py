"""Projections that standardize the schemas of survey modules and master tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearthscore.functions.text import clean_key, to_number_or_zero, quoted, to_number
from hearthscore.studies import BIRTH_INDEX, CASE_ID, KEY_ALIASES, Study

FEATURES_COL = "features"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and uppercase every column name."""
    return df.toDF(*(name.strip().upper() for name in df.columns))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase every column name to match the Parquet tables."""
    return df.toDF(*(name.lower() for name in df.columns))


def rename_if_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, skipping those that are missing or whose new name already exists."""
    renames = {old: new for old, new in mapping.items() if new not in df.columns}
    return df.withColumnsRenamed(renames) if renames.keys() & set(df.columns) else df


def apply_standard_names(module: DataFrame) -> DataFrame:
    """Rename a module's columns to the standard names used by the studies."""
    return rename_if_present(normalize_column_names(module), KEY_ALIASES)


def normalize_keys(module: DataFrame) -> DataFrame:
    """Normalize join keys: remove whitespace from the case ID and make the birth index numeric."""
    key_exprs = {CASE_ID: clean_key(CASE_ID)}
    if (
        BIRTH_INDEX in module.columns
        and module.schema[BIRTH_INDEX].dataType == StringType()
    ):
        key_exprs[BIRTH_INDEX] = to_number(BIRTH_INDEX)
    return module.withColumns(key_exprs)


def clean_module(module: DataFrame) -> DataFrame:
    """Standardize a module's column names and keys. Answer values are left unchanged."""
    return normalize_keys(apply_standard_names(module))


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    return df.selectExpr(*(quoted(name) for name in columns if name in df.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def get_feature_names(master: DataFrame, study: Study) -> list[str]:
    """List every column that is neither a key nor the label, in schema order."""
    return [name for name in master.columns if name not in (*study.keys, study.label)]


def prepare_numeric(master: DataFrame, study: Study) -> DataFrame:
    """Cast the label and all features to double, replacing missing or unparseable values with 0."""
    columns = [study.label, *get_feature_names(master, study)]
    return master.withColumns({name: to_number_or_zero(name) for name in columns})


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build a ``VectorAssembler`` for ``features`` that skips rows with missing values."""
    return VectorAssembler(
        inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="skip"
    )


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature vector without imputing; drop rows with missing or non-numeric features."""
    numeric_df = df.withColumns({name: to_number(name) for name in features})
    return build_assembler(features).transform(numeric_df)


def align_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a zero-filled column for each of a model's ``features`` missing from ``df``."""
    return df.withColumns(
        {name: F.lit(0.0) for name in features if name not in df.columns}
    )
