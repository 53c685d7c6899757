"""Parse numeric fields from JSON objects with stricter validation than ``from_json`` alone.

``from_json`` ignores trailing content after the first value, and it cannot read ``4``, ``"4"`` and
``true`` into one column. Most bodies contain plain numbers and clearly have no trailing content, so
they take a typed fast path. The rest fall back to slower parsing as strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthscore.functions.text import finite_or_null_sql, to_number_sql, quoted
from hearthscore.runtime import repartition_small_scan

_STANDARD_JSON_SQL = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_damage')"""

# There is no trailing content if the only closing brace is the last character. The last two checks
# only skip the typed parse for bodies with string values, on which it would fail.
_LOOKS_PLAIN_SQL = """startswith(body, '{') AND instr(body, '}') = length(body)
    AND NOT contains(body, '",') AND NOT endswith(body, '"}')"""


def parse_bodies(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``body`` with ``is_object`` and one double column per field, null if not numeric.

    ``is_object`` is true only if the body is exactly one standard JSON object. Fields match
    top-level keys exactly, and duplicate keys use the last value. Accepted values are finite
    numbers, booleans and decimal strings.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name != "body"]
    parsed = (
        repartition_small_scan(df)
        .selectExpr(
            "*", f"if({_LOOKS_PLAIN_SQL}, {_parse_typed_sql(fields)}, NULL) AS _typed"
        )
        .selectExpr("*", "_typed IS NOT NULL AND _typed._damage IS NULL AS _plain")
        .selectExpr("*", f"if(_plain, NULL, {_parse_as_strings_sql(fields)}) AS _texts")
        .selectExpr(
            *passthrough_cols,
            "_plain OR _texts IS NOT NULL AS is_object",
            *map(_number_sql, fields),
        )
    )
    # Block predicate pushdown, which would duplicate the parse expression for each filtered column.
    pushdown_barrier = (
        f"inline(array(struct(is_object, {', '.join(map(quoted, fields))})))"
    )
    return parsed.selectExpr(*passthrough_cols, pushdown_barrier)


def _parse_typed_sql(fields: Sequence[str]) -> str:
    fields_ddl = ", ".join(f"{quoted(name)} DOUBLE" for name in fields)
    return f"from_json(body, '{fields_ddl}, _damage STRING', {_STANDARD_JSON_SQL})"


def _parse_as_strings_sql(fields: Sequence[str]) -> str:
    """Build SQL that parses fields as strings, or gives null unless the body is exactly one object.

    The body is parsed as the first of two array items, followed by a sentinel holding its hash. A
    body cannot both close the array early and forge the sentinel.
    """
    fields_ddl = ", ".join(f"{quoted(name)}: STRING" for name in fields)
    body_hash = "string(xxhash64(body))"
    parsed = f"""
        from_json(
            concat('{{"items":[', body, ',{{"_seal":"', {body_hash}, '"}}]}}'),
            'items ARRAY<STRUCT<{fields_ddl}, _seal: STRING>>, _damage STRING',
            {_STANDARD_JSON_SQL})"""
    is_valid = f"json._damage IS NULL AND size(json.items) = 2 AND json.items[1]._seal = {body_hash}"
    return f"transform(array({parsed}), json -> if({is_valid}, json.items[0], NULL))[0]"


def _number_sql(name: str) -> str:
    """Build SQL for a field's numeric value, reparsing to distinguish ``true`` from ``"true"``."""
    field = quoted(name)
    return f"""
        CASE
            WHEN _plain THEN {finite_or_null_sql(f"_typed.{field}")}
            WHEN _texts.{field} IN ('true', 'false')
                THEN try_cast(from_json(body, '{field} VARIANT').{field} AS DOUBLE)
            ELSE {to_number_sql(f"_texts.{field}")}
        END AS {field}"""
