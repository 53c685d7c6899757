"""Shared DuckDB fragments for the queries' reference SQL.

These are deliberately independent of the Spark code, so a shared bug cannot mask a wrong result.
"""

WHITESPACE_PATTERN = r"[ \t\n\x0b\f\r]"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

PREGNANCY_FEATURES = ("v012", "v501", "v714", "v701", "m13", "m14", "m15", "v190")
VIOLENCE_FEATURES = ("v501", "v701", "v714", "v743a", "d113", "v025", "v190")
D101 = tuple(f"d101{letter}" for letter in "abcdef")
D105 = tuple(f"d105{letter}" for letter in "abcdefghij")
MODULES = ("births", "birth_extra", "respondents", "violence")
# (join name, left table, left index column, right table, right index column)
JOIN_SPECS = (
    ("births_extra", "births", "midx", "birth_extra", "idx94"),
    ("births_respondents", "births", "0", "respondents", "0"),
    ("violence_respondents", "violence", "0", "respondents", "0"),
)
REQUIRED_FIELDS = {
    "embarazo": ("M14", "V501", "V714", "V701", "M13"),
    "violencia": ("V501", "V701", "V714", "V743A", "D113"),
}
REQUEST_FIELDS = tuple(
    dict.fromkeys(name for names in REQUIRED_FIELDS.values() for name in names)
)


def normalized_key(value: str) -> str:
    """Return SQL that removes all whitespace from ``value``."""
    return f"regexp_replace({value}, '{WHITESPACE_PATTERN}', '', 'g')"


def trimmed(value: str) -> str:
    """Return SQL that casts ``value`` to a string and trims surrounding whitespace."""
    return f"regexp_replace({value}::VARCHAR, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(value: str) -> str:
    """Return SQL that parses ``value`` as a finite double, or null if it is invalid."""
    text = trimmed(value)
    parsed = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{DECIMAL_PATTERN}') AND isfinite({parsed}), {parsed}, NULL)"


def violence_report_count(columns: tuple[str, ...]) -> str:
    """Return SQL that counts how many of ``columns`` indicate reported violence."""
    return " + ".join(
        f"coalesce(trunc({number(name)}) IN (1, 2), false)::INT" for name in columns
    )


def with_normalized_key(table: str) -> str:
    """Return a subquery over ``table`` with ``caseid`` normalized."""
    return f"(SELECT * REPLACE ({normalized_key('caseid')} AS caseid) FROM {table})"


def zero_filled(columns: tuple[str, ...]) -> str:
    """Return a select list of ``columns`` as doubles, with 0 for missing or invalid values."""
    return ", ".join(f"coalesce({number(name)}, 0) AS {name}" for name in columns)


AT_RISK = f"coalesce({number('m14')} < 4 OR m15 IN (11, 12, 96), false)::INT"

MASTER_PREGNANCY = f"""(
    SELECT b.caseid, coalesce(midx, 0) AS midx, {AT_RISK} AS target_riesgo,
        coalesce(v012, 0) AS v012, coalesce(v501, 0) AS v501, coalesce(v714, 0) AS v714,
        v701, m13, m14, coalesce(m15, 0) AS m15, coalesce(v190, 0) AS v190
    FROM {with_normalized_key('births')} b
    LEFT JOIN {with_normalized_key('birth_extra')} e ON b.caseid = e.caseid AND midx = idx94
    LEFT JOIN {with_normalized_key('respondents')} r ON b.caseid = r.caseid)"""

MASTER_VIOLENCE = f"""(
    SELECT caseid, ({violence_report_count(D101 + D105)} > 0)::INT AS target_violencia,
        coalesce(v501, 0) AS v501, v701, coalesce(v714, 0) AS v714, v743a,
        coalesce(d113, 0) AS d113, coalesce(v025, 0) AS v025, coalesce(v190, 0) AS v190
    FROM {with_normalized_key('violence')} JOIN {with_normalized_key('respondents')} USING (caseid))"""

# One row per study, master row and feature.
FEATURE_VALUES = f"""(
    SELECT 'RIESGO_EMBARAZO' AS study, 'embarazo' AS route, label, upper(name) AS feature, value
    FROM (SELECT target_riesgo AS label, {zero_filled(PREGNANCY_FEATURES)} FROM {MASTER_PREGNANCY})
    UNPIVOT (value FOR name IN ({', '.join(PREGNANCY_FEATURES)}))
    UNION ALL
    SELECT 'VIOLENCIA_FAMILIAR', 'violencia', label, upper(name), value
    FROM (SELECT target_violencia AS label, {zero_filled(VIOLENCE_FEATURES)} FROM {MASTER_VIOLENCE})
    UNPIVOT (value FOR name IN ({', '.join(VIOLENCE_FEATURES)})))"""

SCORE = "if(isfinite(probability[2]), probability[2], 0)"
SCORED_PREDICTIONS = (
    f"(SELECT *, {SCORE} AS score FROM holdout_scores WHERE label IN (0, 1))"
)
CLASSIFIED_PREDICTIONS = (
    f"(SELECT * FROM {SCORED_PREDICTIONS} WHERE prediction IN (0, 1))"
)


def areas(relation: str) -> str:
    """Return a subquery for class counts and ROC AUC per model, using the rank sum of positives."""
    return f"""(
        SELECT model_id, count(*) FILTER (label = 1) AS positives,
            count(*) FILTER (label = 0) AS negatives,
            (sum(mid_rank * label) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY model_id ORDER BY score)
                + (count(*) OVER (PARTITION BY model_id, score) - 1) / 2 AS mid_rank
            FROM {relation})
        GROUP BY model_id)"""


def cells(relation: str) -> str:
    """Return a subquery for the confusion matrix counts per model."""
    return f"""(
        SELECT model_id,
            count(*) FILTER (label = 0 AND prediction = 0) AS tn,
            count(*) FILTER (label = 0 AND prediction = 1) AS fp,
            count(*) FILTER (label = 1 AND prediction = 0) AS fn,
            count(*) FILTER (label = 1 AND prediction = 1) AS tp
        FROM {relation} GROUP BY model_id)"""


def _json_number_sql(name: str) -> str:
    value = f"list_reverse(members)[list_position(list_reverse(names), '{name}')]"
    text = f"json_extract_string({value}, '$')"
    return (
        f"if(json_type({value}) = 'BOOLEAN', ({text} = 'true')::DOUBLE, {number(text)})"
    )


def _invalid_fields_sql(field_names: tuple[str, ...]) -> str:
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in field_names
    )
    return f"nullif(concat_ws(',', {null_checks}), '')"


def _validated_field_sql(name: str) -> str:
    routes = ", ".join(
        f"'{route}'" for route, fields in REQUIRED_FIELDS.items() if name in fields
    )
    return f"if(error IS NULL AND route IN ({routes}), {name}, NULL) AS {name.lower()}"


PARSED_REQUESTS = f"""(
    SELECT request_id, caller_id, sent_at, route, names IS NOT NULL AS is_object,
        {', '.join(f'{_json_number_sql(name)} AS {name.lower()}' for name in REQUEST_FIELDS)}
    FROM (
        SELECT *, json_keys(document) AS names, json_extract(document, '$.*') AS members
        FROM (
            SELECT *, if(json_valid(body) AND {trimmed('body')} LIKE '{{%', body, NULL) AS document
            FROM score_requests)))"""

VALIDATED_REQUESTS = f"""(
    SELECT request_id, caller_id, sent_at, route, error, {', '.join(map(_validated_field_sql, REQUEST_FIELDS))}
    FROM (
        SELECT *, CASE
            WHEN route IS NULL OR route NOT IN ('embarazo', 'violencia') THEN 'route'
            WHEN NOT is_object THEN 'body'
            WHEN route = 'embarazo' THEN {_invalid_fields_sql(REQUIRED_FIELDS['embarazo'])}
            ELSE {_invalid_fields_sql(REQUIRED_FIELDS['violencia'])} END AS error
        FROM {PARSED_REQUESTS}))"""


def split_cells(line: str) -> str:
    """Return SQL that splits a semicolon-delimited line into a list of unquoted fields."""
    return f"""list_transform(
        regexp_extract_all({line} || ';', '("[^"]*"|[^;]*);', 1), lambda cell: trim(cell, '"'))"""


RAW_HEADERS = f"""(
    SELECT *, list_transform({split_cells('header_line')}, lambda name: upper({trimmed('name')}))
        AS names
    FROM module_files)"""

RAW_LINES = f"""(
    SELECT *, {split_cells('line_text')} AS cells
    FROM module_lines JOIN {RAW_HEADERS} USING (file_id) WHERE {normalized_key('line_text')} <> '')"""


def cell_by_header(name: str) -> str:
    """Return SQL that extracts column ``name`` from a raw line, or null if empty or missing."""
    return f"nullif(cells[list_position(names, '{name}')], '')"
