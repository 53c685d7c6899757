"""Key normalization and numeric parsing for manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, equivalent to \s in a Java regex. Excludes the non-breaking space.
WHITE_SPACE = " \t\n\x0b\f\r"

BLANK_PATTERN = r"^\s*+\z"
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def quoted(name: str) -> str:
    """Quote a column name, since headers may contain dots, spaces or SQL keywords."""
    return "`" + name.replace("`", "``") + "`"


def clean_key(name: str) -> Column:
    """Remove all ASCII whitespace from a key. Nulls are preserved; empty keys remain valid."""
    key_sql = quoted(name)
    # Six byte-level replacements are faster than decoding the string once for a regex.
    for char in WHITE_SPACE:
        key_sql = f"replace({key_sql}, chr({ord(char)}))"
    return F.expr(key_sql)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return text.rlike(BLANK_PATTERN)


def finite_or_null_sql(value: str) -> str:
    """Return SQL that yields the double ``value``, or null if it is NaN or infinite."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def to_number_sql(value: str) -> str:
    """Return SQL that parses ``value`` like :func:`to_number`, for use in larger expressions."""
    text = f"string({value})"
    # Most responses are a single character and skip both the regex and the parser. The lambda
    # avoids parsing twice. It also keeps the projection out of whole-stage codegen, where a dozen
    # of these expressions make a method too large for the JIT and five times slower.
    return f"""
        CASE
            WHEN typeof({value}) <> 'string' THEN {finite_or_null_sql(f"double({value})")}
            WHEN octet_length({text}) = 1 THEN double(nullif(instr('0123456789', {text}), 0) - 1)
            WHEN {text} RLIKE r'{DECIMAL_PATTERN}'
                THEN transform(array(double({text})), parsed -> {finite_or_null_sql("parsed")})[0]
        END"""


def to_number(name: str) -> Column:
    """Convert a string or numeric column to a finite double, or null if invalid.

    Strings must be decimals with an optional sign, padding or exponent. This never raises and is
    stricter than a cast, which also accepts ``NaN``, ``1d`` and ``0x1p3``.
    """
    return F.expr(to_number_sql(quoted(name)))


def to_number_or_zero(name: str) -> Column:
    """Convert a column like :func:`to_number`, replacing null or invalid values with 0."""
    return F.expr(f"coalesce({to_number_sql(quoted(name))}, 0D)")
