"""Validate raw lines before a permissive reader pads or truncates them, or they fail to join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.text import is_blank
from hearthscore.operators.joins import skew_join
from hearthscore.studies import CASE_ID

GOOD, BLANK = "good", "blank"

# A semicolon followed by an even number of quotes. Headers are short enough for the lookahead.
_HEADER_SEPARATOR_PATTERN = r';(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_KEY_NAME_PATTERN = rf'(?i)^[\s"]*{CASE_ID}[\s"]*\z'
# A quoted field. Replacing it with group 1 removes a blank field and reduces any other to one quote.
_QUOTED_FIELD_PATTERN = r'"\s*+"|(")[^"]*+"'


def validate_lines(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``cells``, ``expected_cells`` and ``verdict`` to each line of a file in the catalog.

    The verdict is the first match among blank, short, long, no_key and good. A line is no_key if
    its case ID is blank or its header has no case ID column.
    """
    is_key = F.transform(
        F.split("header_line", _HEADER_SEPARATOR_PATTERN),
        lambda name: name.rlike(_KEY_NAME_PATTERN),
    )
    headers = catalog.select(
        "file_id",
        F.size(is_key).alias("expected_cells"),
        F.array_position(is_key, True).cast("int").alias("key_ordinal"),
    )
    line = F.col("line_text")
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "$1")
    ).otherwise(line)
    cell_count = F.expr(
        "1 + octet_length(unquoted) - octet_length(replace(unquoted, ';'))"
    )
    key = F.expr(
        "substring_index(substring_index(unquoted, ';', key_ordinal), ';', -1)"
    )
    verdict = (
        F.when(is_blank(line), BLANK)
        .when(cell_count < F.col("expected_cells"), "short")
        .when(cell_count > F.col("expected_cells"), "long")
        .when(is_blank(key), "no_key")
        .otherwise(GOOD)
    )
    return (
        skew_join(lines, headers, ["file_id"])
        .withColumn("unquoted", unquoted)
        .select(
            *lines.columns,
            verdict.alias("verdict"),
            cell_count.alias("cells"),
            "expected_cells",
        )
    )


def filter_bad_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that need repair, with ``verdict`` renamed to ``reason``."""
    bad_lines = validated.filter(f"verdict NOT IN ('{GOOD}', '{BLANK}')")
    return bad_lines.withColumnRenamed("verdict", "reason")


def line_report(
    catalog: DataFrame, lines: DataFrame, bad_lines: DataFrame
) -> DataFrame:
    """Count good, bad and blank lines per file without reparsing them."""
    totals = lines.groupBy("file_id").agg(
        F.expr("count(*) AS all_lines"),
        F.count_if(is_blank(F.col("line_text"))).alias("blank_lines"),
    )
    return (
        catalog.select("file_id")
        .join(totals, "file_id", "left")
        .join(
            bad_lines.groupBy("file_id").agg(F.expr("count(*) AS bad_lines")),
            "file_id",
            "left",
        )
        .fillna(0)
        .withColumn("good_lines", F.expr("all_lines - bad_lines - blank_lines"))
        .select("file_id", "good_lines", "bad_lines", "blank_lines")
    )
