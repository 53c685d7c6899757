"""Corpus-wide deduplication of consecutive line spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscore.llm.frames import fingerprint
from hearthscore.llm.words import WHITE_SPACE


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate spans of ``window`` consecutive lines, keeping the first occurrence of each.

    Sliding windows are ordered by ``doc_id`` and then by position. Lines are trimmed before
    comparison. Blank lines are ignored when matching, but are removed if they fall inside a
    duplicate window. Returns all rows and columns, with duplicate windows removed from ``text``,
    plus ``n_lines`` (the original line count) and ``removed_lines`` (zero-based line numbers).
    Existing columns with these names are overwritten.

    Null text stays null and has no lines; text with too few lines is unchanged. Null IDs sort last,
    and ties on ID are broken by a hash of the text. Rows with the same ID and text are treated as
    one document.
    """
    if window < 1:
        raise ValueError("window must be positive")
    doc_key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    rows = docs.select(doc_key.alias("key"), F.struct("*").alias("row"))
    lines = docs.select(
        doc_key.alias("key"), _non_blank_lines(F.split("text", "\n")).alias("lines")
    )
    n_windows = F.greatest(F.size("lines") - window + 1, F.lit(0))
    shifted = [
        F.slice("lines.content", start + 1, n_windows) for start in range(window)
    ]
    windows = lines.select(
        "key", F.posexplode(F.arrays_zip(*shifted)).alias("position", "window")
    )
    # Finding first occurrences instead of duplicates avoids a skewed join on frequent windows.
    first_occurrences = (
        windows.groupBy(fingerprint("window"))
        .agg(F.min(F.struct("key", "position")).alias("first"))
        .groupBy("first.key")
        .agg(F.collect_list("first.position").alias("firsts"))
    )

    split_docs = rows.join(first_occurrences, "key", "left").select(
        "row",
        F.coalesce("firsts", F.array()).alias("firsts"),
        F.split("row.text", "\n").alias("all"),
    )
    line_numbers = F.array(_non_blank_lines(F.col("all"))["number"])
    removed_lines = F.transform(
        line_numbers,
        lambda numbers: _find_duplicate_lines(numbers, F.col("firsts"), window),
    )
    # explode evaluates its input once and prevents later filters from being pushed into it.
    flagged_docs = split_docs.select(
        "row", "all", F.explode(removed_lines).alias("removed")
    )
    retained_lines = F.array_except(_array_indices(F.col("all")), "removed")
    output_columns = {
        "text": F.array_join(
            F.transform(retained_lines, lambda index: F.col("all")[index]), "\n"
        ),
        "n_lines": F.coalesce(F.array_size("all"), F.lit(0)),
        "removed_lines": F.coalesce("removed", F.array()),
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return flagged_docs.select(row.alias("row")).select("row.*")


def _non_blank_lines(lines: Column) -> Column:
    """Return the line number and trimmed content of each non-blank line."""

    def to_line_struct(line: Column, index: Column) -> Column:
        content = F.btrim(line, F.lit(WHITE_SPACE.decode()))
        return F.struct(index.alias("number"), content.alias("content"))

    return F.filter(
        F.transform(lines, to_line_struct), lambda line: line["content"] != ""
    )


def _array_indices(values: Column) -> Column:
    return F.transform(values, lambda _, index: index)


def _find_duplicate_lines(
    line_numbers: Column, first_positions: Column, window: int
) -> Column:
    """Return the distinct line numbers covered by windows not starting at ``first_positions``."""
    starts = F.filter(
        _array_indices(line_numbers),
        lambda start: start + window <= F.size(line_numbers),
    )
    duplicate_starts = F.array_except(starts, first_positions)
    spans = F.transform(
        duplicate_starts,
        lambda start: F.sequence(line_numbers[start], line_numbers[start + window - 1]),
    )
    return F.array_distinct(F.flatten(spans))
