"""Restore raw files that were archived as two tables: one of headers and one of lines."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.text import BLANK_PATTERN
from hearthscore.operators.joins import skew_join
from hearthscore.runtime import get_shuffle_partitions, create_summary_df

MIN_LINES_PER_PART = 20_000
MAX_LINES_PER_PART = 5_000_000

_PARTITION_COLUMNS = ("survey_year", "module_name", "file_id")


def restore_files(
    catalog: DataFrame,
    lines: DataFrame,
    output_dir: str,
    lines_per_part: int | None = None,
) -> None:
    """Restore the raw files listed in ``catalog`` to a new directory.

    ``catalog`` has ``file_id``, ``survey_year``, ``module_name`` and ``header_line``; ``lines`` has
    ``line_id``, ``file_id`` and ``line_text``. Large files are split into part files, each written
    by its own task. Each part starts with the header, followed by its lines in ``line_id`` order.
    """
    line_counts = lines.groupBy("file_id").count()
    catalog_with_counts = catalog.join(line_counts, "file_id", "left").fillna(
        0, "count"
    )
    files = catalog_with_counts.select(
        *_PARTITION_COLUMNS, "header_line", "count"
    ).collect()
    if lines_per_part is None:
        avg_lines_per_task = sum(
            file["count"] for file in files
        ) // get_shuffle_partitions(lines.sparkSession)
        lines_per_part = min(
            max(avg_lines_per_task, MIN_LINES_PER_PART), MAX_LINES_PER_PART
        )
    part_counts = [1 + file["count"] // lines_per_part for file in files]
    part_offsets = accumulate(part_counts, initial=0)
    layout = create_summary_df(
        catalog.sparkSession,
        [
            (*file[:-1], *part_range)
            for file, *part_range in zip(files, part_offsets, part_counts)
        ],
        "survey_year int, module_name string, file_id bigint, header_line string,"
        " first_part int, parts int",
    )
    headers = layout.selectExpr(
        *_PARTITION_COLUMNS,
        "explode(sequence(first_part, first_part + parts - 1)) AS part",
        "bigint(NULL) AS line_id",
        # Write a blank header as "", or readers would skip it and use the first data line instead.
        f"""if(header_line RLIKE r'{BLANK_PATTERN}', '""', header_line) AS line_text""",
    )
    data_lines = skew_join(lines, layout.drop("header_line"), ["file_id"]).selectExpr(
        *_PARTITION_COLUMNS,
        "first_part + pmod(hash(line_id), parts) AS part",
        "line_id",
        "line_text",
    )
    (
        headers.unionByName(data_lines)
        .repartitionById(max(1, sum(part_counts)), F.col("part"))
        .sortWithinPartitions(*_PARTITION_COLUMNS, F.asc_nulls_first("line_id"))
        .select(*_PARTITION_COLUMNS, "line_text")
        .write.partitionBy(*_PARTITION_COLUMNS)
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )
