"""Tests for line deduplication against a sequential reference implementation."""

import random

import pytest

from hearthscore.llm.line_dedup import remove_repeated_lines
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
)


def reference_line_dedup(rows, window):
    seen = set()
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        non_blank_indices, removed = [
            n for n, line in enumerate(lines) if line.strip()
        ], set()
        for window_indices in zip(
            *(non_blank_indices[shift:] for shift in range(window))
        ):
            key = tuple(lines[n].strip() for n in window_indices)
            if key in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(key)
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield doc_id, None if text is None else deduplicated_text, len(lines), sorted(
            removed
        )


@pytest.mark.parametrize("window", [1, 3])
def test_removes_duplicate_windows_after_first_occurrence(spark, window):
    rng = random.Random(window)
    choices = ["", " ", "a", " a\r", "b", "c", "d", "e", "f", "g", "ab"]
    texts = ["\n".join(rng.choices(choices, k=rng.randrange(12))) for _ in range(150)]
    long_text = "\n".join(f"line {i % 15_000}" for i in range(20_000))
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, long_text]))
    deduplicated_df = remove_repeated_lines(
        make_documents_df(spark, rows[::-1]), window
    )
    assert collect_sorted_rows(deduplicated_df) == list(
        reference_line_dedup(rows, window)
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    docs = add_conflicting_columns(
        make_documents_df(spark, [(None, "a\nb\nc\nd"), (9, "a\nb\nc"), (9, "a\nb\nc")])
    )
    deduplicated_df = remove_repeated_lines(docs)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "removed_lines",
    ]
    expected = [(None, "d", "extra"), (9, "a\nb\nc", "extra"), (9, "a\nb\nc", "extra")]
    assert (
        collect_sorted_rows(deduplicated_df.select("doc_id", "text", "key")) == expected
    )
    assert remove_repeated_lines(docs.limit(0)).isEmpty()
