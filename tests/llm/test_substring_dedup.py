"""Tests for substring deduplication against brute-force sliding-window counts."""

import random
from collections import Counter

import pytest

from hearthscore.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.helpers import measured, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_words,
    add_conflicting_columns,
    reference_tokenize,
)


def reference_substring_dedup(rows, width):
    tokenized_docs = [reference_tokenize(text) for _, text in rows]
    windows = [
        list(zip(*(words[shift:] for shift in range(width))))
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed = {
            start + offset
            for start, w in enumerate(doc_windows)
            if counts[w] > 1
            for offset in range(width)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), deduplicated_text


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [1, 6, 35, 50])
def test_passages_near_min_length_match_reference_at_every_offset(spark, width):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * width,
        "lo " * (width + 1),
        " ".join(make_random_words(rng, 30_000)),
    ]
    for offset in range(150):
        passage = make_random_words(rng, width + offset % 3 - 1)
        for prefix_length in (offset // 3, rng.randrange(40)):
            texts.append(
                " ".join(
                    make_random_words(rng, prefix_length)
                    + passage
                    + make_random_words(rng, rng.randrange(3))
                )
            )
    duplicate_text = "\n".join(make_random_words(rng, 2 * width))
    rows = [
        *enumerate(texts),
        (None, texts[-1]),
        (3, "another text"),
        (-1, duplicate_text),
        (-1, duplicate_text),
    ]
    deduplicated_df = remove_repeated_passages(
        add_conflicting_columns(make_documents_df(spark, rows)), width, 20_000
    )
    assert collect_sorted_rows(deduplicated_df.drop("removed")) == collect_sorted_rows(
        reference_substring_dedup(rows, width)
    )


def test_reports_removed_word_spans(spark):
    docs = make_documents_df(spark, [(1, "x a b c y a b c"), (2, "A B C")])
    spans = dict(
        remove_repeated_passages(docs, 3).select("doc_id", "removed").collect()
    )
    assert spans == {1: [(1, 4), (5, 8)], 2: []}
    assert remove_repeated_passages(docs.limit(0)).isEmpty()


def test_shuffles_texts_once_without_exploding_windows(spark):
    docs = spark.range(5_000).selectExpr(
        "id doc_id", "repeat(concat(id % 3, ' a '), 40) text"
    )
    with measured(spark) as metrics:
        assert remove_repeated_passages(docs).filter("n_removed < 80").count() == 0
    assert 5_000 < metrics.shuffled < 5_100
