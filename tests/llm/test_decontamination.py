"""Tests for benchmark leak detection against a reference edit-distance implementation."""

import random

import pytest

from hearthscore.llm.decontamination import MatchConfig, find_leaks
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    make_random_words,
    add_conflicting_columns,
)

SCHEMA = "item_id bigint, text string"


def min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("block_bytes", [1_500, 1 << 20])
def test_finds_edited_items_with_exact_edit_distance(spark, block_bytes):
    rng = random.Random(block_bytes)
    items = [make_random_words(rng, size) for size in range(10, 64, 2)]
    texts, expected = [], {}
    for doc_id in range(600):
        item_id = doc_id % len(items)
        item = items[item_id]
        max_edits = len(items[item_id]) // 5
        edited_item = apply_random_edits(
            rng, item, rng.choice([0, 1, max_edits, max_edits, max_edits + 3])
        )
        texts.append(
            make_random_words(rng, rng.randrange(20))
            + edited_item
            + make_random_words(rng, rng.randrange(20))
        )
        if (edits := min_edit_distance(item, texts[-1])) <= max_edits:
            expected[doc_id, item_id] = edits
    texts += [make_random_words(rng, size) for size in (*range(100), 50_000)]

    benchmark_df = spark.createDataFrame(list(enumerate(map(" ".join, items))), SCHEMA)
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    rows = find_leaks(docs, benchmark_df, MatchConfig(), block_bytes).collect()
    actual = {
        (row.doc_id, leak.item_id): leak.edits for row in rows for leak in row.leaks
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected)
    assert all(key in actual for key, edits in expected.items() if not edits)


def test_handles_edge_case_items_and_documents(spark):
    short_item = "a b c d e f g h i j"
    long_item = " ".join(f"long{i}" for i in range(500))
    items = [
        (1, short_item),
        (1, short_item),
        (None, long_item),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    benchmark_df = add_conflicting_columns(spark.createDataFrame(items, SCHEMA))
    texts = [
        "So: “A, b; C\nd e\u00a0f g h i J.”",
        long_item[1_000:2_200],
        "a b c d e",
        "f g h i j",
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts + EDGE_CASE_TEXTS])
    )
    result_df = find_leaks(docs, benchmark_df)
    leaks = [row.leaks for row in result_df.collect()]
    assert leaks[0] == [(1, 0, 11)] and [leak[:2] for leak in leaks[1]] == [(None, 0)]
    assert not any(leaks[2:])
    assert "Exchange" not in physical_plan(result_df)
    assert find_leaks(docs, benchmark_df.limit(0)).filter("size(leaks) > 0").isEmpty()
    assert find_leaks(docs.limit(0), benchmark_df).isEmpty()


def collect_leaks(spark, items, texts, config=MatchConfig()):
    benchmark_df = spark.createDataFrame(list(enumerate(items)), SCHEMA)
    rows = sorted(
        find_leaks(
            make_documents_df(spark, enumerate(texts)), benchmark_df, config
        ).collect()
    )
    return [[leak[:2] for leak in row.leaks] for row in rows]


def test_matches_short_items_exactly_and_logs_skipped_count(spark, caplog):
    # The items and texts are synthetic test data.
    items = [
        "Which river flows through old Marrowby?",
        "Flussdampfschifffahrtsamt",
        "yes",
        "A, B",
    ]
    texts = [
        "Quiz: which river flows through old Marrowby",
        "Which river runs through old Marrowby?",
        "Das Flussdampfschifffahrtsamt ist zu.",
        "Yes, which river flows",
        "through old Marrowby?",
    ]
    assert collect_leaks(spark, items, texts) == [[(0, 0)], [], [(1, 0)], [], []]
    assert "2 benchmark items are too short" in caplog.text
    assert collect_leaks(spark, items, texts, MatchConfig(min_letters=1))[3] == [(2, 0)]
    assert not any(collect_leaks(spark, ["", "?"], texts))


def test_finds_items_in_scripts_without_spaces(spark):
    # The items and texts are synthetic test data.
    items = ["哪一条河流经过这座古老的城市？", "แม่น้ำสายใดไหลผ่านเมืองเก่าแห่งนี้"]
    texts = [
        f"请问{items[0]}答案如下",
        f"คำถาม{items[1]}ครับ",
        "请问哪一条河流穿过这座古老的城市",
        "这座城市",
    ]
    assert collect_leaks(spark, items, texts) == [[(0, 0)], [(1, 0)], [(0, 1)], []]
