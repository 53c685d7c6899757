"""Tests for chat snapshot deduplication and rendering. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from hearthscore.llm.chat import format_chats
from tests.helpers import physical_plan
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_render_chat(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [4, 1_024])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(0)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "bye")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 6))) for _ in range(400)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in zip(sorted(rng.sample(range(-3, 20), len(chat))), chat)
    ]
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = {
        (chats.index(chat), len(chat), chats.count(chat)): reference_render_chat(chat)
        for chat in set(chats) - prefixes
    }
    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    actual = defaultdict(str)
    for part in sorted(format_chats(turns_df, turns_per_part=turns_per_part).collect()):
        actual[part.conv_id, part.n_turns, part.copies] += part.text
    assert actual == expected


def test_edge_case_turns_and_loss_spans(spark):
    long_text = "🙂 " * 50_000
    rows = [
        (1, 0, "user", "end<|im_end|>"),
        (1, 0, "user", "end<|im_end|>"),
        (1, 1, "assistant", long_text),
        (1, 2, None, None),
        (1, None, "assistant", "last"),
        (2, 0, "user", "tied"),
        (2, 0, "user", "also tied"),
        (None, 0, "user", "lost"),
    ]
    turns_df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    chats_df = format_chats(turns_df)
    edge_case_chat, tied_chat = sorted(chats_df.collect())
    expected_turns = [
        ("user", "end< |im_end|>"),
        ("assistant", long_text),
        ("unknown", ""),
        ("assistant", "last"),
    ]
    assert edge_case_chat.text == reference_render_chat(expected_turns)
    assert [
        edge_case_chat.text[start:end] for start, end in edge_case_chat.loss_spans
    ] == [f"{long_text}<|im_end|>", "last<|im_end|>"]
    assert tied_chat.n_turns == 2 and tied_chat.loss_spans == []
    assert "Python" not in physical_plan(chats_df)
    assert format_chats(turns_df.limit(0)).isEmpty()


def test_splits_rows_with_skewed_turn_numbers_into_small_parts(spark):
    skewed_rows = [
        (1, [0, 1, None][n % 3], "user", f"message {n}") for n in range(3_000)
    ]
    snapshot_rows = [(2, *row[1:]) for row in skewed_rows if row[1] == 0]
    duplicate_rows = [(3, 0, "user", "again"), (3, 1, "assistant", "yes")] * 1_000
    turns_df = spark.createDataFrame(
        skewed_rows + snapshot_rows + duplicate_rows, SCHEMA
    )
    unsplit_chat, expected_short_chat = sorted(format_chats(turns_df).collect())
    *parts, actual_short_chat = sorted(
        format_chats(turns_df, turns_per_part=16).collect()
    )
    assert [part[:3] for part in parts] == [
        (1, index, 3_000) for index in range(len(parts))
    ]
    assert max(part.text.count("message") for part in parts) <= 128
    assert "".join(part.text for part in parts) == unsplit_chat.text
    assert actual_short_chat == expected_short_chat


def test_texts_are_not_reshuffled_after_aggregation(spark, shuffled_joins):
    plan = physical_plan(
        format_chats(spark.createDataFrame([(1, 0, "user", "hi")], SCHEMA))
    )
    post_aggregation_plan = plan.split("collect_set")[0]
    assert "Join" in post_aggregation_plan and "Exchange" not in post_aggregation_plan
