"""Tests for data skew: a heavily duplicated row is spread across shards without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from hearthscore.llm.jaccard_join import jaccard_components
from hearthscore.llm.language_model import score_documents
from hearthscore.llm.shards import Shards
from hearthscore.llm.substring_dedup import remove_repeated_passages
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_random_words, reference_tokenize

SHARD_BYTES = 100_000
REPEATED_TEXT = " ".join(f"piled{i}" for i in range(20))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    unique_rows = [
        (doc_id, " ".join(make_random_words(rng, 30, 10**9)))
        for doc_id in range(10, 300)
    ]
    return (
        [(2, REPEATED_TEXT)] * 2_500
        + [(None, None)] * 1_100
        + [(1, f"{REPEATED_TEXT} more"), *unique_rows]
    )


def test_shards_stay_within_size_limit(spark, rows):
    sharded_df = Shards.of_texts(make_documents_df(spark, rows), SHARD_BYTES).rows
    sizes_df = sharded_df.groupBy("shard").agg(F.sum(F.octet_length("text")))
    assert max(size for _, size in sizes_df.collect()) <= SHARD_BYTES
    assert collect_sorted_rows(
        sharded_df.select("doc_id", "text")
    ) == collect_sorted_rows(rows)


def test_duplicate_rows_share_component_with_near_duplicate(spark, rows):
    result_df = jaccard_components(
        make_documents_df(spark, rows), shard_bytes=SHARD_BYTES
    )
    expected = [(doc_id, 1 if doc_id == 2 else doc_id) for doc_id, _ in rows]
    assert collect_sorted_rows(
        result_df.select("doc_id", "component_id")
    ) == collect_sorted_rows(expected)


def test_removes_repeated_passage_from_every_duplicate_row(spark, rows):
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), 10, SHARD_BYTES
    )
    expected = [(doc_id, 20 if doc_id in (1, 2) else 0) for doc_id, _ in rows]
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "n_removed")
    ) == collect_sorted_rows(expected)


def test_language_model_trains_on_every_duplicate_row(spark, rows):
    scores_df = score_documents(
        make_documents_df(spark, rows), F.lit(False), shard_bytes=SHARD_BYTES
    )
    n_tokens = sum(len(reference_tokenize(text)) + 1 for _, text in rows)
    assert collect_sorted_rows(scores_df.select("train_tokens")) == [(n_tokens,)] * len(
        rows
    )
