"""Tests for word hashing, shard exchange, global ranks, lookup joins and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthscore.llm.arrays import factorize
from hearthscore.llm.components import connected_components, merge_roots
from hearthscore.llm.frames import salted_lookup_join, with_global_rank
from hearthscore.llm.shards import Records, Shards, totals
from hearthscore.llm.words import iter_slices, split_words
from tests.helpers import max_partition_fraction, collect_sorted_rows
from tests.llm.corpus import reference_connected_components, reference_tokenize


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab\x00é \n\t\u00a0", max_size=40), min_size=1, max_size=8
    )
)
def test_word_hashes_match_only_for_equal_words(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in reference_tokenize(text)]
    assert words.spell(np.arange(len(expected))).to_pylist() == expected
    assert list(words.counts) == [len(reference_tokenize(text)) for text in texts]
    assert (
        len(set(words.hashes))
        == len(set(expected))
        == len(set(zip(expected, words.hashes)))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_factorize_matches_numpy_unique(values):
    values = np.array(values, np.uint64)
    expected = np.unique(values, return_index=True, return_inverse=True)[1:]
    np.testing.assert_equal(factorize(values), expected)


def test_window_hashes_depend_on_words_not_position():
    hashes = split_words(pa.array(["a b c a b c b a"])).window_hashes(np.arange(7), 2)
    assert hashes[0] == hashes[3] and hashes[1] == hashes[4] and len(set(hashes)) == 5


def test_iter_slices_preserves_all_texts_in_order():
    texts = ["a" * size if size else None for size in (3, 0, 50, 1, 1, 9, 0)]
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), 8)]
    assert len(chunks) > 1 and sum(chunks, []) == texts


def test_reply_returns_key_total_for_each_record(spark):
    rng = random.Random(0)
    keys = [rng.choice([0, -1, 2**63 - 1, rng.randrange(300)]) for _ in range(6_000)]
    df = spark.createDataFrame(list(enumerate(keys)), "id bigint, key bigint")

    def build_records(table):
        local_keys = table["key"].to_numpy().view(np.uint64)
        return Records(local_keys, local_keys, [table["id"].to_numpy() ** 3])

    def attach_totals(table, replies):
        return {
            "id": table["id"],
            "total": replies.answers(build_records(table).routes)[0],
        }

    shards = Shards.by(df, F.expr("id DIV 100"), 23)
    result_df = shards.apply(
        attach_totals,
        "id bigint, total bigint",
        shards.send(build_records).reply(totals),
    )
    expected = Counter()
    for row_id, key in enumerate(keys):
        expected[key] += row_id**3
    assert collect_sorted_rows(result_df) == [
        (row_id, expected[key]) for row_id, key in enumerate(keys)
    ]


def test_sent_records_can_be_aggregated_in_spark_sql(spark):
    def build_records(table):
        keys, counts = np.unique(table["id"].to_numpy() % 7, return_counts=True)
        return Records(keys, keys, [counts, counts * keys])

    sent_df = Shards.by(spark.range(700), F.col("id"), 5).send(build_records).rows
    exploded_df = sent_df.selectExpr(
        "inline(arrays_zip(keys, values[0], values[1])) AS (key, count, mass)"
    )
    totals_df = exploded_df.groupBy("key").sum("count", "mass")
    assert collect_sorted_rows(totals_df) == [(key, 100, 100 * key) for key in range(7)]


def test_send_several_keeps_record_sets_separate(spark):
    def build_record_sets(table):
        ids = table["id"].to_numpy()
        return [Records(ids % 3, ids, [ids]), Records(ids % 3, ids, [-2 * ids])]

    def sum_values(local, *inboxes):
        return {
            name: [inbox.values[0].sum()]
            for name, inbox in zip("abc", (local, *inboxes))
        }

    first, second = (
        Shards.by(spark.range(6), F.col("id"), 4)
        .send_several(build_record_sets, 2)
        .parts
    )
    result_df = first.apply(sum_values, "a bigint, b bigint, c bigint", first, second)
    assert collect_sorted_rows(result_df) == [(3, 3, -6), (5, 5, -10), (7, 7, -14)]


def test_salted_lookup_join_distributes_hot_key(spark, shuffled_joins):
    skewed_df = spark.range(20_000).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id % 500)")
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup_join(skewed_df, lookup_df, "key", spread="id", how="left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_global_rank_is_consecutive_across_partitions(spark, shuffled_joins):
    ranked_df = with_global_rank(spark.range(5_000), [F.desc("id")])
    assert collect_sorted_rows(ranked_df) == [
        (row_id, 4_999 - row_id) for row_id in range(5_000)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 300)), (7, 7)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    expected = reference_connected_components(range(1_000), edges)
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 5)], "a long, b long")
    )
    assert collect_sorted_rows(components_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]

    roots = np.arange(1_000)
    merge_roots(roots, *np.array(edges).T)
    assert list(roots) == list(expected.values())
