"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hearthscore.llm.count_tree import CountTree, is_similar
from hearthscore.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tests.helpers import measured, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    make_random_words,
    add_conflicting_columns,
)


def brute_force_jaccard_pairs(rows, width, percent):
    shingle_sets = {}
    for doc_id, text in rows:
        words = corpus.reference_tokenize(text, lower=True)
        shingle_sets[doc_id] = set(
            zip(*(words[shift:] for shift in range(min(width, len(words)))))
        )
    return shingle_sets, {
        (left_id, right_id): overlap / (len(a) + len(b) - overlap)
        for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    }


def make_near_duplicate_rows(seed):
    """Generate edge cases, a near-duplicate cluster, shared prefixes, chained edits and truncations."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "words two",
        "É",
        "é",
    ]
    original, shared_prefix, edited = (
        make_random_words(rng, 120),
        make_random_words(rng, 60),
        make_random_words(rng, 90),
    )
    texts += [
        " ".join(apply_random_edits(rng, original, rng.randrange(6)))
        for _ in range(150)
    ]
    texts += [
        " ".join(shared_prefix + make_random_words(rng, rng.randrange(40)))
        for _ in range(80)
    ]
    texts += [" ".join(edited := apply_random_edits(rng, edited, 1)) for _ in range(40)]
    for size in (*range(5, 60), 20_000):
        words = make_random_words(rng, size)
        texts += [" ".join(words), " ".join(words[: -rng.randint(1, 1 + size // 4)])]
    return list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, tile", [(4, 85, 1_500), (5, 80, 250_000), (1, 50, 600)]
)
def test_components_match_brute_force(spark, width, percent, tile):
    rows = make_near_duplicate_rows(width)
    shingle_sets, similarities = brute_force_jaccard_pairs(rows, width, percent)
    component_ids = corpus.reference_connected_components(shingle_sets, similarities)
    result_df = jaccard_components(
        make_documents_df(spark, rows), width, percent / 100, 50_000, tile
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_rows(0)
    shingle_sets, similarities = brute_force_jaccard_pairs(rows, 3, 75)
    group_ids = corpus.reference_connected_components(
        shingle_sets, [pair for pair in similarities if similarities[pair] == 1]
    )
    members_df, pairs_df = jaccard_pairs(
        make_documents_df(spark, rows), 3, 0.75, 50_000, 3_000
    )
    assert dict(members_df.collect()) == {
        doc_id: group_ids[doc_id] for doc_id in shingle_sets if shingle_sets[doc_id]
    }
    representatives = set(group_ids.values())
    assert collect_sorted_rows(pairs_df) == [
        (*pair, similarities[pair])
        for pair in similarities
        if representatives.issuperset(pair)
    ]


def test_near_duplicate_cluster_has_linear_cost(spark):
    original = [f"w{i}" for i in range(120)]
    # Each copy omits two words. Every gap occurs many times, so no text has a unique shingle.
    gaps = [(), *combinations(range(0, 120, 2), 2)]
    texts = [
        " ".join(word for i, word in enumerate(original) if i not in gap)
        for gap in gaps
    ]
    with measured(spark) as metrics:
        result_df = jaccard_components(
            make_documents_df(spark, enumerate(texts)), tile_shingles=1_200
        )
        assert {row.component_id for row in result_df.collect()} == {0}
    assert metrics.written < 20 * len(texts)


def test_count_tree_returns_candidates_satisfying_overlap_bound():
    counts = (
        np.random.default_rng(0).poisson(np.arange(1, 601)[:, None] / 40, (600, 12)) + 1
    )
    tree = CountTree(counts)
    sizes = counts.sum(axis=1)
    candidate_mask = np.arange(600) % 7 > 0
    for point in range(0, 600, 13):
        overlap_bounds = np.minimum(counts, counts[point]).sum(axis=1)
        expected_mask = (
            is_similar(overlap_bounds, sizes, sizes[point], Fraction(3, 4))
            & candidate_mask
        )
        assert sorted(tree.search(point, Fraction(3, 4), candidate_mask)) == list(
            np.flatnonzero(expected_mask)
        )


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    rows = [(2, "a b c d e")] * 2 + [
        (3, "a b c d"),
        (4, "a b"),
        (None, "a b"),
        (5, None),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs, shingle_words=1, threshold=0.8)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (2,),
        (4,),
        (5,),
    ]
    assert jaccard_components(docs.limit(0)).isEmpty()
