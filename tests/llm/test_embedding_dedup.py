"""Tests for embedding deduplication against the full cosine similarity matrix."""

import numpy as np
import pytest

from hearthscore.llm import embedding_dedup
from hearthscore.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    passes_for_recall,
    max_hamming_distance,
)
from hearthscore.runtime import stage
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import reference_connected_components, add_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.mark.parametrize("window, tile", [(8, 16), (256, 2_048)])
def test_near_duplicates_match_brute_force(spark, window, tile):
    rng = np.random.default_rng(window)
    base_vectors = rng.normal(size=(600, 32))
    noisy_copies = base_vectors[:200] + rng.normal(size=(200, 32)) * rng.uniform(
        0.2, 0.5, (200, 1)
    )
    cluster = base_vectors[0] + rng.normal(size=(150, 32)) * rng.uniform(
        0, 0.35, (150, 1)
    )
    vectors = np.vstack(
        [base_vectors, noisy_copies, cluster, base_vectors[:20], 3 * base_vectors[:20]]
    ).astype(np.float32)
    labels = rng.random(len(vectors)) < 0.2
    ids = rng.permutation(len(vectors))

    unit_vectors = (
        vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    component_ids = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    expected = [
        (i, n - 1, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    ]
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.astype(int).tolist()))
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    result_df = find_near_duplicate_vectors(vectors_df, 0.93, window, tile_vectors=tile)
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("crowds, window, tile", [(1, 2, 300), (40, 1, 16)])
def test_finds_isolated_pairs_in_dense_clusters(spark, crowds, window, tile):
    def normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    rng = np.random.default_rng(crowds)
    centroids = normalize(rng.normal(size=(crowds, 128)))[np.arange(1_600) % crowds]
    base_vectors = normalize(
        0.88**0.5 * centroids + 0.12**0.5 * normalize(rng.normal(size=centroids.shape))
    )
    anchors = base_vectors[:300]
    orthogonal = rng.normal(size=(300, 128))
    orthogonal = normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [base_vectors, 0.931 * anchors + (1 - 0.931**2) ** 0.5 * orthogonal]
    )
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1

    vectors_df = spark.createDataFrame(
        [(n, v, 0) for n, v in enumerate(vectors.tolist())], SCHEMA
    )
    rows = collect_sorted_rows(
        find_near_duplicate_vectors(vectors_df, 0.93, window, tile_vectors=tile)
    )
    actual = np.array([n_links for _, n_links, *_ in rows])
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()


def test_invalid_rows_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    unmatched = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (None, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [2.0, 2.1], 1),
        (31, [2.0, 2.1], 1),
    ]
    vectors_df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    matched = [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert collect_sorted_rows(find_near_duplicate_vectors(vectors_df)) == [
        (None, 0, None, True),
        *unmatched,
        *matched,
    ]
    assert find_near_duplicate_vectors(vectors_df.limit(0)).isEmpty()


def test_pass_count_grows_with_table_size():
    small_table_passes, large_table_passes = (
        passes_for_recall(size, 0.93, 256, 0.99) for size in (10**4, 10**9)
    )
    assert small_table_passes < large_table_passes < 200


@pytest.mark.parametrize("threshold", [0.5, 0.93, 0.999])
def test_hamming_cutoff_bounds_false_negative_rate_at_threshold(threshold):
    hyperplanes = np.random.default_rng(0).normal(size=(20_000, 256, 2))
    left = hyperplanes @ [1, 0]
    right = hyperplanes @ [threshold, np.sqrt(1 - threshold**2)]
    distances = ((left > 0) != (right > 0)).sum(axis=1)
    cutoff = max_hamming_distance(threshold, 0.01)
    assert (distances > cutoff).mean() < 0.012 < (distances > cutoff - 3).mean()


def test_vectors_without_a_close_neighbour_are_not_fetched(spark, monkeypatch):
    staged_dfs = {}

    def stage_spy(df, purpose):
        staged_dfs[purpose] = stage(df, purpose)
        return staged_dfs[purpose]

    monkeypatch.setattr(embedding_dedup, "stage", stage_spy)
    base_vectors = np.random.default_rng(0).normal(size=(1_000, 64))
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            [*base_vectors.tolist(), (base_vectors[0] + 0.1).tolist()]
        )
    ]
    result_df = find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_rows(result_df.filter("n_links > 0")) == [
        (0, 1, 0, True),
        (1_000, 1, 0, False),
    ]
    assert staged_dfs["close"].select("point").distinct().count() == 2
