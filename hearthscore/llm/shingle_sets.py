"""Word shingle sets and Jaccard similarity search within a single task."""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow.compute as pc

from hearthscore.llm.arrays import (
    sizes_to_offsets,
    distinct,
    factorize,
    unpack_pairs,
    offsets_to_parent_indices,
    concat_ranges,
    sum_by_group,
)
from hearthscore.llm.count_tree import CountTree, is_similar
from hearthscore.llm.words import TextArray, split_words

TOKEN_GROUPS = 256


class ShingleSets:
    """Shingle sets for a batch of texts, as sorted indices into the distinct ``shingles``."""

    def __init__(self, texts: TextArray, width: int):
        words = split_words(pc.ascii_lower(texts))
        widths = words.counts.clip(1, width)
        window_counts = words.counts - widths + 1
        hashes = words.window_hashes(
            concat_ranges(words.bounds[:-1], window_counts),
            np.repeat(widths, window_counts),
        )
        del words
        first_indices, shingle_ids = factorize(hashes)
        packed_pairs = distinct(
            offsets_to_parent_indices(sizes_to_offsets(window_counts)) << 32
            | shingle_ids
        )
        self.shingles, (self.owners, self.numbers) = hashes[
            first_indices
        ], unpack_pairs(packed_pairs)
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.bounds = sizes_to_offsets(self.sizes)

    def entries(self, set_ids: np.ndarray) -> np.ndarray:
        """Return the indices into ``numbers`` for the given sets."""
        return concat_ranges(self.bounds[set_ids], self.sizes[set_ids])

    def digests(self, hashes: np.ndarray) -> np.ndarray:
        """Compute each set's digest by summing its per-shingle ``hashes``."""
        return sum_by_group(self.owners, hashes[self.numbers], len(self.sizes)).view(
            np.int64
        )

    def overlaps(self, query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the intersection size of the query set with each candidate set."""
        query_shingles = self.numbers[self.bounds[query_id] : self.bounds[query_id + 1]]
        candidate_shingles = self.numbers[self.entries(candidate_ids)]
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        return np.add.reduceat(
            is_shared, sizes_to_offsets(self.sizes[candidate_ids])[:-1], dtype=np.int64
        )

    def similar_pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set's id, the similar sets with higher ids, and their Jaccard similarities."""
        candidate_mask = np.ones(len(self.sizes), bool)
        for query_id in range(len(candidate_mask)):
            candidate_mask[query_id] = False
            yield query_id, *self._search(query_id, threshold, candidate_mask)

    def similar_groups(self, threshold: Fraction) -> np.ndarray:
        """Label the connected components of the similarity graph, searching only unvisited sets."""
        labels = np.arange(len(self.sizes))
        unvisited = np.ones(len(self.sizes), bool)
        for root in range(len(labels)):
            frontier = [root] if unvisited[root] else []
            unvisited[root] = False
            while frontier:
                neighbors, _ = self._search(frontier.pop(), threshold, unvisited)
                labels[neighbors], unvisited[neighbors] = root, False
                frontier.extend(neighbors)
        return labels

    def _search(
        self, query_id: int, threshold: Fraction, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_ids = self._tree.search(query_id, threshold, candidate_mask)
        if not len(candidate_ids):
            return candidate_ids, np.zeros(0)
        overlaps = self.overlaps(query_id, candidate_ids)
        query_size = self.sizes[query_id]
        candidate_sizes = self.sizes[candidate_ids]
        is_match = is_similar(overlaps, query_size, candidate_sizes, threshold)
        return (
            candidate_ids[is_match],
            (overlaps / (query_size + candidate_sizes - overlaps))[is_match],
        )

    @cached_property
    def _tree(self) -> CountTree:
        group_ids = (self.shingles % TOKEN_GROUPS).astype(np.int64)[self.numbers]
        n_bins = len(self.sizes) * TOKEN_GROUPS
        counts = np.bincount(self.owners * TOKEN_GROUPS + group_ids, minlength=n_bins)
        return CountTree(counts.reshape(-1, TOKEN_GROUPS))
