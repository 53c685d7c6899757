"""An R-tree over count vectors for finding candidates in set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima, and a bounding box's upper
corner bounds that sum for all points in the box (Zhang et al., 2017).
"""

from fractions import Fraction

import numpy as np

TREE_FANOUT = 16


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Check Jaccard similarity with integer arithmetic, so that ties at the threshold pass."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class CountTree:
    """A bulk-loaded R-tree whose first coordinate is the set size."""

    def __init__(self, counts: np.ndarray):
        self._points = np.column_stack([counts.sum(axis=1), counts]).astype(np.int32)
        self._order = self._arrange(np.arange(len(counts)))
        upper_bounds = self._points[self._order]
        # Set size is the only coordinate of a box's lower corner that is useful for pruning.
        self._levels = [(upper_bounds[:, 0], upper_bounds)]
        while len(upper_bounds) > TREE_FANOUT:
            starts = np.arange(0, len(upper_bounds), TREE_FANOUT)
            upper_bounds = np.maximum.reduceat(upper_bounds, starts)
            self._levels.insert(
                0, (np.minimum.reduceat(self._levels[0][0], starts), upper_bounds)
            )

    def search(
        self, query_index: int, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return indices in ``mask`` whose Jaccard bound with the query meets the threshold."""
        size = int(self._points[query_index, 0])
        counts = self._points[query_index, 1:]
        nodes = np.zeros(1, np.int64)
        for depth, (min_sizes, upper_bounds) in enumerate(self._levels, 1):
            nodes = (TREE_FANOUT * nodes[:, None] + np.arange(TREE_FANOUT)).ravel()
            nodes = nodes[nodes < len(upper_bounds)]
            if depth == len(self._levels):
                nodes = nodes[mask[self._order[nodes]]]
            corners = upper_bounds[nodes]
            max_overlap = np.minimum(
                np.minimum(corners[:, 1:], counts).sum(axis=1), corners[:, 0]
            )
            other_size = np.maximum(min_sizes[nodes], max_overlap)
            nodes = nodes[is_similar(max_overlap, size, other_size, threshold)]
        return self._order[nodes]

    def _arrange(self, indices: np.ndarray) -> np.ndarray:
        """Order point indices by recursively partitioning along each node's widest dimension."""
        if len(indices) <= TREE_FANOUT:
            return indices
        split_axis = np.ptp(self._points[indices], axis=0).argmax()
        indices = indices[np.argsort(self._points[indices, split_axis], kind="stable")]
        subtree_size = TREE_FANOUT
        while subtree_size * TREE_FANOUT < len(indices):
            subtree_size *= TREE_FANOUT
        children = np.split(indices, range(subtree_size, len(indices), subtree_size))
        return np.concatenate([self._arrange(child) for child in children])
