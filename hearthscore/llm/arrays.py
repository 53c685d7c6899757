"""NumPy helpers for ragged arrays, stored as a flat array plus offsets.

List ``i`` spans the half-open range from ``offsets[i]`` to ``offsets[i + 1]``.
"""

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64)
    hashes += _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges of length ``sizes[i]`` starting at ``starts[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Both inputs must be sorted in ascending order."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def expand_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct integers in the spans. Both inputs must be sorted in ascending order."""
    starts, ends = merge_spans(starts, ends)
    return concat_ranges(starts, ends - starts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Sorting is faster than ``np.unique``'s hash table here."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack integer pairs encoded as ``first << 32 | second``."""
    return pairs >> 32, pairs & 0xFFFFFFFF


def stable_sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative integers and return them with their original indices."""
    # Sorting the high bits and index packed into one integer is several times faster than argsort.
    index_bits = len(values).bit_length()
    dropped_bits = max(0, int(values.max(initial=0)).bit_length() + index_bits - 64)
    packed = values.astype(np.uint64)
    order = np.arange(len(values))
    if dropped_bits:
        packed >>= dropped_bits
    packed <<= index_bits
    packed |= order.view(np.uint64)
    packed.sort()
    np.bitwise_and(packed.view(np.int64), (1 << index_bits) - 1, out=order)
    if not dropped_bits:
        return np.right_shift(packed, index_bits, out=packed), order
    values = values.take(order)
    if (values[1:] < values[:-1]).any():
        fallback_order = np.argsort(values, kind="stable")
        return values[fallback_order], order[fallback_order]
    return values, order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each unique value, in value order, and each element's code.

    The values must be non-negative integers.
    """
    values, order = stable_sort_with_indices(values)
    run_starts = find_run_offsets(values)[:-1]
    ranks = np.zeros(len(values), np.int64)
    codes = np.empty(len(values), np.int64)
    ranks[run_starts[1:]] = 1
    codes[order] = np.cumsum(ranks, out=ranks)
    return order.take(run_starts), codes


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the values by group ID, preserving their dtype."""
    sums = np.zeros(num_groups, values.dtype)
    np.add.at(sums, group_ids, values)
    return sums
