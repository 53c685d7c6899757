"""Prefix-filter blocking: assigning documents to *cells* so that every similar pair shares one.

When shingles are sorted by ascending document frequency, similar sets have overlapping prefixes.
Each prefix shingle maps to the cell of its *leader*, the set with the lowest rarity score among
those that have it. Near-duplicates usually share a leader, so each document is assigned to few
cells, and most are assigned to none.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthscore.llm.arrays import (
    sizes_to_offsets,
    distinct,
    factorize,
    unpack_pairs,
    mix64,
    sum_by_group,
)
from hearthscore.llm.count_tree import is_similar
from hearthscore.llm.shards import Inbox, Records, Shards, totals
from hearthscore.llm.shingle_sets import ShingleSets

_NO_CELL = 0
_PROFILES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest struct<high: bigint, low: bigint>,"
    " own_cell bigint, cells array<bigint>, text string"
)


def assign_cells(
    docs: DataFrame, width: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return each document's ``n_shingles``, shingle set ``digest`` and assigned ``cells``.

    ``own_cell`` is the cell ID used if the document is elected leader. ``text`` is retained only
    for documents with at least one cell, and only once for heavily duplicated rows.
    """
    texts = Shards.of_texts(docs.select("doc_id", "text"), shard_bytes)
    frequencies = texts.send(partial(_count_shingles, width)).reply(totals)
    candidates = texts.send(partial(_propose_leaders, width, threshold), frequencies)
    leaders = candidates.reply(_elect_leaders)
    return texts.apply(
        partial(_build_profiles, width, threshold),
        _PROFILES_SCHEMA,
        frequencies,
        leaders,
    )


class _Prefixes:
    """Each set's prefix (its rarest shingles), excluding shingles unique to one document."""

    def __init__(
        self, docs: pa.Table, width: int, threshold: Fraction, frequencies: Inbox
    ):
        self.sets = sets = ShingleSets(docs["text"], width)
        (counts,) = frequencies.answers(Records.abridged(sets.shingles).routes)
        counts = counts[sets.numbers]
        n_singletons = np.bincount(sets.owners[counts == 1], minlength=len(sets.sizes))
        # Prefer sets with more frequent shingles as leaders, which favors originals over copies.
        rarity = sum_by_group(
            sets.owners, 1 / counts, len(sets.sizes)
        ) / sets.sizes.clip(min=1)
        quantized_rarity = (127 + 4 * np.log2(rarity.clip(min=2.0**-31))).astype(
            np.int64
        )
        self.own_cells = (
            quantized_rarity << 56 | sets.digests(sets.shingles) & 2**56 - 1
        )

        min_overlap = -(-sets.sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = sets.sizes - min_overlap + 1
        entries = sets.entries(np.flatnonzero(n_singletons < prefix_lengths))
        doc_indices = sets.owners[entries]
        positions = entries - sets.bounds[doc_indices]
        entries = entries[np.lexsort((counts[entries], doc_indices))]
        in_shared_prefix = (positions >= n_singletons[doc_indices]) & (
            positions < prefix_lengths[doc_indices]
        )
        self.owners = doc_indices[in_shared_prefix]
        self.positions = positions[in_shared_prefix]
        hashes = sets.shingles[sets.numbers[entries[in_shared_prefix]]]
        first_indices, self.numbers = factorize(hashes)
        candidates = (
            self.own_cells[self.owners],
            sets.sizes[self.owners],
            np.zeros_like(self.owners),
        )
        self.records = Records.abridged(
            hashes[first_indices],
            *_aggregate_leader_candidates(self.numbers, *candidates)
        )


def _aggregate_leader_candidates(
    shingles: np.ndarray,
    cells: np.ndarray,
    sizes: np.ndarray,
    in_multiple_sets: np.ndarray,
) -> list[np.ndarray]:
    """Return each shingle's leader cell, minimum set size, and whether distinct sets share it."""
    minima = np.full((2, shingles.max(initial=-1) + 1), np.iinfo(np.int64).max)
    np.minimum.at(minima[0], shingles, cells)
    np.minimum.at(minima[1], shingles, sizes)
    other_set_counts = sum_by_group(
        shingles, in_multiple_sets + (cells != minima[0, shingles]), minima.shape[1]
    )
    return [*minima, other_set_counts > 0]


def _count_shingles(width: int, docs: pa.Table) -> Records:
    sets = ShingleSets(docs["text"], width)
    return Records.abridged(sets.shingles, np.bincount(sets.numbers))


def _propose_leaders(
    width: int, threshold: Fraction, docs: pa.Table, frequencies: Inbox
) -> Records:
    return _Prefixes(docs, width, threshold, frequencies).records


def _elect_leaders(received: Inbox) -> list[np.ndarray]:
    _, shingles = factorize(received.keys)
    cells, sizes, in_multiple_sets = _aggregate_leader_candidates(
        shingles, *received.values
    )
    return [np.where(in_multiple_sets, cells, _NO_CELL)[shingles], sizes[shingles]]


def _build_profiles(
    width: int, threshold: Fraction, docs: pa.Table, frequencies: Inbox, leaders: Inbox
) -> dict:
    prefixes = _Prefixes(docs, width, threshold, frequencies)
    sets, doc_indices = prefixes.sets, prefixes.owners
    cells, min_sizes = (
        column[prefixes.numbers]
        for column in leaders.answers(prefixes.records.routes, 2)
    )
    # Positional filter: if this is a pair's first common shingle, only the rest can overlap.
    sizes = sets.sizes[doc_indices]
    can_match = is_similar(sizes - prefixes.positions, sizes, min_sizes, threshold)
    is_assigned = (cells != _NO_CELL) & (
        can_match | (cells == prefixes.own_cells[doc_indices])
    )
    cell_ids, cell_codes = np.unique(cells[is_assigned], return_inverse=True)
    doc_indices, cell_codes = unpack_pairs(
        distinct(doc_indices[is_assigned] << 32 | cell_codes)
    )
    cell_counts = np.bincount(doc_indices, minlength=len(sets.sizes))
    digests = [sets.digests(sets.shingles), sets.digests(mix64(sets.shingles))]
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": sets.sizes,
        "digest": pa.StructArray.from_arrays(digests, ["high", "low"]),
        "own_cell": prefixes.own_cells,
        "cells": pa.ListArray.from_arrays(
            sizes_to_offsets(cell_counts), cell_ids[cell_codes]
        ),
        "text": pc.if_else(
            (cell_counts > 0) & (docs["copy"].to_numpy() == 0), docs["text"], None
        ),
    }
