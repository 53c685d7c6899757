"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues whose differences give every residue.
For any two occurrences of a passage, some offset below ``period`` puts both on a cover position.
It is therefore enough to count the short *anchors* at those positions, a fraction of all windows.
Each duplicate anchor is then extended in both directions to all full windows that contain it. These
are matched by counting their hashes, so even a million duplicates need no pairwise comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthscore.llm.arrays import expand_spans, factorize, merge_spans, concat_ranges
from hearthscore.llm.shards import SHARD_BYTES, Inbox, Records, Shards, totals
from hearthscore.llm.words import split_words

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " removed array<struct<start: bigint, end: bigint>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Words are compared
    without normalization. Each input row yields ``doc_id``, ``n_words``, ``n_removed``, ``removed``
    (half-open spans of word positions) and ``kept_text`` (the remaining words joined by spaces).

    Null text is treated as empty. IDs are passed through, so they may be null or non-unique;
    repeated rows count as duplicates. Other columns are ignored. Texts are never truncated.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    shards = Shards.of_texts(docs.select("doc_id", "text"), shard_bytes)
    anchors = shards.send(partial(_count_anchors, min_words)).reply(_is_repeated)
    windows = shards.send(partial(_count_extensions, min_words), anchors).reply(
        _is_repeated
    )
    return shards.apply(
        partial(_remove_repeated_spans, min_words), _RESULT_SCHEMA, anchors, windows
    )


class _WindowCounts:
    """Occurrence counts of one shard's word windows, grouped by hash."""

    def __init__(
        self, starts: np.ndarray, hashes: np.ndarray, routes: np.ndarray | None = None
    ):
        self.starts = starts
        first_indices, self.numbers = factorize(hashes)
        counts = np.bincount(self.numbers).clip(max=2)
        if routes is None:
            self.records = Records.abridged(hashes[first_indices], counts)
        else:
            self.records = Records(
                routes[first_indices], hashes[first_indices], [counts]
            )

    def repeated(self, replies: Inbox) -> np.ndarray:
        (is_repeated,) = replies.answers(self.records.routes)
        return self.starts[is_repeated[self.numbers] > 0]


class _AnchorSearch:
    """Finds one shard's anchors and extends the duplicated ones to full windows."""

    def __init__(self, docs: pa.Table, width: int):
        self.words = split_words(docs["text"])
        self.width = width
        # Anchors span at least a third of the window, so chance matches are rare.
        self.period = max(p for p in DIFFERENCE_COVERS if p <= max(1, 2 * width // 3))
        anchor_width = width - self.period + 1
        word_counts = self.words.counts
        position_counts = np.where(
            word_counts >= width, word_counts - anchor_width + 1, 0
        )
        starts = []
        for residue in DIFFERENCE_COVERS[self.period]:
            n_anchors = (position_counts - residue + self.period - 1) // self.period
            offsets = np.repeat(self.words.bounds[:-1] + residue, n_anchors)
            starts.append(
                offsets
                + self.period * concat_ranges(np.zeros_like(n_anchors), n_anchors)
            )
        starts = np.sort(np.concatenate(starts))
        self.anchors = _WindowCounts(
            starts, self.words.window_hashes(starts, anchor_width)
        )

    def extensions(self, anchor_replies: Inbox) -> _WindowCounts:
        words = self.words
        anchors = self.anchors.repeated(anchor_replies)
        doc_indices = words.text_of(anchors)
        first_starts = np.maximum(anchors - self.period + 1, words.bounds[doc_indices])
        last_starts = np.minimum(anchors, words.bounds[doc_indices + 1] - self.width)
        starts = expand_spans(first_starts, last_starts + 1)
        # Partitioning by a second hash keeps collisions as rare in a large corpus as in one shard.
        hashes, routes = (
            words.window_hashes(starts, self.width, seed) for seed in (1, 2)
        )
        return _WindowCounts(starts, hashes, routes)


def _count_anchors(width: int, docs: pa.Table) -> Records:
    return _AnchorSearch(docs, width).anchors.records


def _count_extensions(width: int, docs: pa.Table, anchors: Inbox) -> Records:
    return _AnchorSearch(docs, width).extensions(anchors).records


def _is_repeated(received: Inbox) -> list[np.ndarray]:
    return [totals(received)[0] > 1]


def _remove_repeated_spans(
    width: int, docs: pa.Table, anchors: Inbox, windows: Inbox
) -> dict:
    search = _AnchorSearch(docs, width)
    words = search.words
    duplicate_starts = search.extensions(anchors).repeated(windows)
    starts, ends = merge_spans(duplicate_starts, duplicate_starts + width)
    doc_starts = words.bounds[words.text_of(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    kept_indices = np.delete(
        np.arange(len(words.hashes)), concat_ranges(starts, ends - starts)
    )
    kept_offsets = np.searchsorted(kept_indices, words.bounds)
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), spans
        ),
        "kept_text": pc.binary_join(
            pa.ListArray.from_arrays(kept_offsets, words.spell(kept_indices)), " "
        ),
    }
