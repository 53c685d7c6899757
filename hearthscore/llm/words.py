"""Executor-side tokenization of text batches, with word and word-window hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthscore.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20

TextArray = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened into one sequence.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds each text's word offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def spell(self, positions: np.ndarray) -> pa.Array:
        """Return the words at the given positions as strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(2 * positions).cast(pa.string())

    def window_hashes(self, starts: np.ndarray, widths, seed: int = 0) -> np.ndarray:
        """Compute rolling hashes of the word windows at ``starts``, in constant time per window."""
        base = int(mix64(np.array([seed]))[0]) & ~7 | 5
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, len(self.hashes)), out=prefix_sums[1:])
        inverse_powers = _powers(pow(base, -1, 1 << 64), len(self.hashes))[starts]
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers
        )


def split_words(texts: TextArray, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split on runs of ASCII ``separators``, which must include space. Nulls yield no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    # Padding terminates each text's last word and lets any word be read eight bytes at a time.
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), " " * 8, ""
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    word_mask = data.tobytes().translate(
        bytes(byte not in separators for byte in range(256))
    )
    boundaries = np.flatnonzero(np.diff(np.frombuffer(word_mask, bool), prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    hashes = _hash_bytes(data, starts, ends - starts)
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of roughly ``target_bytes`` bytes without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_offsets = find_run_offsets(sizes_to_offsets(lengths)[:-1] // target_bytes)
    for start, end in zip(slice_offsets, slice_offsets[1:]):
        yield texts[start:end]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    blocks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(blocks[offsets] & masks.take(remaining, mode="clip"))
            + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return hashes
