"""Locality-sensitive hashing (LSH) and exact computation for word-level edit distance.

At each step, a CGK walk (Chakraborty, Goldenberg and Koucky, 2016) emits the current word and
advances only if a random bit derived from the word and step is set. Walks over similar sequences
resynchronize after an edit, so their embeddings are close in Hamming distance and are likely to
match at a few sampled positions.
"""

from dataclasses import dataclass

import numpy as np

from hearthscore.llm.arrays import mix64

BANDS_PER_WALK = 8
SAMPLES_PER_BAND = 4
CALIBRATION_PAIRS = 1_000


@dataclass(frozen=True)
class Walk:
    """Parameters of a CGK embedding: an odd multiplier per step and the steps sampled per band."""

    coins: np.ndarray
    bands: np.ndarray

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> "Walk":
        # A walk takes two steps per word on average; later steps would mostly read padding.
        multipliers = rng.integers(1 << 64, size=2 * width, dtype=np.uint64) | 1
        return cls(
            multipliers,
            rng.integers(2 * width, size=(SAMPLES_PER_BAND, BANDS_PER_WALK)),
        )

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH signatures of ``windows``, with one row per band.

        Each input row holds word hashes and must end with a 0 as padding.
        """
        word_hashes = windows.ravel()
        cursor = np.arange(len(windows)) * windows.shape[1]
        embedding = np.empty((self.bands.max() + 1, len(windows)), np.uint64)
        for output, multiplier in zip(embedding, self.coins):
            output[:] = word_hashes[cursor]
            cursor += (output * multiplier).view(np.int64) < 0
        signatures = (
            self.coins[:1] + np.arange(BANDS_PER_WALK, dtype=np.uint64)[:, None]
        )
        for steps in self.bands:
            signatures = mix64(signatures + embedding[steps])
        return signatures


def walks_for_recall(
    width: int, num_edits: int, recall: float, seed: int
) -> list[Walk]:
    """Generate enough walks to reach ``recall`` on simulated copies with ``num_edits`` edits."""
    rng = np.random.default_rng([seed, width, num_edits])
    originals = rng.integers(
        1, 1 << 64, (CALIBRATION_PAIRS, width + num_edits + 1), np.uint64
    )
    edited = originals
    positions = np.arange(originals.shape[1])
    for _ in range(num_edits):
        # Shifting the suffix by -1, 0 or 1 simulates an insertion, a substitution or a deletion.
        edit_pos, shift = rng.integers([0, -1], [width, 2], (CALIBRATION_PAIRS, 2)).T[
            :, :, None
        ]
        source_indices = (positions + shift * (positions >= edit_pos)).clip(
            0, positions[-1]
        )
        new_words = rng.integers(1, 1 << 64, edit_pos.shape, np.uint64)
        edited = np.take_along_axis(edited, source_indices, axis=1)
        edited = np.where((positions == edit_pos) & (shift < 1), new_words, edited)
    missed_pairs = np.stack([originals, edited])[:, :, : width + 1]
    missed_pairs[:, :, width] = 0
    walks = []
    # Target half the allowed false negative rate to leave a margin for sampling error.
    while missed_pairs.shape[1] > CALIBRATION_PAIRS * (1 - recall) / 2:
        walks.append(Walk.draw(width, rng))
        original_sigs, edited_sigs = np.hsplit(
            walks[-1].signatures(missed_pairs.reshape(-1, width + 1)), 2
        )
        missed_pairs = missed_pairs[:, ~(original_sigs == edited_sigs).any(axis=0)]
    return walks


def find_best_match(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Return the edit distance and end offset of the span of ``text`` closest to ``pattern``."""
    offsets = np.arange(len(text) + 1)
    distances = np.zeros_like(offsets)
    for word in pattern:
        row = distances + 1
        np.minimum(row[1:], distances[:-1] + (text != word), out=row[1:])
        distances = np.minimum.accumulate(row - offsets) + offsets
    return int(distances.min()), int(distances.argmin())
