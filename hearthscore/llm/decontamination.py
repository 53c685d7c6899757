"""Detect benchmark contamination in documents, including lightly edited copies of items.

Item-sized windows of each document are embedded with CGK walks and looked up by bit-sampling
signatures. Collisions are then verified with the exact edit distance. Two count filters prune work
without losing matches: a window is embedded only if enough of its bigrams occur in the benchmark,
and a collision is verified only if enough of the window's words occur in the item.
"""

import logging
import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscore.llm.arrays import (
    expand_spans,
    distinct,
    unpack_pairs,
    merge_spans,
    concat_ranges,
    find_run_offsets,
)
from hearthscore.llm.edit_hashing import find_best_match, walks_for_recall
from hearthscore.llm.frames import fingerprint
from hearthscore.llm.words import (
    WHITE_SPACE,
    TextArray,
    TokenizedTexts,
    iter_slices,
    split_words,
)
from hearthscore.operators.columns import union_by_name
from hearthscore.operators.joins import skew_join
from hearthscore.runtime import stage, repartition_small_scan

log = logging.getLogger(__name__)

# Every task holds a block's index in memory, which is about 20 times the size of its text.
BLOCK_BYTES = 2 << 20
MAX_PASSAGE_WORDS = 64
# Each passage is hashed with the largest window size that does not exceed its length.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 35, 40, 45, 50, 55, 60)

_WINDOWS_PER_BATCH = 4_096
_WORD_SLOTS = 256
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# No-break space, Latin quotation and inverted marks, and general and East Asian punctuation.
_UNICODE_SEPARATOR_PATTERN = (
    r"[\xA0¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}\x{3008}-\x{3011}\x{3014}-\x{301F}\x{30FB}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
# Scripts written without spaces, plus the long-vowel mark shared by Hiragana and Katakana.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}ー]"
)
_SYLLABIC_SCRIPT_PATTERN = r"[\p{Han}\p{Hangul}]"
_LEAKS_DDL = "array<struct<item_id: bigint, edits: int, end_word: bigint>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "end_word": pa.int64()})
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for benchmark leak detection.

    Up to ``max_edit_rate`` of a passage's words may be inserted, deleted or substituted. ``recall``
    is the detection rate at that limit; it is higher for closer copies, and exact copies are always
    found. Items with fewer than ``min_words`` words must match exactly. If they also have fewer
    than ``min_letters`` letters, they are skipped to avoid false positives. A Han or Hangul
    syllable counts as three letters.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 8
    seed: int = 0
    min_letters: int = 20

    def __post_init__(self):
        if not (
            0 <= self.max_edit_rate <= 0.3
            and 0 < self.recall <= 1
            and self.min_words >= 2
        ):
            raise ValueError(
                "Needs max_edit_rate in [0, 0.3], recall in (0, 1], min_words >= 2"
            )
        if self.min_letters < 1:
            raise ValueError("min_letters must be positive")

    def max_edits(self, num_words: int) -> int:
        return math.floor(self.max_edit_rate * num_words + 1e-9)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace a ``leaks`` column listing the benchmark items found anywhere in ``text``.

    Matching ignores case and punctuation. Items longer than 64 words are split into evenly sized
    passages, and a match on any passage is a leak. Each leak holds the ``item_id``, the edit
    distance of the best match (``edits``) and the word offset where it ends (``end_word``). Ties
    go to the earliest match. The corpus is scanned once per ``block_bytes`` of the benchmark.

    In scripts without spaces, each character is treated as a word. A warning reports how many items
    in a block were skipped for being too short.

    Null or blank documents have no leaks, and null or blank items match nothing. A null ``item_id``
    is reported as null, and duplicate items are reported once. Each document row is evaluated
    independently and keeps its other columns.
    """
    items_df = benchmark.select(F.col("item_id").cast("long"), "text").dropna(
        subset="text"
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks, docs = math.ceil(total_bytes / block_bytes), repartition_small_scan(
        docs, speedup=1
    )

    def build_leaks_column(block_id: int) -> Column:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        index = _Index(block_df.distinct().toArrow(), matching)
        if index.skipped:
            log.warning("%d benchmark items are too short to be sought", index.skipped)
        return _search(index)

    if num_blocks == 1:
        return docs.withColumn("leaks", F.sort_array(build_leaks_column(0)))
    # Materialize each block's small result so that only one index is in memory at a time.
    join_keys = {
        field: fingerprint("text")[field].alias(field) for field in ("high", "low")
    }
    leaks_df = union_by_name(
        stage(
            docs.select(
                *join_keys.values(), F.explode(leaks_col).alias("leak")
            ).distinct(),
            "leaks",
        )
        for leaks_col in map(build_leaks_column, range(num_blocks))
    )
    sorted_leaks = F.sort_array(F.collect_list("leak")).alias("leaks")
    leaks_df = stage(leaks_df.groupBy(*join_keys).agg(sorted_leaks), "leaks")
    keyed_docs_df = docs.select(*join_keys.values(), F.struct("*").alias("row"))
    row_with_leaks = (
        F.col("row").withField("leaks", F.coalesce("leaks", F.array())).alias("row")
    )
    return (
        skew_join(keyed_docs_df, leaks_df, list(join_keys), "left")
        .select(row_with_leaks)
        .select("row.*")
    )


def _search(index: "_Index") -> Column:
    @F.arrow_udf(_LEAKS_DDL)
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [leaks for batch in iter_slices(texts) for leaks in index.leaks(batch)],
            _LEAKS_ARROW_TYPE,
        )

    return find_leaks_udf(F.make_valid_utf8("text"))


def _normalize_texts(texts: TextArray) -> TextArray:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATOR_PATTERN, " "
    )


def _normalize_and_tokenize(texts: TextArray) -> TokenizedTexts:
    spaced_texts = pc.replace_substring_regex(
        _normalize_texts(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return split_words(spaced_texts, _SEPARATORS)


def _is_distinctive(items: TextArray, matching: MatchConfig) -> np.ndarray:
    """Return a mask of items with enough delimited words or letters to avoid chance matches."""
    tokens = split_words(_normalize_texts(items), _SEPARATORS)
    token_strings = tokens.spell(np.arange(len(tokens.hashes)))
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays(tokens.bounds, token_strings), ""
    )
    syllable_counts = pc.count_substring_regex(
        concatenated, _SYLLABIC_SCRIPT_PATTERN
    ).to_numpy()
    letter_counts = pc.utf8_length(concatenated).to_numpy() + 2 * syllable_counts
    return (tokens.counts >= matching.min_words) | (
        letter_counts >= matching.min_letters
    )


def _bigram_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return ((hashes[:-1] >> 32) + hashes[1:] & num_slots - 1).view(np.int64)


class _SignatureIndex:
    """LSH signature index for passages that share a window ``width``."""

    def __init__(self, width: int, passages: list[tuple], matching: MatchConfig):
        self.width = width
        self.passages = passages
        self.matching = matching
        self.edits = matching.max_edits(
            max(len(word_hashes) for _, word_hashes in passages)
        )
        self.walks = walks_for_recall(width, self.edits, matching.recall, matching.seed)
        windows = np.pad(
            [word_hashes[:width] for _, word_hashes in passages], ((0, 0), (0, 1))
        )
        signatures = np.concatenate(
            [walk.signatures(windows).ravel() for walk in self.walks]
        )
        order = np.argsort(signatures)
        self.signatures = signatures[order]
        self.owners = (order % len(passages)).astype(np.int32)
        self.has_word = np.zeros((len(passages), _WORD_SLOTS), bool)
        for slot_mask, (_, word_hashes) in zip(self.has_word, passages):
            slot_mask[word_hashes % _WORD_SLOTS] = True

    def matches(
        self, tokens: TokenizedTexts, bigram_hits: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (text index, item id, edit distance, end offset) for each verified match."""
        starts = self._starts(tokens, bigram_hits)
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            passage_ids, candidate_starts = self._collisions(
                tokens, starts[offset : offset + _WINDOWS_PER_BATCH]
            )
            run_offsets = find_run_offsets(passage_ids)
            for start, end in zip(run_offsets, run_offsets[1:]):
                yield from self._verify(
                    tokens,
                    candidate_starts[start:end],
                    *self.passages[passage_ids[start]],
                )

    def _starts(self, tokens: TokenizedTexts, bigram_hits: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows with enough benchmark overlap to be candidates."""
        if self.width == 1:
            return np.flatnonzero(
                np.isin(tokens.hashes, [word_hash for _, word_hash in self.passages])
            )
        min_hits = self.width - 1 - 2 * self.edits
        max_span = self.width + self.edits - 1
        last_hits = bigram_hits[min_hits - 1 :]
        first_hits = bigram_hits[: len(last_hits)]
        is_dense = last_hits - first_hits < max_span
        return expand_spans(
            (last_hits[is_dense] - max_span + 1).clip(min=0), first_hits[is_dense] + 1
        )

    def _collisions(
        self, tokens: TokenizedTexts, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage ids and window starts of LSH collisions, deduplicated and sorted."""
        ends = np.minimum(
            starts + self.width, tokens.bounds[tokens.text_of(starts) + 1]
        )
        positions = starts[:, None] + np.arange(self.width + 1)
        windows = tokens.hashes.take(positions, mode="clip") * (
            positions < ends[:, None]
        )
        packed_pairs = np.zeros(0, np.int64)
        for walk in self.walks:
            signatures = walk.signatures(windows).ravel()
            bucket_starts = np.searchsorted(self.signatures, signatures)
            hits = np.flatnonzero(
                self.signatures.take(bucket_starts, mode="clip") == signatures
            )
            bucket_sizes = (
                np.searchsorted(self.signatures, signatures[hits], side="right")
                - bucket_starts[hits]
            )
            passage_ids = self.owners[
                concat_ranges(bucket_starts[hits], bucket_sizes)
            ].astype(np.int64)
            window_ids = np.repeat(hits % len(starts), bucket_sizes)
            packed_pairs = distinct(
                np.append(packed_pairs, passage_ids << 32 | window_ids)
            )
        passage_ids, window_ids = unpack_pairs(packed_pairs)
        in_passage = self.has_word[
            passage_ids[:, None], (windows % _WORD_SLOTS).astype(np.uint8)[window_ids]
        ]
        is_candidate = in_passage.sum(axis=1) >= self.width - self.edits
        return passage_ids[is_candidate], starts[window_ids[is_candidate]]

    def _verify(
        self,
        tokens: TokenizedTexts,
        starts: np.ndarray,
        item_id: int | None,
        passage: np.ndarray,
    ) -> Iterator[tuple]:
        max_edits = self.matching.max_edits(len(passage))
        text_indices = tokens.text_of(starts)
        span_starts = np.maximum(starts - len(passage), tokens.bounds[text_indices])
        span_ends = np.minimum(
            starts + 2 * len(passage), tokens.bounds[text_indices + 1]
        )
        for span_start, span_end in zip(*merge_spans(span_starts, span_ends)):
            edits, match_end = find_best_match(
                passage, tokens.hashes[span_start:span_end]
            )
            if edits <= max_edits:
                text_idx = tokens.text_of(span_start)
                yield text_idx, item_id, edits, span_start + match_end - tokens.bounds[
                    text_idx
                ]


class _Index:
    """Search index for one block of benchmark items."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        passages_by_class = defaultdict(list)
        exact_config = replace(matching, max_edit_rate=0)
        self.skipped = 0
        if items.num_rows:
            tokens = _normalize_and_tokenize(items["text"])
            sequences = np.split(tokens.hashes, tokens.bounds[1:-1])
            distinctive_mask = _is_distinctive(items["text"], matching)
            self.skipped = np.count_nonzero(~distinctive_mask)
            for item_id, item, is_distinctive in zip(
                items["item_id"].to_pylist(), sequences, distinctive_mask
            ):
                if is_distinctive:
                    config = (
                        matching if len(item) >= matching.min_words else exact_config
                    )
                    for passage in np.array_split(
                        item, math.ceil(len(item) / MAX_PASSAGE_WORDS)
                    ):
                        width = max(
                            size for size in WINDOW_SIZES if size <= len(passage)
                        )
                        passages_by_class[width, config].append((item_id, passage))
        self.classes = [
            _SignatureIndex(width, passages, config)
            for (width, config), passages in passages_by_class.items()
        ]
        # One bitmask per bigram hash slot, marking the size classes that contain the bigram.
        self.pair_classes = np.zeros(2 << max(items.nbytes, 1).bit_length(), np.uint32)
        for bit, size_class in enumerate(self.classes):
            for _, passage in size_class.passages:
                self.pair_classes[_bigram_slots(passage, len(self.pair_classes))] |= (
                    1 << bit
                )

    def leaks(self, texts: TextArray) -> list[list[tuple]]:
        tokens = _normalize_and_tokenize(texts)
        class_masks = self.pair_classes[
            _bigram_slots(tokens.hashes, len(self.pair_classes))
        ]
        bigram_hits = np.flatnonzero(class_masks)
        class_masks = class_masks[bigram_hits]
        best_matches = [{} for _ in range(len(texts))]
        for bit, size_class in enumerate(self.classes):
            for text_idx, item_id, *match in size_class.matches(
                tokens, bigram_hits[class_masks >> bit & 1 > 0]
            ):
                best_matches[text_idx][item_id] = min(
                    match, best_matches[text_idx].get(item_id, match)
                )
        return [
            [(item_id, *match) for item_id, match in text_matches.items()]
            for text_matches in best_matches
        ]
