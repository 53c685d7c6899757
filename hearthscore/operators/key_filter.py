"""Pre-filter a large table to the keys in a delivery before any shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscore.functions.text import quoted
from hearthscore.runtime import stage

# Maximum 64-bit words (one per row) in a filter. The false positive rate is 5% at 15 million keys.
FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a table of non-zero words. Each key sets three bits in one word."""

    words: DataFrame
    on: Sequence[str]
    size: int = FILTER_WORDS

    @classmethod
    def of(
        cls, df: DataFrame, on: Sequence[str], size: int = FILTER_WORDS
    ) -> "KeyFilter":
        """Build a filter of at most ``size`` words from the keys in ``df``."""
        word_index, mask = _word_index_and_mask(on, size)
        words = df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        return cls(stage(words, "key-filter"), on, size)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Keep rows whose key is in the filter, plus some false positives. Key types must match."""
        word_index, mask = _word_index_and_mask(self.on, self.size)
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, "left_semi")


def _word_index_and_mask(on: Sequence[str], size: int) -> tuple[Column, Column]:
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return F.expr(f"pmod({key_hash}, {size})"), F.expr(" | ".join(bits))
