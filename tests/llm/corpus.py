"""Small test corpora and reference implementations. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄÖ ß\u00a0x 日本語 🙂",
    "a\x00 a a\x00\x00",
]
EDGE_CASE_TEXTS.append("x" * 70_000)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key row all shard score size draw terms rule leaks digest part place copies a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_tokenize(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_random_words(
    rng: random.Random, count: int, vocab_size: int = 3_000
) -> list[str]:
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or replacements."""
    words = list(words)
    for _ in range(num_edits):
        index, (removed, added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + removed] = [f"new{rng.randrange(10**6)}"] * added
    return words


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def reference_connected_components(nodes, edges) -> dict:
    """Label each node with the smallest node in its component, using naive label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
