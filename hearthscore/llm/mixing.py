"""Mixing sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.llm.frames import fingerprint, salted_lookup_join, with_global_rank
from hearthscore.llm.words import WORD_PATTERN
from hearthscore.runtime import stage

# Each source takes about 80 bytes in the broadcast table, regardless of the length of its name.
MAX_BROADCAST_SOURCES = 100_000

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document are needed to meet the per-source targets.

    ``weights`` is either a mapping by source name (missing sources get 0) or a sequence that is
    cycled over the sources in code point order, nulls last. A budget of ``share`` times the total
    word count is allocated by weight. Each source is capped at ``max_repeats`` times its own word
    count, and the excess is redistributed. A document gets ``floor(rate)`` copies, plus one if a
    hash of its ID falls below the fractional part of its source's sampling rate.

    Returns all rows and columns, plus ``size`` (word count), ``source_size``, ``target`` and
    ``copies``, overwriting existing columns with these names. Null text has size 0, a null source
    is treated as its own source, and a source with no words gets no copies. Duplicate rows are
    counted separately and get the same sampling decision. If the ID is null, the text is hashed.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_repeats) < 0:
        raise ValueError(
            "Weights are needed, and they, share and max_repeats can't be negative"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sources = stage(
        docs.groupBy("source").agg(F.sum(word_count).alias("source_size")), "sources"
    )
    sources = _with_weights(sources, weights).withColumn(
        "cap", F.col("source_size") * max_repeats
    )
    n_sources, total_words = sources.agg(F.count("*"), F.sum("source_size")).first()
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, share * (total_words or 0)),
        "cap",
    )
    targets = sources.select(
        fingerprint("source").alias("key"), "source_size", target.alias("target")
    )

    sampling_key = F.coalesce(F.col("doc_id").cast("string"), "text")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), sampling_key), 11) / 2.0**53
    )
    rows = docs.select(
        fingerprint("source").alias("key"),
        uniform_draw.alias("draw"),
        F.struct("*").withField("size", word_count).alias("row"),
    )
    if n_sources <= MAX_BROADCAST_SOURCES:
        rows = rows.join(F.broadcast(targets), "key")
    else:
        rows = salted_lookup_join(rows, targets, "key", spread="draw")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    row = F.col("row").withField("source_size", F.col("source_size"))
    row = row.withField("target", F.col("target")).withField("copies", copies)
    return rows.select(row.alias("row")).select("row.*")


def emit_copies(plan: DataFrame) -> DataFrame:
    """Explode each :func:`plan_mix` row into ``copies`` rows with a zero-based ``copy`` index."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return plan.withColumn("copy", F.explode(copy_indices))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = with_global_rank(sources, [F.asc_nulls_last("source")])
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        F.col("rank") % len(weights)
    ]
    return stage(ranked.withColumn("weight", round_robin_weight), "weights")


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Use water-filling to find the words per unit weight at which capped targets meet the budget."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped
