"""Deduplicate conversation snapshots and render them with a chat template for training.

A chat service logs the full history with every request, so a conversation appears once per
exchange. Rolling hashes over the turns identify logs that are a prefix of a longer one. Only
digests are compared; the text is shuffled once, for rendering. All steps use Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscore.llm.frames import fingerprint
from hearthscore.operators.joins import skew_join
from hearthscore.runtime import stage

TURNS_PER_PART = 1024

# A turn range is considered skewed above this many distinct rows per turn number.
_SKEW_FACTOR = 8
_RANGE_KEYS = ["conv_id", "range"]
_PART_KEYS = ["conv_id", "cut"]
_HASH_FIELDS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, role, ``separator``, text, ``end``, ``gap``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations whose roles and texts are not a prefix of a longer conversation.

    Identical conversations are deduplicated to the smallest ``conv_id`` and counted in ``copies``.
    Each output row is one zero-indexed ``part``; most conversations have only one. A part spans
    ``turns_per_part`` turn numbers, or fewer in skewed ranges, so that even a very long
    conversation or a placeholder ID is distributed across tasks. Each row has the conversation's
    ``n_turns``, the rendered ``text`` and ``loss_spans``: the half-open character ranges of the
    trained role's texts, including their end markers. Start and end markers inside a role or text
    are escaped by inserting a space.

    Rows with a null ``conv_id`` are dropped. Null text is treated as empty, a null role becomes
    ``missing_role``, and a null turn sorts last in part 0. Duplicate rows count once, and distinct
    rows with the same turn number are ordered by digest. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(template.missing_role))
    text = F.coalesce("text", F.lit(""))
    sort_key = F.struct(
        F.col("turn").isNull(), "turn", fingerprint(role, text).alias("digest")
    )
    turns_df = turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.expr(f"coalesce(turn DIV {int(turns_per_part)}, 0) AS range"),
        sort_key.alias("place"),
        role.alias("role"),
        text.alias("text"),
    )
    turns_df = _with_part_keys(turns_df, _SKEW_FACTOR * turns_per_part)
    prefixes_df = stage(_with_prefix_hashes(turns_df), "turn-prefixes")
    deduplicated_df = (
        prefixes_df.select(*_PART_KEYS, "part")
        .distinct()
        .join(_drop_prefix_conversations(prefixes_df), "conv_id")
    )
    parts_df = turns_df.groupBy(_PART_KEYS).agg(
        F.sort_array(F.collect_set(F.struct("place", "role", "text"))).alias("turns")
    )
    rendered_turns = F.transform("turns", lambda turn: _render_turn(turn, template))
    return (
        parts_df.join(deduplicated_df, _PART_KEYS)
        .withColumn("pieces", rendered_turns)
        .select(
            "conv_id",
            "part",
            "n_turns",
            "copies",
            F.array_join("pieces.text", "").alias("text"),
            _build_loss_spans(F.col("pieces"), template).alias("loss_spans"),
        )
    )


def _with_part_keys(turns_df: DataFrame, rows_per_part: int) -> DataFrame:
    """Add ``cut``, a key that identifies and orders the parts of a conversation.

    Skewed ranges are split by turn number and by the leading bits of the digest. The approximate
    row count affects only the part boundaries, never the parts' combined content.
    """
    approx_rows = F.approx_count_distinct("place", rsd=0.2)
    ranges_df = turns_df.groupBy(_RANGE_KEYS).agg(
        F.ceil(F.log2(approx_rows / rows_per_part)).alias("bits")
    )
    skewed_df = stage(ranges_df.filter("bits > 0"), "crowded-turns")
    digest_prefix = F.expr("shiftright(place.digest.high, int(64 - bits))")
    split_key = F.array(
        "range", F.expr("bigint(place.turn IS NULL)"), "place.turn", digest_prefix
    )
    # Unlike a struct, this array keeps its type when staged, so the join needs no extra shuffle.
    part_key = F.when(F.col("bits").isNull(), F.array("range")).otherwise(split_key)
    return skew_join(turns_df, skewed_df, _RANGE_KEYS, "left").withColumn(
        "cut", part_key
    )


def _with_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute the rolling hash of the conversation prefix at each turn and flag the last turn.

    The hash is the XOR of the turn digests, each hashed with its position. It accumulates within
    each part, and one summary row per part propagates offsets and hashes to later parts.
    """
    conversation_window = Window.partitionBy("conv_id").orderBy("cut")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = (
        Window.partitionBy(_PART_KEYS)
        .orderBy("n_turns")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    digests = F.sort_array(F.collect_set("place"))["digest"]
    parts_df = turns_df.groupBy(_PART_KEYS).agg(digests.alias("digests"))
    offsets_df = parts_df.select(*_PART_KEYS, F.size("digests").alias("size")).select(
        *_PART_KEYS,
        (F.row_number().over(conversation_window) - 1).cast("long").alias("part"),
        F.coalesce(F.sum("size").over(preceding_window), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy("conv_id")).alias("total"),
    )
    indexed_df = parts_df.join(offsets_df, _PART_KEYS).select(
        "*", F.posexplode("digests").alias("at", "digest")
    )
    indexed_df = indexed_df.withColumn("n_turns", F.col("before") + F.col("at") + 1)
    turn_hashes_df = indexed_df.withColumn("step", fingerprint("n_turns", "digest"))
    preceding_hashes_df = turn_hashes_df.groupBy(_PART_KEYS).agg(
        *(
            F.bit_xor(F.bit_xor(f"step.{field}")).over(preceding_window).alias(field)
            for field in _HASH_FIELDS
        )
    )
    prefix_hash_cols = [
        F.bit_xor(f"step.{field}")
        .over(running_window)
        .bitwiseXOR(F.coalesce(field, F.lit(0)))
        .alias(field)
        for field in _HASH_FIELDS
    ]
    is_last = F.expr("n_turns = total AS is_last")
    return turn_hashes_df.join(preceding_hashes_df, _PART_KEYS).select(
        *_PART_KEYS, "part", "n_turns", *prefix_hash_cols, is_last
    )


def _drop_prefix_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one.

    Both sides of the anti-join are aggregated first, so a common prefix is a single row.
    """
    join_keys = ["n_turns", *_HASH_FIELDS]
    conversations_df = prefixes_df.filter("is_last").groupBy(join_keys)
    conversations_df = conversations_df.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    proper_prefixes_df = prefixes_df.filter("NOT is_last").select(join_keys).distinct()
    return conversations_df.join(proper_prefixes_df, join_keys, "left_anti").drop(
        *_HASH_FIELDS
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    def escape_markers(text: Column) -> Column:
        for marker in (template.start, template.end):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text

    header = F.concat(
        F.lit(template.start), escape_markers(turn["role"]), F.lit(template.separator)
    )
    return F.struct(
        F.concat(
            header, escape_markers(turn["text"]), F.lit(template.end + template.gap)
        ).alias("text"),
        F.length(header).alias("header"),
        (turn["role"] == template.trained_role).alias("trained"),
    )


def _build_loss_spans(rendered_turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + F.length(turn["text"])
        span = F.struct(
            (acc["end"] + turn["header"]).alias("start"),
            (end - len(template.gap)).alias("end"),
        )
        spans = F.when(turn["trained"], F.array_append(acc["spans"], span))
        return F.struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_value = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(
        rendered_turns, initial_value, accumulate_spans, lambda acc: acc["spans"]
    )
