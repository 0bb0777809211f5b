"""Deduplicate logged conversations and format them for training, using only DataFrame operations.

A service that logs the full history with every request stores each conversation as a series of growing
snapshots. A rolling hash over the turns assigns a signature to every conversation prefix. A conversation whose
final signature matches a proper prefix of another is a superseded snapshot and is removed with an anti-join.

Conversations are processed and returned in *parts* with a bounded number of turns, so no conversation has to fit
in a single task. Only unusually long conversations have more than one part.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    count,
    exists,
    isnotnull,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from daymark.functions.columns import null_to_zero, truncating_divide
from daymark.llm.rows import text_or_empty
from daymark.operators.joins import broadcast_if_small
from daymark.operators.ordering import (
    preceding_window,
    with_group_index,
    cumulative_window,
)
from daymark.session import materialize

TURNS_PER_PART = 1024

_PART_KEYS = ["conv_id", "part"]

# A signature consists of two independent 64-bit hashes.
_HASH_LANES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn (ChatML by default) and the role whose turns are the training targets."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    missing_role: str = "unknown"
    learnt_role: str = "assistant"


def _digest(role: Column, text: Column) -> Column:
    return unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest")


def _assign_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Clean up nulls and assign each turn a ``part`` based on its position among the conversation's distinct turns.

    Only conversations with more than ``turns_per_part`` rows can span multiple parts, so only those are sorted.
    """
    turns = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn"),
        coalesce(col("role"), lit(template.missing_role)).alias("role"),
        text_or_empty().alias("text"),
    )
    long_convs = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > turns_per_part),
        "long-conversations",
    )
    long_ids = broadcast_if_small(long_convs.select("conv_id"), long_convs.count())
    long_conv_turns = turns.join(long_ids, "conv_id", "left_semi").distinct()
    indexed = with_group_index(
        long_conv_turns,
        ["conv_id"],
        ["turn", _digest(col("role"), col("text"))],
        "position",
        "size",
    )
    with_parts = indexed.select(
        *turns.columns,
        truncating_divide(col("position"), turns_per_part).cast("int").alias("part"),
    )
    return (
        turns.join(long_ids, "conv_id", "left_anti")
        .withColumn("part", lit(0))
        .union(with_parts)
    )


def _sort_turns(turns: Column) -> Column:
    sortable = transform(
        turns,
        lambda turn: struct(
            turn.turn, _digest(turn.role, turn.text), turn.alias("said")
        ),
    )
    return sort_array(sortable)["said"]


def _with_prefix_signatures(parts: DataFrame) -> DataFrame:
    """Return the signature of every conversation prefix, with ``is_whole`` marking the full conversation.

    Each turn is hashed together with its position, and the rolling hash is the cumulative XOR of those hashes.
    Each part therefore needs only one value from the preceding parts.
    """
    position = col("turns_before") + col("place")
    turn_hashes = parts.select(
        "*", posexplode("digests").alias("place", "digest")
    ).select(
        *_PART_KEYS,
        "place",
        (position + 1 == col("n_turns")).alias("is_whole"),
        *(xxhash64(lit(lane), position, "digest").alias(lane) for lane in _HASH_LANES),
    )
    preceding_hashes = (
        turn_hashes.groupBy(_PART_KEYS)
        .agg(*(bit_xor(lane).alias(lane) for lane in _HASH_LANES))
        .select(
            *_PART_KEYS,
            *(
                bit_xor(lane)
                .over(preceding_window(["conv_id"], "part"))
                .alias(f"_{lane}")
                for lane in _HASH_LANES
            ),
        )
    )
    rolling_hashes = {
        lane: bit_xor(lane)
        .over(cumulative_window(_PART_KEYS, "place"))
        .bitwiseXOR(null_to_zero(f"_{lane}"))
        for lane in _HASH_LANES
    }
    return (
        turn_hashes.join(preceding_hashes, _PART_KEYS)
        .withColumns(rolling_hashes)
        .select("conv_id", "is_whole", *_HASH_LANES)
    )


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    """Return ``part``, ``n_turns`` and ``n_copies`` for conversations that are not a prefix of a longer one."""
    digests = sort_array(
        collect_set(struct("turn", _digest(col("role"), col("text"))))
    )["digest"]
    turn_counts = {
        "turns_before": null_to_zero(
            F.sum(size("digests")).over(preceding_window(["conv_id"], "part"))
        ),
        "n_turns": F.sum(size("digests")).over(Window.partitionBy("conv_id")),
    }
    parts = materialize(
        turns.groupBy(_PART_KEYS)
        .agg(digests.alias("digests"))
        .withColumns(turn_counts),
        "chat-parts",
    )
    prefixes = materialize(_with_prefix_signatures(parts), "chat-prefixes")
    # Reduce both sides to one row per signature before the shuffle, so common prefixes cannot cause skew.
    distinct_convs = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_LANES)
        .agg(F.min("conv_id").alias("conv_id"), count("*"))
    )
    proper_prefixes = prefixes.filter("not is_whole").select(*_HASH_LANES).distinct()
    maximal_convs = (
        distinct_convs.join(proper_prefixes, list(_HASH_LANES), "left_anti")
        .drop(*_HASH_LANES)
        .toDF("conv_id", "n_copies")
    )
    return materialize(
        parts.join(maximal_convs, "conv_id").select(*_PART_KEYS, "n_turns", "n_copies"),
        "maximal-parts",
    )


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return the rendered text and the spans of the ``learnt_role`` messages, including their end-of-turn markers."""

    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn.role, lit(template.after_role))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + length(render_header(turn))
        end = start + length(turn.text) + len(template.end_of_turn)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.learnt_role, extended_spans).otherwise(
            acc.spans
        )
        return struct(
            (end + len(template.after_turn)).alias("length"), spans.alias("spans")
        )

    suffix = lit(template.end_of_turn + template.after_turn)
    text = array_join(
        transform(turns, lambda turn: concat(render_header(turn), turn.text, suffix)),
        "",
    )
    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial_state = struct(
        lit(0).cast("bigint").alias("length"), empty_spans.alias("spans")
    )
    return text, aggregate(turns, initial_state, accumulate_spans).spans


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per zero-based ``part`` with its ``text``, its ``learnt_spans`` as code point offsets, and the
    conversation's ``n_turns`` and ``n_copies``. Conversations that are a prefix of a longer one are dropped, and
    among identical conversations the smallest id is kept. Turn numbers are only used for ordering, so they may
    start anywhere and have gaps. ``has_markers`` flags parts where a turn's text contains a template marker.

    Duplicate rows count once. Distinct rows with the same turn number are all kept and ordered by digest, and null
    turn numbers sort last. A null text is treated as empty and a null role as the template's ``missing_role``.
    Rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty input produces empty output.
    """
    turns = _assign_parts(turns, template, turns_per_part)
    grouped_turns = turns.groupBy(_PART_KEYS).agg(
        collect_set(struct("turn", "role", "text")).alias("turns")
    )
    text, spans = _render_turns(col("turns"), template)
    markers = lit(
        [
            marker
            for marker in (template.before_role, template.end_of_turn)
            if marker.strip()
        ]
    )
    has_markers = exists(
        "turns",
        lambda turn: exists(markers, lambda marker: contains(turn.text, marker)),
    )
    return (
        grouped_turns.join(_find_maximal_parts(turns), _PART_KEYS)
        .withColumn("turns", _sort_turns(col("turns")))
        .withColumns({"text": text, "learnt_spans": spans, "has_markers": has_markers})
        .select(
            "conv_id",
            "part",
            "n_turns",
            "n_copies",
            "text",
            "learnt_spans",
            "has_markers",
        )
    )
