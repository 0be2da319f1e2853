"""Deduplicate and render chat logs that store a full conversation snapshot after every turn.

Input rows are (conv_id, turn, role, text). Every conversation prefix gets a 128-bit rolling hash.
A conversation whose full hash matches a proper prefix is a snapshot of a longer conversation and is
removed with an anti-join. Branches with a common prefix are all kept. The join uses only hashes, and
prefixes are deduplicated first, so a system prompt shared by every log contributes a single row.

All functions order turns by turn number, which may have gaps. Null turn numbers sort last, and ties are
broken by content hash. Duplicate rows count once. A null role defaults to `unknown` and null text to an
empty string. Rows with a null conv_id are dropped. Other columns are ignored, and empty input produces
empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverstar.functions.numbers import coalesce_zero
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.ordered import (
    SlicedWindowFunction,
    RangeSlices,
    lead,
    row_number,
)
from coverstar.scratch import materialize

MAX_TURNS_PER_PART = 4096

_HASH_LANES = ("high", "low")
_TURN_KEY = ["conv_id", "turn", *_HASH_LANES]
_PREFIX_KEY = ["n_turns", *(f"prefix_{lane}" for lane in _HASH_LANES)]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before the role, between the role and text, and after the text. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def deduplicate_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations as conv_id, part, n_turns, n_copies, text and trained_spans.

    Among `n_copies` identical conversations, the lowest conv_id is kept. Each conversation is a single row
    (part 0) unless it exceeds `max_turns`, in which case it is split into parts so no task collects all of it.
    `trained_spans` holds the start and exclusive end offsets of the trained role's messages, including
    the closing delimiter, in code points of `text`.
    """
    hashed_df = _add_content_hashes(turns_df)
    prefixes_df = materialize(compute_prefix_hashes(turns_df))
    part_index = F.expr(f"(n_turns - 1) div {max_turns}")
    maximal_df = find_maximal_conversations(prefixes_df).withColumn(
        "part", F.explode(F.sequence(F.lit(0), part_index))
    )

    overflow_turns_df = with_size_stats(
        prefixes_df.select(*_TURN_KEY, part_index.alias("part")).filter("part > 0")
    )
    turns_with_part_df = join_dimension(hashed_df, overflow_turns_df, _TURN_KEY).fillna(
        {"part": 0}
    )
    grouped_df = turns_with_part_df.groupBy("conv_id", "part").agg(
        F.sort_array(
            F.collect_set(F.struct("turn", *_HASH_LANES, "role", "text"))
        ).alias("turns")
    )
    return grouped_df.join(maximal_df, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        _render_turns(F.col("turns"), template).alias("text"),
        _compute_trained_spans(F.col("turns"), template).alias("trained_spans"),
    )


def compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute the length and rolling hash of the prefix ending at each turn, and flag the last turn.

    The rolling hash is the XOR of per-turn hashes of content and position. XOR can be combined across
    range slices, so even a single very large conversation is distributed over many tasks.
    """
    digests_df = materialize(
        _add_content_hashes(turns_df).select(*_TURN_KEY).distinct()
    )
    slices = RangeSlices.of(digests_df, order=_TURN_KEY[1:], by=["conv_id"])
    numbered_df = slices.window(digests_df, n_turns=row_number())
    terms_df = numbered_df.withColumns(
        {f"term_{lane}": F.xxhash64("n_turns", lane) for lane in _HASH_LANES}
    )
    rolling_hashes = {
        f"prefix_{lane}": _running_xor(f"term_{lane}") for lane in _HASH_LANES
    }
    prefixes_df = slices.window(terms_df, next_turn=lead("turn"), **rolling_hashes)
    return prefixes_df.select(
        *_TURN_KEY, *_PREFIX_KEY, F.isnull("next_turn").alias("is_last")
    )


def find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return conv_id, n_turns and n_copies for conversations that are not a proper prefix of another.

    Expects the output of `compute_prefix_hashes`.
    """
    grouped_by_hash = prefixes_df.filter("is_last").groupBy(*_PREFIX_KEY)
    deduplicated_df = grouped_by_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes_df = (
        prefixes_df.filter("NOT is_last").select(*_PREFIX_KEY).distinct()
    )
    # Materialize so the optimizer cannot push the join below the deduplication: duplicates share one join key.
    return (
        materialize(deduplicated_df)
        .join(proper_prefixes_df, _PREFIX_KEY, "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def _add_content_hashes(turns_df: DataFrame) -> DataFrame:
    filled_df = turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return filled_df.withColumns(
        {lane: F.xxhash64(F.lit(lane), "role", "text") for lane in _HASH_LANES}
    )


def _running_xor(column: str) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        lambda row_window: F.bit_xor(column).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        F.bit_xor(column),
        lambda slice_xor, slice_window: F.bit_xor(slice_xor).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda local_xor, preceding_xor: local_xor.bitwiseXOR(
            coalesce_zero(preceding_xor)
        ),
    )


def _render_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), turn["role"], F.lit(template.separator))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    rendered = F.transform(
        turns,
        lambda turn: F.concat(
            _render_turn_header(turn, template), turn["text"], F.lit(template.closing)
        ),
    )
    return F.array_join(rendered, "")


def _compute_trained_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(_render_turn_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.closing)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial_value = F.expr(
        "named_struct('end', 0L, 'spans', cast(array() AS array<struct<start: bigint, end: bigint>>))"
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]
