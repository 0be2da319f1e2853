"""Tests for conversation deduplication and rendering. All chat turns are synthetic."""

import random
from collections import Counter

import pytest

from coverstar.llm.chat import ChatTemplate, deduplicate_conversations
from coverstar.llm.queries import rendered_conversations
from coverstar.llm.tables import SCHEMAS, read_corpus_table
from coverstar.operators import ordered
from tests.helpers import make_df, collect_sorted_rows, collect_values
from tests.llm.corpus import with_conflicting_columns, write_corpus

PLAIN_TEMPLATE = ChatTemplate(opening="", separator=": ", closing="|")


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    return make_df(spark, rows, SCHEMAS["conversations"])


def reference_chat_rows(conversations):
    copy_counts = Counter(map(tuple, conversations.values()))
    prefixes = {turns[:length] for turns in copy_counts for length in range(len(turns))}
    min_conv_ids = {
        tuple(turns): conv_id
        for conv_id, turns in sorted(conversations.items(), reverse=True)
    }
    return collect_sorted_rows(
        (
            min_conv_ids[turns],
            len(turns),
            count,
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns),
        )
        for turns, count in copy_counts.items()
        if turns not in prefixes
    )


@pytest.mark.parametrize("rows_per_slice", [2000, 5])
def test_removes_only_duplicate_and_prefix_conversations(
    spark, monkeypatch, no_broadcast, rows_per_slice
):
    monkeypatch.setattr(ordered, "MIN_ROWS_PER_SLICE", rows_per_slice)
    rng = random.Random(0)
    messages = [("user", "hi"), ("assistant", "hi"), ("use", "rhi")]
    conversations = {
        n: [("system", "be kind"), *rng.choices(messages, k=rng.randrange(7))]
        for n in range(300)
    }
    result = deduplicate_conversations(
        make_conversations_df(spark, conversations)
    ).select("conv_id", "n_turns", "n_copies", "text")
    assert collect_sorted_rows(result) == reference_chat_rows(conversations)


def test_sample_conversations_match_reference(spark, sample_dir):
    conversations = {}
    for conv_id, _, role, text in collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "conversations")
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    result = rendered_conversations(spark, sample_dir).select(
        "conv_id", "n_turns", "n_copies", "text"
    )
    assert collect_sorted_rows(result) == reference_chat_rows(conversations)


def test_long_conversation_is_sliced_and_rendered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_ROWS_PER_SLICE", 50)
    turns = [("user", str(n)) for n in range(1000)]
    result = deduplicate_conversations(
        make_conversations_df(spark, {1: turns[:700], 2: turns}),
        PLAIN_TEMPLATE,
        max_turns=300,
    )
    parts = collect_sorted_rows(result.select("conv_id", "part", "text"))
    assert [part[:2] for part in parts] == [(2, 0), (2, 1), (2, 2), (2, 3)]
    assert "".join(text for *_, text in parts) == "".join(
        f"user: {n}|" for n in range(1000)
    )


def test_handles_nulls_gaps_ties_and_duplicate_rows(spark):
    rows = [
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, None, None, None),
        (1, 90, "assistant", "b" * 100_000),
    ]
    rows += [(2, -3, "user", "a"), (None, 0, "user", "lost")]
    rows += [
        (3, 0, "user", "x"),
        (3, 0, "user", "y"),
        (4, 0, "user", "y"),
        (4, 0, "user", "x"),
    ]
    turns = with_conflicting_columns(
        make_df(spark, rows, SCHEMAS["conversations"]),
        "high",
        "n_turns",
        "part",
        "_slice",
    )
    first_row, tied_row = collect_sorted_rows(
        deduplicate_conversations(turns, PLAIN_TEMPLATE).select(
            "conv_id", "n_turns", "n_copies", "text"
        )
    )
    assert first_row == (1, 3, 1, f"user: a|assistant: {'b' * 100_000}|unknown: |")
    assert tied_row in [(3, 2, 2, "user: x|user: y|"), (3, 2, 2, "user: y|user: x|")]


def test_trained_spans_cover_assistant_messages(spark):
    turns = [
        ("user", "\U0001f600?"),
        ("assistant", "é!"),
        ("user", "more"),
        ("assistant", ""),
    ]
    [row] = deduplicate_conversations(
        make_conversations_df(spark, {1: turns})
    ).collect()
    assert [row.text[span.start : span.end] for span in row.trained_spans] == [
        "é!<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_values(rendered_conversations(spark, write_corpus(tmp_path)), "conv_id")
        == []
    )
