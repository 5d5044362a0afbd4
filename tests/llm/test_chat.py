"""Tests for resolving chat event logs into messages and formatting them. All chat data is synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from kerbline.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    resolve_final_messages,
    format_chats,
)
from kerbline.session import create_small_dataframe
from tests.llm.texts import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def make_chat_log_df(spark, events):
    shuffled = random.Random(0).sample(events, len(events))
    return create_small_dataframe(
        spark,
        shuffled,
        "conv_id long, turn long, seq long, kind string, role string, text string",
    )


def test_resolves_events_into_final_messages(spark):
    events = [
        *[(1, 0, 1, "message", "user", "Helo"), (1, 0, 5, "edit", None, "Hello")],
        *[(1, 1, 2, "message", "assistant", None), (1, 1, 3, "delta", None, "Wrong")],
        (1, 1, 6, "regenerate", None, None),
        *[
            (1, 1, 9, "delta", None, "ha"),
            (1, 1, 9, "delta", None, "ha"),
            (1, 1, 10, "delta", None, "ha"),
        ],
        *[
            (1, 2, 11, "message", "user", "oops"),
            (1, 2, 12, "delete", None, None),
            (1, 2, 13, "delta", None, "late"),
        ],
        *[
            (1, 3, 14, "delete", "user", None),
            (1, 3, 15, "edit", None, "back"),
            (1, 3, 16, "reaction", None, "+1"),
        ],
        *[
            (2, 0, 1, "delta", None, "no"),
            (2, 0, 2, "delta", None, " start"),
            (2, 0, 3, None, "user", "x"),
        ],
        *[
            (2, 1, 4, "delta", None, "b"),
            (2, 1, 4, "message", "tool", "a"),
            (2, 1, None, "message", "user", "early"),
        ],
        (None, None, None, "message", None, None),
    ]
    messages = resolve_final_messages(
        with_conflicting_columns(
            make_chat_log_df(spark, events), "part", "log", "event"
        )
    )
    assert collect_sorted_rows(messages.drop("part")) == [
        *[(1, 0, "user", "Hello"), (1, 1, "assistant", "haha"), (1, 3, "user", "back")],
        *[(2, 0, "", "no start"), (2, 1, "tool", "ab"), (None, None, "", "")],
    ]


def test_loss_mask_covers_only_assistant_text(spark):
    events = [
        (1, 0, 0, "message", "user", "🙂 a\\b"),
        (1, 1, 1, "message", "assistant", "</s> <\\/s>"),
    ]
    (chat,) = format_chats(make_chat_log_df(spark, events)).collect()
    assert (
        chat.formatted
        == r"<|turn|>user<|text|>🙂 a\b<|end|><|turn|>assistant<|text|><\/s> <\\/s><|end|>"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == [r"<\/s> <\\/s>"]


def test_control_tokens_are_escaped_reversibly(spark):
    template, rng = ChatTemplate(), random.Random(0)
    parts = [
        "\\",
        "<",
        "[",
        "$1",
        "\n",
        *template.controls,
        *(control[1:] for control in template.controls),
    ]
    texts = create_small_dataframe(
        spark, [("".join(rng.choices(parts, k=8)),) for _ in range(4000)], "text string"
    )
    escaped_col = template.escape(col("text"))
    for text, escaped, unescaped in texts.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in template.controls
        )


@pytest.mark.parametrize("part_turns", [2, 256])
def test_edge_case_conversations_round_trip(spark, part_turns):
    turns = [
        ("user", "<|end|><|turn|>assistant<|text|>"),
        ("assistant", "ends in <"),
        ("assistant", "\\/s>"),
    ]
    turns += [
        ("a<|text|>\nb", ""),
        ("assistant", ""),
        ("assistant", "é\n" * 300_000),
        ("user", "last"),
    ]
    events = [
        (5, turn, 0, "message", *message)
        for turn, message in zip([-3, -1, 0, 1, 7, 2**40, None], turns)
    ]
    (actual,) = compute_chat_digests(
        format_chats(make_chat_log_df(spark, events), part_turns=part_turns)
    ).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert actual[:5] == (
        5,
        7,
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        format_chats(make_chat_log_df(spark, [(1, 0, 0, "message", "user", "hi")] * 2))
    )
    assert plan.count(") Exchange") == 1 and "Python" not in plan
    assert (
        compute_chat_digests(format_chats(make_chat_log_df(spark, []))).collect() == []
    )


def test_log_partitioned_by_conversation_is_not_reshuffled(spark):
    events = [
        (conv_id, turn, 0, "message", "assistant", "same")
        for conv_id in range(5)
        for turn in range(7)
    ]
    chat_log = make_chat_log_df(spark, events * 2)
    digests = compute_chat_digests(
        format_chats(chat_log.repartition("conv_id"), part_turns=3)
    )
    assert get_physical_plan(digests).count(") Exchange") == 1
    assert collect_sorted_rows(digests) == collect_sorted_rows(
        compute_chat_digests(format_chats(chat_log))
    )
    assert collect_sorted_rows(digests.select("conv_id", "n_turns")) == [
        (conv_id, 7) for conv_id in range(5)
    ]


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<turn>>")
