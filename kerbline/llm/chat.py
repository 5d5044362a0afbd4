"""Convert chat event logs to training text with a loss mask, using only Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    lag,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from kerbline.llm.columns import empty_if_null

# Event kinds. Every kind except a delta resets the message text.
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_PART_KEYS = ["conv_id", "part"]


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    These markers and the ``reserved`` markers of other templates are control strings. Inside a role
    or text, they are escaped by inserting a backslash after the first character. Sequences that already
    look escaped get another backslash, so escaping is reversible. Other backslashes are unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        opening_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or opening_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, and no backslash or opening character inside"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    @property
    def _opener(self) -> str:
        """Regex matching the first character of a control string.

        The leading character class avoids evaluating the alternation at non-matching characters.
        """
        first_chars = _escape_regex(
            "".join(sorted({control[0] for control in self.controls}))
        )
        lookarounds = (
            rf"(?<={_escape_regex(control[0])})(?=\\*+{_escape_regex(control[1:])})"
            for control in self.controls
        )
        return f"[{first_chars}](?:{'|'.join(lookarounds)})"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener, r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._opener})\\", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                self.unescape(substring_index(turn, self.text_start, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        pattern = (
            f"(?s){_escape_regex(self.turn_start)}(.*?){_escape_regex(self.turn_end)}"
        )
        return transform(regexp_extract_all(formatted, lit(pattern)), parse_turn)

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped, concatenated text covered by the loss mask."""
        span_texts = transform(
            spans,
            lambda span: self.unescape(formatted.substr(span.start + 1, span.length)),
        )
        return array_join(span_texts, "")


def resolve_final_messages(events: DataFrame, part_turns: int = 256) -> DataFrame:
    """Replay an event log and return each message's final ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``, and need not be sorted.
    A turn's events are applied in ``seq`` order: a message, edit or regeneration sets the text, a delta
    appends to it, and a deletion removes the turn until its text is set again. The latest non-null
    role is used. The log is shuffled once, by conversation and ``part`` (a range of ``part_turns``
    turn numbers), so very long conversations are distributed across tasks. A log that is already
    partitioned or bucketed by ``conv_id`` is not shuffled.

    Redelivered events are deduplicated, and events with an unknown or null kind are dropped. A null
    ``seq`` sorts first; within one ``seq``, deltas sort last and ties are broken by kind and text. Null
    texts and roles become empty strings. A null ``conv_id`` is treated as one conversation, and a null
    ``turn`` as the last turn, in a null part. Other columns are ignored.
    """
    valid_events = events.filter(
        col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    )
    event = struct(
        "seq",
        (col("kind") == DELTA).alias("adds"),
        "kind",
        empty_if_null("text").alias("text"),
        "role",
    )
    part = expr(f"turn DIV {part_turns:d}")
    dedup_key = struct("turn", "event")
    is_duplicate = (
        lag(dedup_key)
        .over(Window.partitionBy(*_PART_KEYS).orderBy("turn", "event"))
        .eqNullSafe(dedup_key)
    )
    logs = valid_events.select(
        "conv_id", part.alias("part"), "turn", event.alias("event")
    )
    logs = logs.withColumn("redelivered", is_duplicate).filter("NOT redelivered")
    logs = logs.groupBy(*_PART_KEYS, "turn").agg(
        sort_array(collect_list("event")).alias("log")
    )

    last_reset_idx = array_max(
        transform("log", lambda event, idx: when(event.adds, 0).otherwise(idx))
    )
    current_logs = logs.withColumn(
        "current", F.slice("log", last_reset_idx + 1, size("log"))
    )
    role = empty_if_null(try_element_at(array_compact("log.role"), lit(-1)))
    active_turns = current_logs.filter(col("current")[0].kind != DELETE)
    return active_turns.select(
        *_PART_KEYS,
        "turn",
        role.alias("role"),
        array_join("current.text", "").alias("text"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    part_turns: int = 256,
) -> DataFrame:
    """Format the messages from `resolve_final_messages` as training text with loss spans.

    Returns ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``. A conversation's full
    text is its parts concatenated in order, with the null part last. Each span covers one ``target_role``
    message and gives its zero-based ``start`` within the part and its ``length``, both in code points.
    Conversations with no remaining messages are omitted.
    """
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.text_start)
    )
    turns = resolve_final_messages(events, part_turns).withColumns(
        {"heading": header, "body": template.escape(col("text"))}
    )
    formatted_turn = concat("heading", "body", lit(template.turn_end))
    turns = turns.withColumns({"whole": formatted_turn, "length": length("body")})
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (
        F.sum(length("whole")).over(running_window)
        - col("length")
        - len(template.turn_end)
    )
    turns_with_offsets = turns.withColumn("start", start.cast("int"))
    span = when(col("role") == target_role, struct("start", "length"))
    return turns_with_offsets.groupBy(*_PART_KEYS).agg(
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list(struct("start", "whole"))).whole, "").alias(
            "formatted"
        ),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and compute counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed, and
    ``loss_sha256`` covers the text under the loss mask. Comparing them with the source verifies that
    formatting was lossless. The digests cannot be combined from per-part digests, so this is the only
    step that requires a whole conversation to fit in one row.
    """
    formatted = col("formatted")
    newline = lit("\n")
    parsed_chats = chats.select(
        *_PART_KEYS,
        template.turns(formatted).alias("turns"),
        template.masked_text(formatted, col("loss_spans")).alias("masked"),
        length(formatted).alias("chars"),
    )
    turns_text = array_join(
        transform("turns", lambda turn: concat(turn.role, newline, turn.text, newline)),
        "",
    )

    def hash_parts(text: Column) -> Column:
        parts = sort_array(
            collect_list(struct(isnull("part"), "part", text.alias("text")))
        )
        return sha2(array_join(parts.text, ""), 256)

    return parsed_chats.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        hash_parts(turns_text).alias("turns_sha256"),
        F.sum(length("masked")).alias("loss_chars"),
        hash_parts(col("masked")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
