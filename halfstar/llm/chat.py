"""Reconstruct conversations from event logs and render them for training.

An event log has the columns ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and
``text``. The first three form the message key, and ``seq`` orders the events of a message:

``message``     starts the message with its full text or a prefix of it
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the text and restarts; more deltas may follow
``delete``      deletes the message, unless a later event replaces its text

Only built-in Spark functions are used. A regular conversation is shuffled once. An oversized one
is compacted per message and then split into parts by size, regardless of its turn numbers.
"""

import re
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.common.steps import store, materialize_lookup
from halfstar.operators.joins import attach, union_by_name
from halfstar.operators.ordering import weight_before

# Conversations over either limit are split into parts that can be rendered in separate tasks.
TURNS_PER_PART = 256
PART_BYTES = 8 << 20

DELTA, DELETE = "delta", "delete"
RESET_EVENT_KINDS = ("message", "edit", "regenerate", DELETE)

# Chat template: the BOS token, then each turn wrapped in its role's delimiters. Any other role
# uses generic delimiters that include the role name.
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_MARK = "[ROLE]"
TEXT_MARK = "[TEXT]"
END_MARK = "[/ROLE]"
TRAINED_ROLE = "assistant"

_SPECIAL_TOKENS = (
    BOS_TOKEN,
    *chain(*ROLE_DELIMITERS.values()),
    ROLE_MARK,
    TEXT_MARK,
    END_MARK,
)

# Applied to the first character of a special token, and to any "&" that starts one of these escapes.
_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}

# Approximate per-event overhead in bytes, excluding the text.
_EVENT_BYTES = 64

_MESSAGE_KEY = ("conv_id", "turn", "message_id")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to an event log with one message per row."""
    return turns.select(
        "conv_id",
        "turn",
        F.monotonically_increasing_id().alias("message_id"),
        F.lit(0).alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )


def compact_message_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each message's final ``role`` and ``text``, with its ``conv_id``, ``part`` and ``turn``.

    Redelivered events are deduplicated, and events with an unknown or null kind are ignored.
    A null ``seq`` sorts first; ties put deltas last and are then broken by kind and text. The role
    is the first non-null role in event order. A null role or text becomes an empty string. Other
    columns are ignored.
    """
    return union_by_name(
        *(
            messages
            for messages, _ in _compact_by_conversation_size(events, turns_per_part)
        )
    )


def format_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``formatted`` text and training ``loss_spans`` per ``conv_id`` and ``part``.

    Most conversations have a single part, flagged ``is_whole``. For the rest, concatenate the parts
    in ascending order from 0 to get the full text. Each span holds the ``start`` (zero-based, within
    the part) and ``length`` in code points of one assistant message, excluding its delimiters.

    Messages are ordered by turn (nulls last), then by role and text. Text is never truncated, and
    an empty message still produces a turn. A null ``conv_id`` is treated as a regular conversation
    id, and an empty log produces an empty result.
    """
    return union_by_name(
        *(
            _render_template(messages, keys)
            for messages, keys in _compact_by_conversation_size(events, turns_per_part)
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        custom_role = F.substr(
            F.substring_index(turn, TEXT_MARK, 1), F.lit(len(ROLE_MARK) + 1)
        )
        role = unescape(custom_role)
        text = F.substring_index(turn, TEXT_MARK, -1)
        for name, (prefix, _) in ROLE_DELIMITERS.items():
            role = F.when(turn.startswith(prefix), name).otherwise(role)
            body = F.substr(turn, F.lit(len(prefix) + 1))
            text = F.when(turn.startswith(prefix), body).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    closing_pattern = _regex_alternation(
        [END_MARK, *(suffix for _, suffix in ROLE_DELIMITERS.values())]
    )
    turns = F.split(F.replace(formatted, F.lit(BOS_TOKEN)), closing_pattern)
    return F.transform(F.array_remove(turns, ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text covered by the loss spans."""
    texts = F.transform(
        loss_spans, lambda span: F.substr(formatted, span.start + 1, span.length)
    )
    return F.array_join(F.transform(texts, unescape), "")


def escape_special_tokens(text: Column) -> Column:
    """Escape the chat template's special tokens, leaving ordinary text unchanged."""
    for char, escaped in _ESCAPES.items():
        reserved_tokens = _ESCAPES.values() if char == "&" else _SPECIAL_TOKENS
        suffix_pattern = _regex_alternation(
            [token[1:] for token in reserved_tokens if token[0] == char]
        )
        text = F.regexp_replace(text, f"{re.escape(char)}(?={suffix_pattern})", escaped)
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape_special_tokens``."""
    for char, escaped in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def _compact_by_conversation_size(
    events: DataFrame, turns_per_part: int
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield ``(messages, partition keys)`` for regular conversations, then for any oversized ones."""
    valid_events = events.filter(F.col("kind").isin(DELTA, *RESET_EVENT_KINDS)).select(
        _conversation_join_key(), *_MESSAGE_KEY, "seq", "kind", "role", "text"
    )
    sizes = valid_events.groupBy("conversation").agg(
        F.count_if(F.col("kind") != DELTA).alias("n_starts"),
        F.sum(F.zeroifnull(F.octet_length("text")) + _EVENT_BYTES).alias("n_bytes"),
    )
    is_oversized = (F.col("n_starts") > turns_per_part) | (
        F.col("n_bytes") > PART_BYTES
    )
    oversized = materialize_lookup(
        sizes.filter(is_oversized).select("conversation"), "conversation"
    )

    regular_messages = _compact_events(
        attach(valid_events, oversized, how="anti").repartition("conv_id")
    )
    yield regular_messages.selectExpr("*", "0L AS part", "true AS is_whole"), [
        "conv_id"
    ]
    if oversized.n_rows:
        yield _split_into_parts(
            _compact_events(attach(valid_events, oversized, how="semi")), turns_per_part
        ), ["conv_id", "part"]


def _compact_events(events: DataFrame) -> DataFrame:
    event = F.struct(
        "seq", (F.col("kind") == DELTA).alias("appends"), "kind", "text", "role"
    )
    histories = events.groupBy(*_MESSAGE_KEY).agg(
        F.sort_array(F.collect_set(event)).alias("events")
    )
    n_events = F.size("events")
    n_since_reset = F.array_position(F.reverse("events.appends"), False)
    n_current = F.when(n_since_reset > 0, n_since_reset).otherwise(n_events).cast("int")
    current_df = histories.withColumn(
        "current", F.slice("events", -n_current, n_current)
    )
    return current_df.filter(F.col("current")[0]["kind"] != DELETE).select(
        *_MESSAGE_KEY,
        F.coalesce(F.get(F.array_compact("events.role"), 0), F.lit("")).alias("role"),
        F.array_join("current.text", "").alias("text"),
    )


def _split_into_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign parts by cumulative message size. A minimum size also caps the turns per part."""
    min_bytes = max(PART_BYTES // turns_per_part, 1)
    message_bytes = F.greatest(F.octet_length("text"), F.lit(min_bytes))
    materialized_df = store(messages.select(_conversation_join_key(), "*"))
    offsets_df = weight_before(
        materialized_df,
        [*_turn_order(), "message_id"],
        message_bytes,
        keys=["conversation"],
    )
    part_expr = f"before div {min_bytes * turns_per_part} AS part"
    return offsets_df.selectExpr(*messages.columns, part_expr, "false AS is_whole")


def _render_template(messages: DataFrame, keys: list[str]) -> DataFrame:
    role = F.col("role")
    opening = F.concat(F.lit(ROLE_MARK), escape_special_tokens(role), F.lit(TEXT_MARK))
    closing = F.lit(END_MARK)
    for name, (prefix, suffix) in ROLE_DELIMITERS.items():
        opening = F.when(role == name, prefix).otherwise(opening)
        closing = F.when(role == name, suffix).otherwise(closing)
    body = escape_special_tokens(F.col("text"))
    turns = messages.withColumns({"opening": opening, "body": body, "closing": closing})

    window = Window.partitionBy(*keys).orderBy(*_turn_order())
    rendered = F.concat("opening", "body", "closing")
    end_offset = F.sum(F.length(rendered)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bos_prefix = F.when(F.col("part") == 0, BOS_TOKEN).otherwise("")
    offsets_df = turns.withColumn("end", end_offset + F.length(bos_prefix))
    span = F.struct(
        (F.col("end") - F.length("closing") - F.length("body")).alias("start"),
        F.length("body").cast("bigint").alias("length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", rendered.alias("text"))))
    return offsets_df.groupBy("conv_id", "part", "is_whole").agg(
        F.concat(bos_prefix, F.array_join(sorted_turns["text"], "")).alias("formatted"),
        F.sort_array(F.collect_list(F.when(role == TRAINED_ROLE, span))).alias(
            "loss_spans"
        ),
    )


def _conversation_join_key() -> Column:
    """Wrap ``conv_id`` in a struct to get a null-safe join key."""
    return F.struct("conv_id").alias("conversation")


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
