"""Tests for event log compaction and chat template round trips. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from halfstar.llm import chat
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.data import table, add_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHAT_EVENT_SCHEMA = TURN_SCHEMA.replace(
    "role", "message_id bigint, seq int, kind string, role"
)


def test_compacts_out_of_order_deltas_edits_regenerations_and_deletions(spark):
    histories = [
        [("message", "user", "Helo"), ("edit", None, "Hello")],
        [
            ("message", "assistant", "B"),
            ("delta", None, "ad"),
            ("regenerate", None, None),
        ]
        + [
            ("delta", None, "Go"),
            ("delta", None, "o"),
            ("delta", None, "o"),
            ("delta", None, "d"),
        ],
        [("message", "user", "Oops"), ("delete", None, None), ("delta", None, "late")],
        [("message", "user", "Gone"), ("delete", None, None), ("edit", None, "Back")],
        [("delta", None, "No start"), ("typing", "user", "?"), (None, None, "?")],
    ]
    events = [
        (1, turn, 0, seq, *event)
        for turn, history in enumerate(histories)
        for seq, event in enumerate(history)
    ]
    events += [
        *events[3:8],
        (1, 5, 0, None, "delta", None, "b"),
        (1, 5, 0, None, "message", "user", "a"),
    ]
    random.Random(1).shuffle(events)
    messages = chat.compact_message_events(
        add_conflicting_columns(table(spark, events, CHAT_EVENT_SCHEMA))
    )
    assert collect_sorted_rows(messages, "turn", "role", "text") == [
        (0, "user", "Hello"),
        (1, "assistant", "Goood"),
        (3, "user", "Back"),
        (4, "", "No start"),
        (5, "user", "ab"),
    ]


def test_formats_edge_case_rows_with_one_shuffle_and_no_udfs(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 0, None, None),
        (1, 0, "user", "[INST] & [x]"),
    ]
    turns += [
        (1, 1, "tool", "4"),
        (1, 1, "assistant", "😀</s>"),
        (1, 1, "assistant", "😀</s>"),
    ]
    events = chat.turns_to_events(
        add_conflicting_columns(table(spark, turns, TURN_SCHEMA))
    )
    formatted = chat.format_conversations(events)
    reply = "[REPLY]😀&lt;/s></s>"
    tool = "[ROLE]tool[TEXT]4[/ROLE]"
    assert collect_sorted_rows(formatted.drop("part")) == [
        (None, True, "<s>[ROLE][TEXT][/ROLE][INST]last[/INST]", []),
        (
            1,
            True,
            f"<s>[INST]&#91;INST] & [x][/INST]{reply}{reply}{tool}",
            [(39, 8), (58, 8)],
        ),
    ]
    plan = get_physical_plan(formatted)
    assert not re.search("Python|Pandas|Arrow", plan)
    assert plan.count("Exchange hashpartitioning") == 1


def test_arbitrary_text_round_trips_through_multipart_conversation(spark):
    rng = random.Random(2)
    fragments = "<s> </s> [INST] [/INST] [REPLY] [TEXT] [/ROLE] &amp; &lt; &#91; & < [ s> lt; é \\ $1"

    def sample_text():
        return "".join(rng.choices([*fragments.split(), " ", "\n"], k=rng.randrange(8)))

    turns = [
        (rng.choice([*chat.ROLE_DELIMITERS, sample_text()]), sample_text())
        for _ in range(600)
    ]
    turns.append(("assistant", "very long " * 200_000))
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    parts = chat.format_conversations(
        chat.turns_to_events(table(spark, rows, TURN_SCHEMA)), 50
    )
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = parts.select(
        "part", chat.parse_turns(formatted), chat.extract_loss_text(formatted, spans)
    )
    parsed = collect_sorted_rows(parsed.toDF("part", "turns", "masked"))
    assert len(parsed) == 13
    assert [tuple(turn) for _, part_turns, _ in parsed for turn in part_turns] == turns
    assert "".join(row[2] for row in parsed) == "".join(
        text for role, text in turns if role == "assistant"
    )


@pytest.mark.parametrize("number", [7, None])
def test_splits_rows_with_same_turn_number_into_parts(spark, number):
    rows = [(number, number, "user", "same")] * 100 + [
        (number, number, "user", "first")
    ]
    parts = chat.format_conversations(
        chat.turns_to_events(table(spark, rows, TURN_SCHEMA)), 40
    )
    repeated_turn = "[INST]same[/INST]"
    assert collect_sorted_rows(parts, "part", "formatted") == [
        (0, "<s>[INST]first[/INST]" + repeated_turn * 39),
        (1, repeated_turn * 40),
        (2, repeated_turn * 21),
    ]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(parts))


def test_splits_conversation_with_large_turns_by_byte_size(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_BYTES", 1024)
    rows = [(1, turn, "user", str(turn) * 512) for turn in range(5)]
    messages = chat.compact_message_events(
        chat.turns_to_events(table(spark, rows, TURN_SCHEMA))
    )
    assert collect_sorted_rows(messages, "turn", "part") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 2),
    ]


def test_sparse_turn_numbers_produce_single_part_with_bos_token(spark):
    events = [(1, turn, 0, 0, "message", "user", str(turn)) for turn in (0, 1000, 2000)]
    events.append((1, 0, 0, 1, "delete", None, None))
    assert collect_sorted_rows(
        chat.format_conversations(table(spark, events, CHAT_EVENT_SCHEMA))
    ) == [(1, 0, True, "<s>[INST]1000[/INST][INST]2000[/INST]", [])]


def test_empty_event_log_returns_no_rows(spark):
    assert (
        chat.format_conversations(table(spark, [], CHAT_EVENT_SCHEMA)).collect() == []
    )
