"""Tests for event log replay and the chat template. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, strategies

from shelfcast.llm import chat, chat_template
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, table

EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
ADVERSARIAL_TEXT = strategies.lists(
    strategies.sampled_from(
        [*chat_template.CONTROL_STRINGS, *"\\<[/s>\né", "INST]", "<SYS>>"]
    )
).map("".join)
ROLE = strategies.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT


def conversations(parts):
    turns = {}
    for conv_id, _, formatted in collect_sorted_rows(
        parts, "conv_id", "part", "formatted"
    ):
        turns.setdefault(conv_id, []).extend(chat_template.read(formatted))
    return turns


@given(strategies.lists(strategies.tuples(ROLE, ADVERSARIAL_TEXT)))
def test_template_round_trips_adversarial_turns(turns):
    formatted, loss_spans = chat_template.render(turns)
    assert chat_template.read(formatted) == turns
    loss_texts = [
        chat_template.unescape(formatted[start:end]) for start, end in loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_template_escapes_control_strings_and_rejects_malformed_input():
    assert chat_template.render([("user", "[/INST]<s>"), ("assistant", "no")]) == (
        r"[INST][\/INST]<\s>[/INST]<s>no</s>",
        [(28, 30)],
    )
    for malformed in ("[INST]a</s>", "a<s></s>", "<s>a"):
        with pytest.raises(ValueError, match="template"):
            chat_template.read(malformed)


def test_replay_applies_deltas_edits_and_regenerations():
    events = [
        (0, "message", "user", "Hi"),
        (1, "message", "assistant", "He"),
        (1, "delta", "", "llo"),
        (2, "message", "user", "Bye"),
    ]
    assert chat.replay_events(events) == [
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "Bye"),
    ]
    events += [
        (1, "regenerate", "", ""),
        (1, "delta", "", "Hey"),
        (2, "delta", "", "too late"),
    ]
    assert chat.replay_events(events) == [("user", "Hi"), ("assistant", "Hey")]
    assert chat.replay_events([*events, (0, "edit", "", "Ho")]) == [("user", "Ho")]


def test_out_of_order_and_duplicate_events_match_sequential_replay(
    spark, many_partitions
):
    rng = random.Random(9)
    event_log = []
    expected = {}
    for conv_id in range(60):
        events = [
            (
                rng.randrange(-4, 12),
                *rng.choices(chat.KINDS, [9, 1, 1, 9]),
                role,
                f"{n} ",
            )
            for n, role in enumerate(
                ["user", "assistant"] * (600 if conv_id == 0 else 15)
            )
        ]
        expected[conv_id] = chat.replay_events(events)
        event_log += [(conv_id, seq, *event) for seq, event in enumerate(events)]
    events_df = table(
        spark, EVENT_SCHEMA, rng.sample(event_log, len(event_log)) + event_log[::3]
    )
    assert (
        conversations(chat.format_conversations(events_df, turns_per_part=3))
        == expected
    )


def test_handles_nulls_ties_and_long_texts(spark):
    event_log = [
        (1, 5, None, "message", "tool", "last"),
        (1, 5, 0, "delta", None, "b"),
        (1, 5, 0, "delta", None, "a"),
        (1, None, 0, "message", None, None),
        (1, 6, 0, None, "user", "ignored"),
        (2, 1, 0, "delta", "user", "of nothing"),
        (None, 1, 0, "edit", "user", "x" * 3_000_000),
    ]
    events_df = with_conflicting_columns(
        table(spark, EVENT_SCHEMA, event_log), "part formatted"
    )
    assert conversations(chat.format_conversations(events_df)) == {
        1: [("", "ab"), ("tool", "last")],
        None: [("user", "x" * 3_000_000)],
    }
    assert (
        chat.compute_round_trip_digests(
            chat.format_conversations(events_df.limit(0))
        ).collect()
        == []
    )


def test_round_trip_digests_cover_all_conversation_parts(spark):
    turns = [(0, "user", "</s>"), (1, "assistant", "\N{PACKAGE}<s>"), (2, "user", None)]
    turns += [(3, "assistant", "again"), (3, "assistant", "again"), (3, "user", "tie")]
    schema = "conv_id long, turn long, role string, text string"
    events_df = chat.turns_to_events(
        table(spark, schema, [(7, *turn) for turn in reversed(turns)])
    )
    messages = [(role, text or "") for _, role, text in turns]
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "\N{PACKAGE}<s>againagain"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert collect_sorted_rows(
        chat.compute_round_trip_digests(chat.format_conversations(events_df, 2))
    ) == [(7, 6, digests[0], 14, digests[1], len(chat_template.render(messages)[0]))]
