"""Tests for quote-based message threading and chat formatting. All messages are synthetic."""

import random

import pytest

from pedalcast.llm.quotations import build_chats, format_chats, thread_messages
from tests.llm.corpora import (
    documents,
    generate_text,
    has_python_operator,
    to_sorted_tuples,
    with_clashing_columns,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NESTED_QUOTE_TEXT = ">> The docks at the station are full.\n> > Where else can I park?\n> Try the market.\nOk"
THREAD_ROWS = [
    (1, 0, "user", "The docks at the station are full. Where else can I park?\nThanks"),
    (1, 1, "user", "Is there a discount for students?"),
    (
        1,
        2,
        "staff",
        "A rider wrote:\r\n> WHERE else can\r\n> I park\r\n\r\nTry the market.",
    ),
    (1, 3, "staff", "> Is there a discount for students?\nYes.\n> Thanks\nNot at all."),
    (1, 4, "user", NESTED_QUOTE_TEXT),
    (2, 0, "user", "> Is there a discount for students?"),
]


def test_nested_partial_and_rewrapped_quotes_resolve_to_parent(spark):
    threaded_df = thread_messages(documents(spark, THREAD_ROWS, SCHEMA))
    assert sorted(row[:2] + row[3:] for row in threaded_df.collect()) == [
        (1, 0, THREAD_ROWS[0][3], 0, None, 0, 0),
        (1, 1, THREAD_ROWS[1][3], 0, None, 0, 3),
        (1, 2, "Try the market.", 1, 0, 1, 1),
        (1, 3, "Yes.\nNot at all.", 1, 1, 1, 4),
        (1, 4, "Ok", 2, 2, 2, 2),
        (2, 0, "", 1, None, 0, 0),
    ]
    chats_df = format_chats(
        threaded_df.filter("turn > 1 OR conv_id = 2"), "%s: %s|", messages_per_chat=3
    )
    assert not has_python_operator(chats_df)
    assert sorted(chats_df.select("conv_id", "part", "text").collect()) == [
        (1, 0, "staff: Try the market.|user: Ok|"),
        (1, 1, "staff: Yes.\nNot at all.|"),
        (2, 0, ""),
    ]


@pytest.mark.parametrize("messages_per_row", [0, 64])
def test_short_quotes_link_unless_ambiguous_without_fallback_to_deeper_quotes(
    spark, messages_per_row
):
    question = "Is the dock at the market open?"
    cases = [
        (question, None, 0),
        (f"> {question}\nYes.", 0, 1),
        ("> Yes.\n👍", 1, 2),
        (f"> > {question}\n> Yes.\nYes.", 1, 2),
        (f"> > {question}\n> Yes.\nTwo of you said that.", None, 0),
        (f"> > {question}\n> Nobody here has written this line.\nWho did?", None, 0),
        ("> > Yes.\n> 👍\nGlad to help.", 2, 3),
        (f"> > {question}\n>\nA blank line quotes nothing.", 0, 1),
    ]
    rows = [(1, turn, "user", text) for turn, (text, *_) in enumerate(cases)]
    input_df = documents(spark, [*rows, rows[1], (2, 0, "user", "Yes.")], SCHEMA)
    threaded_df = thread_messages(input_df, messages_per_row=messages_per_row).filter(
        "conv_id = 1"
    )
    actual = threaded_df.select("turn", "parent_turn", "reply_depth").collect()
    assert sorted(actual) == [
        (turn, *parent_and_depth) for turn, (_, *parent_and_depth) in enumerate(cases)
    ]


@pytest.mark.parametrize("messages_per_row", [119, 120])
def test_positions_match_preorder_traversal(spark, messages_per_row):
    rng = random.Random(0)
    parents = {
        n: rng.choice([None, 0, n - 1, n - 1, n - 1, n // 2]) for n in range(1, 120)
    }
    parents[0] = None
    rows = [
        (
            7,
            n,
            "user",
            (
                generate_text(n, 6)
                if parent is None
                else f"> {generate_text(parent, 6)}\n{generate_text(n, 6)}"
            ),
        )
        for n, parent in parents.items()
    ]

    def traverse(parent, depth):
        for turn in sorted(n for n in parents if parents[n] == parent):
            yield turn, parent, depth
            yield from traverse(turn, depth + 1)

    actual = thread_messages(
        documents(spark, rows, SCHEMA), messages_per_row=messages_per_row
    )
    actual = actual.select("position", "turn", "parent_turn", "reply_depth").collect()
    assert sorted(actual) == [
        (position, *node) for position, node in enumerate(traverse(None, 0))
    ]


@pytest.mark.parametrize("messages_per_row", [0, 4, 64])
def test_handles_edge_case_rows(spark, messages_per_row):
    first_text = generate_text(1, 5)
    later_text = generate_text(2, 5)
    long_text = "\n".join(generate_text(n, 8) for n in range(10, 3_000))
    rows = [
        (None, 0, None, f"> {later_text}\n{first_text}"),
        (None, 1, "b", first_text),
        (None, 1, "a", later_text),
        (None, 1, "a", later_text),
        (None, None, "a", f"> {first_text}"),
        (3, 0, "a", None),
        (3, 1, "a", long_text),
        (3, 2, "b", "> " + long_text.replace("\n", "\n> ")),
    ]
    input_df = with_clashing_columns(documents(spark, rows, SCHEMA), "body", "position")
    threaded_df = thread_messages(input_df, messages_per_row=messages_per_row)
    actual = threaded_df.select(
        "conv_id", "turn", "role", "parent_turn", "position"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [
            (None, 0, None, None, 0),
            (None, None, "a", 0, 1),
            (None, 1, "a", None, 2),
            (None, 1, "b", None, 3),
            (3, 0, "a", None, 0),
            (3, 1, "a", None, 1),
            (3, 2, "b", 1, 2),
        ]
    )
    texts = dict(
        format_chats(threaded_df, "%s: %s|").select("conv_id", "text").collect()
    )
    assert texts == {
        None: f"unknown: {first_text}|a: {later_text}|b: {first_text}|",
        3: f"a: {long_text}|",
    }


def test_empty_table(spark):
    assert format_chats(thread_messages(documents(spark, [], SCHEMA))).count() == 0
    assert build_chats(documents(spark, [], SCHEMA)).count() == 0


def test_build_chats_handles_mixed_short_and_long_conversations(spark):
    chats_df = build_chats(
        documents(spark, THREAD_ROWS, SCHEMA), "%s: %s|", messages_per_chat=3
    )
    assert not has_python_operator(chats_df)
    assert sorted(chats_df.select("conv_id", "part", "text").collect()) == [
        (1, 0, f"user: {THREAD_ROWS[0][3]}|staff: Try the market.|user: Ok|"),
        (1, 1, f"user: {THREAD_ROWS[1][3]}|staff: Yes.\nNot at all.|"),
        (2, 0, ""),
    ]


def test_tied_turns_are_ordered_independently_of_input_order(spark):
    question = generate_text(0, 6)
    answers = [
        (1, 1, "staff", f"> {question}\n{generate_text(n, 6)}") for n in range(1, 6)
    ]
    rows = [(1, 0, "user", question), *answers, *answers[:2] * 50]
    baseline, *other_results = (
        sorted(threaded_df.select("position", "*").collect())
        for input_df in (
            documents(spark, rows, SCHEMA),
            documents(spark, rows[::-1], SCHEMA),
        )
        for threaded_df in (
            thread_messages(input_df),
            thread_messages(input_df, messages_per_row=200),
        )
    )
    assert other_results == [baseline] * 3
    assert [(row[0], row["reply_depth"]) for row in baseline] == [
        (n, min(n, 1)) for n in range(6)
    ]
