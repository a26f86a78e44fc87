"""Tests for quotation linking and conversation formatting. All messages are synthetic."""

import pyarrow as pa
from pyspark.sql import GroupedData

from tests.comparing import assert_same_rows
from tests.llm.corpora import table
from threadloom.llm import quotations
from threadloom.llm.quotations import format_conversations, link_quotations

LONG_TEXT = "Many words follow here. " * 20_000

MAILING_LIST = [
    (1, 0, "ann", "Which loom is best? I weave wool."),
    (1, 1, "bob", "Is anyone selling yarn?"),
    (
        1,
        2,
        "cy",
        "On Monday, Ann wrote:\r\n> WHICH loom\r\n> is best?\r\n\r\nA floor loom.",
    ),
    (
        1,
        3,
        "dee",
        "> I weave wool.\nThen a table loom.\n> not in the archive\nOr a frame.",
    ),
    (1, 4, "ann", "Too large.\n> > Which loom is best? I weave wool.\n> A floor loom."),
    (1, 4, "ann", "Too large.\n> > Which loom is best? I weave wool.\n> A floor loom."),
    (1, 5, "eve", "> A lost message.\n>> Is anyone selling yarn?\nI am."),
    (2, 9, "fay", "> Which loom is best?\nThat was another list."),
    (None, None, None, None),
    (None, 1, "gus", LONG_TEXT),
    (None, 2, None, "> Many words follow here"),
]


def messages(spark, rows):
    return table(
        spark,
        rows,
        thread_id=pa.int64(),
        sent=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def test_links_replies_to_quoted_messages(spark):
    linked_df = link_quotations(messages(spark, MAILING_LIST))
    chats_df = format_conversations(linked_df, "%s: %s|", turns_per_part=3)
    expected = [
        (
            1,
            0,
            [0, 1, 2],
            "ann: Which loom is best? I weave wool.|cy: A floor loom.|ann: Too large.|",
        ),
        (1, 1, [1], "dee: Then a table loom.\n\nOr a frame.|"),
        (1, 0, [0, 1], "bob: Is anyone selling yarn?|eve: I am.|"),
        (2, 0, [0], "fay: That was another list.|"),
        (None, 0, [0], "unknown: |"),
        (None, 0, [0, 1], f"gus: {LONG_TEXT.strip()}|unknown: |"),
    ]
    assert_same_rows(
        chats_df.select("thread_id", "part", "messages.depth", "chat"), expected
    )


def test_messages_are_ordered_without_python_workers(spark, monkeypatch):
    monkeypatch.setattr(GroupedData, "applyInArrow", None)
    linked_df = link_quotations(messages(spark, MAILING_LIST[:3]))
    assert_same_rows(
        linked_df.select("role", "turn"), [("ann", 0), ("bob", 0), ("cy", 1)]
    )


def test_links_common_passage_to_latest_source_message(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(quotations, "_BAND_BITS", 2)
    rows = [
        (1, n, "user", "Go on." if n % 7 == 0 else f"> Go on.\nPart {n}")
        for n in range(40)
    ]
    linked_df = link_quotations(messages(spark, rows))
    assert_same_rows(linked_df.select("sent", "turn"), [(n, n % 7) for n in range(40)])


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(link_quotations(messages(spark, []))).collect() == []
