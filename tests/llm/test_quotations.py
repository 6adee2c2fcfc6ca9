"""Replies found through quotes, in small conversations made up for the test."""

from __future__ import annotations

from loomkit.llm.quotations import order_by_replies, split_quotes


def test_split_quotes():
    assert split_quotes("a > b\nc") == ("a > b\nc", [])
    text = "> > first\n> second\n> more\nThanks!\n\n>third"
    assert split_quotes(text) == ("Thanks!", [(2, "first"), (1, "second\nmore"), (1, "third")])


def test_messages_follow_what_they_quote(spark):
    # Made-up messages.
    rows = [
        (1, 0, "Shall we meet?"), (1, 1, "The roof leaks.\nWho can help?"), (1, 2, ">shall we   MEET\nYes, at noon."),
        (1, 3, "> the roof leaks\nI can."), (1, 4, "> > Shall we meet?\n> Yes, at noon.\nFine."), (1, 5, "> nobody said this\nHm."),
        (1, 6, None), (2, 0, "> Shall we meet?\nNot here."), (None, 1, "> Shall we meet?\nLost."), (3, 0, ""), (3, 0, ""),
    ]
    df = spark.createDataFrame([(c, t, "user", x, "clash") for c, t, x in rows], "conv_id long, turn long, role string, text string, thread string")
    got = [tuple(x) for x in order_by_replies(df).drop("role").collect()]
    assert got == [
        (None, 1, 1, None, "Lost."),
        (1, 0, 0, None, "Shall we meet?"), (1, 0, 2, 0, "Yes, at noon."), (1, 0, 4, 2, "Fine."),
        (1, 1, 1, None, "The roof leaks.\nWho can help?"), (1, 1, 3, 1, "I can."),
        (1, 5, 5, None, "Hm."), (1, 6, 6, None, None), (2, 0, 0, None, "Not here."), (3, 0, 0, None, ""), (3, 0, 0, None, ""),
    ]


def test_long_chain_and_empty_table(spark):
    rows = [(7, i, "user", (f"> message {i - 1}\n" if i else "") + f"message {i}") for i in range(40)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = order_by_replies(df).collect()
    assert [(x.thread, x.turn, x.reply_to) for x in got] == [(0, i, i - 1 if i else None) for i in range(40)]
    assert order_by_replies(df.limit(0)).count() == 0
