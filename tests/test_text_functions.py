"""Tokenizers, line splitting and hashtag extraction on hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomkit.functions.text import hashtags, split_space, split_whitespace, text_lines
from loomkit.operators import text

# Each line: (input, single-space tokens, whitespace tokens). The single-space
# results follow how a regex split on one space behaves in the JDK: inner and
# leading empty tokens kept, trailing ones dropped.
TOKEN_CASES = [
    ("a  b", ["a", "", "b"], ["a", "b"]),
    (" a", ["", "a"], ["a"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("", [""], []),
    (" ", [], []),
    ("a\tb", ["a\tb"], ["a", "b"]),
    ("a\x0bb", ["a\x0bb"], ["a\x0bb"]),
    ("a b c", ["a b", "c"], ["a b", "c"]),
    ("x\fy\r\nz", ["x\fy\r\nz"], ["x", "y", "z"]),
]


@pytest.mark.parametrize("line,space,whitespace", TOKEN_CASES)
def test_tokenizers(spark, line, space, whitespace):
    df = spark.createDataFrame([(line,)], "s string")
    row = df.select(split_space("s").alias("a"), split_whitespace("s").alias("b")).first()
    assert row.a == space
    assert row.b == whitespace


LINE_CASES = [
    ("", None),
    ("a", ["a"]),
    ("a\n", ["a"]),
    ("a\n\n", ["a", ""]),
    ("\n", [""]),
    ("a\r\nb", ["a", "b"]),
    ("a\r\r\nb\r", ["a\r", "b\r"]),
    ("a\rb\nc", ["a\rb", "c"]),
    ("  \n\tx \r\n", ["  ", "\tx "]),
]


@pytest.mark.parametrize("content,lines", LINE_CASES)
def test_text_lines(spark, content, lines):
    df = spark.createDataFrame([(content,)], "c string")
    assert df.select(text_lines("c").alias("l")).first().l == lines


def test_lines_of_numbers_lines(spark):
    df = spark.createDataFrame([("p", "h\r\n1\n\nh"), ("q", ""), ("r", "only\n")], "path string, content string")
    rows = sorted(text.lines_of(df).collect())
    assert [(r.path, r.line_no, r.line) for r in rows] == [
        ("p", 1, "h"), ("p", 2, "1"), ("p", 3, ""), ("p", 4, "h"), ("r", 1, "only"),
    ]


def test_count_lines_matches_lines(spark):
    contents = ["", "a", "a\n", "a\n\n", "\n", "a\r\nb", "x\ny\nz"]
    df = spark.createDataFrame([(c,) for c in contents], "content string")
    expected = text.lines_of(df.withColumn("path", F.lit("p"))).count()
    assert text.count_lines(df).first().n_lines == expected == 10


def test_hashtags(spark):
    df = spark.createDataFrame([("#a x#b # #A #a, ＃c #a\t#d",)], "text string")
    assert df.select(hashtags("text").alias("t")).first().t == ["#a", "#", "#A", "#a,", "#a\t#d"]


def test_keyword_token_counts_counts_tokens_not_lines(spark):
    lines = spark.createDataFrame([("Spark has a lab",), ("spark bar",), ("SparkContext abba",)], "line string")
    row = text.keyword_token_counts(lines, "Spark", ("a", "b")).first()
    # "Spark", "has", "a", "lab" contain 'a' (4); "lab" contains 'b' (1);
    # "SparkContext" and "abba" contain 'a'; "abba" contains 'b'.
    assert (row.tokens_with_a, row.tokens_with_b) == (6, 2)


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word string, cnt bigint")
    rows = text.top_words(counts, 3).collect()
    assert [(r.pos, r.word, r.cnt) for r in rows] == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


def test_word_count_sum_equals_tokens(spark):
    lines = spark.createDataFrame([("a  b",), ("",), (" ",), ("a b  ",)], "line string")
    counts = {r.word: r.cnt for r in text.word_count(lines).collect()}
    assert counts == {"a": 2, "": 2, "b": 2}
