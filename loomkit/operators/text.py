"""Text operators: lines, word and line counts, keyword filters and hashtags.

Inputs are DataFrames with a text column; outputs are DataFrames. All counts
are ``groupBy().count()`` plans, so Spark combines counts map-side before the
shuffle and a very frequent word or tag costs one row per task, not one row
per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.functions.text import (
    count_containing,
    hashtags,
    split_space,
    split_whitespace,
    text_lines,
)


def lines_of(files: DataFrame, content: str = "content", path: str = "path") -> DataFrame:
    """One row per line of each file: ``path``, 1-based ``line_no``, ``line``."""
    return files.select(
        F.col(path).alias("path"),
        F.posexplode(text_lines(content)).alias("pos", "line"),
    ).select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def strip_cr(lines: DataFrame, line: str = "line") -> DataFrame:
    """Remove one CR that ended a line read with an LF-only line separator."""
    return lines.withColumn(line, F.regexp_replace(F.col(line), "\\r\\z", ""))


def count_lines(files: DataFrame, content: str = "content") -> DataFrame:
    """Total number of lines without materializing them.

    Each file contributes its LF count, plus one when it is non-empty and its
    last line lacks a terminator.
    """
    c = F.col(content)
    lf = F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit("")))
    tail = F.when((c != "") & ~c.endswith("\n"), 1).otherwise(0)
    return files.agg(F.coalesce(F.sum(lf + tail), F.lit(0)).cast("bigint").alias("n_lines"))


def tokens_of(df: DataFrame, text: str, out: str = "word") -> DataFrame:
    """One row per single-space token of ``text``."""
    return df.select(F.explode(split_space(text)).alias(out))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each single-space token: ``word``, ``cnt``."""
    return tokens_of(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def whitespace_word_count(files: DataFrame, content: str = "content") -> DataFrame:
    """Occurrences of each whitespace-separated token over whole texts."""
    return (
        files.select(F.explode(split_whitespace(content)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def line_frequency(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each distinct line: ``line``, ``cnt``."""
    return lines.groupBy(F.col(line).alias("line")).agg(F.count(F.lit(1)).alias("cnt"))


def grep(lines: DataFrame, keyword: str, line: str = "line") -> DataFrame:
    """Lines containing ``keyword`` as a case-sensitive substring."""
    return lines.where(F.col(line).contains(keyword))


def keyword_token_counts(
    lines: DataFrame, keyword: str = "Spark", needles: tuple[str, str] = ("a", "b"), line: str = "line"
) -> DataFrame:
    """Among lines containing ``keyword``, count tokens containing each needle.

    Both counts come from one pass over the filtered lines; tokens are counted
    inside each line's array, so no row per token is ever produced.
    """
    kept = grep(lines, keyword, line).select(split_space(line).alias("tokens"))
    a, b = needles
    return kept.agg(
        F.coalesce(F.sum(count_containing(F.col("tokens"), a)), F.lit(0)).cast("bigint").alias(f"tokens_with_{a}"),
        F.coalesce(F.sum(count_containing(F.col("tokens"), b)), F.lit(0)).cast("bigint").alias(f"tokens_with_{b}"),
    )


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by ascending word: ``pos``, ``word``, ``cnt``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    ``k`` rows per partition, so only ``k`` rows ever meet in one task.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    rank = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("pos"), "word", "cnt")


def tag_occurrences(posts: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """One row per hashtag occurrence: the ``keep`` columns and ``tag``."""
    return posts.select(*keep, F.explode(hashtags(text)).alias("tag"))


def hashtag_counts(posts: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each hashtag: ``tag``, ``cnt``."""
    return tag_occurrences(posts, text=text).groupBy("tag").agg(F.count(F.lit(1)).alias("cnt"))


def author_tag_counts(posts: DataFrame, author: str = "author", text: str = "text") -> DataFrame:
    """Occurrences of each hashtag per author: ``author``, ``tag``, ``cnt``.

    A prolific author is a hot key, but the partial aggregate collapses it to
    one row per (author, tag) in each task before the shuffle.
    """
    return (
        tag_occurrences(posts, author, text=text)
        .groupBy(author, "tag")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
