"""Batch jobs over the ``posts`` table: hashtags, rankings, samples, hooks.

A hashtag is a token of the post text, split at single spaces, that starts
with '#'. Tags are compared by exact code points.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import hashtags
from loomkit.operators import hooks, pairs, sampling, sketches, text
from loomkit.operators.graph import connected_components
from loomkit.operators.ordering import positions_desc
from loomkit.operators.reuse import stored
from loomkit.sources.tables import read_table

POST_COLUMNS = ("post_id", "created_at", "received_at", "author", "lang", "client", "reply_to", "text")


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every hashtag over all posts, repeats included."""
    return text.hashtag_counts(read_table(spark, folder, "posts", "text"))


def author_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each hashtag per author."""
    return text.author_tag_counts(read_table(spark, folder, "posts", "author", "text"))


def tags_sorted_desc(spark: SparkSession, folder: str) -> DataFrame:
    """All hashtag counts numbered by descending tag (1 = greatest)."""
    return positions_desc(hashtag_counts(spark, folder), "tag").select("tag", "cnt", "pos")


def heavy_hitter_tags(spark: SparkSession, folder: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Hashtags with at least ``phi`` of all tag occurrences (Misra-Gries summaries)."""
    tags = text.tag_occurrences(read_table(spark, folder, "posts", "text"))
    return sketches.heavy_hitters(tags, "tag", phi=phi, eps=eps, out="est_cnt")


def sample_posts(spark: SparkSession, folder: str, fraction: float = 0.5, seed: int = 11) -> DataFrame:
    """Each post row kept independently with probability ``fraction``."""
    return sampling.sample_rows(read_table(spark, folder, "posts", *POST_COLUMNS), fraction, seed)


def sample_posts_with_replacement(spark: SparkSession, folder: str, fraction: float = 0.5, seed: int = 11) -> DataFrame:
    """Each post row repeated a Poisson(``fraction``) number of times."""
    return sampling.sample_with_replacement(read_table(spark, folder, "posts", *POST_COLUMNS), fraction, seed)


def post_tokens(post_id: int, body: str) -> Iterator[tuple]:
    """Example user function: each non-empty space-separated token with its position."""
    if body is None:
        return
    for i, token in enumerate(body.split(" ")):
        if token:
            yield (i, token, token.startswith("#"))


def tokens_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """A user function yielding zero or more rows per post (tokens with positions)."""
    posts = read_table(spark, folder, "posts", "post_id", "text", spread=True)
    return hooks.flat_map(
        posts, post_tokens, "position int, token string, is_tag boolean", inputs=["post_id", "text"], keep=["post_id"]
    )


def tag_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of hashtags used in one post: in how many posts both and each occur, and their Jaccard overlap.

    Repeated deliveries of a post count once.
    """
    tagged = read_table(spark, folder, "posts", "post_id", "text").select("post_id", hashtags("text").alias("tags"))
    once = tagged.where(F.size("tags") > 0).dropDuplicates(["post_id"])
    return pairs.cooccurrences(once, "tags").withColumnsRenamed({"a": "tag_a", "b": "tag_b"})


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation threads: posts joined by chains of replies, with their size, authors and time span.

    ``thread_id`` is the smallest post id of the thread. A reply to an unknown post,
    or to itself, links nothing. Repeated deliveries of a post count once.
    """
    columns = read_table(spark, folder, "posts", "post_id", "reply_to", "author", "created_at")
    posts = stored(columns.dropDuplicates(["post_id"]), "threads-posts")
    replies = posts.select("post_id", "reply_to").where("reply_to != post_id")
    known = replies.join(posts.select(F.col("post_id").alias("reply_to")), "reply_to", "left_semi")
    threads = connected_components(known, "post_id", "reply_to")
    placed = posts.join(threads.withColumnRenamed("node", "post_id"), "post_id", "left")
    return placed.groupBy(F.coalesce("root", "post_id").alias("thread_id")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("author").alias("n_authors"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
