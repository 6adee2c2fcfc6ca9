"""Streaming jobs over posts read as a stream of Parquet files.

Each job reads the posts files of a folder as a stream, runs until the
available input is processed, and returns the job's final result as a batch
DataFrame read from its output folder. ``out`` and ``checkpoint`` default to
fresh folders under the session's checkpoint folder; pass the same ones
again to resume a stopped job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import work_dir
from loomkit.sources.tables import read_table
from loomkit.streaming import archive, jobs, windows
from loomkit.streaming.sources import file_stream

POSTS_PATTERN = "posts.parquet"

# Window settings of the stream jobs: 5-second tumbling word windows, 60-second
# tag windows sliding by 2 seconds, 60-second creation-time tag windows, and
# ten tags per ranked window.
WORD_WINDOW = "5 seconds"
TAG_WINDOW = "60 seconds"
TAG_SLIDE = "2 seconds"
TOP_TAGS = 10

# How far the latest post must be past a window's end before the window is first
# written. Posts that come later still count: their windows are written again.
CLOSING_DELAY = "10 minutes"


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = work_dir(spark, name)
    return out or os.path.join(base, "out"), checkpoint or os.path.join(base, "checkpoint")


def _posts_stream(spark: SparkSession, folder: str, pattern: str = POSTS_PATTERN, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, folder, pattern, max_files_per_trigger=max_files)


def stream_hashtags(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None,
) -> DataFrame:
    """Every hashtag occurrence with its post id and arrival time, appended as it arrives."""
    out, checkpoint = _paths(spark, "stream-hashtags", out, checkpoint)
    jobs.stream_tags_to_parquet(_posts_stream(spark, folder, pattern, max_files), out, checkpoint)
    return spark.read.parquet(out)


def _windowed(
    spark: SparkSession, folder: str, name: str, key: str, length: str, slide: str, time_col: str,
    handle, out: str | None, checkpoint: str | None, pattern: str, max_files: int | None,
    interval: str | None = None, delay: str = CLOSING_DELAY,
) -> DataFrame:
    out, checkpoint = _paths(spark, name, out, checkpoint)
    posts = _posts_stream(spark, folder, pattern, max_files)
    events = jobs.tag_occurrences(posts, time_col) if key == "tag" else jobs.word_occurrences(posts, time_col)
    windows.run_windows(events, time_col, [key], length, slide, delay, out, checkpoint, handle, interval=interval)
    result = windows.read_windows(spark, out)
    if result is None:
        return spark.createDataFrame([], f"window_start timestamp, window_end timestamp, {key} string, cnt bigint")
    return result


def stream_tumbling_word_count(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None, interval: str | None = "1 second",
) -> DataFrame:
    """Word counts per 5-second tumbling window of arrival time, micro-batches at a fixed interval."""
    return _windowed(
        spark, folder, "stream-words-5s", "word", WORD_WINDOW, WORD_WINDOW, "received_at",
        windows.write_overwrite, out, checkpoint, pattern, max_files, interval,
    )


def stream_sliding_tag_count(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None,
) -> DataFrame:
    """Hashtag counts per 60-second window of arrival time sliding by 2 seconds."""
    return _windowed(
        spark, folder, "stream-tags-60s", "tag", TAG_WINDOW, TAG_SLIDE, "received_at",
        windows.write_overwrite, out, checkpoint, pattern, max_files,
    )


def _ranking(by: str, k: int = TOP_TAGS):
    def handle(counts: DataFrame, target: str) -> None:
        windows.write_overwrite(windows.rank_windows(counts, "tag", by, k), target)

    return handle


def _ranked_windows(
    spark: SparkSession, folder: str, by: str, name: str, out: str | None, checkpoint: str | None,
    pattern: str, max_files: int | None,
) -> DataFrame:
    result = _windowed(
        spark, folder, name, "tag", TAG_WINDOW, TAG_SLIDE, "received_at",
        _ranking(by, TOP_TAGS), out, checkpoint, pattern, max_files,
    )
    return result.select("window_start", "window_end", "pos", "tag", "cnt", "total_tags") if "pos" in result.columns else result


def stream_popular_tags(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None,
) -> DataFrame:
    """Per sliding window: the first ten tags in descending tag order, and the distinct tag count."""
    return _ranked_windows(spark, folder, "key", "stream-popular-tags", out, checkpoint, pattern, max_files)


def stream_top_tags_by_count(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None,
) -> DataFrame:
    """Per sliding window: the ten most frequent tags, and the distinct tag count."""
    return _ranked_windows(spark, folder, "count", "stream-top-tags", out, checkpoint, pattern, max_files)


def stream_event_time_tag_count(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None, delay: str = CLOSING_DELAY,
) -> DataFrame:
    """Hashtag counts per 60-second window of creation time.

    A window is first written ``delay`` after its end, and again if posts created in it arrive later.
    """
    return _windowed(
        spark, folder, "stream-tags-event-time", "tag", TAG_WINDOW, TAG_WINDOW, "created_at",
        windows.write_overwrite, out, checkpoint, pattern, max_files, delay=delay,
    )


def stream_posts_archive(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None,
) -> DataFrame:
    """All posts in a table stored by day of creation, each once however often and late it is delivered."""
    out, checkpoint = _paths(spark, "stream-posts-archive", out, checkpoint)
    posts = _posts_stream(spark, folder, pattern, max_files)
    archive.archive_stream(posts, "post_id", "created_at", out, checkpoint)
    return archive.read_archive(spark, out, posts.schema)


def stream_running_word_count(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None, seed: DataFrame | None = None,
    mode: str = "complete",
) -> DataFrame:
    """Running count per word from the seed counts in ``initial_counts``.

    ``mode="update"`` writes only the words each batch changed; the result
    is then the latest count of each word.
    """
    out, checkpoint = _paths(spark, "stream-running-words", out, checkpoint)
    seed = seed if seed is not None else read_table(spark, folder, "initial_counts", "word", "n")
    jobs.seeded_running_counts(spark, _posts_stream(spark, folder, pattern, max_files), seed, out, checkpoint, mode=mode)
    return jobs.latest_snapshot(spark, out) if mode == "complete" else jobs.latest_by_key(spark, out, ["word"])


def stream_custom_state_word_count(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None, update=jobs.add_new_occurrences,
) -> DataFrame:
    """Per-word counts kept by a user update function over stream state."""
    out, checkpoint = _paths(spark, "stream-custom-state", out, checkpoint)
    jobs.custom_state_counts(_posts_stream(spark, folder, pattern, max_files), out, checkpoint, update)
    return jobs.latest_by_key(spark, out, ["word"])


def stream_tag_batches_to_files(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None,
) -> DataFrame:
    """Each micro-batch's tag counts in a folder per batch id, summed over all batches."""
    out, checkpoint = _paths(spark, "stream-tag-batches", out, checkpoint)
    jobs.tag_batches_to_folders(_posts_stream(spark, folder, pattern, max_files), out, checkpoint)
    return spark.read.parquet(out).groupBy("tag").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def approx_distinct_tags_per_window(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    pattern: str = POSTS_PATTERN, max_files: int | None = None,
) -> DataFrame:
    """Estimated distinct hashtags per 60-second window sliding by 2 seconds."""
    out, checkpoint = _paths(spark, "stream-distinct-tags", out, checkpoint)
    tags = jobs.tag_occurrences(_posts_stream(spark, folder, pattern, max_files), "received_at")
    windows.distinct_per_window(tags, "received_at", "tag", TAG_WINDOW, TAG_SLIDE, CLOSING_DELAY, out, checkpoint)
    result = windows.read_windows(spark, out)
    if result is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, est_tags bigint")
    return result.select("window_start", "window_end", F.col("est").alias("est_tags"))
