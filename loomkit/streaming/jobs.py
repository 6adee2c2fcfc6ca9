"""Structured Streaming jobs over post streams: tags, running counts, user-kept state.

Every job writes through ``foreachBatch`` into a folder named by the batch
id, replacing it on a retry, and keeps its progress in a checkpoint, so a
stopped job resumes without losing or double counting rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loomkit.functions.text import hashtags, split_space

UPDATES = "updates"


# ---------------------------------------------------------------- running


def run_stream(writer, interval: str | None = None) -> StreamingQuery:
    """Start a stream writer and run it until the available input is done.

    Without ``interval`` the run uses an ``availableNow`` trigger. With an
    interval, micro-batches are triggered at that fixed period and the query
    is stopped once everything available has been processed.
    """
    if interval:
        query = writer.trigger(processingTime=interval).start()
        query.processAllAvailable()
        query.stop()
    else:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def path_exists(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds readable Parquet data."""
    try:
        spark.read.parquet(folder).schema
        return True
    except AnalysisException:
        return False


def _read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    return spark.read.parquet(folder) if path_exists(spark, folder) else None


# ---------------------------------------------------------------- rows


def tag_occurrences(posts: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """One row per hashtag occurrence with the ``keep`` columns (stateless)."""
    return posts.select(*keep, F.explode(hashtags(text)).alias("tag"))


def word_occurrences(posts: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """One row per single-space token with the ``keep`` columns (stateless)."""
    return posts.select(*keep, F.explode(split_space(text)).alias("word"))


# ---------------------------------------------------------------- updates


def run_updates(agg: DataFrame, out: str, checkpoint: str, mode: str = "update", interval: str | None = None) -> StreamingQuery:
    """Run a stateful stream, writing each batch's emitted rows to ``out/updates/batch_id=N``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, UPDATES, f"batch_id={batch_id}"))

    writer = agg.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_stream(writer, interval)


def latest_by_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame | None:
    """For each key, the row emitted by the latest batch (its current value)."""
    updates = _read_batches(spark, os.path.join(out, UPDATES))
    if updates is None:
        return None
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return updates.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame | None:
    """The rows written by the latest batch (for complete-mode snapshots).

    The latest batch id comes from the folder listing, so only that one
    snapshot is read.
    """
    updates = _read_batches(spark, os.path.join(out, UPDATES))
    if updates is None:
        return None
    ids = {int(m.group(1)) for f in updates.inputFiles() if (m := re.search(r"/batch_id=(\d+)/", f))}
    if not ids:
        return updates.drop("batch_id")
    return spark.read.parquet(os.path.join(out, UPDATES, f"batch_id={max(ids)}"))


# ---------------------------------------------------------------- jobs


def stream_tags_to_parquet(posts: DataFrame, out: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Append every hashtag occurrence (``post_id, received_at, tag``) to Parquet files."""
    tags = tag_occurrences(posts, "post_id", "received_at")
    writer = tags.writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    return run_stream(writer, interval)


def seeded_running_counts(
    spark: SparkSession,
    posts: DataFrame,
    seed: DataFrame,
    out: str,
    checkpoint: str,
    interval: str | None = None,
    mode: str = "complete",
) -> StreamingQuery:
    """Running count per word, starting from ``seed`` (``word``, ``n``).

    The seed is written once, at the first start, to a folder kept next to
    the checkpoint and read as a second stream; the checkpoint records it as
    consumed, so a restart never adds it again. Complete mode emits every
    word's count in each batch with input; ``mode="update"`` emits only the
    words a batch changed, so each batch writes rows in proportion to its
    input rather than to the whole vocabulary (read the current counts with
    ``latest_by_key``).
    """
    seed_dir = checkpoint.rstrip("/") + "-seed"
    schema = "word string, n bigint"
    # As one file the seed is there whole or not at all, also after an interrupted first start.
    if not path_exists(spark, seed_dir) or spark.read.schema(schema).parquet(seed_dir).isEmpty():
        counts = seed.select(F.col("word").cast("string"), F.col("n").cast("bigint"))
        counts.coalesce(1).write.mode("append").parquet(seed_dir)
    seed_stream = spark.readStream.schema(schema).parquet(seed_dir)
    words = word_occurrences(posts).select("word", F.lit(1).cast("bigint").alias("n"))
    counts = words.unionByName(seed_stream).groupBy("word").agg(F.sum("n").alias("cnt"))
    if mode not in ("complete", "update"):
        raise ValueError("mode must be 'complete' or 'update'")
    return run_updates(counts, out, checkpoint, mode=mode, interval=interval)


def add_new_occurrences(new: Iterator[pd.Series], previous: int | None) -> int:
    """Default user update: previous count (0 when absent) plus new occurrences."""
    return (previous or 0) + sum(part.size for part in new)


def custom_state_counts(
    posts: DataFrame,
    out: str,
    checkpoint: str,
    update: Callable[[Iterator[pd.Series], int | None], int] = add_new_occurrences,
    interval: str | None = None,
) -> StreamingQuery:
    """Per-word state kept by a user ``update(new_values, previous) -> state``.

    Only words with new occurrences in a batch are visited, and ``update`` is
    called once for each. ``new_values`` yields the word's new occurrences in the
    batch, a one for each, in parts of bounded size: a word with any number of
    occurrences is never held whole.
    """

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        previous = int(state.get[0]) if state.exists else None
        current = update((chunk["one"] for chunk in chunks), previous)
        state.update((int(current),))
        yield pd.DataFrame({"word": [key[0]], "cnt": [int(current)]})

    words = word_occurrences(posts).select("word", F.lit(1).alias("one"))
    agg = words.groupBy("word").applyInPandasWithState(
        step, "word string, cnt bigint", "cnt bigint", "update", GroupStateTimeout.NoTimeout
    )
    return run_updates(agg, out, checkpoint, mode="update", interval=interval)


def write_batch_tag_counts(batch: DataFrame, folder: str) -> None:
    """Default per-batch callback: that batch's tag counts, replacing ``folder``."""
    tag_occurrences(batch).groupBy("tag").agg(F.count(F.lit(1)).alias("cnt")).write.mode("overwrite").parquet(folder)


def tag_batches_to_folders(
    posts: DataFrame,
    out: str,
    checkpoint: str,
    callback: Callable[[DataFrame, str], None] = write_batch_tag_counts,
    interval: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch of posts to ``callback(batch, out/batch_id=N)``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        callback(batch, os.path.join(out, f"batch_id={batch_id}"))

    writer = posts.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_stream(writer, interval)


def print_batches(
    rows: DataFrame, checkpoint: str, n: int = 10, mode: str = "append", interval: str | None = None
) -> StreamingQuery:
    """Print the first ``n`` rows of every micro-batch to the driver's console, for a quick look.

    Spark's console sink gathers at most ``n`` rows per batch on the driver;
    the batch itself is still computed in full by the executors.
    """
    writer = (
        rows.writeStream.outputMode(mode)
        .format("console")
        .option("numRows", str(n))
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    return run_stream(writer, interval)
