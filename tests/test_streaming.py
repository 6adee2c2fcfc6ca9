"""Streaming jobs: windows, rankings, seeded and custom state, restarts.

Posts are made up for the tests and written as several Parquet files, one
micro-batch each (``max_files=1``). Restart tests stream part of the files,
stop, add the rest and resume from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loomkit.plans import stream_jobs
from loomkit.operators import text

SCHEMA = "post_id bigint, created_at timestamp, received_at timestamp, author string, lang string, client string, reply_to bigint, text string"
T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def _posts(rows):
    out = []
    for i, (sec, body) in enumerate(rows):
        ts = T0 + dt.timedelta(seconds=sec)
        out.append((i, ts, ts, "u", "en", "web", None, body))
    return out


ARROW_SCHEMA = pa.schema([
    ("post_id", pa.int64()), ("created_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC")),
    ("author", pa.string()), ("lang", pa.string()), ("client", pa.string()), ("reply_to", pa.int64()), ("text", pa.string()),
])


# File streams take files in modification-time order; files written within
# one millisecond would tie, so each file gets its own time, one second apart.
DELIVERY_START_NS = time.time_ns()


def _write_batches(spark, folder, batches, start=0):
    names = [f.name for f in ARROW_SCHEMA]
    for j, rows in enumerate(batches, start=start):
        table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=ARROW_SCHEMA)
        path = os.path.join(folder, f"posts-{j:03d}.parquet")
        pq.write_table(table, path)
        delivered = DELIVERY_START_NS + j * 1_000_000_000
        os.utime(path, ns=(delivered, delivered))


def _paths(scratch, name):
    return os.path.join(scratch, name, "out"), os.path.join(scratch, name, "ck")


def test_tumbling_word_count_windows(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = _posts([(0, "a b"), (4, "a"), (5, "a"), (7, ""), (8, "  ")])
    _write_batches(spark, src, [rows[:2], rows[2:]])
    out, ck = _paths(scratch, "tumble")
    got = stream_jobs.stream_tumbling_word_count(spark, src, out, ck, pattern="posts-*.parquet", max_files=1, interval=None)
    result = {(r.window_start.second, r.word): r.cnt for r in got.collect()}
    assert result == {(0, "a"): 2, (0, "b"): 1, (5, "a"): 1, (5, ""): 1}


def _batch_tag_windows(posts_df):
    tags = posts_df.select("received_at", F.explode(F.filter(F.split("text", " ", -1), lambda t: t.startswith("#"))).alias("tag"))
    w = tags.groupBy(F.window("received_at", "60 seconds", "2 seconds").alias("w"), "tag").count()
    return Counter({(r.w.start, r.tag): r["count"] for r in w.collect()})


def test_sliding_counts_survive_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = _posts([(s, f"#t{s % 3} x #all") for s in range(0, 300, 7)])
    batches = [rows[i:i + 10] for i in range(0, len(rows), 10)]
    _write_batches(spark, src, batches[:2])
    out, ck = _paths(scratch, "slide")
    stream_jobs.stream_sliding_tag_count(spark, src, out, ck, pattern="posts-*.parquet", max_files=1)
    _write_batches(spark, src, batches[2:], start=2)
    got = stream_jobs.stream_sliding_tag_count(spark, src, out, ck, pattern="posts-*.parquet", max_files=1)
    result = Counter({(r.window_start, r.tag): r.cnt for r in got.collect()})
    assert got.count() == len(result)
    assert result == _batch_tag_windows(spark.createDataFrame(rows, SCHEMA))
    # A single tag occurrence lies in exactly 30 windows.
    one = Counter(k[1] for k in result if k[1] == "#all")
    assert one["#all"] == len({k[0] for k in result})


def test_sliding_counts_over_many_batches_and_a_restart(spark, scratch):
    # Sixteen minutes of made-up posts in sixteen micro-batches: most panes
    # leave every open window long before the end, posts without tags give
    # batches with no closed pane, and a few posts arrive twice.
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    seconds = [s for s in range(0, 960, 5)] + [100, 100, 555]
    bodies = {s: ("no tags here" if s % 45 == 0 else f"#k{s % 4} #k{s % 4} y #z{s % 7}") for s in seconds}
    rows = _posts(sorted((s, bodies[s]) for s in seconds))
    batches = [[r for r in rows if i * 60 <= (r[2] - T0).total_seconds() < (i + 1) * 60] for i in range(16)]
    _write_batches(spark, src, batches[:7])
    out, ck = _paths(scratch, "slide-long")
    stream_jobs.stream_sliding_tag_count(spark, src, out, ck, pattern="posts-*.parquet", max_files=1)
    _write_batches(spark, src, batches[7:], start=7)
    got = stream_jobs.stream_sliding_tag_count(spark, src, out, ck, pattern="posts-*.parquet", max_files=1)
    result = Counter({(r.window_start, r.tag): r.cnt for r in got.collect()})
    assert got.count() == len(result)
    assert result == _batch_tag_windows(spark.createDataFrame(rows, SCHEMA))


def test_rankings_by_key_and_count(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _write_batches(spark, src, [_posts([(0, "#a #a #a #z #m #m")])])
    out, ck = _paths(scratch, "rank-key")
    by_key = stream_jobs.stream_popular_tags(spark, src, out, ck, pattern="posts-*.parquet")
    first = by_key.where(F.col("window_start") == F.lit(T0)).orderBy("pos").collect()
    assert [(r.pos, r.tag, r.cnt, r.total_tags) for r in first] == [(1, "#z", 1, 3), (2, "#m", 2, 3), (3, "#a", 3, 3)]
    out, ck = _paths(scratch, "rank-count")
    by_count = stream_jobs.stream_top_tags_by_count(spark, src, out, ck, pattern="posts-*.parquet")
    first = by_count.where(F.col("window_start") == F.lit(T0)).orderBy("pos").collect()
    assert [r.tag for r in first] == ["#a", "#m", "#z"]
    assert by_count.select("window_start").distinct().count() == 30


def test_running_word_count_seed_once_across_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    seed = spark.createDataFrame([("hello", 1), ("world", 1)], "word string, n int")
    out, ck = _paths(scratch, "running")
    _write_batches(spark, src, [_posts([(0, "hello spark hello")])])
    first = stream_jobs.stream_running_word_count(spark, src, out, ck, pattern="posts-*.parquet", seed=seed)
    assert {r.word: r.cnt for r in first.collect()} == {"hello": 3, "spark": 1, "world": 1}
    _write_batches(spark, src, [_posts([(9, "spark")])], start=1)
    second = stream_jobs.stream_running_word_count(spark, src, out, ck, pattern="posts-*.parquet", seed=seed)
    assert {r.word: r.cnt for r in second.collect()} == {"hello": 3, "spark": 2, "world": 1}


def test_running_word_count_update_mode_writes_changed_words_only(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    seed = spark.createDataFrame([("hello", 1), ("world", 1)], "word string, n int")
    out, ck = _paths(scratch, "running-update")
    _write_batches(spark, src, [_posts([(0, "hello spark hello")])])
    first = stream_jobs.stream_running_word_count(spark, src, out, ck, pattern="posts-*.parquet", seed=seed, mode="update")
    assert {r.word: r.cnt for r in first.collect()} == {"hello": 3, "spark": 1, "world": 1}
    _write_batches(spark, src, [_posts([(9, "spark")])], start=1)
    second = stream_jobs.stream_running_word_count(spark, src, out, ck, pattern="posts-*.parquet", seed=seed, mode="update")
    assert {r.word: r.cnt for r in second.collect()} == {"hello": 3, "spark": 2, "world": 1}
    last = max(int(d.split("=")[1]) for d in os.listdir(os.path.join(out, "updates")) if d.startswith("batch_id="))
    written = spark.read.parquet(os.path.join(out, "updates", f"batch_id={last}"))
    assert {r.word: r.cnt for r in written.collect()} == {"spark": 2}


def test_custom_state_and_batch_folders_match_batch(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = _posts([(s, f"w{s % 4} #t{s % 5} w{s % 4}  #T{s % 2},") for s in range(60)])
    _write_batches(spark, src, [rows[i:i + 15] for i in range(0, 60, 15)])
    batch = spark.createDataFrame(rows, SCHEMA)

    out, ck = _paths(scratch, "custom")
    got = stream_jobs.stream_custom_state_word_count(spark, src, out, ck, pattern="posts-*.parquet", max_files=1)
    expected = {r.word: r.cnt for r in text.word_count(batch.select(F.col("text").alias("line"))).collect()}
    assert {r.word: r.cnt for r in got.collect()} == expected

    out, ck = _paths(scratch, "folders")
    got = stream_jobs.stream_tag_batches_to_files(spark, src, out, ck, pattern="posts-*.parquet", max_files=1)
    assert len([d for d in os.listdir(out) if d.startswith("batch_id=")]) == 4
    assert {r.tag: r.cnt for r in got.collect()} == {r.tag: r.cnt for r in text.hashtag_counts(batch).collect()}


def test_print_batches_reads_every_batch(spark, scratch):
    from loomkit.streaming import jobs
    from loomkit.streaming.sources import file_stream

    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = _posts([(s, f"#p{s % 3} body {s}") for s in range(45)])
    _write_batches(spark, src, [rows[i:i + 15] for i in range(0, 45, 15)])
    posts = file_stream(spark, src, "posts-*.parquet", max_files_per_trigger=1)
    query = jobs.print_batches(jobs.tag_occurrences(posts, "post_id"), os.path.join(scratch, "print-ck"), n=5)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 45
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 3


def test_line_stream_feeds_the_tag_jobs(spark, scratch):
    from loomkit.streaming import jobs
    from loomkit.streaming.sources import line_stream

    # Made-up lines in text files, as a socket or a log shipper would deliver them.
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    batches = [["#a x #b", "", "no tags"], ["#a #a", "#c,d #a"], ["  #b"]]
    for j, lines in enumerate(batches):
        with open(os.path.join(src, f"part-{j}.txt"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    lines = line_stream(spark, "text", path=src, maxFilesPerTrigger=1)
    assert lines.columns == ["received_at", "text"]
    out, ck = _paths(scratch, "line-tags")
    jobs.tag_batches_to_folders(lines, out, ck)
    got = spark.read.parquet(out).groupBy("tag").agg(F.sum("cnt").alias("cnt"))
    assert {r.tag: r.cnt for r in got.collect()} == {"#a": 4, "#b": 2, "#c,d": 1}
    assert len([d for d in os.listdir(out) if d.startswith("batch_id=")]) == 3


def test_stream_hashtags_and_distinct_estimate(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = _posts([(s, f"#x{s % 12} a#b ＃y #") for s in range(0, 120, 3)])
    _write_batches(spark, src, [rows[:20], rows[20:]])
    out, ck = _paths(scratch, "tags")
    tags = stream_jobs.stream_hashtags(spark, src, out, ck, pattern="posts-*.parquet", max_files=1)
    assert tags.count() == 2 * len(rows)
    out, ck = _paths(scratch, "distinct")
    est = stream_jobs.approx_distinct_tags_per_window(spark, src, out, ck, pattern="posts-*.parquet", max_files=1)
    batch = spark.createDataFrame(rows, SCHEMA)
    exact = (
        batch.select("received_at", F.explode(F.filter(F.split("text", " ", -1), lambda t: t.startswith("#"))).alias("tag"))
        .groupBy(F.window("received_at", "60 seconds", "2 seconds").alias("w"))
        .agg(F.count_distinct("tag").alias("n"))
    )
    assert {r.w.start: r.n for r in exact.collect()} == {r.window_start: r.est_tags for r in est.collect()}


def test_tumbling_counts_survive_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = _posts([(s, f"w{s % 5} x  w{s % 3}") for s in range(0, 200, 3)])
    batches = [rows[i:i + 12] for i in range(0, len(rows), 12)]
    _write_batches(spark, src, batches[:3])
    out, ck = _paths(scratch, "tumble-restart")
    stream_jobs.stream_tumbling_word_count(spark, src, out, ck, pattern="posts-*.parquet", max_files=1, interval=None)
    _write_batches(spark, src, batches[3:], start=3)
    got = stream_jobs.stream_tumbling_word_count(spark, src, out, ck, pattern="posts-*.parquet", max_files=1, interval=None)
    words = spark.createDataFrame(rows, SCHEMA).select(
        "received_at", F.explode(F.split(F.rtrim("text"), " ", -1)).alias("word")
    )
    expected = Counter({
        (r.w.start, r.word): r["count"]
        for r in words.groupBy(F.window("received_at", "5 seconds").alias("w"), "word").count().collect()
    })
    result = Counter({(r.window_start, r.word): r.cnt for r in got.collect()})
    assert got.count() == len(result)
    assert result == expected


def test_custom_state_folders_and_estimates_survive_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = _posts([(s, f"w{s % 4} #t{s % 5} #u{s % 7}") for s in range(0, 240, 2)])
    batches = [rows[i:i + 20] for i in range(0, len(rows), 20)]
    batch = spark.createDataFrame(rows, SCHEMA)
    jobs_to_run = {
        "custom": stream_jobs.stream_custom_state_word_count,
        "folders": stream_jobs.stream_tag_batches_to_files,
        "distinct": stream_jobs.approx_distinct_tags_per_window,
    }
    _write_batches(spark, src, batches[:2])
    for name, job in jobs_to_run.items():
        out, ck = _paths(scratch, name)
        job(spark, src, out, ck, pattern="posts-*.parquet", max_files=1)
    _write_batches(spark, src, batches[2:], start=2)
    results = {}
    for name, job in jobs_to_run.items():
        out, ck = _paths(scratch, name)
        results[name] = job(spark, src, out, ck, pattern="posts-*.parquet", max_files=1)

    words = {r.word: r.cnt for r in text.word_count(batch.select(F.col("text").alias("line"))).collect()}
    assert {r.word: r.cnt for r in results["custom"].collect()} == words
    tags = {r.tag: r.cnt for r in text.hashtag_counts(batch).collect()}
    assert {r.tag: r.cnt for r in results["folders"].collect()} == tags
    exact = {
        r.w.start: r.n
        for r in text.tag_occurrences(batch, "received_at")
        .groupBy(F.window("received_at", "60 seconds", "2 seconds").alias("w"))
        .agg(F.count_distinct("tag").alias("n"))
        .collect()
    }
    assert {r.window_start: r.est_tags for r in results["distinct"].collect()} == exact
