"""Jobs with an allowed error, checked against exact answers at sf0.01."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loomkit.operators import text
from loomkit.plans import post_jobs, stream_jobs, text_jobs
from loomkit.sources.tables import read_table


@pytest.fixture(scope="module")
def exact_tags(spark, sf001):
    posts = read_table(spark, sf001, "posts", "text", "received_at")
    return posts, Counter({r.tag: r.cnt for r in text.hashtag_counts(posts).collect()})


def test_heavy_hitter_tags(spark, sf001, exact_tags):
    _, true = exact_tags
    n = sum(true.values())
    got = {r.tag: r.est_cnt for r in post_jobs.heavy_hitter_tags(spark, sf001).collect()}
    for tag, cnt in true.items():
        if cnt >= 0.001 * n:
            assert tag in got
        if cnt < 0.0009 * n:
            assert tag not in got
    for tag, est in got.items():
        assert true[tag] - 0.0001 * n <= est <= true[tag]


def test_approx_distinct_words(spark, sf001):
    exact = text_jobs.word_count(spark, sf001).count()
    est = text_jobs.approx_distinct_words(spark, sf001).first().est_words
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_tags_per_window(spark, sf001, exact_tags):
    posts, _ = exact_tags
    tags = posts.select("received_at", F.explode(F.filter(F.split("text", " ", -1), lambda t: t.startswith("#"))).alias("tag"))
    exact = {
        r.w.start: r.n
        for r in tags.groupBy(F.window("received_at", "60 seconds", "2 seconds").alias("w"))
        .agg(F.count_distinct("tag").alias("n"))
        .collect()
    }
    est = {r.window_start: r.est_tags for r in stream_jobs.approx_distinct_tags_per_window(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for start, n in exact.items():
        if n <= 10:
            assert est[start] == n
        else:
            assert abs(est[start] - n) <= 0.05 * n


def test_sampled_word_count(spark, sf001):
    exact = {r.word: r.cnt for r in text_jobs.word_count(spark, sf001).collect()}
    est = {r.word: r.est_cnt for r in text_jobs.sampled_word_count(spark, sf001).collect()}
    assert set(est) <= set(exact)
    for word, cnt in exact.items():
        if cnt >= 50000:
            assert abs(est[word] - cnt) <= 0.1 * cnt
    total = sum(exact.values())
    assert abs(sum(est.values()) - total) <= 0.1 * total


def test_post_samples(spark, sf001):
    posts = read_table(spark, sf001, "posts", *post_jobs.POST_COLUMNS)
    n = posts.count()
    rows = Counter(map(tuple, posts.collect()))
    kept = post_jobs.sample_posts(spark, sf001)
    kept_rows = Counter(map(tuple, kept.collect()))
    assert not kept_rows - rows
    assert abs(sum(kept_rows.values()) - n * 0.5) <= 5 * math.sqrt(n * 0.25)
    again = Counter(map(tuple, post_jobs.sample_posts(spark, sf001).collect()))
    assert again == kept_rows

    repeated = post_jobs.sample_posts_with_replacement(spark, sf001)
    rep_rows = Counter(map(tuple, repeated.collect()))
    assert set(rep_rows) <= set(rows)
    assert abs(sum(rep_rows.values()) - n * 0.5) <= 5 * math.sqrt(n * 0.5)
