"""Threads, tag pairs, the word index, category prices and log lines on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loomkit.operators import search
from loomkit.operators.graph import connected_components
from loomkit.operators.pairs import cooccurrences
from loomkit.plans import catalog_jobs, log_jobs, post_jobs

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def _components(pairs: list[tuple]) -> dict:
    neighbours: dict = {}
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
    root: dict = {}
    for start in sorted(neighbours):
        waiting = [start] if start not in root else []
        while waiting:
            node = waiting.pop()
            if node not in root:
                root[node] = start
                waiting += neighbours[node]
    return root


def test_components_of_chains_circles_and_stars_match_a_plain_search(spark):
    rng = random.Random(1)
    mixed = rng.sample(range(10_000, 20_000), 700)
    pairs = [(i, i + 1) for i in range(900)]  # a rising chain
    pairs += list(zip(mixed, mixed[1:]))  # a chain in any order
    pairs += [(30_000 + i, 30_000 + (i + 1) % 50) for i in range(50)]  # a circle
    pairs += [(40_000, 40_001 + i) for i in range(500)]  # a star
    pairs += [(rng.randrange(50_000, 50_400), rng.randrange(50_000, 50_400)) for _ in range(200)]
    pairs += [(7, 7), (None, 3), (60_000, None), (5, 6), (6, 5), (60_001, 60_001)]
    rng.shuffle(pairs)
    found = connected_components(spark.createDataFrame(pairs, "x long, y long"), "x", "y").collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == _components(pairs)


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "x long, y long"), "x", "y").count() == 0


def _write(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_threads_ignore_unknown_posts_and_repeated_deliveries(spark, scratch):
    posts = [(1, None, "a"), (2, 1, "b"), (3, 2, "A"), (3, 2, "A"), (4, 4, "d"), (5, 99, "e"), (6, 7, "f"), (7, 8, "f"), (8, 6, "f")]
    rows = [(p, r, a, T0 + dt.timedelta(hours=p)) for p, r, a in posts]
    _write(spark, scratch, "posts", rows, "post_id long, reply_to long, author string, created_at timestamp")
    found = post_jobs.reply_threads(spark, scratch).select("thread_id", "n_posts", "n_authors", F.hour("first_at"), F.hour("last_at"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 3, 3, 1, 3), (4, 1, 1, 4, 4), (5, 1, 1, 5, 5), (6, 3, 1, 6, 8)]


def test_pairs_match_plain_python(spark):
    rng = random.Random(2)
    rows = [[rng.choice(["#a", "#B", "#b", "#é", "#", "#zz", None]) for _ in range(rng.randrange(6))] for _ in range(200)] + [None]
    sets = [{x for x in row or [] if x is not None} for row in rows]
    single = Counter(x for s in sets for x in s)
    both = Counter((a, b) for s in sets for a in s for b in s if a.encode() < b.encode())
    expected = {(a, b, n, single[a], single[b], n / (single[a] + single[b] - n)) for (a, b), n in both.items()}
    found = cooccurrences(spark.createDataFrame([(r,) for r in rows], "tags array<string>"), "tags").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_index_look_up_reads_only_the_buckets_of_its_words(spark, scratch):
    files = [(f"f{i}.txt", f"common w{i}\n\n w{i} common\ncommon\vx") for i in range(40)] + [("empty", ""), ("blank", " \n\t")]
    postings = search.word_postings(spark.createDataFrame(files, "path string, content string"))
    folder = os.path.join(scratch, "index")
    search.write_index(postings, folder, buckets=8)
    assert sorted(search.read_index(spark, folder).collect()) == sorted(postings.select("word", "path", "cnt", "first_line").collect())
    one = search.look_up(spark, folder, "w7")
    assert [tuple(r) for r in one.collect()] == [("w7", "f7.txt", 2, 1)]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan) and re.search(r"PushedFilters: \[[^\]]*(EqualTo|In)\(word", plan)
    read = {re.search(r"bucket=(\d+)", r[0])[1] for r in one.select(F.input_file_name()).collect()}
    assert len(read) == 1
    assert search.look_up(spark, folder, "common", "w7", "none").count() == 41
    search.write_index(postings.where("false"), os.path.join(scratch, "none"))
    assert search.look_up(spark, os.path.join(scratch, "none"), "w7").count() == 0


def test_category_prices_with_ties_and_missing_values(spark, scratch):
    tags = [(1, "p", "x"), (2, "p", "x"), (3, "p", None), (4, "q", "x"), (5, None, "x"), (6, "r", "y"), (7, "P", None)]
    later = T0 + dt.timedelta(days=1)
    quotes = [(1, "p", 5, T0), (2, "p", 7, T0), (3, "p", None, later), (4, "q", 2, later), (5, "q", 9, T0), (6, None, 1, T0), (7, "r", None, T0), (8, "s", 3, T0)]
    _write(spark, scratch, "catalog_tags", tags, "tag_id long, name string, category string")
    _write(spark, scratch, "price_quotes", quotes, "quote_id long, name string, price int, quoted_at timestamp")
    found = {tuple(r) for r in catalog_jobs.category_price_report(spark, scratch).collect()}
    assert found == {("x", 2, 2, 2, 7, 4.5), (None, 2, 1, 7, 7, 7.0), ("y", 1, 0, None, None, None)}


def test_log_lines_are_counted_or_set_aside(spark, scratch):
    good = ["2026-02-28 23:59:59 WARN db: full: yes", "2026-02-28 23:00:00 WARN db: ", "2024-02-29 00:00:00 I/O x\ty: a\rb"]
    bad = ["", "2026-02-29 10:00:00 WARN db: no such day", "2026-01-01 24:00:00 WARN db: x", "2026-01-01  10:00:00 WARN db: x", "2026-01-01 10:00:00 WARN db:x",
           " 2026-01-01 10:00:00 WARN db: x", "2026-01-01 10:00:00 A:B db: x", "2026-01-01 10:00:60 WARN db: x", "٢026-01-01 10:00:00 WARN db: x", "2026-01-01 10:00:00 WARN  db: x"]
    lines = [*good, *bad, good[0]]
    _write(spark, scratch, "text_files", [("a/x.log", "\r\n".join(lines) + "\n"), ("b.log", ""), ("c.txt", good[0])], "path string, content string")
    out = os.path.join(scratch, "aside")
    report = log_jobs.log_hourly_report(spark, scratch, out)
    found = {(r.hour.astimezone(dt.timezone.utc).strftime("%m-%d %H:%M"), r.component, r.level, r.cnt) for r in report.collect()}
    assert found == {("02-28 23:00", "db", "WARN", 3), ("02-29 00:00", "x\ty", "I/O", 1)}
    aside = spark.read.parquet(out).orderBy("line_no").collect()
    assert [(r.path, r.line_no, r.line) for r in aside] == [("a/x.log", i + 4, line) for i, line in enumerate(bad)]
