"""Properties checked on generated inputs against plain Python.

Generated rows hold NULL keys and values, repeated keys and values, and one
key that often takes most rows. Each property also draws the partition
count, since no result may depend on how rows are laid out. Examples are
derived from each test's name, so every run checks the same cases; raise
``max_examples`` locally to search wider.
"""

from __future__ import annotations

import math
import os
import re
import tempfile
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loomkit.operators import buckets, ordering, sketches, text
from loomkit.plans import stream_jobs

CHECKS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow], derandomize=True)

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]), st.just("hot"))
VALUES = st.one_of(st.none(), st.integers(-50, 50))
PAIRS = st.lists(st.tuples(KEYS, VALUES), max_size=40)
PARTITIONS = st.sampled_from([1, 3, 7])


def _df(spark, rows, schema, partitions):
    return spark.createDataFrame(rows, schema).repartition(partitions)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _join_py(left, right, how):
    out = Counter()
    matched_l, matched_r = set(), set()
    for i, (lk, lv) in enumerate(left):
        for j, (rk, rv) in enumerate(right):
            if lk is not None and lk == rk:
                out[(lk, lv, rv)] += 1
                matched_l.add(i)
                matched_r.add(j)
    if how in ("left", "full"):
        for i, (lk, lv) in enumerate(left):
            if i not in matched_l:
                out[(lk, lv, None)] += 1
    if how in ("right", "full"):
        for j, (rk, rv) in enumerate(right):
            if j not in matched_r:
                out[(rk, None, rv)] += 1
    return out


def _nulls_first(values):
    return sorted(values, key=lambda v: (v is not None, v if v is not None else 0))


@CHECKS
@given(rows=st.lists(st.tuples(st.integers(0, 4), VALUES), max_size=50), p=PARTITIONS)
def test_merged_partials_equal_the_direct_aggregate(spark, rows, p):
    df = _df(spark, rows, "bucket int, v int", p)
    merged = buckets.merge_stats(buckets.partial_stats(df, "bucket", "v")).first()
    values = [v for _, v in rows if v is not None]
    assert (merged.cnt, merged.total) == (len(values), sum(values))
    if values:
        assert math.isclose(merged.mean, sum(values) / len(values))
    else:
        assert merged.mean is None


@CHECKS
@given(ids=st.sets(st.integers(-1000, 1000), min_size=1, max_size=40), slices=st.integers(1, 6), p=PARTITIONS)
def test_contiguous_slices_do_not_depend_on_partitions(spark, ids, slices, p):
    df = _df(spark, [(i,) for i in ids], "id int", p)
    got = {r.id: r.bucket for r in ordering.contiguous_slices(df, ["id"], slices, partitions=p).collect()}
    n = len(ids)
    assert got == {i: (pos * slices - 1) // n for pos, i in enumerate(sorted(ids), start=1)}


def _split_space_py(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@CHECKS
@given(lines=st.lists(st.text(alphabet=" \t#ab", max_size=8), max_size=20), p=PARTITIONS)
def test_word_count_equals_split_and_count(spark, lines, p):
    df = _df(spark, [(x,) for x in lines], "line string", p)
    got = {r.word: r.cnt for r in text.word_count(df).collect()}
    assert got == dict(Counter(t for x in lines for t in _split_space_py(x)))


@CHECKS
@given(
    values=st.lists(st.one_of(st.sampled_from(["hot", "warm"]), st.integers(0, 30).map(str)), min_size=1, max_size=120),
    p=PARTITIONS,
)
def test_heavy_hitters_keep_their_guarantee(spark, values, p):
    phi, eps = 0.1, 0.05
    df = _df(spark, [(v,) for v in values], "tag string", p)
    got = {r.tag: r.est_cnt for r in sketches.heavy_hitters(df, "tag", phi=phi, eps=eps).collect()}
    n = len(values)
    for value, count in Counter(values).items():
        if count >= phi * n:
            assert value in got
        if value in got:
            assert count >= (phi - eps) * n
            assert count - eps * n <= got[value] <= count


POST_SCHEMA = pa.schema([
    ("post_id", pa.int64()), ("created_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC")),
    ("author", pa.string()), ("lang", pa.string()), ("client", pa.string()), ("reply_to", pa.int64()), ("text", pa.string()),
])


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow], derandomize=True)
@given(cuts=st.sets(st.integers(1, 59), max_size=4))
def test_stream_counts_do_not_depend_on_batching(spark, cuts):
    import datetime as dt

    # Made-up posts two to five seconds apart, cut into micro-batches at
    # generated positions; the windowed counts must equal the batch answer.
    t0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    seconds = [sum(2 + (i * 7) % 4 for i in range(j)) for j in range(60)]
    rows = [
        (i, t0 + dt.timedelta(seconds=s), t0 + dt.timedelta(seconds=s), "u", "en", "web", None, f"#t{i % 3} x #all")
        for i, s in enumerate(seconds)
    ]
    root = tempfile.mkdtemp(prefix="loomkit-prop-")
    src = os.path.join(root, "src")
    os.makedirs(src)
    bounds = [0, *sorted(cuts), len(rows)]
    delivered = time.time_ns()
    names = [f.name for f in POST_SCHEMA]
    for j, (a, b) in enumerate(zip(bounds, bounds[1:])):
        table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows[a:b]], schema=POST_SCHEMA)
        path = os.path.join(src, f"posts-{j:03d}.parquet")
        pq.write_table(table, path)
        # One second apart, so the stream takes the files in delivery order.
        os.utime(path, ns=(delivered + j * 1_000_000_000,) * 2)
    got = stream_jobs.stream_sliding_tag_count(
        spark, src, os.path.join(root, "out"), os.path.join(root, "ck"), pattern="posts-*.parquet", max_files=1
    )
    posts = spark.createDataFrame(rows, "post_id bigint, created_at timestamp, received_at timestamp, author string, "
                                        "lang string, client string, reply_to bigint, text string")
    tags = posts.select("received_at", F.explode(F.filter(F.split("text", " ", -1), lambda t: t.startswith("#"))).alias("tag"))
    expected = tags.groupBy(F.window("received_at", "60 seconds", "2 seconds").alias("w"), "tag").count()
    assert Counter({(r.window_start, r.tag): r.cnt for r in got.collect()}) == Counter(
        {(r.w.start, r.tag): r["count"] for r in expected.collect()}
    )

    # The tumbling word count and the user-state word count over the same files.
    words = posts.select("received_at", F.explode(F.split("text", " ", -1)).alias("word"))
    tumbling = stream_jobs.stream_tumbling_word_count(
        spark, src, os.path.join(root, "out-5s"), os.path.join(root, "ck-5s"), pattern="posts-*.parquet", max_files=1,
        interval=None,
    )
    expected = words.groupBy(F.window("received_at", "5 seconds").alias("w"), "word").count()
    assert Counter({(r.window_start, r.word): r.cnt for r in tumbling.collect()}) == Counter(
        {(r.w.start, r.word): r["count"] for r in expected.collect()}
    )
    state = stream_jobs.stream_custom_state_word_count(
        spark, src, os.path.join(root, "out-state"), os.path.join(root, "ck-state"), pattern="posts-*.parquet", max_files=1
    )
    assert {r.word: r.cnt for r in state.collect()} == {r.word: r["count"] for r in words.groupBy("word").count().collect()}


BUCKETED = st.lists(st.tuples(st.integers(0, 3), VALUES), min_size=1, max_size=40)


@CHECKS
@given(rows=BUCKETED, p=PARTITIONS, zero=st.integers(-5, 5))
def test_bucket_firsts_pairs_and_two_level_max(spark, rows, p, zero):
    numbered = [(b, i, v) for i, (b, v) in enumerate(rows)]
    df = _df(spark, numbered, "b int, o int, v int", p)
    per_bucket = defaultdict(list)
    for b, o, v in numbered:
        per_bucket[b].append((o, v))
    firsts = {r.b: (r.o, r.v) for r in buckets.bucket_firsts(df, "b", "o", "v").collect()}
    assert firsts == {b: rs[0] for b, rs in per_bucket.items()}
    pairs = _rows(buckets.pair_with_first(df, "b", "o", "v"))
    assert pairs == Counter((b, o, rs[0][1], v) for b, rs in per_bucket.items() for o, v in rs[1:])
    total = buckets.max_then_sum(df, "b", "v", zero).first().result
    expected = zero
    for rs in per_bucket.values():
        present = [v for _, v in rs if v is not None]
        expected += max([zero, *present])
    assert total == expected


@CHECKS
@given(lines=st.lists(st.text(alphabet=" #Sparkb,", max_size=12), max_size=20), p=PARTITIONS)
def test_hashtags_and_keyword_tokens_equal_python(spark, lines, p):
    df = _df(spark, [(x, x) for x in lines], "line string, text string", p)
    tags = {r.tag: r.cnt for r in text.hashtag_counts(df).collect()}
    assert tags == dict(Counter(t for x in lines for t in x.split(" ") if t.startswith("#")))
    counts = text.keyword_token_counts(df).first()
    kept = [_split_space_py(x) for x in lines if "Spark" in x]
    assert counts.tokens_with_a == sum(1 for ts in kept for t in ts if "a" in t)
    assert counts.tokens_with_b == sum(1 for ts in kept for t in ts if "b" in t)


@CHECKS
@given(texts=st.lists(st.text(alphabet=" \t\n\r\f\vab", max_size=10), max_size=12), p=PARTITIONS)
def test_whitespace_tokens_split_on_five_characters_only(spark, texts, p):
    import re

    df = _df(spark, [(x,) for x in texts], "content string", p)
    got = {r.word: r.cnt for r in text.whitespace_word_count(df).collect()}
    assert got == dict(Counter(t for x in texts for t in re.findall(r"[^ \t\n\r\f]+", x)))


@CHECKS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="xyz", max_size=3)), max_size=60), p=PARTITIONS)
def test_distinct_estimate_is_exact_for_small_sets(spark, values, p):
    df = _df(spark, [(v,) for v in values], "w string", p)
    assert sketches.approx_distinct(df, "w").first().estimate == len({v for v in values if v is not None})


def _lines_py(content):
    """Lines end at LF; a CR right before an LF is part of the terminator."""
    if content == "":
        return []
    parts = content.split("\n")
    ended = content.endswith("\n")
    if ended:
        parts = parts[:-1]
    return [p[:-1] if (i < len(parts) - 1 or ended) and p.endswith("\r") else p for i, p in enumerate(parts)]


@CHECKS
@given(rows=st.lists(st.tuples(KEYS, st.integers(-9, 9)), max_size=40), p=PARTITIONS)
def test_user_fold_equals_python_reduce(spark, rows, p):
    from loomkit.operators import hooks

    df = _df(spark, rows, "k string, v int", p)
    got = {r.k: r.result for r in hooks.fold_by_key(
        df, "k", "v", 0, lambda acc, v: acc + v * v, lambda a, b: a + b, "bigint"
    ).collect()}
    expected = defaultdict(int)
    for k, v in rows:
        expected[k] += v * v
    assert got == dict(expected)


@CHECKS
@given(keys=st.lists(st.integers(0, 5), min_size=1, max_size=40), p=PARTITIONS)
def test_positions_are_dense_and_follow_the_order_with_ties(spark, keys, p):
    df = _df(spark, [(i, k) for i, k in enumerate(keys)], "id int, k int", p)
    got = sorted((r.pos, r.k) for r in ordering.positions_desc(df, "k", partitions=p).collect())
    assert [pos for pos, _ in got] == list(range(1, len(keys) + 1))
    assert [k for _, k in got] == sorted(keys, reverse=True)


@CHECKS
@given(n=st.integers(0, 60), p=PARTITIONS, seed=st.integers(0, 5))
def test_samples_only_hold_input_rows(spark, n, p, seed):
    from loomkit.operators import sampling

    df = _df(spark, [(i,) for i in range(n)], "id int", p)
    kept = [r.id for r in sampling.sample_rows(df, 0.5, seed).collect()]
    assert len(kept) == len(set(kept)) and set(kept) <= set(range(n))
    repeated = Counter(r.id for r in sampling.sample_with_replacement(df, 0.5, seed).collect())
    assert set(repeated) <= set(range(n))


def _person_py(line):
    parts = line.split(",")
    if len(parts) < 2:
        return None
    age = parts[1].strip(" \t")
    if re.fullmatch(r"[+-]?[0-9]+", age) and -(2**31) <= int(age) < 2**31:
        return parts[0], int(age)
    return None


@CHECKS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["k1", "k 2", "k,3"]), st.one_of(st.none(), st.text(alphabet='a ,"\'\t', max_size=6))),
                  min_size=1, max_size=25),
)
def test_csv_values_round_trip_and_join_in_record_order(spark, rows):
    from loomkit.plans import record_jobs

    # Values are written by Spark's CSV writer with a NULL marker and read back
    # by header; each key's values come back joined in rec_id order.
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "rec_id bigint, key string, value string")
    out = os.path.join(tempfile.mkdtemp(prefix="loomkit-prop-"), "csv")
    (
        df.repartition(3).write.option("header", "true").option("nullValue", "\\N")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(out)
    )
    got = {r.key: r.vals for r in record_jobs.csv_values_by_key(spark, out, order="rec_id", null_value="\\N").collect()}
    expected = defaultdict(list)
    for k, v in rows:
        expected[k].append("null" if v is None else v)
    assert got == {k: ",".join(vs) for k, vs in expected.items()}


AGES = st.one_of(
    st.none(), st.booleans(), st.integers(-5, 30), st.integers(-(2**70), 2**70),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-40, max_value=40), st.text(alphabet="15 ", max_size=3),
)


@CHECKS
@given(
    posts=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.text(alphabet=" #ab", max_size=8))),
                   max_size=15),
    p=PARTITIONS,
)
def test_user_flat_maps_equal_python(spark, posts, p):
    from loomkit.operators import hooks
    from loomkit.plans.post_jobs import post_tokens

    df = _df(spark, posts, "post_id int, text string", p)
    expected = Counter((pid, *row) for pid, body in posts for row in post_tokens(pid, body))
    schema = "position int, token string, is_tag boolean"
    got = hooks.flat_map(df, post_tokens, schema, inputs=["post_id", "text"], keep=["post_id"])
    assert _rows(got) == expected
    got = hooks.flat_map_udtf(df, post_tokens, schema, inputs=["post_id", "text"], keep=["post_id"])
    assert _rows(got) == expected


@CHECKS
@given(rows=BUCKETED, n=st.integers(1, 4), p=PARTITIONS)
def test_bucket_heads_are_the_first_rows(spark, rows, n, p):
    numbered = [(b, i, v) for i, (b, v) in enumerate(rows)]
    df = _df(spark, numbered, "b int, o int, v int", p)
    per_bucket = defaultdict(list)
    for row in numbered:
        per_bucket[row[0]].append(row)
    assert _rows(buckets.bucket_heads(df, "b", "o", n)) == Counter(r for rs in per_bucket.values() for r in rs[:n])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow], derandomize=True)
@given(contents=st.lists(st.text(alphabet="Sparkx \r\n", max_size=30), min_size=1, max_size=5))
def test_text_jobs_follow_the_line_rule(spark, contents):
    import datetime as dt

    from loomkit.plans import text_jobs

    # A made-up text_files table in a fresh folder.
    folder = tempfile.mkdtemp(prefix="loomkit-prop-")
    files_rows = [(f"d/f{i}.txt", c, dt.datetime(2026, 5, 4)) for i, c in enumerate(contents)]
    spark.createDataFrame(files_rows, "path string, content string, modified_at timestamp").write.parquet(
        os.path.join(folder, "text_files.parquet")
    )
    lines = [(f"d/f{i}.txt", n, line) for i, c in enumerate(contents) for n, line in enumerate(_lines_py(c), start=1)]
    assert text_jobs.count_lines(spark, folder).first().n_lines == len(lines)
    assert _rows(text_jobs.header_skip_lines(spark, folder)) == Counter(r for r in lines if r[1] >= 2)
    assert _rows(text_jobs.grep_lines(spark, folder)) == Counter(r for r in lines if "Spark" in r[2])
    assert {r.line: r.cnt for r in text_jobs.line_frequency(spark, folder).collect()} == dict(Counter(r[2] for r in lines))


def test_distinct_estimate_counts_empty_bytes_and_numbers(spark):
    blobs = spark.createDataFrame([(bytearray(b""),), (bytearray(b"a"),), (bytearray(b"a"),), (None,), (bytearray(b"\x00"),)],
                                  "b binary")
    assert sketches.approx_distinct(blobs, "b").first().estimate == 3
    ints = spark.createDataFrame([(1,), (2,), (None,), (2,)], "i int")
    assert sketches.approx_distinct(ints, "i").first().estimate == 2


TEXTS = st.text(alphabet='a "\\\né,', max_size=5)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow], derandomize=True)
@given(contents=st.lists(st.text(alphabet="ab \n", max_size=60), min_size=1, max_size=4), seed=st.integers(0, 9))
def test_sampled_word_counts_scale_a_subset(spark, contents, seed):
    import datetime as dt

    from loomkit.plans import text_jobs

    # A made-up text_files table in a fresh folder.
    folder = tempfile.mkdtemp(prefix="loomkit-prop-")
    spark.createDataFrame(
        [(f"f{i}.txt", c, dt.datetime(2026, 5, 4)) for i, c in enumerate(contents)],
        "path string, content string, modified_at timestamp",
    ).write.parquet(os.path.join(folder, "text_files.parquet"))
    exact = Counter(t for c in contents for line in _lines_py(c) for t in _split_space_py(line))
    for r in text_jobs.sampled_word_count(spark, folder, seed=seed).collect():
        assert r.word in exact
        assert r.est_cnt % 10 == 0 and 0 < r.est_cnt <= 10 * exact[r.word]
