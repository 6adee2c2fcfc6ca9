"""Keyed aggregates, joins, cogroup, ordered slices and bucket statistics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomkit.operators import buckets, metrics
from loomkit.operators.ordering import contiguous_slices, positions_desc, with_position

ANIMALS_LEFT = ["dog", "salmon", "rat", "elephant"]
ANIMALS_RIGHT = ["dog", "cat", "gnu", "salmon", "rabbit", "turkey", "wolf", "bear", "bee"]


def _keyed_by_length(spark, words, value):
    return spark.createDataFrame([(len(w), w) for w in words], f"k int, {value} string")


@pytest.mark.parametrize("n,p,sizes", [(5, 3, [1, 2, 2]), (5, 4, [1, 1, 1, 2]), (9, 2, [4, 5]), (5, 1, [5]), (7, 7, [1] * 7)])
def test_contiguous_slices(spark, n, p, sizes):
    df = spark.createDataFrame([(i * 10,) for i in range(n)], "id int")
    rows = sorted(contiguous_slices(df, ["id"], p, partitions=3).collect())
    got = [sum(1 for r in rows if r.bucket == b) for b in range(p)]
    assert got == sizes
    # Slices are contiguous in id order.
    assert [r.bucket for r in rows] == sorted(r.bucket for r in rows)


def test_with_position_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    rows = with_position(df, ["k"], partitions=5).collect()
    assert sorted(r.pos for r in rows) == list(range(1, 1001))
    assert all(r.pos == r.k + 1 for r in rows)


def test_positions_desc(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "t string")
    assert {r.t: r.pos for r in positions_desc(df, "t").collect()} == {"c": 1, "b": 2, "a": 3}


def test_pair_with_first_never_advances(spark):
    rows = [(b, i, i) for i in range(1, 10) for b in [(i - 1) // 3]]
    df = spark.createDataFrame(rows, "b int, o int, v int")
    got = sorted((r.first_v, r.v) for r in buckets.pair_with_first(df, "b", "o", "v").collect())
    assert got == [(1, 2), (1, 3), (4, 5), (4, 6), (7, 8), (7, 9)]


def test_pair_with_first_keeps_null_first(spark):
    df = spark.createDataFrame([(0, 1, None), (0, 2, 5), (1, 3, 4)], "b int, o int, v int")
    assert [(r.first_v, r.v) for r in buckets.pair_with_first(df, "b", "o", "v").collect()] == [(None, 5)]


def test_bucket_firsts_and_max_then_sum(spark):
    # 1..5 sliced [1] [2,3] [4,5], as an ordered list is sliced three ways.
    df = spark.createDataFrame([(0, 1, 1), (1, 2, 2), (1, 3, 3), (2, 4, 4), (2, 5, 5)], "b int, o int, v int")
    firsts = sorted(tuple(r) for r in buckets.bucket_firsts(df, "b", "o", "v").collect())
    assert firsts == [(0, 1, 1), (1, 2, 2), (2, 4, 4)]
    assert buckets.max_then_sum(df, "b", "v", 10).first().result == 40
    assert buckets.max_then_sum(df, "b", "v", 0).first().result == 9


def test_partial_and_merged_stats(spark):
    df = spark.createDataFrame([(0, 1), (1, 2), (1, 3), (2, 4), (2, 5), (3, None)], "b int, v int")
    partial = sorted(tuple(r) for r in buckets.partial_stats(df, "b", "v").collect())
    assert partial == [(0, 1, 1, 1.0), (1, 2, 5, 2.5), (2, 2, 9, 4.5)]
    merged = buckets.merge_stats(buckets.partial_stats(df, "b", "v")).first()
    assert tuple(merged) == (5, 15, 3.0)
    empty = buckets.merge_stats(buckets.partial_stats(df.where("v > 100"), "b", "v")).first()
    assert (empty.cnt, empty.mean) == (0, None)


def test_observed_sum_after_job(spark):
    df = spark.createDataFrame([(float(i),) for i in [1, 2, 3, 4, 5]] + [(None,)], "x float")
    assert metrics.observed_sum(df, "x", 10.0) == 25.0


def test_bucket_heads(spark):
    rows = [(b, i, i * 10) for i in range(1, 10) for b in [(i - 1) // 3]]
    df = spark.createDataFrame(rows, "b int, o int, v int").repartition(3)
    assert sorted(r.o for r in buckets.bucket_heads(df, "b", "o", 1).collect()) == [1, 4, 7]
    assert sorted(r.o for r in buckets.bucket_heads(df, "b", "o", 2).collect()) == [1, 2, 4, 5, 7, 8]
