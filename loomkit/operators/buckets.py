"""Computations over ordered groups ("buckets"), such as load batches.

A bucket is a column value, not a physical partition, so results do not
depend on how many cores or partitions a run has. Per-bucket firsts, maxima
and partial statistics are aggregates with map-side partials; pairing rows
with their bucket's first row joins the rows to a one-row-per-bucket table,
which adaptive execution broadcasts once its measured size is small, so no
bucket, however large, is sorted or collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucket_firsts(df: DataFrame, bucket: str, order: str, value: str) -> DataFrame:
    """Per bucket, the order key and value of its first row (value may be NULL).

    ``min`` and ``min_by`` keep fixed-width buffers, so this stays a hash
    aggregate with map-side partials.
    """
    return df.groupBy(bucket).agg(
        F.min(order).alias(order),
        F.min_by(F.col(value), F.col(order)).alias(value),
    )


def bucket_heads(df: DataFrame, bucket: str, order: str, n: int) -> DataFrame:
    """The first ``n`` rows of each bucket in ``order``, all columns kept.

    For ``n = 1`` this is ``bucket_firsts``-style aggregation; for larger
    ``n`` a ranking window with a limit, which Spark plans as a per-task
    top-``n`` before the shuffle, so only ``n`` rows per bucket and task move.
    """
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(F.col(order)))
    return df.withColumn("_lk_rank", rank).where(F.col("_lk_rank") <= n).drop("_lk_rank")


def pair_with_first(df: DataFrame, bucket: str, order: str, value: str, first: str = "first_v") -> DataFrame:
    """Pair each bucket's first value with every later row of the bucket.

    The first element is never advanced: every pair uses the bucket's first
    value. A bucket of one row gives no rows.
    """
    firsts = bucket_firsts(df, bucket, order, value).select(
        F.col(bucket).alias("_lk_b"), F.col(order).alias("_lk_o"), F.col(value).alias(first)
    )
    joined = df.join(firsts, df[bucket] == firsts["_lk_b"])
    return joined.where(F.col(order) > F.col("_lk_o")).select(bucket, order, first, value)


def max_then_sum(df: DataFrame, bucket: str, value: str, zero: int) -> DataFrame:
    """``zero`` plus the sum over buckets of ``greatest(zero, bucket max)``.

    The zero value enters once per bucket and once more in the merge, as a
    two-level aggregate with a zero element does.
    """
    per_bucket = df.groupBy(bucket).agg(F.greatest(F.lit(zero), F.max(value)).cast("bigint").alias("_m"))
    return per_bucket.agg((F.lit(zero).cast("bigint") + F.coalesce(F.sum("_m"), F.lit(0))).alias("result"))


def partial_stats(df: DataFrame, bucket: str, value: str) -> DataFrame:
    """Per bucket with a non-NULL value: ``cnt``, 64-bit ``total`` and ``mean``."""
    v = F.col(value).cast("bigint")
    return (
        df.where(v.isNotNull())
        .groupBy(bucket)
        .agg(F.count(v).alias("cnt"), F.sum(v).alias("total"))
        .withColumn("mean", F.col("total").cast("double") / F.col("cnt"))
    )


def merge_stats(partials: DataFrame) -> DataFrame:
    """Merge ``(cnt, total)`` partials into a global count, sum and mean.

    The mean is the merged total over the merged count, never a mean of
    means; it is NULL when there are no values.
    """
    merged = partials.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
        F.sum("total").cast("bigint").alias("total"),
    )
    return merged.select(
        "cnt", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.when(F.col("cnt") > 0, F.col("total").cast("double") / F.col("cnt")).alias("mean"),
    )
