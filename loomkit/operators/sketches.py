"""Bounded-memory summaries: distinct-count estimates and heavy hitters.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): every
task builds a sketch of at most ``2**lg_k`` registers, sketches are merged,
and small inputs stay in the sketch's exact list mode, so a handful of
values is counted exactly.

Heavy hitters use mergeable Misra-Gries summaries. Each task folds its
values into at most ``k`` counters (when more would be needed, every counter
drops by the (k+1)-th largest and non-positive ones go), and ships at most
``k`` rows. Summing the per-task counters under-counts any value by at most
``N / (k + 1)`` in total, so with ``k >= 1/eps`` every estimate lies in
``[true - eps * N, true]``. The shuffle therefore carries at most ``k`` rows
per task whatever the data size or skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType


def sketch_value(column: str, dtype: DataType | None = None) -> Column:
    """``column`` as fed to a HyperLogLog sketch, with empty values kept.

    The sketch skips empty strings and empty byte arrays as if they were
    NULL, so text and bytes get a constant one-character prefix first:
    distinct values stay distinct, the empty value becomes countable and
    NULL stays NULL. Without ``dtype`` the column is taken as text.
    """
    c = F.col(column)
    if isinstance(dtype, BinaryType):
        return F.concat(F.lit(bytearray(b"=")), c)
    if dtype is None or isinstance(dtype, StringType):
        return F.concat(F.lit("="), c.cast("string"))
    return c


def approx_distinct(df: DataFrame, column: str, lg_k: int = 16, out: str = "estimate") -> DataFrame:
    """One row: estimated number of distinct non-NULL values of ``column`` (the empty string counts)."""
    sketch = F.hll_sketch_agg(sketch_value(column, df.schema[column].dataType), lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(out))


def _misra_gries(batches: Iterator[pd.DataFrame], column: str, k: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    seen = 0
    for pdf in batches:
        values = pdf[column]
        seen += int(values.size)
        if values.empty:
            continue
        counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
        if counters.size > k:
            cut = int(counters.nlargest(k + 1).iloc[-1])
            counters = counters[counters > cut] - cut
    out = pd.DataFrame({"value": counters.index.astype(object), "cnt": counters.to_numpy(dtype="int64")})
    # One extra row per task carries the number of values it saw.
    total = pd.DataFrame({"value": [None], "cnt": [seen]})
    yield pd.concat([out, total], ignore_index=True)


def heavy_hitters(
    df: DataFrame, column: str, phi: float = 0.001, eps: float = 0.0001, out: str = "est_cnt"
) -> DataFrame:
    """Values making up at least ``phi`` of all non-NULL values, with estimates.

    Every value with true count >= ``phi * N`` is returned, none with true
    count < ``(phi - eps) * N``, and each estimate lies between the true count
    minus ``eps * N`` and the true count.
    """
    if not 0 < eps < phi:
        raise ValueError("need 0 < eps < phi")
    k = int(math.ceil(1.0 / eps))
    vtype = df.schema[column].dataType.simpleString()
    values = df.select(column).where(F.col(column).isNotNull())
    summaries = values.mapInPandas(
        lambda it: _misra_gries(it, column, k), schema=f"value {vtype}, cnt bigint"
    )
    merged = summaries.groupBy("value").agg(F.sum("cnt").alias("cnt"))
    # The total arrives as a scalar subquery over the same merged summaries.
    total = merged.where(F.col("value").isNull()).select(F.coalesce(F.sum("cnt"), F.lit(0))).scalar()
    kept = merged.where(F.col("value").isNotNull())
    return kept.where(F.col("cnt") >= F.lit(phi - eps) * total).select(
        F.col("value").alias(column), F.col("cnt").alias(out)
    )
