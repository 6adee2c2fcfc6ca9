"""Jobs over the ``readings`` table: slices, load batches, folds, hooks, exports.

Readings carry a unique ``reading_id`` (load order), a load ``batch_no``, a
``series`` name, an int reading ``v`` and a float measure ``x``, either of
which may be NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import buckets, hooks, keyed, metrics
from loomkit.operators.ordering import contiguous_slices
from loomkit.operators.sampling import redistribute
from loomkit.session import work_dir
from loomkit.sources import files
from loomkit.sources.tables import read_table

READING_COLUMNS = ("reading_id", "batch_no", "series", "v", "x", "taken_at")

# Defaults of the reading jobs: three ordered slices, a zero value of 10 for
# the two-level aggregate, an initial 10.0 for the observed sum, and three
# partitions for redistribution.
SLICES = 3
ZERO = 10
INITIAL = 10.0
PARTITIONS = 3


def _readings(spark: SparkSession, folder: str, *columns: str, spread: bool = False) -> DataFrame:
    return read_table(spark, folder, "readings", *columns, spread=spread)


def ordered_buckets(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    """Readings in ``reading_id`` order cut into ``slices`` contiguous slices."""
    df = _readings(spark, folder, "reading_id")
    return contiguous_slices(df, ["reading_id"], slices).select("reading_id", "bucket")


def pair_with_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each later reading of a batch paired with the batch's first reading."""
    df = _readings(spark, folder, "batch_no", "reading_id", "v")
    return buckets.pair_with_first(df, "batch_no", "reading_id", "v")


def head_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """The first reading (smallest ``reading_id``) of each load batch."""
    return buckets.bucket_firsts(_readings(spark, folder, "batch_no", "reading_id", "v"), "batch_no", "reading_id", "v")


def reduce_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' readings folded by subtraction in ``reading_id`` order."""
    df = _readings(spark, folder, "series", "reading_id", "v")
    return keyed.fold_by_subtraction(df, "series", "v", "reading_id")


def absolute_difference(a: int, b: int) -> int:
    return abs(a - b)


def reduce_ordered_custom(
    spark: SparkSession, folder: str, function: Callable[[int, int], int] = absolute_difference
) -> DataFrame:
    """Each series' readings reduced by a user function in ``reading_id`` order."""
    df = _readings(spark, folder, "series", "reading_id", "v").withColumn("v", F.col("v").cast("bigint"))
    return keyed.reduce_ordered(df, "series", "v", "reading_id", function, "bigint")


def aggregate_two_level(spark: SparkSession, folder: str, zero: int = ZERO) -> DataFrame:
    """``zero`` plus the per-batch maxima, each batch starting from ``zero``."""
    return buckets.max_then_sum(_readings(spark, folder, "batch_no", "v"), "batch_no", "v", zero)


def batch_partial_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum and mean of the non-NULL readings of each load batch."""
    return buckets.partial_stats(_readings(spark, folder, "batch_no", "v"), "batch_no", "v")


def merged_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Global count, sum and mean merged from the per-batch partials."""
    return buckets.merge_stats(batch_partial_stats(spark, folder))


def observed_float_sum(spark: SparkSession, folder: str, initial: float = INITIAL) -> DataFrame:
    """Map every reading while summing ``x`` on the side, from ``initial``.

    The job doubles each reading; the sum is an observation of that job and
    is reported, as one row, only after it has run.
    """
    df = _readings(spark, folder, "reading_id", "v", "x")
    value = metrics.observed_sum(
        df, "x", initial, mapper=lambda d: d.select("reading_id", (F.col("v").cast("bigint") * 2).alias("v2"))
    )
    return spark.createDataFrame([(value,)], "observed double")


def repartition_rows(spark: SparkSession, folder: str, partitions: int = PARTITIONS) -> DataFrame:
    """All readings, unchanged, spread over ``partitions`` partitions."""
    return redistribute(_readings(spark, folder, *READING_COLUMNS), partitions)


def group_values(spark: SparkSession, folder: str) -> DataFrame:
    """All readings of each series as one list in ``reading_id`` order."""
    df = _readings(spark, folder, "series", "reading_id", "v")
    return keyed.ordered_values(df, "series", "v", "reading_id")


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """64-bit sum of each series' readings and its row count."""
    return keyed.sum_by_key(_readings(spark, folder, "series", "v"), "series", "v")


def sequence_file_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write ``(series, v)`` pairs with non-NULL ``v`` as a SequenceFile and read them back."""
    out = out or work_dir(spark, "series-seq")
    pairs = _readings(spark, folder, "series", "v").where(F.col("v").isNotNull())
    files.write_sequence_file(pairs, "series", "v", out)
    return files.read_sequence_file(spark, out, "series", "v")


def pipe_first_line_per_batch(spark: SparkSession, folder: str, command: list[str] | None = None) -> DataFrame:
    """Each batch's ``batch_no,reading_id,v`` lines through its own ``head -n 1``."""
    df = _readings(spark, folder, "batch_no", "reading_id", "v")
    line = F.format_string("%d,%d,%s", F.col("batch_no"), F.col("reading_id"), F.col("v"))
    return hooks.pipe_groups(df, "batch_no", "reading_id", line, command or ["head", "-n", "1"])


# ------------------------------------------------------------------ user hooks


def _double_v(v: pd.Series) -> pd.Series:
    return v * 2


def _is_even(v: pd.Series) -> pd.Series:
    return (v % 2 == 0).astype("boolean").mask(v.isna())


def _series_pair(series: pd.Series, v: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"key": series, "value": v})


def udf_scalar_map(spark: SparkSession, folder: str) -> DataFrame:
    """User functions per row: a value (``v * 2``), a flag (even) and a pair."""
    df = _readings(spark, folder, "reading_id", "series", "v", spread=True)
    doubled = hooks.scalar_udf(_double_v, "bigint")
    even = hooks.scalar_udf(_is_even, "boolean")
    pair = hooks.scalar_udf(_series_pair, "struct<key:string,value:int>")
    return df.select(
        "reading_id",
        doubled(F.col("v").cast("bigint")).alias("doubled"),
        even(F.col("v")).alias("is_even"),
        pair(F.col("series"), F.col("v")).alias("pair"),
    )


def _partition_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    count = 0
    total = 0
    for pdf in batches:
        vals = pdf["v"].dropna()
        count += int(vals.size)
        total += int(vals.astype("int64").sum())
    yield pd.DataFrame({"cnt": [count], "total": [total]})


def map_partitions_hook(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition user code: partial count and sum of the readings of each partition."""
    return hooks.map_partitions(_readings(spark, folder, "v"), _partition_stats, "cnt bigint, total bigint")


def _tag_partition(partition_id: int, attempt_id: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = 0
    first = None
    for pdf in batches:
        if first is None and len(pdf):
            first = int(pdf["reading_id"].min())
        elif len(pdf):
            first = min(first, int(pdf["reading_id"].min()))
        rows += len(pdf)
    yield pd.DataFrame(
        {"partition_id": [partition_id], "attempt_id": [attempt_id], "rows": [rows], "min_reading_id": [first]}
    )


def map_partitions_indexed_hook(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition user code that knows its partition and task attempt ids."""
    return hooks.map_partitions_indexed(
        _readings(spark, folder, "reading_id"),
        _tag_partition,
        "partition_id int, attempt_id bigint, rows bigint, min_reading_id bigint",
    )


def udaf_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, a user aggregate: the largest absolute reading, from zero 0."""
    df = _readings(spark, folder, "series", "v", spread=True).where(F.col("v").isNotNull())
    return hooks.fold_by_key(
        df,
        "series",
        "v",
        zero=0,
        add=lambda acc, v: max(acc, abs(int(v))),
        merge=max,
        result_type="bigint",
        out="max_abs_v",
    )
