"""Global positions and ordered slices without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
``with_position`` instead range-partitions the rows on the order key, numbers
them inside each partition after a local sort, and adds each partition's
offset: the running total of the row counts of the partitions before it.
The offset table has one row per partition, a bound we choose, so it is safe
to broadcast.

Range bounds come from sampling, so two evaluations of the same range
exchange may cut at different keys. The numbered rows are therefore
checkpointed once to the session's reliable checkpoint folder, and both the
per-partition counts and the final positions read that one copy; a lost
executor cannot make them disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import ensure_checkpoint_dir

_PID = "_lk_pid"
_IDX = "_lk_idx"
_OFF = "_lk_off"
_TOTAL = "_lk_total"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(
    df: DataFrame,
    order: list[Column | str],
    pos: str = "pos",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` (and optionally the row count).

    ``order`` must be a total order (a unique key) for positions to be
    reproducible; with ties, tied rows get distinct positions in some order.
    """
    n = _partitions(df, partitions)
    ensure_checkpoint_dir(df.sparkSession)
    pid = F.spark_partition_id()
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, pid)
        .withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
        .checkpoint(eager=True)
    )

    counts = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFF),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias(_TOTAL),
    )

    out = numbered.join(F.broadcast(offsets), _PID).withColumn(
        pos, (F.col(_OFF) + F.col(_IDX) + 1).cast("bigint")
    )
    if total:
        out = out.withColumnRenamed(_TOTAL, total)
    return out.drop(_PID, _IDX, _OFF, _TOTAL)


def contiguous_slices(
    df: DataFrame, order: list[Column | str], slices: int, bucket: str = "bucket", partitions: int | None = None
) -> DataFrame:
    """Cut rows, in ``order``, into ``slices`` contiguous slices of near-equal size.

    Row ``pos`` (1-based) of ``n`` goes to slice ``floor((pos * p - 1) / n)``,
    so slice sizes differ by at most one and smaller slices come first:
    5 rows in 3 slices give 1, 2, 2 and 9 rows in 2 slices give 4, 5. This
    is how an ordered list is sliced when parallelized, not a tile rule.
    """
    positioned = with_position(df, order, pos="_lk_pos", total="_lk_n", partitions=partitions)
    b = F.floor((F.col("_lk_pos") * F.lit(slices) - 1) / F.col("_lk_n")).cast("int")
    return positioned.withColumn(bucket, b).drop("_lk_pos", "_lk_n")


def positions_desc(df: DataFrame, key: str, pos: str = "pos", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n by descending ``key`` (1 = greatest)."""
    return with_position(df, [F.col(key).desc()], pos=pos, partitions=partitions)
