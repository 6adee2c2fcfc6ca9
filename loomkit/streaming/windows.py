"""Windowed aggregates of a stream that close, and are written again if late rows reach them.

Each micro-batch stores its own partial aggregates, one per pane and key, in
``out/panes``. A pane is one slide long, so a window is the union of the
consecutive panes it spans. Nothing is held as stream state: what a window needs
is found in the folders of its days.

A window closes when the latest row seen is ``delay`` past its end. The batch that
closes it merges its panes and writes it to ``out/windows/batch_id=N``. Rows may
still arrive for a closed window; their batch then writes the whole window again,
and the latest version counts. So ``delay`` decides when a window is first written,
never what it ends up with. Windows still open when a run ends are written as batch
-1, which any later version replaces.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomkit.operators.sketches import sketch_value
from loomkit.streaming.jobs import path_exists, run_stream

PANES = "panes"
WINDOWS = "windows"
OPEN_BATCH = -1

MICROS = 1_000_000
DAY = 86_400 * MICROS
# Before the end of the first window and after that of the last.
NO_WINDOW, ALL_WINDOWS = -(1 << 62), 1 << 62
# A key's windows are counted in stretches of this many window lengths, so no group grows with the time span of a run.
STRETCH = 60
UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}


def micros(duration: str) -> int:
    """Microseconds of a duration such as ``"5 seconds"``."""
    amount, unit = duration.split()
    return int(amount) * UNIT_SECONDS[unit.removesuffix("s")] * MICROS


@dataclass(frozen=True)
class PaneMeasure:
    """How a pane value is built and merged into windows.

    ``pane`` is the aggregate per (pane, keys); ``merge`` combines pane values
    into a window value and ``finish`` turns that into the output column
    ``name``. Pane values must be mergeable: counts add up, sketches union.
    ``counts`` tells that they are positive numbers that add up, so that a pane
    can also be taken off again when it leaves a window.
    """

    name: str
    pane: Callable[[], Column]
    merge: Callable[[Column], Column]
    finish: Callable[[Column], Column]
    counts: bool = False


COUNT = PaneMeasure("cnt", lambda: F.count(F.lit(1)), F.sum, lambda c: c.cast("bigint"), counts=True)


def distinct_estimate(column: str, lg_k: int = 14, name: str = "est") -> PaneMeasure:
    """Estimated distinct values of ``column`` from unioned HyperLogLog pane sketches."""
    return PaneMeasure(
        name,
        lambda: F.hll_sketch_agg(sketch_value(column), lg_k),
        lambda c: F.hll_union_agg(c, True),
        lambda c: F.hll_sketch_estimate(c).cast("bigint"),
    )


def write_overwrite(df: DataFrame, folder: str) -> None:
    df.write.mode("overwrite").parquet(folder)


def rank_windows(counts: DataFrame, key: str = "tag", by: str = "key", k: int = 10) -> DataFrame:
    """Per window: ``total_tags`` distinct keys and the first ``k`` by rank.

    ``by="key"`` ranks by descending key text; ``by="count"`` by descending
    count with ties broken by ascending key.
    """
    if by == "key":
        order = [F.col(key).desc()]
    elif by == "count":
        order = [F.col("cnt").desc(), F.col(key).asc()]
    else:
        raise ValueError("by must be 'key' or 'count'")
    # Both columns use the same order, so the counts are sorted once.
    in_order = Window.partitionBy("window_start").orderBy(*order)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counts.select(
        "*", F.count(F.lit(1)).over(whole).alias("total_tags"), F.row_number().over(in_order).cast("int").alias("pos")
    )
    return ranked.where(F.col("pos") <= k).select("window_start", "window_end", "pos", key, "cnt", "total_tags")


class _WindowTable:
    """The panes and windows of one stream; follows how far windows have closed during a run."""

    def __init__(
        self, spark: SparkSession, out: str, keys: list[str], length: str, slide: str, delay: str,
        handle: Callable[[DataFrame, str], None], measure: PaneMeasure,
    ):
        self.spark, self.keys, self.handle, self.measure = spark, keys, handle, measure
        self.span, self.step, self.delay = micros(length), micros(slide), micros(delay)
        if self.span % self.step:
            raise ValueError("window length must be a multiple of the slide")
        # The days that hold panes, as days since 1970, and the end of the last closed window.
        self.panes, self.windows = os.path.join(out, PANES), os.path.join(out, WINDOWS)
        self.days: set[int] | None = None
        self.closed = NO_WINDOW

    def load(self, batch_id: int) -> None:
        """Find, once a run, the days stored and the end of the last window closed before ``batch_id``."""
        if self.days is not None:
            return
        self.days = set()
        if path_exists(self.spark, self.panes):
            earlier = self.spark.read.parquet(self.panes).where(F.col("batch_id") < batch_id)
            self.days = {row.day for row in earlier.select("day").distinct().collect()}
        if path_exists(self.spark, self.windows):
            written = self.spark.read.parquet(self.windows).where(F.col("batch_id").between(0, batch_id - 1))
            last = written.agg(F.max(F.unix_micros("window_end"))).first()[0]
            self.closed = NO_WINDOW if last is None else last

    def _stored(self, days: set[int]) -> DataFrame:
        """The panes of ``days``; other days' folders are not even listed."""
        paths = [os.path.join(self.panes, f"day={day}") for day in sorted(days)]
        return self.spark.read.option("basePath", self.panes).parquet(*paths)

    def _spread(self, panes: DataFrame, *cols: str) -> DataFrame:
        """Each pane once for every window it lies in, with the window's start ``_ws``."""
        back = F.explode(F.sequence(F.lit(0), F.lit(self.span - self.step), F.lit(self.step))).alias("_back")
        return panes.select(*cols, "pane", back).select(*cols, (F.col("pane") - F.col("_back")).alias("_ws"))

    def _counted(self, panes: DataFrame) -> DataFrame:
        """Each key's count ``_m`` in every window ``_ws`` that holds it.

        A count changes only where a pane enters or leaves the windows. So two changes a pane are
        sorted and summed up, and a count is repeated for its windows only after that.
        """
        stretch = STRETCH * self.span
        first, last = F.col("pane") - (self.span - self.step), F.col("pane")
        starts = F.sequence(first - F.pmod(first, F.lit(stretch)), last - F.pmod(last, F.lit(stretch)), F.lit(stretch))
        changes = panes.select(*self.keys, "pane", "value", F.explode(starts).alias("_stretch")).select(
            *self.keys,
            "_stretch",
            F.inline(
                F.array(
                    F.struct(F.greatest(first, "_stretch").alias("_ws"), F.col("value").alias("_change")),
                    F.struct(F.least(last + self.step, F.col("_stretch") + stretch).alias("_ws"), (-F.col("value")).alias("_change")),
                )
            ),
        )
        in_order = Window.partitionBy("_stretch", *self.keys).orderBy("_ws")
        counts = changes.select(
            *self.keys, "_ws", F.sum("_change").over(in_order).alias("_m"), F.lead("_ws").over(in_order).alias("_next")
        )
        windows = F.explode(F.sequence(F.col("_ws"), F.col("_next") - self.step, F.lit(self.step))).alias("_ws")
        return counts.where((F.col("_m") > 0) & (F.col("_next") > F.col("_ws"))).select(*self.keys, "_m", windows)

    def _merged(self, panes: DataFrame, wanted: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The windows that ``panes`` lie in, of those that ``wanted`` keeps by their start ``_ws``."""
        if self.measure.counts and self.span > self.step:
            merged = wanted(self._counted(panes))
        else:
            spread = wanted(self._spread(panes, *self.keys, "value"))
            merged = spread.groupBy("_ws", *self.keys).agg(self.measure.merge(F.col("value")).alias("_m"))
        return merged.select(
            F.timestamp_micros("_ws").alias("window_start"),
            F.timestamp_micros(F.col("_ws") + self.span).alias("window_end"),
            *self.keys,
            self.measure.finish(F.col("_m")).alias(self.measure.name),
        )

    def _ending(self, after: int, upto: int) -> DataFrame:
        """The windows that end in ``(after, upto]``."""
        first = after - self.span
        panes = self._stored({day for day in self.days if day >= first // DAY}).where(F.col("pane").between(first, upto))
        end = F.col("_ws") + self.span
        return self._merged(panes, lambda windows: windows.where((end > after) & (end <= upto)))

    def _revised(self, own: DataFrame, days: list[int], closed: int) -> DataFrame:
        """The windows ending up to ``closed`` that the panes ``own``, of ``days``, reach."""
        touched = self._spread(own.select("pane").distinct()).where(F.col("_ws") + self.span <= closed).distinct()
        around = {near for d in days for near in range((d * DAY - self.span) // DAY, ((d + 1) * DAY + self.span) // DAY + 1)}
        inside = F.explode(F.sequence(F.col("_ws"), F.col("_ws") + (self.span - self.step), F.lit(self.step))).alias("pane")
        panes = self._stored(around & self.days).join(touched.select(inside).distinct(), "pane", "left_semi")
        return self._merged(panes, lambda windows: windows.join(touched, "_ws", "left_semi"))

    def add(self, events: DataFrame, time_col: str, batch_id: int) -> None:
        """Store a batch's panes, then write the windows that it closes or changes."""
        self.load(batch_id)
        time = F.unix_micros(time_col)
        panes = (
            events.where(F.col(time_col).isNotNull())
            .groupBy((time - F.pmod(time, F.lit(self.step))).alias("pane"), *self.keys)
            .agg(self.measure.pane().alias("value"))
            .withColumn("day", F.floor(F.col("pane") / DAY).cast("int"))
            .withColumn("batch_id", F.lit(batch_id))
        )
        # A batch that is tried again has the same rows, so it replaces the same folders.
        panes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.panes)
        try:
            own = self.spark.read.option("basePath", self.panes).parquet(os.path.join(self.panes, "day=*", f"batch_id={batch_id}"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        by_day = own.groupBy("day").agg(F.min("pane").alias("first"), F.max("pane").alias("last")).collect()
        self.days |= {row.day for row in by_day}
        before, now = self.closed, max(row.last for row in by_day) - self.delay
        written = []
        if now > before:
            written.append(self._ending(before, now))
            self.closed = now
        late = [row.day for row in by_day if row.first + self.step <= before]
        if late:
            written.append(self._revised(own.where(F.col("day").isin(late)), late, before))
        if written:
            self.handle(reduce(DataFrame.unionByName, written), os.path.join(self.windows, f"batch_id={batch_id}"))

    def write_open(self) -> None:
        """Write the windows that have not closed yet, as they stand."""
        self.load(1 << 31)
        if self.days:
            self.handle(self._ending(self.closed, ALL_WINDOWS), os.path.join(self.windows, f"batch_id={OPEN_BATCH}"))


def run_windows(
    events: DataFrame,
    time_col: str,
    keys: list[str],
    length: str,
    slide: str,
    delay: str,
    out: str,
    checkpoint: str,
    handle: Callable[[DataFrame, str], None] = write_overwrite,
    measure: PaneMeasure = COUNT,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate ``events`` over epoch-aligned windows of ``length``, one starting every ``slide``.

    ``handle(rows, folder)`` gets the whole windows that a batch closed or changed, as
    ``window_start, window_end``, the keys and the measure, and writes them to ``folder``,
    replacing what a first try left there. Its rows must keep both window columns. Events
    without a time are in no window. Results do not depend on how the stream is cut into
    batches, on the order of rows, or on restarts; read them with ``read_windows``.
    """
    spark = events.sparkSession
    table = _WindowTable(spark, out, keys, length, slide, delay, handle, measure)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, time_col, batch_id)

    query = run_stream(events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), interval)
    table.write_open()
    return query


def read_windows(spark: SparkSession, out: str) -> DataFrame | None:
    """The latest version of every window; None before the first one is written."""
    folder = os.path.join(out, WINDOWS)
    if not path_exists(spark, folder):
        return None
    versions = spark.read.parquet(folder)
    latest = versions.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, ["window_start", "batch_id"], "left_semi").drop("batch_id")


def distinct_per_window(
    events: DataFrame, time_col: str, key: str, length: str, slide: str, delay: str, out: str, checkpoint: str,
    lg_k: int = 14, interval: str | None = None,
) -> StreamingQuery:
    """Estimated distinct ``key`` values per window, as ``est``, from one HyperLogLog sketch a pane.

    A sketch lists its values exactly while they are few and has at most ``2**lg_k`` registers.
    """
    measure = distinct_estimate(key, lg_k)
    return run_windows(events, time_col, [], length, slide, delay, out, checkpoint, measure=measure, interval=interval)
