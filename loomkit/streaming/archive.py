"""A table, stored by day, that takes each row of a stream once however often it is delivered."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loomkit.streaming.jobs import run_stream

SECONDS_A_DAY = 86_400


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / SECONDS_A_DAY).cast("int"))


def _stored_schema(rows: StructType) -> StructType:
    return StructType([*rows.fields]).add("day", "date").add("batch", "long")


def _days_stored(spark: SparkSession, out: str, schema: StructType, days: list) -> DataFrame | None:
    """What is stored of ``days``; only their folders are listed and read."""
    found = None
    for day in days:
        try:
            part = spark.read.schema(schema).option("basePath", out).parquet(os.path.join(out, f"day={day}"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        found = part if found is None else found.unionByName(part)
    return found


def add_batch(batch: DataFrame, batch_id: int, key: str, time: str, out: str) -> None:
    """Store the rows of ``batch`` whose ``key`` no other batch has stored.

    Copies share their ``time`` and so their day, which limits what a batch is
    compared with. A batch that is tried again replaces what it wrote before.
    """
    spark = batch.sparkSession
    dated = batch.withColumn("day", utc_day(time))
    days = [row.day for row in dated.select("day").distinct().collect()]
    new = dated.dropDuplicates([key])
    stored = _days_stored(spark, out, _stored_schema(batch.schema), days)
    if stored is not None:
        others = stored.where(F.col("batch") != batch_id).select("day", key)
        new = new.join(others, ["day", key], "left_anti")
    rows = new.select(*batch.columns, "day", F.lit(batch_id).cast("long").alias("batch")).hint("rebalance", "day")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(out)


def archive_stream(rows: DataFrame, key: str, time: str, out: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Add a stream's rows to the table at ``out``, each ``key`` once.

    Delivery order, batch limits, batches tried again and restarts from
    ``checkpoint`` do not change which rows the table holds.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, key, time, out)

    return run_stream(rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), interval)


def read_archive(spark: SparkSession, out: str, rows: StructType) -> DataFrame:
    """The stored table: ``day`` and the columns of ``rows``. Filters on ``day`` skip other days' folders."""
    return spark.read.schema(_stored_schema(rows)).parquet(out).select("day", *rows.fieldNames())
