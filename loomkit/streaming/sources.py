"""Streaming sources.

Streams read files as they land in a folder. Tests and replays use
``availableNow`` triggers over a folder of Parquet files; a live deployment
points the same jobs at a landing folder (or swaps in another source with
the same columns).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A streaming DataFrame over the files or tables of ``folder`` matching ``pattern``.

    A table may be one file or a folder of part files. Without a ``schema`` the schema is taken from the matching files' footers
    by a batch read, so later files must share it.
    """
    # With a wildcard, Spark lists the files inside a matching folder as well.
    path = os.path.join(folder, pattern.rstrip("*") + "*") if pattern else folder
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def line_stream(
    spark: SparkSession, fmt: str = "socket", text: str = "value", time: str | None = None, **options: str
) -> DataFrame:
    """Lines from any streaming source as ``received_at``, ``text``.

    ``text`` names the source column holding a line and ``time`` the one
    holding its arrival time; without ``time`` the micro-batch's processing
    time is used. The tag and word jobs take the result unchanged. A socket
    is ``line_stream(spark, "socket", host=h, port=p, includeTimestamp="true",
    time="timestamp")``; a folder of text files is ``line_stream(spark,
    "text", path=folder)``.
    """
    reader = spark.readStream.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    lines = reader.load()
    arrival = F.col(time).cast("timestamp") if time else F.current_timestamp()
    return lines.select(arrival.alias("received_at"), F.col(text).cast("string").alias("text"))
