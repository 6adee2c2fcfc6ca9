"""Reading the named Parquet tables of a data folder.

Each table is one Parquet file or folder ``<folder>/<name>.parquet``. Callers
pass the columns they need, so the scan's ``ReadSchema`` holds only those.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, *columns: str, spread: bool = False) -> DataFrame:
    """Scan ``name`` from ``folder``; project to ``columns`` when given.

    With ``spread``, a scan that yields fewer partitions than the session's
    parallelism (a small file, or one large row group) is redistributed
    round robin first, so heavy per-row work after it uses every core. Large
    inputs already have enough partitions and are left alone.
    """
    df = spark.read.parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    return spread_out(df) if spread else df


def spread_out(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``partitions`` (default: parallelism) if it has fewer."""
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
