"""Compute a DataFrame once for several consumers.

``persisted`` keeps a DataFrame's partitions in memory (spilling to disk)
while a block of code runs several actions on it, then releases them. A
lost executor's blocks are recomputed from the DataFrame's lineage, so the
input must be deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from loomkit.session import work_dir


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block, then unpersist it."""
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    Later steps then neither compute it again nor depend on the executors that
    did, and read only the columns they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
