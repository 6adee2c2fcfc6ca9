"""An inverted index: for each word the files that hold it, stored so that a look-up reads little."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import split_whitespace

INDEX_BUCKETS = 64


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.hash(word), F.lit(buckets)).alias("bucket")


def word_postings(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Per word and file: ``word``, ``path``, ``cnt`` and ``first_line`` (1-based, lines end at LF).

    Words are separated by runs of space, tab, LF, CR and form feed. Counts of a
    file are added up in the task that reads it.
    """
    lines = files.select(F.col(path).alias("path"), F.posexplode(F.split(content, "\n", -1)).alias("at", "line"))
    words = lines.select("path", "at", F.explode(split_whitespace("line")).alias("word"))
    first = (F.min("at") + 1).cast("bigint").alias("first_line")
    return words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("cnt"), first)


def write_index(postings: DataFrame, folder: str, buckets: int = INDEX_BUCKETS) -> None:
    """Store ``postings`` in one folder per hash bucket of the word, sorted by word in each file.

    Very common words may fill a bucket; it is then written by several tasks.
    The number of buckets is kept in the folder names, where look-ups find it.
    """
    placed = postings.withColumn("bucket", _bucket(F.col("word"), buckets)).withColumn("buckets", F.lit(buckets))
    spread = placed.hint("rebalance", "bucket").sortWithinPartitions("bucket", "word", "path")
    spread.write.partitionBy("buckets", "bucket").parquet(folder)


def _stored_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("word string, path string, cnt bigint, first_line bigint, buckets int, bucket int").parquet(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All postings of a stored index."""
    return _stored_index(spark, folder).drop("buckets", "bucket")


def look_up(spark: SparkSession, folder: str, *words: str) -> DataFrame:
    """The postings of ``words``; reads only their buckets, and of those only the parts that may hold them."""
    index = _stored_index(spark, folder)
    sizes = index.select("buckets").limit(1).collect()
    if not sizes or not words:
        return read_index(spark, folder).where(F.lit(False))
    # The bucket numbers are computed first, so that the scan gets constants and skips all other folders.
    numbers = spark.range(1).select(F.array(*(_bucket(F.lit(w), sizes[0][0]) for w in words))).first()[0]
    return index.where(F.col("bucket").isin(numbers) & F.col("word").isin(list(words))).drop("buckets", "bucket")
