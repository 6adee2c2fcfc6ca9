"""Which values occur together in a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cooccurrences(rows: DataFrame, items: str) -> DataFrame:
    """Per pair of different values that share an ``items`` array: how often, and how often each occurs.

    Returns ``a``, ``b`` (``a`` first in order), ``n_both``, ``n_a``, ``n_b`` and
    ``jaccard``. A value counts once per row, NULL values and arrays not at all.
    Pairs are made one at a time within a row and added up before the shuffle, so
    a value in a large share of all rows costs one row per partner and task.
    """
    values = rows.select(F.array_sort(F.array_distinct(F.array_compact(items))).alias("values"))
    counts = values.select(F.explode("values").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    firsts = values.where(F.size("values") > 1).select("values", F.posexplode("values").alias("at", "a"))
    rest = F.slice("values", F.col("at") + 2, F.size("values"))
    together = firsts.select("a", F.explode(rest).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both"))
    both = together.join(counts.select(F.col("value").alias("a"), F.col("n").alias("n_a")), "a")
    both = both.join(counts.select(F.col("value").alias("b"), F.col("n").alias("n_b")), "b")
    jaccard = F.col("n_both").cast("double") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    return both.select("a", "b", "n_both", "n_a", "n_b", jaccard.alias("jaccard"))
