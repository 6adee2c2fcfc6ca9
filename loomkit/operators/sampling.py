"""Random sampling and redistribution of rows.

Sampling uses Spark's per-partition samplers: each row is an independent
Bernoulli trial (without replacement) or gets a Poisson-distributed number
of copies (with replacement). A fixed seed gives the same rows for the same
input layout, so a recomputed partition after a lost executor yields the
same sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def sample_rows(df: DataFrame, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_with_replacement(df: DataFrame, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Repeat each row k times, k ~ Poisson(``fraction``), independently."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def redistribute(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Spread rows over ``partitions`` partitions, by hash of ``keys`` or round robin."""
    return df.repartition(partitions, *keys) if keys else df.repartition(partitions)
