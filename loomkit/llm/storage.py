"""Intermediate tables in the session's shared folder, and keys that tell rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither compute it again nor depend on the executors that did.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_keys(id_col: str, text_col: str) -> list[Column]:
    """Columns ``row_id`` and ``row_text``, never null, equal only for rows with equal id and text."""
    digest = F.md5(F.coalesce(F.col(text_col), F.lit("")))
    return [F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("row_id"), digest.alias("row_text")]


def without(documents: DataFrame, rejected: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``documents`` less the rows whose ``row_keys`` are in ``rejected``, with their own columns."""
    keys = row_keys(id_col, text_col)
    names = [f"_own_{i}" for i in range(len(keys))]
    rejected = rejected.select(*(F.col(c).alias(f"_other_{i}") for i, c in enumerate(("row_id", "row_text"))))
    same = reduce_and([F.col(n) == F.col(f"_other_{i}") for i, n in enumerate(names)])
    marked = documents.withColumns({n: k for n, k in zip(names, keys, strict=True)})
    return marked.join(rejected, same, "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))


def reduce_and(conditions: list[Column]) -> Column:
    """All of ``conditions``."""
    result = conditions[0]
    for condition in conditions[1:]:
        result = result & condition
    return result
