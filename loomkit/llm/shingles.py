"""Sets of word shingles, and the exact test whether two of them are similar."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.storage import stored
from loomkit.llm.textarrays import Fingerprints, Texts, grams, lower_ascii, mix, owners, slices, words


PIECE = 1 << 19
"""Texts are cut into shingles about this many bytes at a time, which bounds a task's memory."""
MARKS = 1 << 20
"""So many rows at most are sent to every task to tell which texts are needed again."""


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``n``-word shingles of each text, sorted, and where those of each text begin.

    A text with fewer words has its whole sequence as the only one.
    """
    data = lower_ascii(texts.data)
    found = words(texts)
    owner, prints = owners(found.bounds), Fingerprints(data).of(found.starts, found.ends)
    values, first = grams(prints, owner, n)
    parts, places = [values], [owner[first]]
    count = np.diff(found.bounds)
    for short in range(1, n):
        values, first = grams(prints, owner, short)
        whole = count[owner[first]] == short
        parts.append(mix(values[whole] + np.uint64(short)))
        places.append(owner[first][whole])
    value, place = np.concatenate(parts), np.concatenate(places)
    order = np.lexsort((value, place))
    value, place = value[order], place[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (place[1:] != place[:-1])
    return value[new], np.searchsorted(place[new], np.arange(texts.rows + 1))


def set_names(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for each set, the same for equal sets; 0 for an empty one."""
    size, names = np.diff(bounds), np.zeros(len(bounds) - 1, dtype=np.uint64)
    filled = np.flatnonzero(size)
    if len(filled):
        names[filled] = mix(np.add.reduceat(mix(value), bounds[:-1][filled]) + size[filled].astype(np.uint64))
    return names.view(np.int64)


def _sets(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1), PIECE):
                value, bounds = shingle_sets(texts, n)
                blobs = [value[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                keys = batch.column(0).slice(texts.first, texts.rows)
                yield pa.RecordBatch.from_arrays([keys, pa.array(blobs, pa.binary())], names=["same", "shingles"])

    return sets


def _linked(percent: int):
    """Keep the pairs whose complete sets are similar enough."""

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = np.zeros(len(batch), dtype=bool)
            for i, (x, y) in enumerate(zip(batch["shingles"], batch["other_shingles"], strict=True)):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                good[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.loc[good, ["same", "pivot"]]

    return linked


def similar_pairs(pairs: DataFrame, classes: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """The ``pairs`` (``same``, ``pivot``) of sets with a Jaccard similarity of ``percent`` or more.

    ``classes`` tells for each set ``same`` the ``row_id`` and ``row_text`` of one
    document that has it; only the texts of sets in a pair are read again.
    """
    pairs = stored(pairs, "near-pairs")
    wanted = pairs.select("same").union(pairs.select("pivot")).distinct()
    chosen = classes.select("same", "row_id", "row_text").join(wanted, "same")
    # Most texts are in no pair. A small table of marks, of fixed size, keeps them out of the shuffle.
    mark = F.pmod(F.xxhash64("row_id", "row_text"), F.lit(MARKS)).cast("int").alias("mark")
    marked = documents.select("row_id", "row_text", "text", mark).join(F.broadcast(chosen.select(mark).distinct()), "mark", "left_semi")
    once = marked.join(chosen, ["row_id", "row_text"]).dropDuplicates(["row_id", "row_text"])
    sets = once.select("same", "text").mapInArrow(_sets(n), "same long, shingles binary")
    # Both joins read the same shuffled sets, as the two sides differ in nothing but their alias.
    x, y = sets.alias("x"), sets.alias("y")
    compared = pairs.join(x, pairs["same"] == F.col("x.same")).join(y, pairs["pivot"] == F.col("y.same"))
    compared = compared.select(pairs["same"], "pivot", F.col("x.shingles").alias("shingles"), F.col("y.shingles").alias("other_shingles"))
    return compared.mapInPandas(_linked(percent), "same long, pivot long")
