"""Spelling variants: words that differ in one letter, found by signatures of their letters.

A word's letters, each with the number of its occurrence, are a set: ``letter`` is
``l1 e1 t1 t2 e2 r1``. One letter inserted, deleted or replaced changes at most two
elements. All possible elements are dealt to a few parts, and a signature is what is
left of a set without two of the parts. Two sets that differ in at most two elements
agree in one signature at least, so an equi-join finds every pair; each is then verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loomkit.llm.storage import stored
from loomkit.llm.textarrays import Fingerprints, Texts, lower_ascii, mix, slices

PARTS = 8
PIECE = 1 << 19
_ALL = (1 << 64) - 1


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF: where each begins and ends, and how many letters it has.

    In UTF-8 the latter are the byte C3 and one byte more. A run never spans two texts.
    """
    data, lead = texts.data, texts.data == 0xC3
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")) | lead
    inside[2:-1] |= lead[:-1]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[texts.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    pairs = np.concatenate([[0], np.cumsum(lead)])
    return starts, ends, ends - starts - (pairs[ends] - pairs[starts])


def _counted(least: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0), PIECE):
                starts, ends, letters = letter_runs(texts)
                starts, ends = starts[letters >= least], ends[letters >= least]
                data = lower_ascii(texts.data)
                _, first, n = np.unique(Fingerprints(data).of(starts, ends), return_index=True, return_counts=True)
                raw = data.tobytes()
                found = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(n)], names=["word", "n"])

    return counted


def count_words(documents: DataFrame, text_col: str = "text", letters: int = 6, occurrences: int = 5) -> DataFrame:
    """``word`` and ``n``: the words of at least ``letters`` letters that occur at least ``occurrences`` times.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case, over all
    texts. A null text has none.
    """
    counts = documents.select(F.col(text_col).alias("text")).mapInArrow(_counted(letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


@cache
def _element(letter: str, number: int) -> tuple[int, int]:
    """The part and the value of a letter's occurrence."""
    value = int(mix(np.array([ord(letter) << 16 | number], dtype=np.uint64))[0])
    return value % PARTS, value


def signatures(word: str) -> list[int]:
    """For every two parts, a 64-bit value of the letters outside them."""
    sums, seen = [0] * PARTS, Counter()
    for letter in word:
        part, value = _element(letter, seen[letter])
        sums[part] += value
        seen[letter] += 1
    total = sum(sums)
    found = [(total - sums[i] - sums[j] + (i * PARTS + j) * 0x9E3779B97F4A7C15) & _ALL for i, j in combinations(range(PARTS), 2)]
    return [x - (1 << 64) if x >> 63 else x for x in found]


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(signatures=[signatures(word) for word in batch["word"]])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n``: all pairs, both ways, that differ by one letter inserted, deleted or replaced."""
    signed = words.mapInPandas(_signed, "word string, n long, signatures array<long>")
    keys = stored(signed.select("word", F.length("word").alias("letters"), F.explode("signatures").alias("key")), "spelling-keys")
    x, y = keys.alias("x"), keys.alias("y")
    # Signatures are equal by chance now and then, and letters in another order always agree.
    near = F.expr("x.key = y.key AND x.word < y.word AND abs(x.letters - y.letters) <= 1 AND levenshtein(x.word, y.word, 1) = 1")
    pairs = x.join(y, near).select(F.col("x.word").alias("word"), F.col("y.word").alias("other")).distinct()
    both = pairs.union(pairs.select("other", "word"))
    return both.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """For each word the more common form that it is probably a misspelling of.

    ``words`` has ``word`` and its count ``n``. Returns word, form, root, n, n_near (how
    many words differ by one letter) and form_n. ``form`` is the most common near word
    (of equally common ones the first in code-point order) if it is at least ``times``
    as common as the word, else null. ``root`` is where following forms ends: the word
    itself if it has none. A null word, or one with a null count, takes no part; counts
    of repeated words are added up. An empty table gives an empty result.
    """
    counted = words.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum(F.col("n").cast("long")).alias("n"))
    counted = stored(counted, "spelling-words")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form"))).alias("best"))
    found = counted.join(near, "word", "left").withColumn("form_n", -F.col("best.minus_n"))
    common = F.col("form_n") >= times * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"))
    found = stored(found, "spellings")

    # Each round follows twice as many forms, and forms grow more common by the factor, so a few rounds do.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed, progress = roots.join(further, "root", "left"), Observation()
        followed = followed.observe(progress, F.count("next").alias("moved"))
        roots = stored(followed.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
        if not progress.get.get("moved"):
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
