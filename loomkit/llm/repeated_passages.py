"""Remove passages that occur more than once, wherever they begin: exact, to the byte or word.

A suffix array finds repeats by sorting positions by what follows them. Prefix
doubling builds it in rounds: positions get ranks for short strings, then for
longer ones made of those, until a position is unique or the strings are long
enough. Sorting every position of a corpus that way moves many times its size, so
this operator keeps the rounds and thins out the positions:

* Every window as long as a passage is represented by one position inside it, that
  of its smallest string of half the length (``seed``). Equal windows choose the same
  place, and for 400 bytes about one position in a hundred is ever chosen.
* Around such a position lie up to ``length - seed + 1`` windows. A round ranks
  the string that all of them share (``inner``) and the one that they cover
  together (``outer``). A unique inner string rules all of them out; a repeated
  outer one proves them all repeated. What lies between is halved into narrower
  groups of windows, with longer inner strings, until single windows are left.

Passages are measured in bytes or in words. For words, a text is the list of its
words' fingerprints, and all of the above happens on that list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.storage import row_keys, stored
from loomkit.llm.textarrays import Fingerprints, Texts, slices, words
from loomkit.llm.wordtokens import ranges

LENGTH = 400
"""Bytes of a passage that is always removed."""
_RANKED = "doc long, at int, low int, high int, inner long, outer long"


@dataclass(frozen=True)
class Passage:
    """The least ``length`` of a passage, in bytes or in words."""

    length: int
    in_words: bool = False

    @property
    def seed(self) -> int:
        return self.length // 2

    @property
    def widths(self) -> list[int]:
        """How many windows a group has in each round after the first."""
        return sorted({max(1, (self.length - self.seed) // parts) for parts in (8, 40, self.length)}, reverse=True)

    def units(self, texts: Texts) -> Texts:
        """``texts`` as what the passage is measured in."""
        if not self.in_words:
            return texts
        found = words(texts)
        return Texts(texts.first, Fingerprints(texts.data).of(found.starts, found.ends), found.bounds)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.uint64(2**64 - 1))]).reshape(-1, width)
    to_here = np.minimum.accumulate(padded, axis=1).ravel()
    from_here = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_here[:count], to_here[width - 1 : width - 1 + count])


def _chosen(texts: Texts, prints: Fingerprints, passage: Passage) -> tuple[np.ndarray, ...]:
    """Chosen positions with their text and the first and last window that chose them."""
    none = np.zeros(0, np.int64)
    length, seed = passage.length, passage.seed
    if len(texts.data) < length:
        return none, none, none, none
    index = np.uint64(2 ** len(texts.data).bit_length() - 1)
    values = prints.runs(seed)
    values = (values & ~index) | np.arange(len(values), dtype=np.uint64)
    chosen = (_least_in_windows(values, length - seed + 1) & index).astype(np.int64)
    # A window must end within the text that it begins in.
    size = np.diff(texts.offsets)
    windows = ranges(texts.offsets[:-1], np.maximum(0, size - length + 1))
    owner = np.repeat(np.arange(texts.rows), np.maximum(0, size - length + 1))
    chosen = chosen[windows]
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(new[1:], len(chosen)) - 1 if len(new) else none
    return chosen[new], owner[new], windows[new], windows[last]


def _rank_strings(texts: Texts, prints: Fingerprints, at: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> list[np.ndarray]:
    """Fingerprints of the inner and outer string of the windows that begin ``low`` to ``high`` places before ``at``."""
    inner = prints.of(at - low, at - high + length)
    start = np.maximum(texts.offsets[owner], at - high)
    outer = prints.of(start, np.minimum(texts.offsets[owner + 1], at - low + length)) + (at - start).astype(np.uint64)
    return [inner.view(np.int64), outer.view(np.int64)]


def _batch(doc: pa.Array, at: np.ndarray, low: np.ndarray, high: np.ndarray, strings: list[np.ndarray]) -> pa.RecordBatch:
    places = [pa.array(x.astype(np.int32)) for x in (at, low, high)]
    return pa.RecordBatch.from_arrays([doc, *places, *map(pa.array, strings)], names=["doc", "at", "low", "high", "inner", "outer"])


def _first_round(passage: Passage):
    """Rank the strings around every chosen position."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in map(passage.units, slices(batch.column(1))):
                prints = Fingerprints(texts.data)
                at, owner, first, last = _chosen(texts, prints, passage)
                widest = np.full(len(at), passage.length - passage.seed)
                strings = _rank_strings(texts, prints, at, owner, np.zeros(len(at), np.int64), widest, passage.length)
                yield _batch(batch.column(0).take(pa.array(owner + texts.first)), at - texts.offsets[owner], at - last, at - first, strings)

    return rank


def _next_round(passage: Passage, width: int):
    """Rank groups of ``width`` windows within the undecided ones (column ``open``) of each text."""

    def narrower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(2)
            bounds = groups.offsets.to_numpy().astype(np.int64)
            at, low, high = (x.to_numpy().astype(np.int64) for x in groups.values.flatten())
            for texts in map(passage.units, slices(batch.column(1))):
                own = slice(bounds[texts.first], bounds[texts.first + texts.rows])
                owner = np.repeat(np.arange(texts.rows), np.diff(bounds[texts.first : texts.first + texts.rows + 1]))
                count = high[own] // width - low[own] // width + 1
                part = ranges(low[own] // width, count) * width
                owner, place, least, most = (np.repeat(x, count) for x in (owner, at[own], low[own], high[own]))
                end = np.minimum(part + width - 1, passage.length - passage.seed)
                strings = _rank_strings(texts, Fingerprints(texts.data), place + texts.offsets[owner], owner, part, end, passage.length)
                doc = batch.column(0).take(pa.array(owner + texts.first))
                yield _batch(doc, place, np.maximum(part, least), np.minimum(end, most), strings)

    return narrower


def _decide(ranked: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The windows proved repeated, as ranges, and groups that need a closer look."""
    ranked = stored(ranked, "ranked")
    # Sums are written before they are joined, so that Spark can deal the rows of a very common string to many tasks.
    again = ranked.groupBy("inner").agg(F.count("*").alias("n"), (F.min("outer") < F.max("outer")).alias("mixed")).where("n > 1")
    again = stored(ranked.join(stored(again.select("inner", "mixed"), "inner-strings"), "inner"), "ranked-again")
    one = F.min(F.struct("doc", "at", "low", "high")).alias("one")
    outers = again.groupBy("inner", "outer").agg(F.count("*").alias("n"), F.first("mixed").alias("mixed"), one)
    outers = stored(outers, "outer-strings")
    repeated = again.join(outers.where("n > 1").select("inner", "outer"), ["inner", "outer"])
    repeated = repeated.select("doc", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + length).alias("end"))
    # Of equal outer strings, one is enough for the others to be compared with.
    return repeated, outers.where("mixed").select("one.*")


def _joined(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching ranges as one."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), dtype=bool)
    new[1:] = start[1:] > reach[:-1]
    return start[new], reach[np.append(np.flatnonzero(new)[1:], len(start)) - 1]


def _in_bytes(data: pa.Buffer, start: np.ndarray, end: np.ndarray, in_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of one text as bytes; those ``in_words`` reach from their first word to their last."""
    if not in_words.any():
        return start, end
    text = np.frombuffer(data, np.uint8)
    found = words(Texts(0, text, np.array([0, len(text)])))
    return (
        np.where(in_words, found.starts[np.where(in_words, start, 0)], start),
        np.where(in_words, found.ends[np.where(in_words, end, 1) - 1], end),
    )


def _remove(every_text: bool):
    """Cut the ranges out of each text; ``rest`` is null for unchanged texts unless ``every_text`` is set."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, found in zip(batch.column("text"), batch.column("ranges"), strict=True):
                data = text.as_buffer() if text.is_valid else b""
                size, kept, removed, spans = len(data), data, 0, 0
                if found.is_valid and len(found):
                    start, end = _joined(*_in_bytes(data, *(x.to_numpy(zero_copy_only=False) for x in found.values.flatten())))
                    removed, spans = int((end - start).sum()), len(start)
                    kept = b"".join(memoryview(data)[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), size], strict=True))
                rest = bytes(kept).decode("utf-8", "ignore") if removed else text.as_py() if every_text else None
                out.append((size, removed, spans, hashlib.sha256(kept).hexdigest(), rest))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)] if out else []
            if out:
                keys = [batch.column(i) for i in range(batch.num_columns - 2)]
                yield pa.RecordBatch.from_arrays([*keys, *columns], names=[*batch.schema.names[:-2], "n_bytes", "n_removed", "n_spans", "kept_sha256", "rest"])

    return remove


def repeated_ranges(documents: DataFrame, passage: Passage) -> DataFrame:
    """Ranges (doc, start, end) of bytes or words that repeated passages cover, for rows ``doc`` and ``text``."""
    repeated, undecided = _decide(documents.mapInArrow(_first_round(passage), _RANKED), passage.length)
    found, texts = [repeated], None
    for width in passage.widths:
        groups = undecided.groupBy("doc").agg(F.collect_list(F.struct("at", "low", "high")).alias("open"))
        if texts is None:
            # Only these texts are needed again; of repeated rows, one.
            texts = stored(documents.join(groups.select("doc"), "doc").dropDuplicates(["doc"]), "undecided-texts")
        ranked = texts.join(groups, "doc").select("doc", "text", "open").mapInArrow(_next_round(passage, width), _RANKED)
        repeated, undecided = _decide(ranked, passage.length)
        found.append(repeated)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.withColumn("in_words", F.lit(passage.in_words))


def _cut(documents: DataFrame, id_col: str, text_col: str, *more: Passage, every_text: bool = False) -> DataFrame:
    """Every row with what is left of its text (``rest``, as ``_remove`` gives it) and the counts."""
    kind = documents.schema[id_col].dataType.simpleString()
    keys = documents.select(F.col(id_col).alias("doc_id"), *row_keys(id_col, text_col), F.col(text_col).alias("text"))
    rows = keys.select("doc_id", F.xxhash64("row_id", "row_text").alias("doc"), "text")
    found = repeated_ranges(rows.select("doc", "text"), Passage(LENGTH))
    for passage in more:
        found = found.unionByName(repeated_ranges(rows.select("doc", "text"), passage))
    ranges_of = found.groupBy("doc").agg(F.collect_set(F.struct("start", "end", "in_words")).alias("ranges"))
    counts = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, rest string"
    return rows.join(ranges_of, "doc", "left").select("doc_id", "doc", "text", "ranges").mapInArrow(_remove(every_text), f"doc_id {kind}, doc long, {counts}")


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """For every row: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256.

    A byte is removed if it lies in a string of ``LENGTH`` bytes of its text that
    also begins anywhere else, in the same text or another; overlaps count.
    ``kept_sha256`` is the digest of the other bytes. If ``with_text`` is set, ``text``
    is what they spell, without characters that lost some of their bytes.

    A null text counts as empty; texts shorter than ``LENGTH`` stay whole. Each of
    several repeated rows is a text of its own, so long ones lose everything. An
    empty table gives an empty result; other columns are ignored.
    """
    found = _cut(documents, id_col, text_col, every_text=with_text).drop("doc")
    return found.withColumnRenamed("rest", "text") if with_text else found.drop("rest")


def cut_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars", min_words: int | None = None) -> DataFrame:
    """``documents`` with their own columns and without repeated passages in their texts.

    Strings of ``LENGTH`` bytes that begin anywhere else are removed and, if
    ``min_words`` is given, so are runs of that many words, however short the words
    and whatever white space is between them.

    A character that loses some of its bytes is dropped. ``length_col``, if there
    is one, is set to the new length. Rows that lose all of their text stay.
    """
    more = [Passage(min_words, in_words=True)] if min_words else []
    changed = _cut(documents, id_col, text_col, *more).where("n_removed > 0").select(F.col("doc").alias("_doc"), F.col("rest").alias("_rest"))
    changed = changed.dropDuplicates(["_doc"])
    keys = row_keys(id_col, text_col)
    joined = documents.withColumn("_doc", F.xxhash64(*keys)).join(changed, "_doc", "left")
    text = F.coalesce("_rest", F.col(f"`{text_col}`"))
    columns = {c: F.col(f"`{c}`") for c in documents.columns} | {text_col: text}
    if length_col in columns:
        columns[length_col] = F.when(F.col("_rest").isNull(), columns[length_col]).otherwise(F.length("_rest")).cast(documents.schema[length_col].dataType)
    return joined.select(*(x.alias(c) for c, x in columns.items()))
