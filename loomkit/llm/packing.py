"""Pack documents into token sequences of a fixed length, best fit first.

Only lengths matter for packing, and there are no more different lengths than
places in a sequence. So the cluster counts the pieces of each length, and
best-fit decreasing runs on those counts: its work and memory depend on the
sequence length, not on the number of documents. It returns runs ("pieces 40 to
90 of length 700 go to sequences 12 to 62, at place 3300"), and every piece finds
its own place from its number within its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.wordtokens import WordTokenizer
from loomkit.session import work_dir

_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, number long"


class OpenSequences:
    """Sequences by the room that is left in them, over a segment tree of those rooms."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = bytearray(2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        """Note ``count`` sequences from number ``first`` with ``room`` places left."""
        self._runs.setdefault(room, []).append((first, count))
        node = room + self._leaves
        while node and not self._any[node]:
            self._any[node] = 1
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that a sequence has."""
        node = length + self._leaves
        if self._any[node]:
            return length
        while node > 1:
            if not node & 1 and self._any[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node + (not self._any[2 * node])
                return node - self._leaves
            node >>= 1
        return None

    def take(self, room: int) -> tuple[int, int]:
        """Remove and return one run of sequences with exactly ``room`` places left."""
        runs = self._runs[room]
        run = runs.pop()
        if not runs:
            node = room + self._leaves
            self._any[node] = 0
            while node > 1 and not (self._any[node] or self._any[node ^ 1]):
                node >>= 1
                self._any[node] = 0
        return run


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first piece, first sequence, place, pieces a sequence).

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    A row holds until the next one of its length.
    """
    opened, used, rows = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room = opened.tightest(length)
            if room is None:
                room, first, count = capacity, used, -(-(total - done) // (capacity // length))
                used += count
            else:
                first, count = opened.take(room)
            # A sequence that takes a piece stays the tightest one while another piece fits.
            each = room // length
            rows.append((length, done, first, capacity - room, each))
            full, rest = divmod(min(total - done, count * each), each)
            if full and room > each * length:
                opened.add(room - each * length, first, full)
            if rest:
                opened.add(room - rest * length, first + full, 1)
            if (left := count - full - bool(rest)) > 0:
                opened.add(room, first + count - left, left)
            done += full * each + rest
    return np.array(rows, dtype=np.int64).reshape(-1, 5)


def _tokenized(path: str, capacity: int, end_id: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = WordTokenizer(path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            doc_ids = batch.column(0)
            for first, tokens, bounds in tokenizer.encode(batch.column(1)):
                out: list[tuple[int, ...]] = []
                for row in range(len(bounds) - 1):
                    ids = np.append(tokens[bounds[row] : bounds[row + 1]], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part_ids = ids[start : start + capacity]
                        n = len(part_ids)
                        out.append((first + row, piece, start, n, zlib.crc32(part_ids.tobytes()), seen[n]))
                        seen[n] += 1
                row, piece, start, length, crc, number = np.array(out, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length.astype(np.int32)),
                        pa.array(crc),
                        pa.array(np.full(len(row), part, dtype=np.int32)),
                        pa.array(number),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"],
                )

    return pieces


def _placed(rows: np.ndarray):
    """Look up the run of each piece: the last one of its length that begins at or before its number."""
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    bounds = np.searchsorted(rows[:, 0], np.arange(rows[:, 0].max(initial=0) + 2))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, number = batch["length"].to_numpy(np.int64), batch.pop("number").to_numpy(np.int64)
            run = np.zeros(len(batch), dtype=np.int64)
            for n in np.unique(length):
                own = length == n
                run[own] = bounds[n] + np.searchsorted(rows[bounds[n] : bounds[n + 1], 1], number[own], side="right") - 1
            _, first, sequence, offset, each = rows[run].T
            batch["sequence_id"] = sequence + (number - first) // each
            batch["offset"] = offset + (number - first) % each * length
            batch["length"] = length
            yield batch

    return place


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """A place for each piece of each document in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of the tokenizer file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. A document is
    its token ids and then ``end_id``; a longer one is cut into pieces of
    ``capacity`` and a rest. Returns doc_id, piece, start, length, ids_crc32 (of
    the ids as little-endian 32-bit numbers), sequence_id and offset.

    A null or empty text is the end id alone. Repeated rows, and rows without an
    id, are packed like any other; an empty table gives an empty result; other
    columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(spark, "pieces")
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.mapInArrow(_tokenized(tokenizer, capacity, end_id), _PIECES).write.parquet(path)
    pieces = spark.read.parquet(path)

    # Pieces are numbered within their length and task; earlier tasks' counts make that a number within the length.
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most one row for each length, so never more than ``capacity`` rows.
    counts = {x["length"]: x["n"] for x in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}

    numbered = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", (F.col("number") + F.col("before")).alias("number")
    )
    result = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInPandas(_placed(best_fit_decreasing(counts, capacity)), result)
