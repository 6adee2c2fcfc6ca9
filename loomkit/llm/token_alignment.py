"""Which tokens of two tokenizers cover the same text, and how often they do so.

Both token sequences cut the same bytes. Between two byte offsets where both have a
boundary lies a *group*: the smallest stretch that both cover with whole tokens. Every
token points to the farthest-reaching token of the other sequence that it overlaps,
or to itself if none reaches further. Replacing pointers by the pointers they lead to,
again and again, brings every token to the last token of its group, which labels it.

Text is worked on in *units*: a run of spaces with the word after it. No token of
either tokenizer spans two units, so each different unit is aligned once per task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loomkit.llm.storage import stored
from loomkit.llm.textarrays import Fingerprints, Texts, slices
from loomkit.llm.wordtokens import ranges

SPACE_MARK = "▁"
KEEP_BYTES = 2 << 20
"""A task forgets all units when those it knows are so long together."""
ENCODED_TOGETHER = 4096
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level tokenizer file; special tokens inside a text are plain text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already.
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        settings = json.loads(self._tokenizer.to_str())
        kind = settings["pre_tokenizer"] or {}
        if kind.get("type") != "ByteLevel" or not kind.get("use_regex", True) or settings.get("normalizer"):
            raise ValueError("the first tokenizer must be byte-level, split at words and leave the text as it is")
        codes = byte_characters()
        size = self._tokenizer.get_vocab_size()
        names = [self._tokenizer.id_to_token(i) or "" for i in range(size)]
        self.lengths = np.array([len(x) for x in names])
        self._bytes = [bytes(codes.get(c, 0) for c in x) for x in names]

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


class PieceTokenizer:
    """A SentencePiece model, which writes spaces as U+2581 and puts one before every text."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        size = self._model.get_piece_size()
        pieces = [self._model.id_to_piece(i) for i in range(size)]
        if any(SPACE_MARK in x.lstrip(SPACE_MARK) for x in pieces):
            raise ValueError("no piece of the second tokenizer may hold a space after another character")
        self._bytes = [bytes([int(x[3:5], 16)]) if self._model.is_byte(i) else x.replace(SPACE_MARK, " ").encode() for i, x in enumerate(pieces)]
        self.lengths = np.array([len(x) for x in self._bytes])
        self._space = [self._model.piece_to_id(SPACE_MARK)]

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, which begins with a space; the model adds that itself, except to an empty text."""
        return self._model.encode(text[1:]) or self._space

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


def group_labels(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of both sequences, given by their end offsets: the last token of the group of each.

    Tokens of the first sequence are numbered before those of the second. Both
    sequences must end at the same offset.
    """
    # The last byte of a token lies in the farthest-reaching token of the other side.
    over_a = np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    own = np.arange(len(ends_a))
    points = np.concatenate([np.where(ends_b[over_a] > ends_a, len(ends_a) + over_a, own), over_b])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points[: len(ends_a)], points[len(ends_a) :]
        points = further


def _spelled(ids: np.ndarray, label: np.ndarray, second: np.ndarray, last: np.ndarray) -> list[str]:
    """For each unit its groups as ``a1,a2|b1;a3|b2``; ``last`` marks the labels that end a unit."""
    order = np.lexsort((second, label))
    label, second = label[order], second[order]
    next_label, next_second = np.append(label[1:], -1), np.append(second[1:], False)
    kind = np.where(label == next_label, np.where(second == next_second, 0, 1), np.where(last[label], 3, 2))
    parts = np.empty(2 * len(ids), dtype=object)
    parts[0::2] = list(map(str, ids[order].tolist()))
    parts[1::2] = np.array([",", "|", ";", "\n"], dtype=object)[kind]
    return "".join(parts.tolist()).split("\n")[:-1]


class _Units:
    """For each known unit: both token counts, groups and links; its id pairs; and its groups spelled out."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = ByteTokenizer(path_a), PieceTokenizer(path_b)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, tuple[tuple[int, int, int, int], np.ndarray, str]] = {}
        self._size = 0

    def look_up(self, keys: list[int], text_of) -> list[tuple[tuple[int, int, int, int], np.ndarray, str]]:
        """What is known of the units ``keys``; ``text_of(i)`` gives the text of the i-th."""
        if self._size > KEEP_BYTES:
            self._forget()
        new = [i for i, key in enumerate(keys) if key not in self._known]
        for at in range(0, len(new), ENCODED_TOGETHER):
            part = [(keys[i], text_of(i)) for i in new[at : at + ENCODED_TOGETHER]]
            self._size += sum(len(text) for _, text in part)
            # Units can follow each other in one text, unless white space at the end of one would run into the next.
            joined = [x for x in part if not x[1][-1].isspace()]
            if joined and not self._align(joined):
                joined = []
            done = {key for key, _ in joined}
            for single in part:
                if single[0] not in done and not self._align([single]):
                    self._known[single[0]] = (0, 0, 0, 0), np.zeros(0, np.int64), ""
        return [self._known[key] for key in keys]

    def _align(self, units: list[tuple[int, str]]) -> bool:
        """Learn units that follow each other; false if a tokenizer does not give their text back unchanged."""
        text = "".join(text for _, text in units)
        ids_a, ids_b = self.a.encode(text), self.b.encode(text)
        if not self.a.joined(ids_a) == text.encode() == self.b.joined(ids_b):
            return False
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b])
        # Between two neighbouring boundaries of either side lies exactly one overlapping pair.
        ends, common = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b)
        pairs = ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]
        cuts = np.cumsum([len(text.encode()) for _, text in units])
        counts = np.stack([np.diff(np.searchsorted(x, cuts, side="right"), prepend=0) for x in (ends_a, ends_b, common, ends)], axis=1)

        label = np.concatenate(group_labels(ends_a, ends_b))
        second = np.arange(len(label)) >= len(ids_a)
        spelled = _spelled(np.concatenate([ids_a, ids_b]), label, second, np.isin(ends_a, cuts))
        at = 0
        for (key, _), numbers, groups in zip(units, counts.tolist(), spelled, strict=True):
            # A copy, as a view would keep the pairs of all units.
            self._known[key] = tuple(numbers), pairs[at : at + numbers[3]].copy(), groups
            at += numbers[3]
        return True


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin: at every text, and at a space after a character that is surely not white space."""
    # White space in ASCII, and the last bytes of white space beyond it; a space after any of these starts no unit.
    unclear = np.zeros(256, dtype=bool)
    unclear[[*range(0x09, 0x0E), *range(0x1C, 0x21), *range(0x80, 0x90), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
    start = np.zeros(len(data), dtype=bool)
    start[1:] = (data[1:] == 0x20) & ~unclear[data[:-1]]
    start[offsets[:-1]] = True
    return np.flatnonzero(start)


def _block(units: _Units, texts: Texts) -> tuple[np.ndarray, list[str], pa.ListArray, np.ndarray, np.ndarray]:
    """The four numbers, digest and links of each text; the id pairs that links name, and how many texts hold each."""
    # Both tokenizers see a space before every text.
    data = np.insert(texts.data, texts.offsets[:-1], 0x20)
    offsets = texts.offsets + np.arange(texts.rows + 1)
    starts = unit_starts(data, offsets)
    ends = np.append(starts[1:], len(data))
    keys, first, unit = np.unique(Fingerprints(data).of(starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    found = units.look_up(keys.tolist(), lambda i: raw[starts[first[i]] : ends[first[i]]].decode())
    numbers = np.array([x[0] for x in found], dtype=np.int64)[unit]

    bounds = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(texts.rows), np.diff(bounds))
    tokenized = np.diff(texts.offsets) > 0
    tokenized[owner[numbers[:, 0] == 0]] = False
    numbers[~tokenized[owner]] = 0
    total = np.add.reduceat(numbers, bounds[:-1])
    spelled = [x[2] for x in found]
    digests = [
        hashlib.sha256(";".join([spelled[k] for k in unit[a:b].tolist()]).encode()).hexdigest() if ok else ""
        for a, b, ok in zip(bounds[:-1].tolist(), bounds[1:].tolist(), tokenized.tolist(), strict=True)
    ]

    pairs, number = np.unique(np.concatenate([x[1] for x in found]), return_inverse=True)
    count = np.array([len(x[1]) for x in found])
    links = number[ranges((np.cumsum(count) - count)[unit], numbers[:, 3])]
    holder = np.repeat(np.arange(texts.rows), total[:, 3])
    held = np.bincount(np.unique(holder * len(pairs) + links) % max(len(pairs), 1), minlength=len(pairs))
    each = pa.array(np.concatenate([[0], np.cumsum(total[:, 3])]).astype(np.int32))
    return total, digests, pa.ListArray.from_arrays(each, pa.array(links.astype(np.int32))), pairs, held


def _aligned(path_a: str, path_b: str, schema: pa.Schema):
    def rows(**columns: pa.Array) -> pa.RecordBatch:
        length = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(length, f.type) for f in schema], schema=schema)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _Units(path_a, path_b)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in slices(batch.column(1)):
                total, digests, links, pairs, held = _block(units, texts)
                numbers = {name: pa.array(total[:, i]) for i, name in enumerate(NUMBERS)}
                doc_ids = batch.column(0).slice(texts.first, texts.rows)
                yield rows(doc_id=doc_ids, **numbers, groups_sha256=pa.array(digests), block=pa.array([block] * texts.rows), links=links)
                once = {"pairs": pa.array([pairs], pa.list_(pa.int64())), "held": pa.array([held], pa.list_(pa.int64()))}
                yield rows(block=pa.array([block]), **once)
                block += 1

    return aligned


def _summed(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """For the texts of a block: how many of their links are the best of their first token, and the sum of all counts."""
    at = pairs["at"].to_numpy()
    count, best = np.zeros((2, at.max(initial=-1) + 1), dtype=np.int64)
    count[at], best[at] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
    texts = texts.combine_chunks()
    links = pa.concat_arrays([pa.array([], pa.int32()), *(x.flatten() for x in texts["links"].chunks)]).to_numpy()
    ends = np.cumsum(texts["n_links"].to_numpy())
    for name, values in (("n_best", best), ("count_sum", count)):
        sums = np.concatenate([[0], np.cumsum(values[links])])
        texts = texts.append_column(name, pa.array(sums[ends] - sums[ends - texts["n_links"].to_numpy()]))
    return texts.drop_columns(["block", "links"])


def align_tokens(documents: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, how the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) overlap.

    Returns doc_id, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``
    (pairs of tokens that overlap), ``groups_sha256`` (of ``a1,a2|b1;a3|b2``, the ids of
    all groups in order), ``n_best`` and ``count_sum``. The count of an id pair is the
    number of documents that hold it linked; ``n_best`` are the links whose count is the
    highest of their A id, and ``count_sum`` adds up the counts of all links.

    A text that is null or empty, or that either tokenizer does not give back
    unchanged, has no tokens: zeros and an empty digest. Repeated rows count each time,
    rows without an id are kept, and an empty table gives an empty result. Other
    columns are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in NUMBERS)
    plain = f"doc_id {kind}, {numbers}, groups_sha256 string"
    full = StructType.fromDDL(f"{plain}, block long, links array<int>, pairs array<long>, held array<long>")
    given = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(given.mapInArrow(_aligned(path_a, path_b, to_arrow_schema(full)), full), "aligned")

    # Each block tells its own counts once, so a pair that is everywhere costs one row per block.
    blocks = rows.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "pair"))
    blocks = blocks.select("block", "at", "pair.*").withColumnRenamed("pairs", "pair")
    counts = blocks.groupBy("pair").agg(F.sum("held").alias("n")).where("n > 0").withColumn("a", F.shiftright("pair", 32))
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    known = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    answers = blocks.join(known, "pair").select(F.col("block").alias("asked_by"), "at", "n", "best")
    texts = rows.where("pairs IS NULL").drop("pairs", "held")
    return texts.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(_summed, f"{plain}, n_best long, count_sum long")
