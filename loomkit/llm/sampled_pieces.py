"""Sampled subword segmentations, the same for the same row every time, and their decoding.

All ways to cut a word into pieces of a vocabulary form a lattice. A forward pass
adds up the weight of everything that leads to each place; a backward pass then
draws one piece after another in proportion to it. That samples whole
segmentations exactly. The random numbers come from the row's key and the place in
the text, so neither partitions nor retries change a result.

The forward pass runs once for each different word, the backward one for all words
of a batch together.

Pieces have no probabilities in a vocabulary of merges, only an order. The weight of
the r-th piece is ``1 / r`` to the power ``sharpness``, as word frequencies fall.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.textarrays import Fingerprints, Texts, mix, slices
from loomkit.llm.wordtokens import ranges

ROWS = 256
"""Texts are encoded and decoded so many at a time."""
KEEP_LATTICES = 400_000
NEW_BYTES = 1 << 17
"""New words get their lattices about this many bytes at a time (one word at least), which bounds a task's memory."""
_SLOT_BITS = 20

_SPACE_MARK = "▁"
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[0x20, *range(0x09, 0x0E)]] = True


class Pieces:
    """A SentencePiece vocabulary as bytes, with a plain space for its mark."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes: list[bytes] = []
        self.byte_ids = np.zeros(256, dtype=np.int32)
        ids = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                self.bytes.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes.append(b"")
            else:
                self.bytes.append(piece.replace(_SPACE_MARK, " ").encode())
                # Words are cut before each space, so a space can only come first.
                if _SPACE_MARK not in piece[1:]:
                    ids.append(i)
        sizes = np.array([len(self.bytes[i]) for i in ids])
        self.longest = int(sizes.max())
        ends = np.cumsum(sizes)
        keys = Fingerprints(np.frombuffer(b"".join(self.bytes[i] for i in ids), np.uint8)).of(ends - sizes, ends)
        order = np.argsort(keys)
        self._keys, self._ids = keys[order], np.array(ids, dtype=np.int32)[order]
        # For the leading bits of a key, where the sorted keys with those bits begin.
        slots = (self._keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        self._first = np.searchsorted(slots, np.arange(2**_SLOT_BITS)).astype(np.int32)
        self._most = int(np.bincount(slots).max())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece with each fingerprint, or -1."""
        place = self._first[(keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
        found = np.full(len(keys), -1, dtype=np.int32)
        for k in range(self._most):
            at = np.minimum(place + k, len(self._keys) - 1)
            same = self._keys[at] == keys
            found[same] = self._ids[at[same]]
        return found


class Lattices:
    """For each known word, the arcs into every byte place with their cumulated probabilities."""

    def __init__(self, pieces: Pieces, sharpness: float):
        self._pieces, self._sharpness = pieces, sharpness
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.nodes = np.zeros(0, np.int64)
        self.heads = np.zeros(0, np.int32)
        self.reach = np.zeros(0, np.float32)
        self.back = np.zeros(0, np.uint8)
        self.piece = np.zeros(0, np.int32)
        self._used = 0

    def missing(self, keys: np.ndarray) -> np.ndarray:
        if len(self.keys) + len(keys) > KEEP_LATTICES:
            self._forget()
        if not len(self.keys):
            return np.ones(len(keys), dtype=bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def _arcs(self, data: np.ndarray, end_of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece in the words of ``data``: where it begins, its length and its id."""
        prints = Fingerprints(data)
        starts, sizes, pieces = [], [], []
        at = np.arange(len(data))
        for size in range(1, self._pieces.longest + 1):
            at = at[at + size <= end_of_word[at]]
            piece = self._pieces.find(prints.of(at, at + size))
            starts.append(at[piece >= 0])
            sizes.append(np.full(len(starts[-1]), size))
            pieces.append(piece[piece >= 0])
        # Characters without a piece are spelled byte by byte.
        first = np.flatnonzero((data & 0xC0) != 0x80)
        length = np.diff(np.append(first, len(data)))
        spelled = self._pieces.find(prints.of(first, first + length)) < 0
        single = ranges(first[spelled], length[spelled])
        starts.append(single)
        sizes.append(np.ones(len(single), np.int64))
        pieces.append(self._pieces.byte_ids[data[single]])
        return np.concatenate(starts), np.concatenate(sizes), np.concatenate(pieces)

    def add(self, keys: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> None:
        """The forward pass for new words, whose bytes stand in ``data`` one after another."""
        ends = np.cumsum(sizes)
        word = np.repeat(np.arange(len(sizes)), sizes)
        start, length, piece = self._arcs(data, ends[word])
        # A word has one node more than bytes.
        source = start + word[start]
        target = source + length
        depth = target - (ends - sizes)[word[start]] - word[start]
        weight = -self._sharpness * np.log(np.where(np.isin(piece, self._pieces.byte_ids), len(self._pieces.bytes), piece + 1.0))

        order = np.lexsort((target, depth))
        source, target, weight, piece, length = (x[order] for x in (source, target, weight, piece, length))
        new = np.flatnonzero(np.diff(target, prepend=-1))
        group = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(target))))
        log_sum = np.zeros(len(data) + len(sizes))
        steps = np.searchsorted(depth[order], np.arange(1, int(sizes.max()) + 2))
        groups = np.searchsorted(new, steps)
        for a, b, g, h in zip(steps[:-1], steps[1:], groups[:-1], groups[1:], strict=True):
            if a < b:
                weight[a:b] += log_sum[source[a:b]]
                top = np.maximum.reduceat(weight[a:b], new[g:h] - a)
                log_sum[target[new[g:h]]] = top + np.log(np.add.reduceat(np.exp(weight[a:b] - top[group[a:b] - g]), new[g:h] - a))

        # Into each node, the likeliest arc comes first.
        share = np.exp(weight - log_sum[target])
        order = np.lexsort((-share, target))
        target, done = target[order], np.cumsum(share[order])
        new = np.flatnonzero(np.diff(target, prepend=-1))
        counts = np.diff(np.append(new, len(target)))
        done -= np.repeat(done[new] - share[order][new], counts)
        done[new + counts - 1] = 1.0
        heads = np.zeros(len(data) + len(sizes), dtype=np.int32)
        heads[target[new]] = new + len(self.reach)
        self.heads = np.concatenate([self.heads, heads])
        self.reach = np.concatenate([self.reach, done.astype(np.float32)])
        self.back = np.concatenate([self.back, length[order].astype(np.uint8)])
        self.piece = np.concatenate([self.piece, piece[order]])
        nodes = np.concatenate([self.nodes, self._used + ends + np.arange(len(sizes))])
        self._used += len(data) + len(sizes)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.nodes = keys[order], nodes[order]

    def sample(self, word: np.ndarray, length: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw pieces for each word (its place among ``keys``): all ids, and how many for each word."""
        last = self.nodes[word]
        node, first = last.copy(), last - length
        active, steps = np.arange(len(word)), []
        while len(active):
            # 24 random bits are exact as 32-bit floats and stay below 1, which the last arc reaches.
            draw = (mix(seeds[active] + np.uint64(len(steps) + 1)) >> np.uint64(40)).astype(np.float32) / np.float32(2**24)
            arc = self.heads[node[active]]
            later = np.flatnonzero(self.reach[arc] <= draw)
            while len(later):
                arc[later] += 1
                later = later[self.reach[arc[later]] <= draw[later]]
            steps.append((active, self.piece[arc]))
            node[active] -= self.back[arc]
            active = active[node[active] > first[active]]
        counts = np.zeros(len(word), dtype=np.int64)
        for done, _ in steps:
            counts[done] += 1
        ends = np.cumsum(counts)
        ids = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.int32)
        for step, (done, piece) in enumerate(steps):
            ids[ends[done] - 1 - step] = piece
        return ids, counts


def _sample_texts(texts: Texts, keys: np.ndarray, lattices: Lattices) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts of a slice, and how many each has; every text begins with a space."""
    cut = _BREAKS[texts.data]
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(texts.data))
    known, first, word = np.unique(Fingerprints(texts.data).of(starts, ends), return_index=True, return_inverse=True)
    new = lattices.missing(known)
    if new.any():
        begin, sizes = starts[first[new]], (ends - starts)[first[new]]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // NEW_BYTES, prepend=0))
        for part in np.split(np.arange(len(sizes)), cuts):
            if len(part):
                lattices.add(known[new][part], texts.data[ranges(begin[part], sizes[part])], sizes[part])
    bounds = np.searchsorted(starts, texts.offsets)
    owner = np.repeat(np.arange(texts.rows), np.diff(bounds))
    seeds = mix(keys[owner] + mix((starts - texts.offsets[owner]).astype(np.uint64)))
    ids, counts = lattices.sample(np.searchsorted(lattices.keys, known)[word], ends - starts, seeds)
    return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[bounds])


def _encode(path: str, sharpness: float):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(Pieces(path), sharpness)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                # SentencePiece puts a space before a text, so that its first word is like any other.
                text = pc.fill_null(part.column(1), "")
                spaced = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))
                keys = part.column(2).to_numpy().view(np.uint64)
                for texts in slices(spaced):
                    ids, counts = _sample_texts(texts, keys[texts.first : texts.first + texts.rows], lattices)
                    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    own = [x.slice(texts.first, texts.rows) for x in part.columns[:2]]
                    yield pa.RecordBatch.from_arrays([*own, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))], names=["doc_id", "text", "pieces"])

    return encode


def _decode(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(path)
        data = np.frombuffer(b"".join(pieces.bytes), np.uint8)
        sizes = np.array([len(x) for x in pieces.bytes])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for first in range(0, batch.num_rows, ROWS):
                part = pc.fill_null(column.slice(first, ROWS), pa.scalar([], column.type))
                ids = part.flatten().to_numpy()
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(part).to_numpy())])
                text = data[ranges(starts[ids], sizes[ids])].tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])[bounds]
                decoded = [text[a + 1 : b].decode("utf-8") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                own = [x.slice(first, ROWS) for x in batch.columns]
                yield pa.RecordBatch.from_arrays([*own, pa.array(decoded, pa.string())], names=[*batch.schema.names, "decoded"])

    return decode


def _model(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sample_pieces(
    documents: DataFrame, model: str | None = None, sharpness: float = 1.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's doc_id and text with sampled ``pieces``, ids of the SentencePiece ``model``.

    ``model`` is by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names. Another ``seed`` gives other segmentations, a larger
    ``sharpness`` favours frequent pieces more. Bytes of characters that no piece
    has are single pieces, so nothing is lost.

    A null or empty text has no pieces. Repeated rows, and rows that share id and
    text, get the same pieces; an empty table gives an empty result; other columns
    are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), key.alias("key"))
    return rows.mapInArrow(_encode(_model(model), sharpness), f"doc_id {kind}, text string, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: str | None = None, pieces_col: str = "pieces") -> DataFrame:
    """``encoded`` with the text of its pieces as ``decoded``; null or no pieces give an empty text."""
    columns = [c for c in encoded.columns if c not in (pieces_col, "decoded")]
    rows = encoded.select(*(F.col(f"`{c}`") for c in columns), F.col(f"`{pieces_col}`"))
    schema = rows.withColumn("decoded", F.lit("")).schema
    return rows.mapInArrow(_decode(_model(model)), schema)
