"""Tokenize whole batches of text by encoding each different word once.

For a tokenizer that never joins text across white space, the ids of a text are
the ids of its words in order. Words recur, so a batch costs one look-up per
word and one call of the tokenizer per new word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loomkit.llm.textarrays import Fingerprints, slices, words

KEEP_WORDS = 1_000_000
JOINED_WORDS = 64
"""So many new words go to the tokenizer as one text, which costs less than one text for each."""
SEPARATORS = "~^|\\@"
"""Characters that can stand between joined words; normalizing makes none of them from another character."""


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``counts[0]`` numbers, then the same for each next start."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


class WordTable:
    """For each known word its values, in one flat array; forgotten when it holds ``KEEP_WORDS`` words."""

    def __init__(self, dtype: type):
        self._dtype = dtype
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.values = np.zeros(0, self._dtype)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` are not known yet."""
        if len(self.keys) + len(keys) > KEEP_WORDS:
            self._forget()
        if not len(self.keys):
            return np.ones(len(keys), dtype=bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def add(self, keys: np.ndarray, counts: np.ndarray, values: np.ndarray) -> None:
        starts = len(self.values) + np.cumsum(counts) - counts
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.values = np.concatenate([self.values, values.astype(self._dtype)])


class WordTokenizer:
    """Encodes columns of text with the tokenizer file at ``path``, without special tokens."""

    def __init__(self, path: str):
        # Spark runs one task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._table = WordTable(np.uint32)
        self._separators = [(c, ids[0]) for c in SEPARATORS if len(ids := self._ids([c])[0]) == 1]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all in order."""
        counts, values = [], []
        # The tokenizer's results are much larger than the ids, so only few are held at once.
        for at in range(0, len(new), 4096):
            texts, marks = [], []
            for first in range(at, min(at + 4096, len(new)), JOINED_WORDS):
                group = new[first : min(first + JOINED_WORDS, at + 4096)]
                text = " ".join(group)
                free = next((x for x in self._separators if x[0] not in text), None)
                if free:
                    texts.append(f" {free[0]} ".join([*group, ""]))
                    marks.append(free[1])
                else:
                    texts += group
                    marks += [None] * len(group)
            for ids, mark in zip(self._ids(texts), marks, strict=True):
                ends = np.flatnonzero(ids == mark) if mark is not None else np.array([len(ids)])
                counts.append(np.diff(ends, prepend=-1) - 1 if mark is not None else ends)
                values.append(np.delete(ids, ends) if mark is not None else ids)
        return np.concatenate(counts), np.concatenate(values)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each slice: its first row, all ids, and where the ids of each text begin."""
        for texts in slices(column):
            found = words(texts)
            keys, first, word = np.unique(Fingerprints(texts.data).of(found.starts, found.ends), return_index=True, return_inverse=True)
            new = self._table.missing(keys)
            if new.any():
                data = texts.data.tobytes()
                spans = zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist(), strict=True)
                new_words = [data[a:b].decode("utf-8") for a, b in spans]
                self._table.add(keys[new], *self._encode_words(new_words))
            place = np.searchsorted(self._table.keys, keys)[word]
            counts = self._table.counts[place]
            ids = self._table.values[ranges(self._table.starts[place], counts)]
            yield texts.first, ids, np.concatenate([[0], np.cumsum(counts)])[found.bounds]
