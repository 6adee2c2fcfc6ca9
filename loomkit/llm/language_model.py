"""Score documents with an n-gram model of all other documents (stupid backoff).

Counts are kept in a table partitioned by the hash of the n-gram. The corpus is cut
into blocks of a few megabytes. A block sends each of its different n-grams once,
with its own count, to the partition that holds it; that partition adds up what all
blocks sent and answers each of them. So a frequent n-gram costs one number per
block, not one row per occurrence. Each block then scores its documents.

One block or one partition is in memory at a time. The number of both grows with the
corpus, so their size does not.

A document's own n-grams are taken off the counts, or every text would be likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.textarrays import Fingerprints, grams, lower_ascii, slices, words

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 4 << 20
PART_GRAMS = 4 << 20
"""A partition of the count table gets at most about this many n-grams from all blocks together."""
_PRINTED_BYTES = 512 << 10
_KEY_BITS = 44
"""Bits of a hash that are sent; the partition stands for the leading bits.

With ``PART_GRAMS`` to a partition, fewer than one n-gram in four million meets another with its hash."""


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words and bytes the texts have."""
    for batch in batches:
        found = [(len(words(texts).starts), len(texts.data)) for texts in slices(batch.column(0))]
        n_words, n_bytes = np.array(found, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(n_words), pa.array(n_bytes)], names=["n_words", "n_bytes"])


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: all lowest bytes first, as the higher ones are mostly zero."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, codec="zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


class BlockGrams:
    """Hashes of the n-grams of a block's texts, for every order up to ``order`` one after another."""

    def __init__(self, texts: pa.Array, order: int):
        prints, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in slices(texts, _PRINTED_BYTES):
            found = words(part)
            prints.append(Fingerprints(lower_ascii(part.data)).of(found.starts, found.ends))
            sizes.append(np.diff(found.bounds))
        self.sizes = np.concatenate(sizes)
        """How many words each text has."""
        self.owner = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        prints = np.concatenate(prints)
        hashes, self.first = zip(*(grams(prints, self.owner, n) for n in range(1, order + 1)), strict=True)
        self.hashes = np.concatenate(hashes)


def _sent(order: int, bits: int):
    """For a block and every partition: the block's different n-grams in order, and their counts in it."""

    def send(table: pa.Table) -> pa.Table:
        found = BlockGrams(table["text"].combine_chunks(), order)
        keys, counts = np.unique(found.hashes, return_counts=True)
        ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
        keys = (keys << np.uint64(bits)) >> np.uint64(64 - _KEY_BITS)
        parts = np.flatnonzero(np.diff(ends))
        spans = [slice(ends[part], ends[part + 1]) for part in parts]
        return pa.table(
            {
                "block": pa.array(np.full(len(parts), table["block"][0].as_py())),
                "part": pa.array(parts, pa.int64()),
                "size": pa.array(np.diff(ends)[parts], pa.int64()),
                # Steps between sorted keys are smaller than the keys.
                "keys": pa.array([_packed(np.diff(keys[x], prepend=np.uint64(0))) for x in spans], pa.binary()),
                "counts": pa.array([_packed(counts[x]) for x in spans], pa.binary()),
            }
        )

    return send


def _totals(table: pa.Table) -> pa.Table:
    """One partition of the count table: what all blocks sent, added up, as an answer to each."""
    sizes = table["size"].to_pylist()
    keys = np.concatenate([np.cumsum(_unpacked(x.as_py(), n), dtype=np.uint64) for x, n in zip(table["keys"], sizes, strict=True)])
    _, place = np.unique(keys, return_inverse=True)
    del keys
    counts = np.concatenate([_unpacked(x.as_py(), n) for x, n in zip(table["counts"], sizes, strict=True)])
    totals = np.bincount(place, weights=counts)[place]
    answers = [_packed(x) for x in np.split(totals, np.cumsum(sizes)[:-1])]
    return table.select(["block", "part", "size"]).append_column("totals", pa.array(answers, pa.binary()))


def _in_others(found: BlockGrams, totals: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in other texts; ``totals`` are those of the sorted different n-grams."""
    owner = np.concatenate([found.owner[first] for first in found.first])
    # Within an order texts come one after another, so a stable sort keeps each text's equal n-grams together.
    order = np.argsort(found.hashes, kind="stable")
    hashes, owner = found.hashes[order], owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    others = totals[np.cumsum(new) - 1]
    new[1:] |= owner[1:] != owner[:-1]
    starts = np.flatnonzero(new)
    own = np.diff(np.append(starts, len(order)))
    others -= np.repeat(own, own)
    result = np.empty_like(others)
    result[order] = others
    return result


def _scores(order: int, corpus_words: int):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = BlockGrams(block["text"].combine_chunks(), order)
        parts = sorted(answers.select(["part", "size", "totals"]).to_pylist(), key=lambda x: x["part"])
        totals = np.concatenate([np.zeros(0, np.int64), *(_unpacked(x["totals"], x["size"]).view(np.int64) for x in parts)])
        others = np.split(_in_others(found, totals), np.cumsum([len(x) for x in found.first])[:-1])
        size = found.sizes
        rest = np.maximum(1, corpus_words - size[found.owner])
        # A word that no other text has counts as if one had it once.
        value = np.log(np.maximum(others[0], 1) / rest)
        for n in range(1, order):
            last = found.first[n] + n
            value[last] += np.log(BACKOFF)
            context = np.zeros(len(found.owner), dtype=np.int64)
            context[found.first[n - 1]] = others[n - 1]
            context = context[found.first[n]]
            # What is more frequent than its own beginning has met another n-gram with its hash.
            seen = (others[n] > 0) & (others[n] <= context)
            value[last[seen]] = np.log(others[n][seen] / context[seen])
        total = np.bincount(found.owner, weights=value, minlength=len(size))
        mean = pa.array(total / np.maximum(size, 1), mask=size == 0)
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(size), "log_score": pa.array(total), "mean_log_score": mean})

    return score


def score_documents(documents: DataFrame, order: int = ORDER, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id, n_words, log_score (sum over its words) and mean_log_score.

    A word's score is the share of its ``order``-gram among those with the same
    beginning, in all other rows; where none of them has it, ``BACKOFF`` times the
    score for one word less of context.

    A text without words, null or empty, has the score 0 and a null mean. Repeated
    rows count as other texts for each other. An empty table gives an empty
    result; other columns are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sizes = rows.select("text").mapInArrow(_sizes, "n_words long, n_bytes long")
    corpus_words, corpus_bytes = (x or 0 for x in sizes.agg(F.sum("n_words"), F.sum("n_bytes")).first())
    bits = max(1, (order * corpus_words // PART_GRAMS).bit_length())

    # A row's block depends on nothing but the row, so a repeated task sends the same n-grams.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(corpus_bytes // BLOCK_BYTES + 1))
    texts = rows.withColumn("block", block).groupBy("block")
    sent = texts.applyInArrow(_sent(order, bits), "block long, part long, size long, keys binary, counts binary")
    answers = sent.groupBy("part").applyInArrow(_totals, "block long, part long, size long, totals binary")
    scored = f"doc_id {kind}, n_words long, log_score double, mean_log_score double"
    return texts.cogroup(answers.groupBy("block")).applyInArrow(_scores(order, corpus_words), scored)
