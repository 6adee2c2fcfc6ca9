"""Sampled segmentations: lossless, reproducible, and in proportion to their weights."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from loomkit.llm import sampled_pieces
from loomkit.llm.sampled_pieces import decode_pieces, sample_pieces

TEXTS = [None, "", " ", "Hello world", "  two  spaces \n\ttab ", "▁mark ▁", "ünï 漢字 😀́ x", "a" * 5000, "word " * 3000, "   "]


def test_round_trip_and_repeat(spark):
    rows = [(i or None, text, "clash") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    one, two = (sample_pieces(df.repartition(n)) for n in (1, 4))
    found = decode_pieces(one).collect()
    assert len(found) == len(rows)
    assert all(x.decoded == (x.text or "") for x in found)
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(model.decode(x.pieces) == x.text for x in found if x.doc_id in (3, 6, 8))
    assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))
    assert sorted(map(str, one.collect())) != sorted(map(str, sample_pieces(df, seed=1).collect()))


def test_segmentations_follow_their_weights(spark):
    got = sample_pieces(spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("the").alias("text"))).groupBy("pieces").count().collect()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = Counter({tuple(x.pieces): x["count"] for x in got})
    weights: dict[tuple, float] = {}

    def cut(rest: str, ids: tuple, weight: float) -> None:
        if not rest:
            weights[ids] = weight
        for end in range(1, len(rest) + 1):
            piece = model.piece_to_id(rest[:end])
            if piece != model.unk_id():
                cut(rest[end:], (*ids, piece), weight / (piece + 1))

    cut("▁the", (), 1.0)
    total = sum(weights.values())
    assert set(counts) <= set(weights)
    for ids, weight in weights.items():
        assert abs(counts[ids] / 20000 - weight / total) < 0.02


def test_new_words_are_added_in_portions(monkeypatch):
    """However many new words a batch has, few are worked on at once, with the same pieces."""
    added, add = [], sampled_pieces.Lattices.add
    monkeypatch.setattr(sampled_pieces.Lattices, "add", lambda self, keys, data, sizes: (added.append(len(data)), add(self, keys, data, sizes)))
    texts = [" ".join(f"word{i * j}" for i in range(300)) for j in range(1, 5)] + [None, "x" * 500]
    batch = pa.record_batch([pa.array(range(6)), pa.array(texts), pa.array(range(6))], names=["doc_id", "text", "key"])
    encode = sampled_pieces._encode(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 1.0)
    whole = [x.column("pieces").to_pylist() for x in encode(iter([batch]))]
    monkeypatch.setattr(sampled_pieces, "NEW_BYTES", 100)
    added.clear()
    assert [x.column("pieces").to_pylist() for x in encode(iter([batch]))] == whole
    assert len(added) > 50 and max(added) <= 100 + 501


def test_empty_table(spark):
    assert decode_pieces(sample_pieces(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_are_lossless(spark, data_root, scale):
    docs = spark.read.parquet(os.path.join(data_root, scale, "documents.parquet"))
    found = decode_pieces(sample_pieces(docs))
    assert found.count() == docs.count()
    assert found.where(F.col("decoded") != F.coalesce("text", F.lit(""))).isEmpty()
