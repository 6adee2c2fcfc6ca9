"""Packing: the plan against best-fit decreasing done piece by piece, and whole documents end to end."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loomkit.llm.packing import best_fit_decreasing, pack_documents


def one_by_one(lengths: list[int], capacity: int) -> list[int]:
    """Rooms left after best-fit decreasing, one piece at a time."""
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


def places(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int]]]:
    rows = best_fit_decreasing(counts, capacity)
    out: dict[int, list[tuple[int, int]]] = {}
    for length, count in counts.items():
        own = rows[rows[:, 0] == length]
        for number in range(count):
            _, first, sequence, offset, each = own[own[:, 1] <= number][-1]
            out.setdefault(sequence + (number - first) // each, []).append((offset + (number - first) % each * length, length))
    return out


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.integers(1, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=80))))
def test_plan_is_best_fit_decreasing(case):
    capacity, lengths = case
    counts = {n: lengths.count(n) for n in set(lengths)}
    found = places(counts, capacity)
    for parts in found.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert sorted(capacity - sum(n for _, n in parts) for parts in found.values()) == one_by_one(lengths, capacity)


def test_documents_fill_sequences_without_gaps(spark):
    texts = [None, "", "a", "Hello  World's\n\tend", "x<|endoftext|>y", "  no break ́mark ΟΔΟΣ", "word " * 9000, "a", "a", "~ tilde~ ^|", "all ~^|\\@ of @them"]
    rows = [(i if i else None, text, "extra", 7) for i, text in enumerate(texts)] + [(4, texts[4], "extra", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string, part int").repartition(3)
    got = pack_documents(df, capacity=4096).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.append((doc_id or -1, piece, start, len(part), zlib.crc32(part.tobytes())))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(got[columns].fillna(-1).astype("int64").itertuples(index=False, name=None)) == sorted(expected)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() <= 4096


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ids_are_those_of_the_tokenizer(spark, data_root, scale):
    docs = spark.read.parquet(os.path.join(data_root, scale, "documents.parquet"))
    got = pack_documents(docs).groupBy("doc_id").sum("length").toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pdf = docs.select("doc_id", "text").toPandas()
    pdf["n"] = [len(x.ids) + 1 for x in tokenizer.encode_batch([x or "" for x in pdf["text"]], add_special_tokens=False)]
    expected = pdf.groupby("doc_id", dropna=False)["n"].sum()
    assert dict(zip(got["doc_id"].fillna(-1), got["sum(length)"], strict=True)) == {(-1 if k != k else k): v for k, v in expected.items()}
