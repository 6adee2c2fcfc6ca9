"""Repeated passages against looking up every window of every text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from loomkit.llm.repeated_passages import LENGTH, Passage, cut_repeated_passages, remove_repeated_passages, repeated_ranges


def brute_force(rows: list[tuple]) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    windows = Counter(hash(t[i : i + LENGTH]) for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts, strict=True):
        kept, spans, reach = bytearray(), 0, 0
        for i in range(len(t)):
            if i + LENGTH <= len(t) and windows[hash(t[i : i + LENGTH])] > 1:
                spans += i > reach or not reach
                reach = i + LENGTH
            if i >= reach:
                kept.append(t[i])
        out.append((doc_id, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return out


def ordered(rows) -> list[tuple]:
    return sorted((tuple(x) for x in rows), key=str)


def test_passages_match_brute_force(spark):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdefgh ÿé€\n") for _ in range(n))
    shared = [noise(n) for n in (399, 400, 401, 450, 900, 3000)]
    texts = [None, "", noise(399), "a" * 1000, "ab" * 300, "word " * 200, noise(50) + "word " * 90]
    for _ in range(60):
        parts = []
        for _ in range(rng.choice([1, 2, 5])):
            passage = rng.choice(shared)
            start = rng.randrange(len(passage) // 2)
            parts += [noise(rng.choice([0, 1, 30, 600])), passage[start : start + rng.randrange(1, 3000)]]
        texts.append("".join(parts))
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [rows[12], (None, texts[13]), (14, noise(500)), (99, texts[15])]
    df = spark.createDataFrame([(*x, "clash", -1) for x in rows], "doc_id long, text string, doc string, n_chars long").repartition(3)
    expected = brute_force(rows)
    assert ordered(remove_repeated_passages(df).collect()) == ordered(expected)
    left = cut_repeated_passages(df)
    assert left.columns == df.columns
    untouched = {(doc_id, text) for (doc_id, text), x in zip(rows, expected, strict=True) if not x[2]}
    got = left.collect()
    assert len(got) == len(rows)
    assert {(x.doc_id, x.text) for x in got if x.n_chars == -1} == untouched
    assert all(x.n_chars in (-1, len(x.text or "")) for x in got)


def test_runs_of_words_match_brute_force(spark):
    rng = random.Random(6)
    prose = lambda n: [rng.choice("abcdefghé") * rng.randrange(1, 3) + str(rng.randrange(10)) for _ in range(n)]
    shared = [prose(n) for n in (50, 51, 52, 77, 300)]
    texts = [None, "", " ", " ".join(prose(51)), "x " * 51, "x " * 52]
    for i in range(60):
        passage = shared[i % 5]
        start = rng.randrange(3) if i > 20 else 0
        parts = [*prose(rng.choice([0, 1, 40])), *passage[start:], *prose(rng.choice([0, 2, 200]))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n"]) for w in parts))
    words = [(t or "").split() for t in texts]
    runs = Counter(tuple(w[i : i + 51]) for w in words for i in range(len(w) - 50))
    left = []
    for w in words:
        gone = {i + k for i in range(len(w) - 50) if runs[tuple(w[i : i + 51])] > 1 for k in range(51)}
        left.append([x for i, x in enumerate(w) if i not in gone])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    ranges = repeated_ranges(df.select(df.doc_id.alias("doc"), "text"), Passage(51, in_words=True)).collect()
    gone = {(x.doc, i) for x in ranges for i in range(x.start, x.end)}
    assert [[x for i, x in enumerate(w) if (doc, i) not in gone] for doc, w in enumerate(words)] == left


def test_what_is_left_of_every_text(spark):
    # Made-up texts: the passage ends inside a character, which is dropped.
    passage = "".join(chr(97 + i * i % 23) for i in range(LENGTH - 1))
    texts = [None, "", "short", f"one {passage}é first", f"two{passage}è second", "x" * LENGTH]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: (x.text, x.n_removed) for x in remove_repeated_passages(df, with_text=True).collect()}
    assert found == {0: (None, 0), 1: ("", 0), 2: ("short", 0), 3: ("one  first", LENGTH), 4: ("two second", LENGTH), 5: ("x" * LENGTH, 0)}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_match_brute_force(spark, data_root, scale):
    docs = spark.read.parquet(os.path.join(data_root, scale, "documents.parquet"))
    rows = [tuple(x) for x in docs.select("doc_id", "text").collect()]
    assert ordered(remove_repeated_passages(docs).collect()) == ordered(brute_force(rows))
