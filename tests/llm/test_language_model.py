"""Backoff scores against counting n-grams in plain Python."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from loomkit.llm import language_model
from loomkit.llm.language_model import BACKOFF, score_documents


def brute_force(texts: list[str | None], order: int) -> list[tuple]:
    found = [re.findall("[^\x20\t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    runs = [Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in found]
    total = Counter()
    for own in runs:
        total.update(own)
    size = sum(map(len, found))
    out = []
    for words, own in zip(found, runs, strict=True):
        others = lambda run: total[run] - own[run]

        def score(run: tuple) -> float:
            if len(run) == 1:
                return max(1, others(run)) / max(1, size - len(words))
            return others(run) / others(run[:-1]) if others(run) else BACKOFF * score(run[1:])

        value = sum(math.log(score(tuple(words[max(0, i - order + 1) : i + 1]))) for i in range(len(words)))
        out.append((len(words), round(value, 5)))
    return sorted(out)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counts(spark, order):
    texts = [None, "", "one", "The cat sat on the mat", "the cat sat", "a dog\tsat on THE mat\nthe cat sat", "été là été là", "été", "the cat sat", "x " * 50]
    df = spark.createDataFrame([(i or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    got = score_documents(df, order).collect()
    assert sorted((x.n_words, round(x.log_score, 5)) for x in got) == brute_force(texts, order)
    assert all((x.mean_log_score is None) == (x.n_words == 0) for x in got)


def test_partitions_of_the_count_table_do_not_grow_with_the_corpus(spark, monkeypatch):
    # Made-up texts of words that recur in some of them.
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 999}" for _ in range(60)) for _ in range(300)]
    add_up = language_model._totals

    def checked(table):
        assert sum(table["size"].to_pylist()) <= 2500
        return add_up(table)

    monkeypatch.setattr(language_model, "_totals", checked)
    monkeypatch.setattr(language_model, "PART_GRAMS", 2000)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5000)
    got = score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((x.n_words, round(x.log_score, 5)) for x in got) == brute_force(texts, 3)


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    got = score_documents(docs).collect()
    expected = brute_force([x.text for x in docs.select("text").collect()], 3)
    assert [x for x, _ in expected] == sorted(x.n_words for x in got)
    assert sum(x.log_score for x in got) == pytest.approx(sum(x for _, x in expected), rel=1e-6)
