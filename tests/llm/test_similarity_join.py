"""Groups of the prefix join against comparing every pair of documents."""

from __future__ import annotations

import os
import random

import pytest

from loomkit.llm import similarity_join
from loomkit.llm.similarity_join import join_similar
from test_near_duplicates import brute_force, ordered

COLUMNS = "doc_id long, text string"


def expected(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    return ordered(x[:3] for x in brute_force(rows, n, percent))


def near_copies(rng: random.Random, base: list[str], count: int, share: float) -> list[str]:
    return [" ".join(f"x{rng.randrange(9**6)}" if rng.random() < share else w for w in base) for _ in range(count)]


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "Two words", "two\nWORDS", "two", "a b c d e f g h i", "a b c d e f g h i j", "É là", "é là"]
    for _ in range(15):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([8, 40, 200, 4000]))]
        texts += near_copies(rng, base, rng.choice([1, 3, 9]), rng.choice([0.005, 0.02]))
    # The same frequent words in other orders: equal sizes, and prefixes that often agree.
    texts += [" ".join(rng.choice("ab") for _ in range(rng.choice([9, 10]))) for _ in range(150)]
    rows = [(200 - i, text) for i, text in enumerate(texts)] + [(None, texts[20]), (None, "no id and no copy of it"), (180, texts[20])]
    df = spark.createDataFrame([(*x, 1, "clash") for x in rows], f"{COLUMNS}, token int, `group` string").repartition(3)
    assert ordered(join_similar(df, 4, 85).collect()) == expected(rows, 4, 85)
    assert ordered(join_similar(df).collect()) == expected(rows, 5, 80)


def test_long_lists_are_connected_by_pivots_and_then_compared_completely(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "PIVOTS", 1)
    monkeypatch.setattr(similarity_join, "FEW_PARTNERS", 2)
    rng = random.Random(6)
    texts = near_copies(rng, [f"w{i}" for i in range(300)], 150, 0.012)
    rows = list(enumerate(texts + near_copies(rng, texts[0].split()[:280], 30, 0.01)))
    df = spark.createDataFrame(rows, COLUMNS)
    assert ordered(join_similar(df, 4, 85).collect()) == expected(rows, 4, 85)


def test_near_copies_are_not_all_compared_with_each_other(spark, monkeypatch):
    compared = []
    exact = similarity_join.similar_pairs

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return exact(pairs, *rest)

    monkeypatch.setattr(similarity_join, "similar_pairs", counted)
    rows = list(enumerate(near_copies(random.Random(8), [f"w{i}" for i in range(300)], 100, 0.003)))
    assert ordered(join_similar(spark.createDataFrame(rows, COLUMNS), 4, 85).collect()) == expected(rows, 4, 85)
    assert sum(compared) < 100 * 99 / 2 / 2


def test_empty_table_and_a_table_without_links(spark):
    assert join_similar(spark.createDataFrame([], COLUMNS)).count() == 0
    assert ordered(join_similar(spark.createDataFrame([(1, "a b"), (2, "c")], COLUMNS)).collect()) == [(1, 1, 1), (2, 1, 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_brute_force(spark, data_root, scale):
    docs = spark.read.parquet(os.path.join(data_root, scale, "documents.parquet"))
    rows = [tuple(x) for x in docs.select("doc_id", "text").collect()]
    assert ordered(join_similar(docs, 4, 85).collect()) == expected(rows, 4, 85)


def test_long_texts_that_only_look_similar_are_not_compared_on_whole_sets(spark, monkeypatch):
    compared = []
    exact = similarity_join.similar_pairs

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return exact(pairs, *rest)

    monkeypatch.setattr(similarity_join, "similar_pairs", counted)
    # Eight copies of each text, each with other words changed: any two have a similarity of 0.77, too little for a link.
    texts = [" ".join(f"x{k}-{c}-{i}" if i % 60 == 7 * c else f"w{k}-{i}" for i in range(1500)) for k in range(5) for c in range(8)]
    rows = list(enumerate(texts))
    assert ordered(join_similar(spark.createDataFrame(rows, COLUMNS), 4, 85).collect()) == expected(rows, 4, 85)
    assert sum(compared) < 10
