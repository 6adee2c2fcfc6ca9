"""Near-duplicate groups against comparing every pair of documents."""

from __future__ import annotations

import os
import random
import re

import pytest

from loomkit.llm import near_duplicates
from loomkit.llm.near_duplicates import drop_near_duplicates, find_near_duplicates

SPACE = "\x20\t\n\x0b\x0c\r"
COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def shingles(text: str | None, n: int) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(f"[^{SPACE}]+", lowered)
    return frozenset(tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))) if found else frozenset()


def brute_force(rows: list[tuple], n: int, percent: int = 80) -> list[tuple]:
    sets = [shingles(text, n) for _, text in rows]
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    holders: dict = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(i, j) for own in holders.values() for i in own for j in own if i < j}
    for i, j in pairs:
        both = len(sets[i] & sets[j])
        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            root[find(i)] = find(j)
    least: dict = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return [(rows[i][0], len(sets[i]), least.get(find(i)), rows[i][0] == least.get(find(i))) for i in range(len(rows))]


def ordered(rows) -> list[tuple]:
    return sorted((tuple(x) for x in rows), key=str)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    rows: list[tuple] = [(0, None), (1, ""), (2, " \t\n"), (3, "Two words"), (4, "two\nWORDS"), (5, "Été là"), (6, "été là"), (None, "two words")]
    for base in range(12):
        text = [f"w{rng.randrange(400)}" for _ in range(rng.choice([5, 30, 200, 3000]))]
        for _ in range(rng.choice([1, 2, 8])):
            copy = [f"x{rng.randrange(9**6)}" if rng.random() < 0.02 else w for w in text]
            rows.append((100 - len(rows), " ".join(copy)))
    rows += [rows[20], (rows[21][0], "another text under an id that is taken")]
    df = spark.createDataFrame([(*x, "clash", 1) for x in rows], "doc_id long, text string, same string, root int").repartition(3)
    assert ordered(find_near_duplicates(df, 4).select(COLUMNS).collect()) == ordered(brute_force(rows, 4))
    left = drop_near_duplicates(df, shingle_words=4)
    assert left.columns == df.columns
    kept = {x[:2] for x, y in zip(rows, brute_force(rows, 4), strict=True) if y[3]}
    assert ordered(left.select("doc_id", "text").collect()) == ordered(kept)


def test_links_that_no_pivot_sees(spark, monkeypatch):
    """With one pivot a bucket, most links between classes are left to the sketches."""
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rng = random.Random(5)
    base, rows = [f"w{i}" for i in range(120)], []
    for _ in range(60):
        family = [f"f{rng.randrange(9**6)}" if rng.random() < 0.05 else w for w in base]
        for _ in range(3):
            rows.append((len(rows), " ".join(f"x{rng.randrange(9**6)}" if rng.random() < 0.015 else w for w in family)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert ordered(find_near_duplicates(df, 4).select(COLUMNS).collect()) == ordered(brute_force(rows, 4))


def test_classes_that_share_many_buckets_are_compared_once(spark):
    n = 12
    classes = spark.createDataFrame([(i, 64, [1] * near_duplicates.SKETCH_WORDS) for i in range(n)], "same long, size int, sketch array<long>")
    # Two classes are connected; every other pair meets in all 20 buckets.
    buckets = spark.createDataFrame([(key, i, max(i, 1), n) for key in range(20) for i in range(n)], "key long, same long, root long, n long")
    found = near_duplicates.unconnected_pairs(buckets, classes, 80).collect()
    assert sorted(map(tuple, found)) == [(i, j) for i in range(n) for j in range(i + 1, n) if j > 1]


def test_only_one_column_names_each_word_of_a_sketch(spark):
    """With a second one, the driver's memory for planning doubles with every word."""
    classes = spark.createDataFrame([], "same long, size int, sketch array<long>")
    plan = near_duplicates._sketch_words(classes)._jdf.queryExecution().analyzed().toString()
    assert [plan.count(f"[{i}]") for i in range(near_duplicates.SKETCH_WORDS)] == [1] * near_duplicates.SKETCH_WORDS


def test_empty_table(spark):
    assert find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_brute_force(spark, data_root, scale):
    docs = spark.read.parquet(os.path.join(data_root, scale, "documents.parquet"))
    rows = [tuple(x) for x in docs.select("doc_id", "text").collect()]
    assert ordered(find_near_duplicates(docs, 4).select(COLUMNS).collect()) == ordered(brute_force(rows, 4))


def test_one_near_copy_stays_where_no_document_has_an_id(spark):
    # Made-up texts: two near copies and a repeated row, all without ids, and one text of its own.
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(None, text), (None, text + " end"), (None, text), (None, "quite another text"), (None, ""), (7, "the last text of all")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4
    assert sum(row.text.startswith("word0") for row in kept) == 1
