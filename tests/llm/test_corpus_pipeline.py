"""The corpus pipeline end to end, and what each stage must hold to."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_follow_one_another(spark, data_root, scale, scratch):
    folder = os.path.join(data_root, scale)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, size = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        assert 0 < docs.count() <= size
        size = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_short_words_make_passages_too(spark):
    passage = lambda n, c: " ".join(f"{c}{i}" for i in range(n))
    long, short, unbroken = passage(51, "a"), passage(50, "b"), "".join(f"c{i}" for i in range(200))
    texts = [f"{x} {long} {x} {short} {x} {unbroken} {x}" for x in ("one", "two")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = {x.doc_id: x.text.split() for x in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert left == {i: [x, x, *short.split(), x + x] for i, x in enumerate(("one", "two"))}


def test_empty_corpus(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
