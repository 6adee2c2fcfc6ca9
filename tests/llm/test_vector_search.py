"""Largest inner products against scoring every pair."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from loomkit.llm.vector_search import top_inner_products


def expected(rows: list[tuple], k: int) -> list[tuple]:
    whole = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    whole = [(i, v, [math.floor(1024 * x) for x in v]) for i, v in whole]
    out = []
    for i, v, q in whole:
        if i % 5 == 0:
            others = [(-sum(a * b for a, b in zip(q, p, strict=True)), j) for j, w, p in whole if len(w) == len(v) and (j, w) != (i, v)]
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(others)[:k], 1)]
    return sorted(out)


def test_top_products_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(700)]
    rows += [(i, [0.5] * 6) for i in range(700, 1100)] + [(i, [1.0, -1.0]) for i in range(1100, 1104)]
    rows += [rows[5], (10, [9.0] * 6), (2000, None), (2005, []), (2010, [1.0, None]), (2015, [math.nan, 1.0]), (2020, [math.inf, 1.0]), (None, [1.0, 1.0])]
    rows += [(3000, [1e9, 1e9, 1.0]), (3001, [1e9, 1.0, 1.0]), (3005, [0.1, -3e8, 2.0])]
    df = spark.createDataFrame([(*x, "clash") for x in rows], "vec_id long, embedding array<double>, block string").repartition(3)
    got = top_inner_products(df, F.col("vec_id") % 5 == 0, k=7)
    clip = lambda x: max(-(2**63), min(2**63 - 1, x))
    assert sorted(map(tuple, got.collect())) == [(*x[:3], clip(x[3])) for x in expected(rows, 7)]
    assert top_inner_products(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0
