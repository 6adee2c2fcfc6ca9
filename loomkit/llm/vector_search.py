"""Exact search for the largest inner products, with a KD-tree over every block of vectors.

The vectors are cut into blocks that fit a task. Each block becomes a KD-tree:
median splits (by position, so equal points split too) and the tight bounding
box of every node. A query walks the tree best box first. The largest inner
product that a box allows is compared with the query's k-th best score so far,
and the walk ends when no box can improve on it. That k-th score first comes
from one block and is carried to all the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import work_dir

BLOCK_ROWS = 8192
QUERY_ROWS = 256
LEAF_ROWS = 128
_EXACT = 2.0**52
_BLOCK = "width int, block long, ids binary, rows binary, points binary"


class KdTree:
    """Points in tree order, and for each node its range, box and smallest id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, points: np.ndarray, leaf: int = LEAF_ROWS):
        order = np.arange(len(ids))
        self.spans: list[tuple[int, int, int]] = []
        todo = [(0, len(ids), None)]
        while todo:
            start, end, parent = todo.pop()
            node = len(self.spans)
            self.spans.append((start, end, 0))
            if parent is not None:
                self.spans[parent] = (*self.spans[parent][:2], node)
            if end - start > leaf:
                part = points[order[start:end]]
                axis = int(np.argmax(part.max(0) - part.min(0)))
                half = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(part[:, axis], half)]
                # The left half is taken next and becomes node + 1; the right one notes its place here.
                todo += [(start + half, end, node), (start, start + half, None)]
        self.ids, self.rows, self.points = ids[order], rows[order], points[order]
        self.low = np.stack([self.points[a:b].min(0) for a, b, _ in self.spans])
        self.high = np.stack([self.points[a:b].max(0) for a, b, _ in self.spans])
        self.first_id = np.array([self.ids[a:b].min() for a, b, _ in self.spans])

    def largest(self, query: np.ndarray, own: tuple[int, int], k: int, floor: float) -> list[tuple[float, int]]:
        """The up to ``k`` best (score, -id) at or above ``floor``; ``own`` is the row that asks."""
        bounds = np.maximum(self.low * query, self.high * query).sum(1)
        best: list[tuple[float, int]] = []
        boxes = [(-bounds[0], 0)]
        while boxes:
            bound, node = heapq.heappop(boxes)
            if -bound < floor or (len(best) == k and (-bound, -self.first_id[node]) <= best[0]):
                if -bound < floor or -bound < best[0][0]:
                    break
                continue
            start, end, right = self.spans[node]
            if right:
                for child in (node + 1, right):
                    heapq.heappush(boxes, (-bounds[child], child))
                continue
            scores = self.points[start:end] @ query
            for i in np.flatnonzero(scores >= max(floor, best[0][0] if len(best) == k else floor)):
                found = (scores[i], -self.ids[start + i])
                if (self.ids[start + i], self.rows[start + i]) == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return best


def _blocks(size: int):
    """Gather rows (id, row, point) of equal width into blocks of up to ``size`` rows."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[int, int, np.ndarray]]] = {}

        def block(width: int) -> pd.DataFrame:
            ids, rows, points = zip(*held.pop(width), strict=True)
            ids, rows = np.array(ids, np.int64), np.array(rows, np.int64)
            number = int(np.bitwise_xor.reduce(rows ^ (ids * 31)) & 0x7FFFFFFFFFFFFFFF)
            return pd.DataFrame(
                {
                    "width": [width],
                    "block": [number],
                    "ids": [ids.tobytes()],
                    "rows": [rows.tobytes()],
                    "points": [np.stack(points).astype(np.int64).tobytes()],
                }
            )

        for batch in batches:
            for i, row, point in zip(batch["id"], batch["row"], batch["point"], strict=True):
                held.setdefault(len(point), []).append((i, row, point))
                if len(held[len(point)]) == size:
                    yield block(len(point))
        for width in list(held):
            yield block(width)

    return gather


def _arrays(width: int, ids: bytes, rows: bytes, points: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(rows, np.int64), np.frombuffer(points, np.int64).reshape(len(ids), width)


def _search(k: int):
    """Search one block of vectors for one block of queries; ``floor`` holds the k-th scores known so far."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, name = None, None
        for batch in batches:
            for x in batch.itertuples(index=False):
                ids, rows, points = _arrays(x.width, x.ids, x.rows, x.points)
                q_ids, q_rows, queries = _arrays(x.width, x.q_ids, x.q_rows, x.q_points)
                limit = float(np.abs(points).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, x.width)
                # Whole numbers stay exact as floats below 2**53; larger ones are computed as Python integers.
                kind = np.float64 if limit < _EXACT else object
                if name != (x.width, x.block, kind):
                    tree, name = KdTree(ids, rows, points.astype(kind)), (x.width, x.block, kind)
                floors = np.frombuffer(x.floor, np.float64) if x.floor else np.full(len(q_ids), -np.inf)
                out = []
                for q, row, query, floor in zip(q_ids, q_rows, queries.astype(kind), floors, strict=True):
                    found = tree.largest(query, (q, row), k, floor)
                    out += [(q, row, -i, max(-(2**63), min(2**63 - 1, int(score)))) for score, i in found]
                yield pd.DataFrame(out, columns=["query_id", "query_row", "vec_id", "score"])

    return search


_FOUND = "query_id long, query_row long, vec_id long, score long"


def _floors(k: int):
    """The same search on one block only, returned as query blocks with their k-th scores."""
    search = _search(k)

    def seed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.iloc[i : i + 1]
                found = pd.concat(list(search(iter([one]))))
                floors = np.full(len(one["q_ids"].iloc[0]) // 8, -np.inf)
                place = {key: n for n, key in enumerate(zip(*(np.frombuffer(one[c].iloc[0], np.int64) for c in ("q_ids", "q_rows")), strict=True))}
                for key, part in found.groupby(["query_id", "query_row"])["score"]:
                    if len(part) == k and abs(part.min()) < _EXACT:
                        floors[place[key]] = part.min()
                yield one[["width", "q_ids", "q_rows", "q_points"]].assign(floor=[floors.tobytes()])

    return seed


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    Components become ``floor(scale * x)``. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller id, and fewer than ``k`` other rows
    give all of them. A row is not its own match.

    Rows without an id, and vectors that are null or empty or hold a null or a
    non-finite component, take no part. Exactly repeated rows count once; rows
    that share an id but not the vector are separate. Only vectors of equal
    length are compared. Scores beyond 64 bits are given as the nearest long.
    An empty table gives an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    point = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    whole = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & whole)
        .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(vector_col).alias("row"), point.alias("point"), is_query.alias("asks"))
        .dropDuplicates(["id", "row"])
    )
    path = work_dir(spark, "vectors")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)

    blocks = rows.select("id", "row", "point").mapInPandas(_blocks(BLOCK_ROWS), _BLOCK)
    shared = work_dir(spark, "vector-blocks")
    blocks.write.parquet(shared)
    blocks = spark.read.parquet(shared)
    queries = (
        rows.where("asks").select("id", "row", "point").mapInPandas(_blocks(QUERY_ROWS), _BLOCK)
        .select("width", *(F.col(c).alias(f"q_{c}") for c in ("ids", "rows", "points")))
    )

    # One block for each vector length gives the first k-th scores.
    first = blocks.groupBy("width").agg(F.min_by(F.struct("block", "ids", "rows", "points"), "block").alias("b")).select("width", "b.*")
    seeded = queries.join(first, "width").withColumn("floor", F.lit(None).cast("binary"))
    seeded = seeded.mapInPandas(_floors(k), "width int, q_ids binary, q_rows binary, q_points binary, floor binary")
    asked = work_dir(spark, "vector-queries")
    seeded.write.parquet(asked)

    # Every block of queries meets every block of vectors of its length, one pair of blocks at a time.
    pairs = spark.read.parquet(asked).join(blocks, "width")
    found = pairs.mapInPandas(_search(k), _FOUND)
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
