"""All pairs of similar documents by a grouped prefix join, summed up as connected groups.

Sort the shingles of every document by how common they are, rarest first. Two sets
can only reach a similarity if their first few shingles, the *prefixes*, share one,
and rare shingles are shared by few. Documents with equal sets form a class, and
classes with the same prefix and size a group: pairs of groups are found and
filtered by size and position first, then expanded and checked on whole sets.

Many near copies of one text share all their shingles, so their prefixes meet in long
lists. There each group first meets a few others only, which connects most copies;
what is connected needs no more comparing. All that is still apart is then compared
by sketches, which rule out a pair only if its sets cannot be similar, and the rest on
whole sets, so no link between two documents of different groups is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from loomkit.llm.near_duplicates import SKETCH_WORDS, sketches, unconnected_pairs
from loomkit.llm.shingles import MARKS, PIECE, set_names, shingle_sets, similar_pairs
from loomkit.llm.storage import row_keys, stored
from loomkit.llm.textarrays import owners, slices
from loomkit.operators.graph import connected_components

TABLE_BITS = 20
"""Shingles are counted in a table of ``2 ** TABLE_BITS`` numbers, which every task gets; its size is fixed."""
_PARTS = 256
PIVOTS = 8
LEVELS = 4
"""Sketches tell up to so many shingles with the same bit apart."""
FEW_PARTNERS = 8
"""Long lists are compared completely once their members have so many partners on average."""


def _places(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _counted(n: int):
    """One task's counts, in parts that are added up separately."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << TABLE_BITS, dtype=np.int64)
        for batch in batches:
            for texts in slices(batch.column(0), PIECE):
                total += np.bincount(_places(shingle_sets(texts, n)[0]), minlength=len(total))
        packed = [zlib.compress(part.tobytes(), 1) for part in np.split(total, _PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])

    return counted


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch["part"], batch["counts"], strict=True):
            totals[part] = totals.get(part, 0) + np.frombuffer(zlib.decompress(packed), dtype=np.int64)
    yield pd.DataFrame({"part": list(totals), "counts": [zlib.compress(x.tobytes(), 1) for x in totals.values()]})


def _commonness(documents: DataFrame, n: int) -> np.ndarray:
    """For each place in the table, how many (document, shingle) pairs fall there, over all documents."""
    counts = documents.select("text").mapInArrow(_counted(n), "part int, counts binary")
    added = counts.repartition("part").mapInPandas(_add_up, "part int, counts binary").collect()
    table = np.zeros((_PARTS, (1 << TABLE_BITS) // _PARTS), dtype=np.int64)
    for row in added:
        table[row.part] = np.frombuffer(zlib.decompress(row.counts), dtype=np.int64)
    return table.ravel()


def _prefixes(n: int, percent: int, shared_table):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(batch.num_columns - 1), PIECE):
                value, bounds = shingle_sets(texts, n)
                owner, size = owners(bounds), np.diff(bounds)
                # The sort is stable, so equally common shingles stay in the order of their values.
                order = np.lexsort((shared_table.value[_places(value)], owner))
                length = np.where(size > 0, size + (-percent * size) // 100 + 1, 0)
                inside = np.arange(len(value)) - bounds[:-1][owner] < length[owner]
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                first = pa.ListArray.from_arrays(pa.array(ends), pa.array(value[order][inside].view(np.int64)))
                drawn = sketches(value, bounds, LEVELS)
                sketch = pa.ListArray.from_arrays(pa.array(np.arange(texts.rows + 1, dtype=np.int32) * drawn.shape[1]), pa.array(drawn.ravel()))
                kept = [column.slice(texts.first, texts.rows) for column in batch.columns[:-1]]
                columns = [*kept, pa.array(size.astype(np.int64)), pa.array(set_names(value, bounds)), first, sketch]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "n_shingles", "same", "prefix", "sketch"])

    return prefixes


def _met(lists: DataFrame, others: DataFrame, percent: int, once: str) -> DataFrame:
    """Pairs of groups that meet in a list, are not connected as a whole and can be similar.

    What two sets share after their first common shingle is bounded by what each has left.
    """
    x, y = (lambda name: F.col(f"x.{name}")), (lambda name: F.col(f"y.{name}"))
    most = F.least(x("size") - x("at"), y("size") - y("at"))
    alike = 100 * F.least(x("size"), y("size")) >= percent * F.greatest(x("size"), y("size"))
    apart = F.expr(f"x.token = y.token AND {once} AND (x.least != y.greatest OR y.least != x.greatest)")
    met = lists.alias("x").join(others.alias("y"), apart & alike & ((100 + percent) * most >= percent * (x("size") + y("size"))))
    return met.select(x("group").alias("group"), y("group").alias("other")).distinct()


def _pivots(lists: DataFrame, turn: int) -> DataFrame:
    """A few groups of each list, by an order that is the same in all lists."""
    order = Window.partitionBy("token").orderBy(F.xxhash64("group", F.lit(turn)), "group")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PIVOTS)


def _expanded(pairs: DataFrame, members: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of the groups' members that are not connected yet."""
    others = others.select(F.col("group").alias("other"), F.col("same").alias("pivot"), F.col("root").alias("pivot_root"))
    both = pairs.join(members, "group").join(others, "other").where("root != pivot_root")
    return both.select(F.least("same", "pivot").alias("same"), F.greatest("same", "pivot").alias("pivot")).distinct()


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``same``, ``pivot``) without those that cannot be similar by all levels of their sketches.

    A bit that both sketches have stands for one common shingle at most; shingles without
    a bit of their own may all be common.
    """
    pairs = stored(pairs, "near-met")
    # Few sketches are needed. A small table of marks, of fixed size, keeps the others out of the shuffle.
    mark = F.pmod("same", F.lit(MARKS)).cast("int").alias("mark")
    wanted = pairs.select("same").union(pairs.select("pivot")).select(mark).distinct()
    unseen = F.col("size") - F.aggregate("sketch", F.lit(0), lambda total, word: total + F.bit_count(word))
    drawn = classes.select("same", "size", "sketch", unseen.alias("unseen"), mark).join(F.broadcast(wanted), "mark", "left_semi")
    x, y = drawn.alias("x"), drawn.alias("y")
    both = pairs.join(x, pairs["same"] == F.col("x.same")).join(y, pairs["pivot"] == F.col("y.same"))
    common = F.zip_with("x.sketch", "y.sketch", lambda a, b: F.bit_count(a.bitwiseAND(b)))
    shared = F.aggregate(common, F.lit(0), lambda total, bits: total + bits) + F.least("x.unseen", "y.unseen")
    return both.where((100 + percent) * shared >= percent * (F.col("x.size") + F.col("y.size"))).select(pairs["same"], "pivot")


def join_similar(documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The connected group of every document: doc_id, n_shingles and component_id.

    Two documents are linked if their sets of ``shingle_words``-word shingles (A-Z
    in lower case) have a Jaccard similarity of ``percent`` or more; a text with
    fewer words has its whole sequence as its only shingle. ``component_id`` is the
    smallest id among all that links reach.

    A text that is null or without words is linked with nothing. Repeated rows are
    copies like any other. Rows without an id follow their group; a group without
    any id has a null ``component_id``. An empty table gives an empty result; other
    columns are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    given = documents.select(F.col(id_col).alias("doc_id"), *row_keys(id_col, text_col), F.col(text_col).alias("text"))
    table = documents.sparkSession.sparkContext.broadcast(_commonness(given, shingle_words))
    signed = f"doc_id {kind}, row_id string, row_text string, n_shingles long, same long, prefix array<long>, sketch array<long>"
    rows = stored(given.mapInArrow(_prefixes(shingle_words, percent, table), signed), "prefixes")

    filled = rows.where("n_shingles > 0").withColumn("group", F.xxhash64("n_shingles", "prefix"))
    row = F.min(F.struct("row_id", "row_text")).alias("row")
    classes = filled.groupBy("same").agg(F.first("n_shingles").alias("size"), F.first("group").alias("group"), F.first("sketch").alias("sketch"), row)
    classes = stored(classes.select("same", "size", "group", "sketch", "row.*"), "prefix-classes")
    groups = filled.groupBy("group").agg(F.first("prefix").alias("prefix"))
    postings = groups.select("group", F.posexplode("prefix").alias("at", "token"))
    shared = postings.withColumn("n", F.count("*").over(Window.partitionBy("token"))).where("n > 1").drop("n")
    # The members of a group meet in a list of their own.
    inside = classes.groupBy("group").count().where("count > 1").select("group", F.lit(0).alias("at"), F.col("group").alias("token"))
    lists = stored(shared.unionByName(inside), "prefix-lists")

    members = classes.select("group", "same", "size", F.col("same").alias("root"))
    links, roots, before = None, None, None
    for turn in count():
        per_root = lists.join(members, "group").groupBy("token", "root").agg(F.count("*").alias("n"))
        still = per_root.groupBy("token").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within")).where("n * n > within")
        totals = Observation()
        still = still.observe(totals, F.sum((F.col("n") * F.col("n") - F.col("within")) / 2).alias("pairs"), F.sum("n").alias("listed"))
        still = stored(still, "near-open")
        apart = totals.get.get("pairs") or 0
        if not apart:
            break
        # All are compared if that is little work, or if pivots no longer connect much.
        complete = before is not None and (apart <= FEW_PARTNERS * totals.get["listed"] or 2 * apart > before)
        if complete:
            buckets = lists.join(still.select("token", "n"), "token").join(members, "group")
            first = classes.withColumn("sketch", F.slice("sketch", 1, SKETCH_WORDS))
            pairs = unconnected_pairs(buckets.select(F.col("token").alias("key"), "same", "root", "n"), first, percent).distinct()
        else:
            ends = members.groupBy("group").agg(F.first("size").alias("size"), F.min("root").alias("least"), F.max("root").alias("greatest"))
            here = lists.join(still.select("token", "n"), "token").join(ends, "group")
            one = members.groupBy("group").agg(F.min("same").alias("same"), F.min_by("root", "same").alias("root"))
            long = here.where(F.col("n") > PIVOTS + 1)
            pairs = _expanded(_met(long, _pivots(long, turn), percent, "true"), members, one)
            if before is None:
                # Short lists are compared completely at once and then left out.
                short = here.where(F.col("n") <= PIVOTS + 1)
                pairs = pairs.union(_expanded(_met(short, short, percent, "x.group <= y.group"), members, members)).distinct()
                lists = stored(long.select("group", "at", "token"), "prefix-lists")
        before = apart
        found = stored(similar_pairs(_possible(pairs, classes, percent), classes, given, shingle_words, percent), "near-links")
        links = found if links is None else links.union(found)
        roots = stored(connected_components(links, "same", "pivot").withColumnRenamed("node", "same"), "near-roots")
        if complete:
            break
        joined = members.drop("root").join(roots, "same", "left")
        members = stored(joined.withColumn("root", F.coalesce("root", "same")), "near-members")

    named = filled.groupBy("same").agg(F.min("doc_id").alias("least")).withColumn("root", F.col("same"))
    if roots is not None:
        named = named.drop("root").join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    placed = filled.join(named.join(names, "root").select("same", "component_id"), "same").select("doc_id", "n_shingles", "component_id")
    return placed.union(rows.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
