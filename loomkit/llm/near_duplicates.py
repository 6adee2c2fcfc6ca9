"""Near-duplicate documents: MinHash with tensored bands, verified on whole shingle sets.

Finding similar sets takes many hash tables, and ordinary bands need new minhashes
for each. Here a table's key pairs one band of a first collection with one band
of a second, so 6 + 9 bands from 24 minhashes give 54 tables.

Texts with the same set of shingles form a class, which enters the tables once.
In a bucket, every class is first compared with a few pivots: those that meet most
others in all tables. Copies that were changed independently lie around their common
origin, so pivots connect nearly all that belongs together. What they leave apart in
large buckets is then compared by sketches, which rule out a pair only if its sets
cannot be similar. Every link is confirmed on the complete sets, and the smallest id
of a connected component names the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.shingles import PIECE, set_names, shingle_sets, similar_pairs
from loomkit.llm.storage import row_keys, stored, without
from loomkit.llm.textarrays import owners, slices
from loomkit.operators.graph import connected_components

FIRST_BANDS, FIRST_ROWS = 6, 1
SECOND_BANDS, SECOND_ROWS = 9, 2
"""At similarity 0.8 a pair shares no table with a probability of 0.00016."""
PIVOTS = 8
SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64
BLOCK = 2048
"""A large bucket is compared in blocks of about this many classes, each a task's work of its own."""
EARLIER = 64
"""So many of a class's other buckets are looked at to tell whether two classes meet there already."""

_HASHES = FIRST_BANDS * FIRST_ROWS + SECOND_BANDS * SECOND_ROWS
_FACTORS = np.random.default_rng(7).integers(1, 2**63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketches(value: np.ndarray, bounds: np.ndarray, levels: int = 1) -> np.ndarray:
    """For each set a row of ``SKETCH_BITS`` bits, as 64-bit words, with one bit set by each value.

    With more ``levels``, as many bits follow for each: the second value with the same bit
    sets it on the second level, and so on.
    """
    place = owners(bounds) * SKETCH_BITS + (value % np.uint64(SKETCH_BITS)).astype(np.int64)
    if levels > 1:
        place.sort()
    level = np.arange(len(place)) - np.searchsorted(place, place) if levels > 1 else np.zeros(len(place), np.int64)
    owner, bit = np.divmod(place[level < levels], SKETCH_BITS)
    bits = np.zeros((len(bounds) - 1, levels * SKETCH_BITS), dtype=bool)
    bits[owner, level[level < levels] * SKETCH_BITS + bit] = True
    return np.packbits(bits, axis=1).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    """The rows of equally wide matrices as one column of arrays."""
    matrix = np.concatenate(rows)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.ravel()))


def _signatures(n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, hashes, drawn = [], [], [], []
            for texts in slices(batch.column(batch.num_columns - 1), PIECE):
                value, bounds = shingle_sets(texts, n)
                size, filled = np.diff(bounds), np.flatnonzero(np.diff(bounds))
                least = np.zeros((texts.rows, _HASHES), dtype=np.uint64)
                if len(filled):
                    for k, factor in enumerate(_FACTORS):
                        least[filled, k] = np.minimum.reduceat(value * factor, bounds[:-1][filled])
                sizes.append(size)
                classes.append(set_names(value, bounds))
                hashes.append(least.view(np.int64))
                drawn.append(sketches(value, bounds))
            if sizes:
                columns = [pa.array(np.concatenate(sizes).astype(np.int64)), pa.array(np.concatenate(classes)), _lists(hashes), _lists(drawn)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], "n_shingles", "same", "hashes", "sketch"])

    return sign


def _followed(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``df`` with each node in ``column`` replaced by its root; one without links is its own."""
    found = roots.select(F.col("node").alias(column), F.col("root").alias("_followed"))
    return df.join(found, column, "left").withColumn(column, F.coalesce("_followed", column)).drop("_followed")


def _sketch_words(classes: DataFrame) -> DataFrame:
    """Each class with its sketch as columns ``bits_0``, ``bits_1``..., and how many shingles have no bit of their own.

    Only the ``bits`` columns name ``sketch[i]``. If another column did too, the optimizer
    would note it with every mix of the two names, 2 to the power of their number.
    """
    unseen = F.col("size") - F.aggregate("sketch", F.lit(0), lambda total, word: total + F.bit_count(word))
    return classes.select("same", "size", unseen.alias("unseen"), *(F.col("sketch")[i].alias(f"bits_{i}") for i in range(SKETCH_WORDS)))


def unconnected_pairs(buckets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes (``same``, ``pivot``) in ``buckets`` that are not connected and may be similar.

    ``buckets`` has a row for each bucket ``key`` of ``n`` classes and each class
    ``same`` in it, with the ``root`` that it is connected with. Most classes of a
    bucket are connected already. Only the others are compared with the rest of the
    bucket, and two classes only in the first bucket that both are in. Each bit that
    one sketch alone has stands for a shingle that its set alone has, which bounds
    what both can share. A pair comes again only if over ``EARLIER`` buckets of a class
    lie between those that it shares.
    """
    per_root = buckets.groupBy("key", "root").agg(F.count("*").alias("members"))
    main = per_root.groupBy("key").agg(F.max_by("root", F.struct("members", "root")).alias("main"), F.count("*").alias("roots"))
    before = Window.partitionBy("same").orderBy("key").rowsBetween(-EARLIER, -1)
    large = buckets.join(main.where("roots > 1").drop("roots"), "key").withColumn("earlier", F.collect_list("key").over(before))
    large = stored(large.join(_sketch_words(classes), "same"), "near-large")

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = large.withColumn("block", F.pmod(F.hash("same"), blocks)).alias("x")
    apart = large.where("root != main").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).alias("y")
    x, y = (lambda name: F.col(f"x.{name}")), (lambda name: F.col(f"y.{name}"))
    shared = sum((F.bit_count(x(f"bits_{i}").bitwiseAND(y(f"bits_{i}"))) for i in range(SKETCH_WORDS)), F.least(x("unseen"), y("unseen")))
    once = (x("root") == x("main")) | (x("same") < y("same"))
    alike = 100 * F.least(x("size"), y("size")) >= percent * F.greatest(x("size"), y("size"))
    may_link = (100 + percent) * shared >= percent * (x("size") + y("size"))
    first = ~F.arrays_overlap(x("earlier"), y("earlier"))
    met = (x("key") == y("key")) & (x("block") == y("block")) & (x("root") != y("root")) & once & alike & may_link & first
    return members.join(apart, met).select(F.least(x("same"), y("same")).alias("same"), F.greatest(x("same"), y("same")).alias("pivot"))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    (A-Z in lower case) have a Jaccard similarity of ``percent`` or more.
    ``component_id`` is the smallest id among all that links reach, and the
    document with that id is ``kept``. Also returns ``row_id`` and ``row_text``,
    which tell rows apart that share an id.

    A text without words is linked with nothing and kept. Repeated rows are
    copies like any other and keep their shared id. Rows without an id follow
    their group; a group without any id has a null ``component_id`` and keeps the
    text of least MD5 digest. An empty table gives an empty result; other columns are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    given = documents.select(F.col(id_col).alias("doc_id"), *row_keys(id_col, text_col), F.col(text_col).alias("text"))
    signed = f"doc_id {kind}, row_id string, row_text string, n_shingles long, same long, hashes array<long>, sketch array<long>"
    rows = stored(given.mapInArrow(_signatures(shingle_words), signed), "signatures")

    filled = rows.where("n_shingles > 0")
    classes = filled.groupBy("same").agg(F.first("n_shingles").cast("int").alias("size"), F.first("hashes").alias("hashes"), F.first("sketch").alias("sketch"), F.min(F.struct("row_id", "row_text")).alias("row"))
    classes = stored(classes.select("same", "size", "hashes", "sketch", "row.*"), "near-classes")
    first = [F.col("hashes")[i] for i in range(FIRST_BANDS * FIRST_ROWS)]
    second = [F.col("hashes")[len(first) + i] for i in range(SECOND_BANDS * SECOND_ROWS)]
    tables = F.array(
        *(
            F.xxhash64(F.lit(i * SECOND_BANDS + j), *first[i * FIRST_ROWS : (i + 1) * FIRST_ROWS], *second[j * SECOND_ROWS : (j + 1) * SECOND_ROWS])
            for i in range(FIRST_BANDS)
            for j in range(SECOND_BANDS)
        )
    )
    keys = classes.select("same", "size", F.explode(tables).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(keys.join(shared, "key"), "near-buckets")
    weights = buckets.groupBy("same").agg(F.sum("n").alias("weight"))
    buckets = stored(buckets.join(weights, "same"), "near-buckets")
    # This compares a bucket of up to one class more than there are pivots completely.
    central = Window.partitionBy("key").orderBy(F.desc("weight"), "same")
    pivots = buckets.withColumn("rank", F.row_number().over(central)).where(F.col("rank") <= PIVOTS)
    pivots = pivots.select("key", F.col("same").alias("pivot"), F.col("size").alias("pivot_size"))
    # Sets of too different sizes cannot be similar, whatever they hold.
    alike = 100 * F.least("size", "pivot_size") >= percent * F.greatest("size", "pivot_size")
    pairs = buckets.join(pivots, "key").where((F.col("same") != F.col("pivot")) & alike)
    pairs = pairs.select(F.least("same", "pivot").alias("same"), F.greatest("same", "pivot").alias("pivot"))

    found = similar_pairs(pairs.distinct(), classes, given, shingle_words, percent)
    roots = stored(connected_components(found, "same", "pivot"), "near-roots")
    # Pivots have compared smaller buckets completely.
    large = buckets.where(F.col("n") > PIVOTS + 1).select("key", "same", "n", F.col("same").alias("root"))
    more = similar_pairs(unconnected_pairs(_followed(large, "root", roots), classes, percent).distinct(), classes, given, shingle_words, percent)
    joined = stored(connected_components(_followed(_followed(more, "same", roots), "pivot", roots), "same", "pivot"), "near-roots")

    # Where no document of a group has an id, the least text stands for it.
    unnamed = F.min(F.when(F.col("doc_id").isNull(), F.col("row_text")))
    ids = filled.groupBy("same").agg(F.min("doc_id").alias("least"), unnamed.alias("text"))
    rooted = _followed(_followed(ids.withColumn("root", F.col("same")), "root", roots), "root", joined)
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.min("text").alias("first_text"))
    groups = rooted.join(named, "root").select("same", "component_id", "first_text")
    alone = rows.where("n_shingles = 0").select("*", F.col("doc_id").alias("component_id"), F.col("row_text").alias("first_text"))
    found = filled.join(groups, "same").unionByName(alone)
    unnamed_first = F.col("component_id").isNull() & (F.col("row_text") == F.col("first_text"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("doc_id").isNull() & unnamed_first)
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "row_id", "row_text")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``documents`` with one document of each near-duplicate group; exactly repeated rows stay once."""
    found = stored(find_near_duplicates(documents, id_col=id_col, text_col=text_col, **options), "near-groups")
    repeated = found.where("kept").groupBy("row_id", "row_text").count().where("count > 1")
    rest = without(documents, found.where("not kept"), id_col, text_col)
    if repeated.isEmpty():
        return rest
    keys = row_keys(id_col, text_col)
    single = rest.withColumns({"_row_id": keys[0], "_row_text": keys[1]}).dropDuplicates(["_row_id", "_row_text"])
    return single.select(*(F.col(f"`{c}`") for c in documents.columns))
