"""Quality rules: simple limits, then documents whose statistics are unlike the rest of their kind.

Every document gets counts from its whole text. Fixed limits drop texts that are
very short or mostly repeat themselves. The others become a vector of transformed
statistics, and each language and source gets a minimum-covariance-determinant
estimate of centre and spread: start from where half of the values lie closest
together, then again and again take the closest half of the group and estimate
anew. Outliers cannot pull such an estimate towards themselves while they are less
than half of the group. A document too far from its group (Mahalanobis
distance) is rejected.

All estimates are sums over the whole group that tasks add up first, so a source
that holds a third of all documents needs no more memory than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm.storage import row_keys, stored, without
from loomkit.llm.textarrays import Fingerprints, Texts, grams, mix, owners, slices, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CORE_SHARE = 0.5
CORE_SCALE = 1.79
"""Spread of six normal variables over the spread of the closest ``CORE_SHARE`` of their rows."""
STEPS = 6
MIN_GROUP = 60
"""Smaller groups are judged together with the other small ones of their language."""
SPREAD_FLOOR = 0.05
"""Least standard deviation, as most statistics are constant in clean text."""
MAX_DISTANCE = 8.0
SALTS = 64
_STEPS_IN_HALF = 10

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
_CLASSES = np.zeros((3, 256), dtype=bool)
_CLASSES[0, list(b"#*$%&|<>")] = True
_CLASSES[1, ord("A") : ord("Z") + 1] = True
_CLASSES[2, list(b"!?;:=_~^+@/\\()[]{}")] = True


def _per_text(at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted byte places ``at`` lie in each text."""
    return np.diff(np.searchsorted(at, offsets))


def _again(keys: np.ndarray) -> np.ndarray:
    """True for each key that equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def text_counts(texts: Texts) -> np.ndarray:
    """One row of ``_COUNTS`` for each text."""
    data, offsets = texts.data, texts.offsets
    found, prints = words(texts), Fingerprints(data)
    owner = owners(found.bounds)

    # Code points are the bytes that do not continue a character.
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    in_words = np.bincount(owner, weights=characters[found.ends] - characters[found.starts], minlength=texts.rows)

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends -= data[ends - 1] == 0x0A
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_owner = np.searchsorted(offsets, starts, side="right") - 1
    dup_lines = _again(mix(prints.of(starts, ends) + line_owner.astype(np.uint64)))

    windows, first = grams(prints.of(found.starts, found.ends), owner, 3)
    windows = mix(windows + owner[first].astype(np.uint64))
    later = _again(windows)
    again = later | _again(windows[::-1])[::-1]
    repeated = np.zeros(len(owner) + 3, dtype=bool)
    for k in range(3):
        repeated[first[again] + k] = True

    count = lambda which, of: np.bincount(of[which], minlength=texts.rows)
    return np.stack(
        [
            np.diff(found.bounds),
            in_words.astype(np.int64),
            _per_text(np.flatnonzero(_CLASSES[0][data]), offsets),
            count(dup_lines, line_owner),
            count(repeated[: len(owner)], owner),
            np.bincount(line_owner, minlength=texts.rows),
            _per_text(np.flatnonzero(_CLASSES[1][data]), offsets),
            _per_text(np.flatnonzero(_CLASSES[2][data]), offsets),
        ],
        axis=1,
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [text_counts(texts) for texts in slices(batch.column(batch.num_columns - 1))]
        if counts:
            columns = [pa.array(x.astype(np.int64)) for x in np.concatenate(counts).T]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], *_COUNTS])


def _statistics() -> list[Column]:
    """The transformed vector: each about constant in clean text, and none depends on the length."""
    n_words, n_chars, n_lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n_words),
        F.sqrt(F.col("n_symbols") / n_words),
        F.sqrt(F.col("n_capitals") / n_chars),
        F.sqrt(F.col("n_marks") / n_words),
        F.pow(F.col("n_repeat_words") / n_words, F.lit(2.0)),
        F.pow(F.col("n_dup_lines") / n_lines, F.lit(2.0)),
    ]


_DIMS = 6
_PAIRS = [(i, j) for i in range(_DIMS) for j in range(i, _DIMS)]
_ESTIMATE = "kind string, centre array<double>, inverse array<double>"


def _inverses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums."""
    for batch in batches:
        if not len(batch):
            continue
        n = batch["n"].to_numpy()[:, None]
        mean = np.stack([batch[f"s{i}"].to_numpy() for i in range(_DIMS)], axis=1) / n
        spread = np.zeros((len(batch), _DIMS, _DIMS))
        for i, j in _PAIRS:
            spread[:, i, j] = spread[:, j, i] = batch[f"s{i}_{j}"].to_numpy() / n[:, 0] - mean[:, i] * mean[:, j]
        inverse = np.linalg.inv(spread * CORE_SCALE + np.eye(_DIMS) * SPREAD_FLOOR**2)
        yield pd.DataFrame({"kind": batch["kind"], "centre": list(mean), "inverse": list(inverse.reshape(len(batch), -1))})


def _distance() -> Column:
    """Squared Mahalanobis distance of x0, x1, ... from the group's centre."""
    away = [F.col(f"x{i}") - F.col("centre")[i] for i in range(_DIMS)]
    terms = [(1 if i == j else 2) * F.col("inverse")[i * _DIMS + j] * away[i] * away[j] for i, j in _PAIRS]
    return sum(terms[1:], terms[0])


def _measured(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """``rows`` with their distance; each estimate is repeated so that a large group is dealt to many tasks."""
    salted = estimate.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(salted, ["kind", "salt"]).withColumn("distance", _distance()).drop("centre", "inverse")


def _robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant centre and inverse covariance of every ``kind``."""
    shares = [k / (2 * _STEPS_IN_HALF) for k in range(2 * _STEPS_IN_HALF + 1)]
    quantiles = [F.percentile_approx(f"x{i}", shares, 1000).alias(f"q{i}") for i in range(_DIMS)]
    # The shortest range that holds half of the values: its width, then where it begins.
    halves = [F.array_min(F.array(*(F.struct(F.col(f"q{i}")[k + _STEPS_IN_HALF] - F.col(f"q{i}")[k], F.col(f"q{i}")[k]) for k in range(_STEPS_IN_HALF + 1)))) for i in range(_DIMS)]
    width, low = ([half[f"col{k}"] for half in halves] for k in (1, 2))
    # From that width to variance, as for a normal variable.
    variance = [F.pow(x / 1.349, F.lit(2.0)) + SPREAD_FLOOR**2 for x in width]
    start = rows.groupBy("kind").agg(*quantiles).select(
        "kind",
        F.array(*(a + x / 2 for a, x in zip(low, width, strict=True))).alias("centre"),
        F.array(*(1 / variance[i] if i == j else F.lit(0.0) for i in range(_DIMS) for j in range(_DIMS))).alias("inverse"),
    )
    estimate = stored(start, "quality-start")
    sums = [F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(_DIMS))]
    sums += [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in _PAIRS]
    for _ in range(STEPS):
        near = _measured(rows, estimate).groupBy("kind").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("near"))
        core = _measured(rows, estimate.join(near, "kind")).where(F.col("distance") <= F.col("near"))
        estimate = stored(core.groupBy("kind").agg(*sums).mapInPandas(_inverses, _ESTIMATE), "quality-step")
    return estimate


def judge_quality(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Counts and a verdict for every row: ``base_failed`` by the fixed limits, ``kept`` after both steps.

    ``distance`` is that from the group of the same language and source, null
    where the fixed limits decided. Also returns ``row_id`` and ``row_text``,
    which tell rows apart that share an id.

    A null or empty text has no words and fails. Null languages and sources are
    groups of their own. Repeated rows stay and are judged alike; an empty table
    gives an empty result; other columns are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    given = documents.select(
        F.col(id_col).alias("doc_id"), F.col(language_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source"),
        *row_keys(id_col, text_col), F.col(text_col).alias("text"),
    )
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    counted = given.mapInArrow(_count_batches, f"doc_id {kind}, lang string, source string, row_id string, row_text string, {counts}")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = stored(
        counted.withColumn("base_failed", failed)
        .withColumns({f"x{i}": x for i, x in enumerate(_statistics())})
        .withColumn("salt", (F.monotonically_increasing_id() % SALTS).cast("int")),
        "quality-counts",
    )

    # Groups too small for an estimate are pooled by language, and small pools once more.
    levels = [F.to_json(F.struct(F.lit(2).alias("level"), "lang", "source")), F.to_json(F.struct(F.lit(1).alias("level"), "lang")), F.lit("{}")]
    sizes = counted.where(~F.col("base_failed")).groupBy(levels[0].alias("own"), levels[1].alias("wider")).agg(F.count("*").alias("n"))
    pools = sizes.where(F.col("n") < MIN_GROUP).groupBy("wider").agg(F.sum("n").alias("pooled"))
    kinds = sizes.join(pools, "wider", "left").select(
        "own",
        F.when(F.col("n") >= MIN_GROUP, F.col("own")).when(F.col("pooled") >= MIN_GROUP, F.col("wider")).otherwise(levels[2]).alias("kind"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    rows = counted.where(~F.col("base_failed")).withColumn("own", levels[0]).join(kinds, ["own", "salt"]).drop("own")
    rows = stored(rows, "quality-rows")

    passed = _measured(rows, _robust_estimates(rows)).withColumn("kept", F.col("distance") <= MAX_DISTANCE**2)
    passed = passed.withColumn("distance", F.sqrt("distance"))
    short = counted.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    columns = ["doc_id", *_COUNTS[:5], "base_failed", "kept", "distance", "row_id", "row_text"]
    return passed.select(columns).unionByName(short.select(columns))


def keep_good(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """``documents`` without those that ``judge_quality`` rejects."""
    rejected = judge_quality(documents, id_col, text_col, **columns).where(~F.col("kept"))
    return without(documents, rejected, id_col, text_col)
