"""Recognise texts that are a known licence, whatever their layout.

Texts are brought to a canonical form: lower case, without copyright lines,
punctuation and layout, with one spelling for words that have several. The
digest of the whole canonical text is then looked up among those of known
licences with a hash join. Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm.licence_texts import LICENCES

SPELLINGS = (
    ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"),
    ("analyse", "analyze"),
    ("artefact", "artifact"),
    ("authorisation", "authorization"),
    ("authorised", "authorized"),
    ("calibre", "caliber"),
    ("cancelled", "canceled"),
    ("catalogue", "catalog"),
    ("categorise", "categorize"),
    ("centre", "center"),
    ("copyright holder", "copyright owner"),
    ("emphasised", "emphasized"),
    ("favour", "favor"),
    ("favourite", "favorite"),
    ("fulfil", "fulfill"),
    ("initialise", "initialize"),
    ("labelling", "labeling"),
    ("licence", "license"),
    ("licenced", "licensed"),
    ("modelled", "modeled"),
    ("non infringement", "noninfringement"),
    ("organisation", "organization"),
    ("organise", "organize"),
    ("per cent", "percent"),
    ("practise", "practice"),
    ("programme", "program"),
    ("recognise", "recognize"),
    ("sub license", "sublicense"),
    ("utilisation", "utilization"),
    ("whilst", "while"),
    ("wilful", "willful"),
)
"""(spelling, the one used in its place), on texts in lower case without punctuation."""

_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*"
    r"(?:copyright(?!\s+(?:and|holders?|laws?|notices?|or|owners?)\b)|\(c\)\s*\d|©|all rights reserved)[^\n]*$"
)
_GAP = "  "


def canonical_text(text: Column) -> Column:
    """Lower case words without copyright lines and punctuation; null counts as empty.

    Two spaces stand between words, so each word has a space of its own on
    either side and a plain replacement finds whole words only.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, _COPYRIGHT_LINE, " ")
    text = F.concat(F.lit(_GAP), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", _GAP)), F.lit(_GAP))
    for spelling, instead in SPELLINGS:
        text = F.replace(text, F.lit(f" {spelling.replace(' ', _GAP)} "), F.lit(f" {instead} "))
    return text


def find_licences(
    documents: DataFrame,
    licences: Iterable[tuple[str, str]] = LICENCES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row's id, the digest of its whole canonical text, and the licence it equals (else null).

    An empty or null text has the digest of the empty string and no licence.
    Repeated rows stay and get the same result; an empty table gives an empty
    result; other columns are ignored. If two known texts have the same digest,
    the smaller name is given.
    """
    spark = documents.sparkSession
    known = (
        spark.createDataFrame(list(licences), "licence string, known string")
        .select("licence", F.sha2(canonical_text(F.col("known")), 256).alias("digest"))
        .groupBy("digest")
        .agg(F.min("licence").alias("licence"))
    )
    digests = documents.select(F.col(id_col), F.sha2(canonical_text(F.col(text_col)), 256).alias("digest"))
    # The licences are a list held by the caller, so their digests fit every task.
    return digests.join(F.broadcast(known), "digest", "left").select(id_col, "digest", "licence")
