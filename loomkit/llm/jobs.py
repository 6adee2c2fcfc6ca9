"""The operators of this subpackage applied to the named tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.language_model import score_documents
from loomkit.llm.licences import find_licences
from loomkit.llm.near_duplicates import find_near_duplicates
from loomkit.llm.packing import pack_documents
from loomkit.llm.quality import judge_quality
from loomkit.llm.repeated_passages import remove_repeated_passages
from loomkit.llm.sampled_pieces import decode_pieces, sample_pieces
from loomkit.llm.similarity_join import join_similar
from loomkit.llm.token_alignment import align_tokens
from loomkit.llm.url_filter import Rule, judge_urls
from loomkit.llm.vector_search import top_inner_products
from loomkit.sources.tables import read_table

PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
"""Which sites and sections the crawl may use."""


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each hundredth vector, the ten others with the largest inner product."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by site rules and the terms in its address."""
    return judge_urls(read_table(spark, folder, "pages", "page_id", "url"), PAGE_RULES)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose whole text is a known licence or licence notice."""
    return find_licences(read_table(spark, folder, "documents", "doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents", "doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to train on."""
    return judge_quality(read_table(spark, folder, "documents", "doc_id", "text", "lang", "source"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by runs of four words."""
    return find_near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"), shingle_words=4)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by a similarity of 0.85 or more, by runs of four words."""
    return join_similar(read_table(spark, folder, "documents", "doc_id", "text"), shingle_words=4, percent=85)


def token_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary overlap in each document.

    Their files lie in the folder ``tokenizers``, by default that in ``TOKENIZER_DIR``.
    """
    base = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    return align_tokens(documents, os.path.join(base, "byte_bpe_50k.json"), os.path.join(base, "piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return remove_repeated_passages(read_table(spark, folder, "documents", "doc_id", "text"), with_text=True)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a model of all the others."""
    return score_documents(read_table(spark, folder, "documents", "doc_id", "text"))


def sampled_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every document, and whether they decode to its exact text."""
    found = decode_pieces(sample_pieces(read_table(spark, folder, "documents", "doc_id", "text")))
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), lossless.alias("lossless"))
