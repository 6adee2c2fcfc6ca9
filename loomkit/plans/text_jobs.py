"""Jobs over the ``text_files`` table: lines, words, keywords and estimates.

Each job takes a session and the folder holding the tables, reads only the
columns it needs and returns a DataFrame. Lines come from each file's
``content`` by ``lines_of``: split at LF, a CR before the LF dropped, a
final LF starting no line, and empty content giving none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import search, sketches, text
from loomkit.operators.sampling import sample_rows
from loomkit.session import work_dir
from loomkit.sources import files
from loomkit.sources.tables import read_table

# The keyword the line filters look for (case-sensitive), and how many words
# the top-words report lists.
KEYWORD = "Spark"
TOP_K = 10


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file: ``path``, 1-based ``line_no``, ``line``."""
    return text.lines_of(read_table(spark, folder, "text_files", "path", "content"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every single-space token over all lines of all files."""
    return text.word_count(file_lines(spark, folder))


def line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct line over all files."""
    return text.line_frequency(file_lines(spark, folder))


def grep_lines(spark: SparkSession, folder: str, keyword: str = KEYWORD) -> DataFrame:
    """Every line containing ``keyword``, with its file and 1-based line number."""
    return text.grep(file_lines(spark, folder), keyword).select("path", "line_no", "line")


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Total number of lines of all files."""
    return text.count_lines(read_table(spark, folder, "text_files", "content"))


def header_skip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line but the first of each file; position alone decides."""
    return file_lines(spark, folder).where(F.col("line_no") >= 2)


def keyword_token_counts(spark: SparkSession, folder: str, keyword: str = KEYWORD) -> DataFrame:
    """Tokens containing 'a' and tokens containing 'b' in lines with ``keyword``."""
    return text.keyword_token_counts(file_lines(spark, folder), keyword, ("a", "b"))


def top_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent single-space tokens."""
    return text.top_words(word_count(spark, folder), k)


def approx_distinct_words(spark: SparkSession, folder: str, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct single-space tokens (sketch, ~0.4% error)."""
    words = text.tokens_of(file_lines(spark, folder), "line")
    return sketches.approx_distinct(words, "word", lg_k=lg_k, out="est_words")


def sampled_word_count(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Word counts estimated from a random ``fraction`` of the lines, scaled up."""
    sample = sample_rows(file_lines(spark, folder).select("line"), fraction, seed)
    return text.word_count(sample).select("word", F.round(F.col("cnt") / F.lit(fraction)).cast("bigint").alias("est_cnt"))


def whitespace_word_count_tsv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count whitespace tokens of whole files and write sorted ``word<TAB>cnt`` lines.

    Returns the counts read back from the written folder.
    """
    out = out or work_dir(spark, "word-count-tsv")
    counts = text.whitespace_word_count(read_table(spark, folder, "text_files", "content"))
    files.write_sorted_tsv(counts, "word", "cnt", out)
    return files.read_tsv_counts(spark, out)


def folder_word_count(spark: SparkSession, text_folder: str, out: str | None = None) -> DataFrame:
    """Word counts over every file of a folder read as lines, stored as a table.

    The counts are written as Parquet under ``out`` and returned from there.
    """
    out = out or work_dir(spark, "word-count")
    lines = files.read_text_lines(spark, text_folder)
    files.write_parquet(text.word_count(lines), out)
    return spark.read.parquet(out)


def folder_header_skip_lines(spark: SparkSession, text_folder: str) -> DataFrame:
    """Lines of every file in a folder except each file's first line."""
    return files.drop_first_lines(files.read_text_lines(spark, text_folder, numbered=True))


def text_search_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For each word the files that hold it, how often and in which line first; stored under ``out``.

    ``operators.search.look_up`` finds single words in the stored index.
    """
    out = out or work_dir(spark, "search-index")
    search.write_index(search.word_postings(read_table(spark, folder, "text_files", "path", "content")), out)
    return search.read_index(spark, out)
