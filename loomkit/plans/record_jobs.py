"""Key/value records: CSV extracts, ordered concatenation and text exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import keyed
from loomkit.session import work_dir
from loomkit.sources import files
from loomkit.sources.tables import read_table


def csv_values_by_key(
    spark: SparkSession, csv_folder: str, order: str = "rec_id", null_value: str | None = None
) -> DataFrame:
    """Read ``key,value`` CSV files (header line, all strings) and join each key's values.

    Values are joined with ',' in ascending ``order`` (a numeric column of
    the files). NULL values (fields equal to ``null_value``) are written as ``null``.
    """
    records = files.read_csv_strings(spark, csv_folder, null_value=null_value)
    return keyed.concat_by_key(records.withColumn("_lk_order", F.col(order).cast("bigint")), "key", "value", "_lk_order")


def key_value_files_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Read unquoted ``key,value`` files with a header line and join each key's values with ','.

    A record ends its key at the first comma, so a value may hold commas and
    quotes. Values follow file path and then line. Each file's values of a key
    are sorted and joined on their own, so a frequent key is spread over many tasks.
    """
    lines = files.drop_first_lines(files.read_text_lines(spark, folder, numbered=True)).where("line <> ''")
    parts = F.split("line", ",", 2)
    records = lines.select("path", "line_no", parts[0].alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))

    def joined(order: str, value: str) -> Column:
        rows = F.array_sort(F.collect_list(F.struct(order, value)))
        return F.array_join(F.transform(rows, lambda r: r[value]), ",")

    by_file = records.groupBy("key", "path").agg(joined("line_no", "value").alias("part"))
    return by_file.groupBy("key").agg(joined("path", "part").alias("vals"))


def pairs_text_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every record as a ``(key,value)`` text line and read the lines back."""
    out = out or work_dir(spark, "pairs-text")
    records = read_table(spark, folder, "kv_records", "key", "value")
    files.write_lines(records.select(files.format_pair("key", "value").alias("line")), "line", out)
    return files.read_lines(spark, out)
