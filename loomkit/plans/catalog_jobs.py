"""Joins and cogroup of ``catalog_tags`` and ``price_quotes`` on product name.

Names match by exact equality; a NULL name matches nothing in a join, while
the cogroup gathers all NULL names into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import keyed
from loomkit.sources.tables import read_table

JOIN_COLUMNS = ("tag_id", "quote_id", "name", "category", "price")


def _join(spark: SparkSession, folder: str, how: str) -> DataFrame:
    tags = read_table(spark, folder, "catalog_tags", "tag_id", "name", "category")
    quotes = read_table(spark, folder, "price_quotes", "quote_id", "name", "price")
    return keyed.equi_join(tags, quotes, "name", how).select(*JOIN_COLUMNS)


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Every (tag, quote) pair with the same name."""
    return _join(spark, folder, "inner")


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Matching pairs plus tags without a quote."""
    return _join(spark, folder, "left")


def join_right(spark: SparkSession, folder: str) -> DataFrame:
    """Matching pairs plus quotes without a tag."""
    return _join(spark, folder, "right")


def join_full(spark: SparkSession, folder: str) -> DataFrame:
    """Matching pairs plus unmatched rows of both sides."""
    return _join(spark, folder, "full")


def catalog_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per name: sorted categories and sorted prices, empty when a side lacks the name."""
    tags = read_table(spark, folder, "catalog_tags", "name", "category")
    quotes = read_table(spark, folder, "price_quotes", "name", "price")
    return keyed.cogroup(tags, quotes, "name", "category", "price", "categories", "prices")


def current_prices(quotes: DataFrame) -> DataFrame:
    """Per product name the price of its latest quote that has one; of several latest, the greatest ``quote_id`` decides."""
    latest = F.max_by("price", F.struct("quoted_at", "quote_id")).alias("price")
    return quotes.where("price IS NOT NULL AND name IS NOT NULL").groupBy("name").agg(latest)


def category_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: its products, how many have a price, and the lowest, highest and mean current price.

    A product is a name, and counts once in each category it appears in. NULL is a
    category of its own. Prices are NULL where no product has one.
    """
    products = read_table(spark, folder, "catalog_tags", "name", "category").where("name IS NOT NULL").distinct()
    prices = current_prices(read_table(spark, folder, "price_quotes", "quote_id", "name", "price", "quoted_at"))
    return products.join(prices, "name", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )
