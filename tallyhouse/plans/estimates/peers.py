"""Find shops with similar product assortments, as peers for stock and price comparisons."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.nulls import not_null
from tallyhouse.operators.similar_sets import find_similar_sets
from tallyhouse.schemas import STOCK_COUNTS
from tallyhouse.sources.tables import read_table

MIN_SHARED_RATIO = Fraction(1, 4)
MIN_PRODUCT_NAMES = 3


def find_similar_shops(
    counts: DataFrame, min_similarity: Fraction = MIN_SHARED_RATIO
) -> DataFrame:
    """Return shop pairs whose product names have a Jaccard similarity of at least ``min_similarity``."""
    shop_products = counts.filter(not_null("shop_id", "product_name")).select(
        "shop_id", "product_name"
    )
    pairs = find_similar_sets(shop_products, min_similarity, MIN_PRODUCT_NAMES)
    return pairs.toDF("shop_a", "shop_b", "shared_names", "shared_ratio")


def approx_similar_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop pairs that share at least 25% of their product names, with no false negatives."""
    return find_similar_shops(read_table(spark, data_dir, STOCK_COUNTS))
