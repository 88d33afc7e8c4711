"""Product reports. Stock counts that share a product name are treated as the same product."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import to_cents
from tallyhouse.functions.nulls import not_null
from tallyhouse.operators.joins import join_aggregate, join_dimension
from tallyhouse.operators.ordered import (
    Ordering,
    group_sum,
    row_number,
    running_sum,
    scan,
)
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.skew import choose_partition_count
from tallyhouse.schemas import STOCK_COUNTS, VISITS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_tables

# A product is class A or B if higher-ranked products account for less than this percentage of turnover.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# Bounds skew: even if all visits share one product name and amount, each salt value covers at most
# this many partitions' worth of rows.
PARTITIONS_PER_SALT = 16


def get_product_names(stock_counts: DataFrame) -> DataFrame:
    """Return the ``product_id`` to ``product_name`` lookup across all shops, excluding null names."""
    return stock_counts.filter(not_null("product_name")).selectExpr(
        "id AS product_id", "product_name"
    )


def with_product_name(
    df: DataFrame, stock_counts: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add ``product_name`` to visits or deliveries, dropping rows without a named product."""
    return join_dimension(
        df, get_product_names(stock_counts), ["product_id"], partitions=num_partitions
    )


def count_monthly_product_visits(
    visits: DataFrame, stock_counts: DataFrame, *keys: str
) -> DataFrame:
    """Compute ``visit_count`` per ``keys``, month and product name, pre-aggregating before the join."""
    visits_by_product_id = (
        visits.filter(not_null("visit_date", *keys))
        .groupBy(*keys, month_start("visit_date").alias("visit_month"), "product_id")
        .count()
    )
    return (
        visits_by_product_id.join(get_product_names(stock_counts), "product_id")
        .groupBy(*keys, "visit_month", "product_name")
        .agg(F.sum("count").alias("visit_count"))
    )


def rank_top_products(
    visits: DataFrame, stock_counts: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` products by visit count per shop and month, with their share of visits."""
    keys = ["shop_id", "visit_month"]
    product_visits = count_monthly_product_visits(visits, stock_counts, "shop_id")
    totals = product_visits.groupBy(*keys).agg(F.sum("visit_count").alias("total"))
    top_products = top_per_group(
        product_visits,
        keys,
        [F.desc("visit_count"), "product_name"],
        k,
        rank_as="place",
    )
    return top_products.join(totals, keys).selectExpr(
        *keys,
        "place",
        "product_name",
        "visit_count",
        "visit_count / total AS visit_share",
    )


def assign_abc_classes(visits: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Rank products by descending turnover and classify each by the share of higher-ranked products."""
    turnover_by_product_id = (
        visits.filter("line_size > 0")
        .groupBy("product_id")
        .agg(F.sum(to_cents(F.col("line_size"))).alias("cents"))
    )
    grouped_by_name = turnover_by_product_id.join(
        get_product_names(stock_counts), "product_id"
    ).groupBy("product_name")
    ranked = scan(
        stage(grouped_by_name.agg(F.sum("cents").alias("total_cents"))),
        [],
        [F.negative("total_cents"), "product_name"],
        place=row_number(),
        running_cents=running_sum("total_cents"),
        all_cents=group_sum("total_cents"),
    )
    # Use decimals to keep the comparison exact; BIGINT multiplication could overflow.
    abc_class_sql = f"""CASE
        WHEN (running_cents - total_cents) * 100BD < all_cents * {CLASS_A_PERCENT}BD THEN 'A'
        WHEN (running_cents - total_cents) * 100BD < all_cents * {CLASS_B_PERCENT}BD THEN 'B'
        ELSE 'C' END"""
    return ranked.withColumn("abc_class", F.expr(abc_class_sql)).drop("all_cents")


def find_amount_outliers(
    visits: DataFrame,
    stock_counts: DataFrame,
    iqr_multiplier: int = 3,
    min_visits: int = 20,
) -> DataFrame:
    """Return visits whose amount is more than ``iqr_multiplier`` IQRs outside their product's quartiles.

    The quartiles are exact and are computed from a per-product histogram of amounts, which avoids
    sorting the visits. The partition count scales with the input to keep task size bounded.
    """
    num_partitions = choose_partition_count(visits.sparkSession, visits.count())
    cents = to_cents(F.col("line_size")).alias("cents")
    amounts = visits.filter(not_null("line_size")).select("id", "product_id", cents)
    histogram = stage(
        _build_salted_histogram(
            with_product_name(amounts, stock_counts, num_partitions), num_partitions
        )
    )
    cumulative_histogram = Ordering.of(histogram, ["product_name"], ["cents"]).scan(
        histogram.repartition(num_partitions, "product_name"),
        so_far=running_sum("count"),
        visits=group_sum("count"),
    )
    quartiles = (
        cumulative_histogram.filter(F.col("visits") >= min_visits)
        .groupBy("product_name")
        .agg(
            F.expr("min(cents) FILTER (WHERE 4 * so_far >= visits) AS lower_quartile"),
            F.expr(
                "min(cents) FILTER (WHERE 4 * so_far >= 3 * visits) AS upper_quartile"
            ),
        )
    )
    tolerance_sql = f"{iqr_multiplier} * (upper_quartile - lower_quartile)"
    side_sql = f"""CASE WHEN cents < lower_quartile - {tolerance_sql} THEN 'low'
                    WHEN cents > upper_quartile + {tolerance_sql} THEN 'high' END"""
    # Join the quartiles to the product ids first, so that the visits need only one join.
    quartiles_by_product_id = join_aggregate(
        get_product_names(stock_counts), quartiles, ["product_name"]
    )
    return (
        join_aggregate(
            amounts, quartiles_by_product_id, ["product_id"], partitions=num_partitions
        )
        .withColumn("side", F.expr(side_sql))
        .filter("side IS NOT NULL")
        .select(
            "id", "product_name", "cents", "lower_quartile", "upper_quartile", "side"
        )
    )


def _build_salted_histogram(amounts: DataFrame, num_partitions: int) -> DataFrame:
    """Count visits per product name and amount, returning one partial ``count`` per salt value."""
    salt = F.pmod(F.xxhash64("id"), math.ceil(num_partitions / PARTITIONS_PER_SALT))
    keys = ["product_name", "cents", "lane"]
    return (
        amounts.withColumn("lane", salt)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .count()
        .drop("lane")
    )


def top_products_per_shop_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by visit count for each shop and month."""
    return rank_top_products(*read_tables(spark, data_dir, VISITS, STOCK_COUNTS))


def abc_product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the chain's products as A, B or C by cumulative share of turnover."""
    return assign_abc_classes(*read_tables(spark, data_dir, VISITS, STOCK_COUNTS))


def unusual_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits whose amount is an outlier for their product, as candidates for deletion."""
    return find_amount_outliers(*read_tables(spark, data_dir, VISITS, STOCK_COUNTS))
