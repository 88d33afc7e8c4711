"""Approximate aggregates with bounded error, computed from compact, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.nulls import not_null
from tallyhouse.plans.reports.products import count_monthly_product_visits
from tallyhouse.schemas import STOCK_COUNTS, VISITS, Table
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Transaction, create_scratch_warehouse

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
HLL_PRECISION_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

PRODUCT_SKETCHES = Table(
    "marts",
    "product_sketches",
    {
        "shop_id": "bigint",
        "visit_month": "date",
        "visit_count": "bigint",
        "sketch": "binary",
    },
    key=["shop_id", "visit_month"],
)


def build_product_sketches(visits: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of visited product IDs per shop and month."""
    return (
        visits.filter(not_null("shop_id", "visit_date", "product_id"))
        .groupBy("shop_id", month_start("visit_date").alias("visit_month"))
        .agg(
            F.count("*").alias("visit_count"),
            F.hll_sketch_agg("product_id", HLL_PRECISION_BITS).alias("sketch"),
        )
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct products at the shop-month, shop, month and chain grains."""
    grain_sql = """CASE grouping_id() WHEN 0 THEN 'shop_month' WHEN 1 THEN 'shop' WHEN 2 THEN 'month'
               ELSE 'chain' END AS grain"""
    return (
        sketches.cube("shop_id", "visit_month")
        .agg(
            F.expr(grain_sql),
            F.sum("visit_count").alias("visit_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("products"),
        )
        .select("grain", "shop_id", "visit_month", "visit_count", "products")
    )


def estimate_amount_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of ``line_size`` per shop and for the chain.

    Each estimate is an observed value, not an interpolated one.
    """
    estimates = F.percentile_approx(
        "line_size", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        visits.filter(not_null("line_size"))
        .rollup("shop_id")
        .agg(
            F.expr("IF(grouping_id() = 0, 'shop', 'chain') AS grain"),
            F.count("*").alias("value_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
        .select("grain", "shop_id", "value_count", *QUANTILES)
    )


def find_frequent_products(
    visits: DataFrame, counts: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Return the product names that account for at least ``min_percent`` of a month's visits.

    The result is exact. Product names require a join, and pre-aggregating visits per product
    shuffles less data than joining the raw visits and feeding them to a sketch.
    """
    product_visits = count_monthly_product_visits(visits, counts)
    monthly_totals = product_visits.groupBy("visit_month").agg(
        F.sum("visit_count").alias("month_visits")
    )
    # The totals have one row per month, so they are small enough to broadcast.
    return (
        product_visits.join(F.broadcast(monthly_totals), "visit_month")
        .filter(f"visit_count * 100 >= month_visits * {min_percent}")
        .selectExpr(
            "visit_month",
            "product_name",
            "month_visits",
            "visit_count AS visit_estimate",
        )
    )


def refresh_product_sketches(tx: Transaction) -> None:
    tx.replace(PRODUCT_SKETCHES, build_product_sketches(tx.read(VISITS)))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per shop and month, and estimate distinct products at four grains from them."""
    warehouse = create_scratch_warehouse(spark, data_dir, VISITS)
    with warehouse.transaction() as tx:
        refresh_product_sketches(tx)
    return estimate_distinct_products(warehouse.read(PRODUCT_SKETCHES))


def approx_line_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the visit amount per shop and for the chain."""
    return estimate_amount_quantiles(read_table(spark, data_dir, VISITS))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product names that account for at least 1% of a month's visits."""
    return find_frequent_products(*read_tables(spark, data_dir, VISITS, STOCK_COUNTS))
