"""Reports on vendors and the prices they charge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.plans.reports.products import with_product_name
from tallyhouse.schemas import DELIVERIES, STOCK_COUNTS, VENDORS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_tables


def score_vendors(
    deliveries: DataFrame, stock_counts: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Compute shop coverage, product coverage and spend per vendor and quarter.

    ``price_index`` is the ratio of actual spend to the cost at each product's lowest price that quarter.
    """
    product_quarter_keys = ["product_name", "quarter_start"]
    delivery_totals = stage(
        with_product_name(
            deliveries.filter("price_sale_in > 0 AND deliv_count > 0"), stock_counts
        )
        .withColumn("quarter_start", F.trunc("delivery_day", "quarter"))
        .groupBy("vendor_id", "shop_id", *product_quarter_keys)
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("deliv_count").alias("units"),
            F.expr("sum(price_sale_in * deliv_count) AS spend"),
            F.min("price_sale_in").alias("lowest_price"),
        )
    )
    best_prices = delivery_totals.groupBy(*product_quarter_keys).agg(
        F.min("lowest_price").alias("best_price")
    )
    measures = {
        "deliveries": F.sum("deliveries"),
        "shops_served": F.count_distinct("shop_id"),
        "names_supplied": F.count_distinct("product_name"),
        "units": F.sum("units"),
        "spend": F.sum("spend"),
        # Clamp to 1, since floating-point error could put the cheapest vendor slightly below it.
        "price_index": F.expr("greatest(sum(spend) / sum(best_price * units), 1)"),
    }
    return (
        join_aggregate(delivery_totals, best_prices, product_quarter_keys)
        .groupBy("vendor_id", "quarter_start")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(vendors.withColumnRenamed("id", "vendor_id"), "vendor_id", "left")
        .select("vendor_id", "quarter_start", "vendor_name", "country", *measures)
    )


def detect_price_changes(deliveries: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Return days when the max price per vendor, shop and product differs from the previous delivery day."""
    keys = ["vendor_id", "shop_id", "product_name"]
    daily_window = Window.partitionBy(*keys).orderBy("delivery_day")
    return (
        with_product_name(deliveries.filter("price_sale_in > 0"), stock_counts)
        .groupBy(*keys, "delivery_day")
        .agg(F.max("price_sale_in").alias("new_price"))
        .select(
            *keys,
            "delivery_day",
            F.lag("delivery_day").over(daily_window).alias("previous_day"),
            F.lag("new_price").over(daily_window).alias("old_price"),
            "new_price",
        )
        .filter("new_price != old_price")
        .withColumn("price_ratio", F.expr("new_price / old_price"))
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's quarterly coverage, spend and price index relative to the cheapest source."""
    return score_vendors(
        *read_tables(spark, data_dir, DELIVERIES, STOCK_COUNTS, VENDORS)
    )


def purchase_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase price change per vendor, shop and product."""
    return detect_price_changes(*read_tables(spark, data_dir, DELIVERIES, STOCK_COUNTS))
