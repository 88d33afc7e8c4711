"""Estimate shop price levels and the price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import not_null
from tallyhouse.operators.joins import fits_broadcast, join_null_safe
from tallyhouse.plans.inventory.series import (
    closed_periods,
    deliveries_to_flows,
    filter_valid_counts,
)
from tallyhouse.schemas import DELIVERIES, STOCK_COUNTS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_table, read_tables

MIN_PERIODS = 10
MIN_DISTINCT_PRICES = 3


def fit_price_levels(counts: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Decompose log prices into shop and product fixed effects to control for each shop's assortment.

    Each iteration sets the product effects to the mean residual after subtracting the shop effects,
    then does the reverse. Prices are pre-aggregated to one row per shop and product name.
    """
    price_stats = stage(
        counts.filter("price_sale_out > 0")
        .filter(not_null("shop_id", "product_name"))
        .groupBy("shop_id", "product_name")
        .agg(
            F.count("*").alias("prices"),
            F.sum(F.ln("price_sale_out")).alias("log_total"),
        )
    )
    mean_residual = F.expr("sum(log_total - prices * effect) / sum(prices) AS effect")

    def init_effects(key: str) -> DataFrame:
        return price_stats.groupBy(key).agg(
            F.sum("prices").alias("price_rows"), F.lit(0).alias("effect")
        )

    # The shops and products are the same in every iteration, so check the broadcast size only once.
    can_broadcast = {
        key: fits_broadcast(init_effects(key)) for key in ("shop_id", "product_name")
    }

    def update_effects(key: str, other_key: str, other_effects: DataFrame) -> DataFrame:
        effects = other_effects.select(other_key, "effect")
        effects = F.broadcast(effects) if can_broadcast[other_key] else effects
        joined = join_null_safe(price_stats, effects, [other_key])
        return joined.groupBy(key).agg(
            F.sum("prices").alias("price_rows"), mean_residual
        )

    shop_effects = init_effects("shop_id")
    for _ in range(num_iterations):
        shop_effects = stage(
            update_effects(
                "shop_id",
                "product_name",
                update_effects("product_name", "shop_id", shop_effects),
            )
        )
    return shop_effects.selectExpr(
        "shop_id", "price_rows", "exp(effect) AS price_level"
    )


def fit_price_elasticities(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Regress log daily sales on log price for each product name, pooling periods across all shops."""
    periods = closed_periods(
        filter_valid_counts(counts, "stock_count"), deliveries_to_flows(deliveries)
    )
    return (
        periods.selectExpr(
            "product_name",
            "units_gone",
            "datediff(revizion_date, opening.revizion_date) AS days",
            "opening.price_sale_out AS price",
        )
        .filter("units_gone > 0 AND days > 0 AND price > 0")
        .groupBy("product_name")
        .agg(
            F.count("*").alias("periods"),
            F.count_distinct("price").alias("prices"),
            F.expr("regr_slope(ln(units_gone / days), ln(price)) AS elasticity"),
            F.expr("regr_intercept(ln(units_gone / days), ln(price)) AS intercept"),
        )
        .filter(f"periods >= {MIN_PERIODS} AND prices >= {MIN_DISTINCT_PRICES}")
        .drop("prices")
    )


def shop_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's relative price level, controlling for differences in assortment."""
    return fit_price_levels(read_table(spark, data_dir, STOCK_COUNTS))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from its daily sales between stock counts."""
    return fit_price_elasticities(
        *read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    )
