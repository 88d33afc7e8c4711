"""Purchase order planning: reorder quantities and vendor selection per product and shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.plans.inventory.series import (
    SERIES_KEY,
    SERIES_ORDER,
    join_to_series,
    filter_valid_counts,
)
from tallyhouse.schemas import DELIVERIES, STOCK_COUNTS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_tables

COVER_DAYS = 28


def plan_purchase_orders(
    counts: DataFrame, deliveries: DataFrame, cover_days: int = COVER_DAYS
) -> DataFrame:
    """Return the ``order_units`` needed for ``cover_days`` and the cheapest offer per understocked series.

    The daily sales rate is the average stock outflow between a series' first and last count. Stock is
    projected to the chain's latest count date as the series' last count, plus later deliveries, minus
    estimated sales since then. A vendor's offer is its latest positive price for the series, with
    same-day ties resolved to the lowest price.
    """
    counts = filter_valid_counts(counts, "stock_count")
    count_struct = F.struct(*SERIES_ORDER, "stock_count")
    series_bounds = (
        counts.groupBy(*SERIES_KEY)
        .agg(F.min(count_struct).alias("first"), F.max(count_struct).alias("last"))
        .withColumn("days", F.datediff("last.revizion_date", "first.revizion_date"))
        .filter("days > 0")
    )
    series_deliveries = stage(join_to_series(deliveries, counts))

    def sum_units_sql(condition: str) -> str:
        return f"coalesce(sum(units) FILTER (WHERE {condition}), 0)"

    # Scale quantities by the series' length in days so they stay integral and rounding is exact.
    daily_deliveries = series_deliveries.groupBy(*SERIES_KEY, "delivery_day").agg(
        F.expr("sum(CAST(deliv_count AS decimal(19))) AS units")
    )
    delivered_sql = sum_units_sql(
        "delivery_day > first.revizion_date AND delivery_day <= last.revizion_date"
    )
    as_of_date = counts.agg(F.max("revizion_date")).scalar()
    order_quantities = (
        join_null_safe(series_bounds, daily_deliveries, SERIES_KEY, "left")
        .groupBy(*series_bounds.columns)
        .agg(
            F.expr(f"first.stock_count + {delivered_sql} - last.stock_count AS sold"),
            F.expr(
                f"last.stock_count + {sum_units_sql('delivery_day > last.revizion_date')} AS held"
            ),
        )
        .withColumn("idle_days", F.datediff(as_of_date, "last.revizion_date"))
        .withColumn(
            "lack",
            F.expr(
                f"{cover_days} * sold - greatest(held * days - sold * idle_days, 0)"
            ),
        )
        .filter("sold > 0 AND lack > 0")
        .selectExpr(*SERIES_KEY, "(lack + days - 1) DIV days AS order_units")
    )
    best_offers = (
        series_deliveries.filter("price_sale_in > 0")
        .groupBy(*SERIES_KEY, "vendor_id")
        .agg(
            F.expr(
                "-max(struct(delivery_day, -price_sale_in AS negated)).negated AS unit_price"
            )
        )
        .groupBy(*SERIES_KEY)
        .agg(F.min(F.struct("unit_price", "vendor_id")).alias("best"))
    )
    return order_quantities.join(best_offers, SERIES_KEY, "left").select(
        *SERIES_KEY, "order_units", "best.vendor_id", "best.unit_price"
    )


def replenishment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's orders for the next four weeks and the vendor with the lowest latest price."""
    return plan_purchase_orders(*read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES))
