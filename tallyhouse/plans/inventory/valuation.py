"""Inventory valuation at purchase cost, using the FIFO and moving average methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_exact_decimal
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.joins import join_aggregate, union_all
from tallyhouse.operators.ordered import previous_row, running_sum, scan
from tallyhouse.plans.inventory.series import (
    SERIES_KEY,
    deliveries_to_flows,
    join_to_series,
    filter_purchases,
    filter_valid_counts,
    with_flows,
)
from tallyhouse.schemas import DELIVERIES, STOCK_COUNTS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_tables


def compute_fifo_values(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Value each positive count at the cost of the series' most recent purchases as of that count.

    Units in a series are numbered in purchase order, with a cumulative cost. A count's stock is
    then a range of unit numbers and its value is the difference of two cumulative costs, so only
    the lot at the start of the range needs a lookup. The cumulative cost is a decimal to avoid
    precision loss in the subtraction.
    """
    lots = join_to_series(filter_purchases(deliveries), counts).withColumnRenamed(
        "delivery_day", "day"
    )
    positive_counts = filter_valid_counts(counts.filter("stock_count > 0")).selectExpr(
        *SERIES_KEY, "revizion_date AS day", "id", "stock_count"
    )
    # Lots have a null ID, so they sort before counts on the same day.
    ledger = stage(
        scan(
            stage(union_all([lots, positive_counts])),
            SERIES_KEY,
            ["day", "id", "vendor_id", "product_id"],
            units_so_far=running_sum(F.expr("coalesce(deliv_count, 0)")),
            cost_so_far=running_sum(
                to_exact_decimal(F.expr("deliv_count * price_sale_in"))
            ),
        ).drop("vendor_id", "product_id", "deliv_count")
    )
    unit_ranges = ledger.filter("id IS NOT NULL").selectExpr(
        *SERIES_KEY,
        "id",
        "stock_count",
        "cost_so_far",
        "least(stock_count, units_so_far) AS covered_units",
        "greatest(units_so_far - stock_count, 0) + 1 AS unit_no",
    )
    lot_ends = ledger.filter("id IS NULL").selectExpr(
        *SERIES_KEY,
        "units_so_far AS unit_no",
        "struct(units_so_far AS last_unit, cost_so_far, price_sale_in, day) AS lot",
    )
    value_sql = "double(cost_so_far - lot.cost_so_far) + (lot.last_unit - unit_no + 1) * lot.price_sale_in"
    return as_of_join(
        unit_ranges, lot_ends, "unit_no", SERIES_KEY, forward=True
    ).selectExpr(
        "id",
        "stock_count",
        "covered_units",
        f"IF(covered_units > 0, {value_sql}, 0) AS fifo_value",
        "IF(covered_units > 0, lot.day, NULL) AS oldest_lot_day",
    )


def compute_moving_average_costs(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the unit cost at each count as a weighted average of prior stock and new deliveries.

    The cost changes only at a count that follows a delivery, and a day has at most one such count.
    The array collected per series is therefore bounded by the date range, not the number of counts.
    """
    counts_with_flows = stage(
        with_flows(
            filter_valid_counts(counts, "stock_count"),
            deliveries_to_flows(filter_purchases(deliveries)),
            before=previous_row("stock_count"),
            intake_no=running_sum(F.expr("int(delivered > 0)")),
        ).selectExpr(
            *SERIES_KEY,
            "id",
            "intake_no",
            "IF(intake_no > 1, greatest(before.stock_count, 0), 0) AS carried",
            "delivered",
            "spent",
        )
    )
    intakes = F.sort_array(
        F.collect_list(F.struct("intake_no", "carried", "delivered", "spent"))
    )
    moving_avg_sql = """aggregate(intakes, array(0D), (costs, i) -> array_append(
                 costs, (i.carried * element_at(costs, -1) + i.spent) / (i.carried + i.delivered)))"""
    unit_costs = (
        counts_with_flows.filter("delivered > 0")
        .groupBy(*SERIES_KEY)
        .agg(intakes.alias("intakes"))
        .selectExpr(
            *SERIES_KEY, f"posexplode({moving_avg_sql}) AS (intake_no, unit_cost)"
        )
        .filter("intake_no > 0")
    )
    counts_with_costs = join_aggregate(
        counts_with_flows, unit_costs, [*SERIES_KEY, "intake_no"], "left"
    )
    return counts_with_costs.selectExpr("id", "delivered AS intake_units", "unit_cost")


def fifo_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FIFO value of each positive stock count and the delivery date of its oldest lot."""
    return compute_fifo_values(*read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES))


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average unit cost at each stock count."""
    return compute_moving_average_costs(
        *read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    )
