"""Sales derived from consecutive stock counts and the deliveries between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import to_exact_decimal
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import next_row, running_sum
from tallyhouse.plans.inventory.series import (
    SERIES_KEY,
    SERIES_ORDER,
    closed_periods,
    deliveries_to_flows,
    filter_purchases,
    filter_valid_counts,
    with_flows,
)
from tallyhouse.schemas import DELIVERIES, STOCK_COUNTS, VISITS
from tallyhouse.sources.tables import read_tables


def compute_monthly_revenue(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute units sold and revenue per series and month of the opening count.

    Each delivery is counted once. A period with no closing count, quantity or opening price is
    reported as open rather than imputed.
    """
    periods = with_flows(
        filter_valid_counts(counts),
        deliveries_to_flows(deliveries),
        closing=next_row("stock_count", "delivered"),
    )
    units_sold_sql = "IF(price_sale_out IS NULL, NULL, stock_count + closing.delivered - closing.stock_count)"
    return (
        periods.withColumn("units", F.expr(units_sold_sql))
        .groupBy(*SERIES_KEY, month_start("revizion_date").alias("revizion_month"))
        .agg(
            F.count("units").alias("closed_periods"),
            F.count_if(F.isnull("units")).alias("open_periods"),
            F.sum("units").alias("units_sold"),
            F.expr("sum(units * price_sale_out) AS revenue"),
        )
    )


def compute_gross_margin(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute revenue minus purchase cost per shop and month of the opening count.

    Units sold are costed at the weighted average price of the series' purchases to date.
    """
    periods = closed_periods(
        filter_valid_counts(counts, "stock_count", "price_sale_out"),
        deliveries_to_flows(filter_purchases(deliveries)),
        bought_so_far=running_sum("delivered"),
        spent_so_far=running_sum("spent"),
    )
    # Sum as decimals to avoid precision loss: a mistyped count produces huge values of opposite
    # sign in adjacent periods.
    revenue = to_exact_decimal(F.expr("units_gone * opening.price_sale_out"))
    cost = to_exact_decimal(F.expr("units_gone * (spent_so_far / bought_so_far)"))
    return (
        periods.filter("bought_so_far > 0")
        .groupBy(
            "shop_id", month_start("opening.revizion_date").alias("revizion_month")
        )
        .agg(
            F.count("*").alias("periods"),
            F.sum(revenue).cast("double").alias("revenue"),
            F.sum(cost).cast("double").alias("purchase_cost"),
        )
        .withColumn("margin", F.expr("revenue - purchase_cost"))
    )


def reconcile_with_visits(
    counts: DataFrame, deliveries: DataFrame, visits: DataFrame
) -> DataFrame:
    """Compare each period's stock outflow with its visits; flag outflow with no visits as ``unrecorded``."""
    visit_flows = visits.selectExpr(
        "product_id",
        "shop_id",
        "visit_date AS day",
        "1 AS visit_count",
        "line_size AS line_total",
    )
    flows = union_all([deliveries_to_flows(deliveries), visit_flows])
    return closed_periods(filter_valid_counts(counts, "stock_count"), flows).selectExpr(
        "opening.id AS opening_id",
        "id AS closing_id",
        "delivered AS units_delivered",
        "units_gone",
        "visit_count",
        "line_total",
        "units_gone > 0 AND visit_count = 0 AS unrecorded",
    )


def compute_days_of_cover(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute days of cover per series: latest stock over average daily sales since the first count.

    ``cover_days`` is null for a series with no sales. Series counted on only one day are excluded.
    """
    periods = closed_periods(
        filter_valid_counts(counts, "stock_count"), deliveries_to_flows(deliveries)
    )
    return (
        periods.groupBy(*SERIES_KEY)
        .agg(
            F.max(F.struct(*SERIES_ORDER, "stock_count")).alias("newest"),
            F.sum("units_gone").alias("units"),
            F.sum(F.datediff("revizion_date", "opening.revizion_date")).alias("days"),
        )
        .filter("days > 0")
        .selectExpr(
            *SERIES_KEY,
            "newest.revizion_date",
            "newest.stock_count",
            "units / days AS daily_sales",
            "IF(units > 0, greatest(newest.stock_count, 0) / (units / days), NULL) AS cover_days",
        )
    )


def month_revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per product and shop, with open periods reported separately."""
    return compute_monthly_revenue(
        *read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    )


def month_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's monthly revenue, purchase cost and margin."""
    return compute_gross_margin(*read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES))


def period_visit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock outflow with recorded visits to detect shrinkage and unrecorded sales."""
    return reconcile_with_visits(
        *read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES, VISITS)
    )


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of cover for the latest stock count per product and shop, to guide reordering."""
    return compute_days_of_cover(
        *read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    )
