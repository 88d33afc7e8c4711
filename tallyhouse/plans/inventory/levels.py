"""Stock levels over time.

Each series is first deduplicated to one row per day or month, so window partition sizes are bounded
by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans.inventory.series import (
    SERIES_KEY,
    SERIES_ORDER,
    filter_valid_counts,
)
from tallyhouse.schemas import STOCK_COUNTS
from tallyhouse.sources.tables import read_table


def compute_month_end_stock(counts: DataFrame) -> DataFrame:
    """Forward-fill each series' latest count to every month end, through the table's latest month."""
    counts = filter_valid_counts(counts, "stock_count").select(
        *SERIES_KEY,
        month_start("revizion_date").alias("month"),
        *SERIES_ORDER,
        "stock_count",
        F.expr("stock_count * price_sale_out AS stock_value"),
    )
    latest_month = counts.agg(F.max("month")).scalar()
    next_month = F.lead("month").over(Window.partitionBy(*SERIES_KEY).orderBy("month"))
    return (
        latest_per_key(counts, [*SERIES_KEY, "month"], SERIES_ORDER)
        .withColumn("until", F.coalesce(F.add_months(next_month, -1), latest_month))
        .withColumn(
            "carried_to", F.expr("explode(sequence(month, until, INTERVAL 1 MONTH))")
        )
        .selectExpr(
            *SERIES_KEY,
            "last_day(carried_to) AS month_end",
            "revizion_date",
            "stock_count",
            "stock_value",
            "datediff(last_day(carried_to), revizion_date) AS age_days",
        )
    )


def find_stockout_periods(counts: DataFrame) -> DataFrame:
    """Group consecutive out-of-stock counts into periods, using only the last count of each day."""
    counts = filter_valid_counts(counts, "stock_count").selectExpr(
        *SERIES_KEY, *SERIES_ORDER, "stock_count > 0 AS in_stock"
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("revizion_date")
    return (
        latest_per_key(counts, [*SERIES_KEY, "revizion_date"], ["id"])
        .withColumns(
            {
                "spell": F.count_if("in_stock").over(series_window),
                "next_date": F.lead("revizion_date").over(series_window),
            }
        )
        .filter("NOT in_stock")
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("revizion_date").alias("first_date"),
            F.max("revizion_date").alias("last_date"),
            F.count("*").alias("empty_counts"),
            F.max_by("next_date", "revizion_date").alias("restocked_on"),
        )
        .withColumn("days_out", F.datediff("restocked_on", "first_date"))
        .drop("spell")
    )


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end stock level for each product and shop."""
    return compute_month_end_stock(read_table(spark, data_dir, STOCK_COUNTS))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stockout period and its duration."""
    return find_stockout_periods(read_table(spark, data_dir, STOCK_COUNTS))
