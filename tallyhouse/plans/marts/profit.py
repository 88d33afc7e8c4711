"""The monthly profit mart: stock outflow between two stock counts times the selling price.

"Profit" is the mart's legacy name for revenue, attributed to the month of the opening count.
See ``plans.inventory.sales`` for metrics that count each delivery once and subtract cost.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import OPEN_END_DATE, month_start
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.plans.inventory.series import with_next_count
from tallyhouse.schemas import (
    DELIVERIES,
    MAX_PARTITION,
    STOCK_COUNTS,
    Table,
    month_partition_sql,
)
from tallyhouse.sources.scratch import for_the_caller, stage
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.warehouse import (
    Transaction,
    in_partitions,
    create_scratch_warehouse,
)

# Sentinel for a period without a closing count, and the two possible values of the `info` column.
UNKNOWN_PROFIT = -1
INFO_UNKNOWN = "No information about next revision"
INFO_OK = "Ok"

PROFIT_MART = Table(
    "marts",
    "dm_month_profit",
    {
        "shop_id": "bigint",
        "product_name": "string",
        "revizion_month": "date",
        "month_profit": "float",
        "info": "string",
    },
    key=["shop_id", "product_name", "revizion_month"],
    partition_by=month_partition_sql("revizion_month"),
)


def join_period_deliveries(
    periods: DataFrame, deliveries: DataFrame, how: str
) -> DataFrame:
    """Join each period to the deliveries that reference its opening count, with inclusive date bounds."""
    join_condition = F.expr(
        "id = product_id AND shop_id = to_shop"
        " AND delivery_day BETWEEN revizion_date AND next_revizion_date"
    )
    joined = periods.join(
        deliveries.withColumnRenamed("shop_id", "to_shop"), join_condition, how
    )
    return joined.drop("product_id", "to_shop")


def profit_mart(
    counts: DataFrame, deliveries: DataFrame, chain_by_name: bool = True
) -> DataFrame:
    """Build the profit mart with ``scored_rows``, the number of revenue terms summed into each row.

    A period contributes one term per delivery in its date range (inclusive), or a single term if it
    has no deliveries. Each term is (opening + delivered - closing) x price, or -1 without a closing
    count. A negative total is published as -1.

    With ``chain_by_name``, a period is closed by the next count for the same shop and product name.
    Otherwise counts are chained by their unique id, so every period stays open and every row is
    -1. Legacy warehouses were built that way, and the option exists for comparison with them.
    """
    if chain_by_name:
        periods = with_next_count(counts)
    else:
        periods = counts.withColumns(
            {
                "next_revizion_date": F.lit(OPEN_END_DATE),
                "next_revizion_count": F.expr("bigint(NULL)"),
            }
        )

    # Pre-aggregate to one row per day to bound each count's fan-out in the outer join.
    daily_deliveries = deliveries.groupBy("product_id", "shop_id", "delivery_day").agg(
        F.count("*").alias("scores"), sum_or_zero("deliv_count").alias("delivered")
    )
    revenue = F.expr(
        f"""IF(next_revizion_count IS NULL,
               {UNKNOWN_PROFIT} * scores,
               ((stock_count - next_revizion_count) * scores + delivered) * price_sale_out)"""
    )
    is_unknown = F.col("total") < 0
    return (
        join_period_deliveries(periods, daily_deliveries, "left")
        .fillna({"scores": 1, "delivered": 0})
        .groupBy(
            "shop_id",
            "product_name",
            month_start("revizion_date").alias("revizion_month"),
        )
        .agg(F.sum(revenue).alias("total"), F.sum("scores").alias("scored_rows"))
        .select(
            *PROFIT_MART.key,
            F.when(is_unknown, UNKNOWN_PROFIT)
            .otherwise(F.col("total"))
            .cast("float")
            .alias("month_profit"),
            F.when(is_unknown, INFO_UNKNOWN).otherwise(INFO_OK).alias("info"),
            "scored_rows",
        )
    )


def refresh_profit_mart(
    tx: Transaction, chain_by_name: bool = True, months: Collection[int] | None = None
) -> None:
    """Rebuild the mart, or only the given month partitions, from the warehouse's counts and deliveries."""
    # A period does not depend on data before its opening count, so prune earlier partitions.
    source_months = None if months is None else range(min(months), MAX_PARTITION + 1)
    mart = profit_mart(
        tx.read(STOCK_COUNTS, source_months),
        tx.read(DELIVERIES, source_months),
        chain_by_name,
    )
    tx.replace(PROFIT_MART, mart.filter(in_partitions(PROFIT_MART, months)), months)


def dm_month_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profit mart with unchained counts and return its rows with ``scored_rows``."""
    warehouse = create_scratch_warehouse(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    with warehouse.transaction() as tx:
        with for_the_caller():
            mart = stage(
                profit_mart(
                    tx.read(STOCK_COUNTS), tx.read(DELIVERIES), chain_by_name=False
                )
            )
        tx.replace(PROFIT_MART, mart)
    return mart


def dm_month_profit_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profit mart with counts chained by shop and name, and return the stored table."""
    warehouse = create_scratch_warehouse(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    with warehouse.transaction() as tx:
        refresh_profit_mart(tx)
    return warehouse.read(PROFIT_MART)


def join_interval_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period-delivery pairs behind the profit mart, for tracing a row to its inputs."""
    counts, deliveries = read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    return join_period_deliveries(with_next_count(counts), deliveries, "inner")
