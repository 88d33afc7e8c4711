"""The stock mart: stock counts aggregated by shop, product name and day."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_half_even
from tallyhouse.functions.nulls import not_null
from tallyhouse.operators.joins import join_dimension, union_all
from tallyhouse.schemas import DELIVERIES, STOCK_COUNTS, Table, month_partition_sql
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.warehouse import Transaction, create_scratch_warehouse

logger = logging.getLogger(__name__)

STOCK_MART = Table(
    "marts",
    "dm_revizion",
    {
        "shop_id": "bigint",
        "product_name": "string",
        "revizion_date": "date",
        "total_count": "bigint",
        "total_value": "bigint",
        "nearest_price": "bigint",
    },
    key=["shop_id", "product_name", "revizion_date"],
    partition_by=month_partition_sql("revizion_date"),
    # This sort order lets lookups skip most of each file using Parquet min/max statistics.
    sort_by=["product_name", "revizion_date"],
)

_OVERFLOW_COLUMNS = {"excess": "struct<total_value:double,nearest_price:double>"}

# Storage schema. An amount that overflows BIGINT is null, and ``excess`` then holds both amounts unrounded.
STORED_STOCK_MART = replace(
    STOCK_MART, columns={**STOCK_MART.columns, **_OVERFLOW_COLUMNS}
)

OVERFLOW_GROUPS = Table(
    "quarantine",
    "stock_mart_groups",
    {
        **{name: STOCK_MART.columns[name] for name in STOCK_MART.key},
        **_OVERFLOW_COLUMNS,
    },
    key=STOCK_MART.key,
)


def prior_deliveries(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join each delivery to the count it references, if it reached that shop on or before the count date.

    A delivery matches at most one count, so the result is no larger than ``deliveries``.
    """
    joined = join_dimension(
        deliveries.withColumnRenamed("product_id", "id"), counts, ["id", "shop_id"]
    )
    return joined.filter("delivery_day <= revizion_date")


def stock_mart(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the stock mart with its legacy semantics, for comparison with existing reports.

    Totals are summed over pairs of a count and a prior delivery: a count with three deliveries is
    added three times, and one with none is dropped. ``nearest_price`` is the highest purchase
    price to date. See ``build_latest_price_mart`` for a version without these quirks.
    """
    return build_stored_stock_mart(counts, deliveries).drop("excess")


def build_stored_stock_mart(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the ``stock_mart`` rows with the additional ``excess`` overflow column."""
    total_value = F.expr("sum(price_sale_out * stock_count)")
    max_price = F.max("price_sale_in")
    overflow_flags = [
        F.isnotnull(amount) & F.isnull(round_half_even(amount))
        for amount in (total_value, max_price)
    ]
    unrounded = F.struct(
        total_value.alias("total_value"), max_price.alias("nearest_price")
    )
    return (
        prior_deliveries(counts, deliveries)
        .groupBy(*STOCK_MART.key)
        .agg(
            F.sum("stock_count").alias("total_count"),
            round_half_even(total_value).alias("total_value"),
            round_half_even(max_price).alias("nearest_price"),
            F.when(overflow_flags[0] | overflow_flags[1], unrounded).alias("excess"),
        )
    )


def build_latest_price_mart(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the mart with each count summed once, no rounding, and the latest purchase price as of the count."""
    counts = counts.filter(not_null("shop_id", "revizion_date"))
    purchases = prior_deliveries(
        counts, deliveries.filter(not_null("price_sale_in"))
    ).select(
        *STOCK_MART.key,
        F.struct("delivery_day", "vendor_id", "id", "price_sale_in").alias("purchase"),
    )
    return (
        union_all([counts, purchases])
        .groupBy(*STOCK_MART.key)
        .agg(
            F.sum("stock_count").alias("total_count"),
            F.expr("sum(price_sale_out * stock_count) AS total_value"),
            F.expr("max(purchase).price_sale_in AS latest_price"),
            F.expr("max(purchase).delivery_day AS latest_delivery_day"),
        )
    )


def refresh_stock_mart(tx: Transaction, months: Collection[int] | None = None) -> None:
    """Rebuild the mart, or only the given month partitions, from the warehouse's counts and deliveries."""
    mart = build_stored_stock_mart(tx.read(STOCK_COUNTS, months), tx.read(DELIVERIES))
    tx.replace(STORED_STOCK_MART, mart, months)
    quarantine_overflow_groups(tx)


def quarantine_overflow_groups(tx: Transaction) -> None:
    """Record in the quarantine table the stored mart groups with an amount nulled by BIGINT overflow."""
    overflow_groups = tx.read(STORED_STOCK_MART).filter("excess IS NOT NULL")
    if overflow_count := overflow_groups.count():
        logger.warning(
            "%d stock mart rows hold an amount beyond BIGINT", overflow_count
        )
    if overflow_count or tx.is_written(OVERFLOW_GROUPS):
        tx.replace(OVERFLOW_GROUPS, overflow_groups)


def dm_revizion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the stock mart, and return the stored table."""
    warehouse = create_scratch_warehouse(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    with warehouse.transaction() as tx:
        refresh_stock_mart(tx)
    return warehouse.read(STOCK_MART)


def stock_mart_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock mart with each count summed once and the latest purchase price."""
    return build_latest_price_mart(
        *read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    )


def join_prior_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count-delivery pairs behind the stock mart, for tracing a row to its inputs."""
    return prior_deliveries(*read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES))
