"""Denormalized visits fact table for reporting tools, partitioned by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.joins import join_star
from tallyhouse.plans.reports.shops import with_size_band
from tallyhouse.schemas import (
    EMPLOYEES,
    MARKET_BANDS,
    SHOPS,
    STOCK_COUNTS,
    VISITS,
    Table,
    month_partition_sql,
    month_partition,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Transaction, create_scratch_warehouse

VISIT_FACTS = Table(
    "marts",
    "visit_facts",
    {
        "id": "bigint",
        "visit_month": "date",
        "visit_date": "date",
        "line_size": "double",
        "shop_id": "bigint",
        "city": "string",
        "size_name": "string",
        "departament": "string",
        "product_name": "string",
        "price_sale_out": "double",
    },
    key=["id"],
    partition_by=month_partition_sql("visit_month"),
)


def denormalize_visits(
    visits: DataFrame,
    shops: DataFrame,
    bands: DataFrame,
    employees: DataFrame,
    stock_counts: DataFrame,
) -> DataFrame:
    """Enrich each visit with the shop's city and size band, employee's department and product details."""
    shops_with_band = with_size_band(shops.select("id", "square", "city"), bands)
    facts = join_star(
        visits,
        shop_id=shops_with_band.select("id", "city", "band.size_name"),
        employer_id=employees.select("id", "departament"),
        product_id=stock_counts.select("id", "product_name", "price_sale_out"),
    )
    return facts.withColumn("visit_month", month_start("visit_date")).select(
        *VISIT_FACTS.columns
    )


def publish_visit_facts(
    tx: Transaction, bands: DataFrame, month: date | None = None
) -> None:
    """Overwrite the whole fact table, or only the monthly partition that contains ``month``."""
    partitions = [month_partition(month)] if month else None
    visits = tx.read(VISITS, partitions)
    facts = denormalize_visits(
        visits, tx.read(SHOPS), bands, tx.read(EMPLOYEES), tx.read(STOCK_COUNTS)
    )
    tx.replace(VISIT_FACTS, facts, partitions)


def visit_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalized visits, partitioned by month, and return the stored table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, VISITS, SHOPS, EMPLOYEES, STOCK_COUNTS
    )
    with warehouse.transaction() as tx:
        publish_visit_facts(tx, read_table(spark, data_dir, MARKET_BANDS))
    return warehouse.read(VISIT_FACTS)
