"""Referential integrity checks, needed because foreign key constraints are not enforced."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import not_null
from tallyhouse.operators.joins import union_all
from tallyhouse.schemas import (
    DELIVERIES,
    EMPLOYEES,
    SHOPS,
    STOCK_COUNTS,
    VENDORS,
    VISITS,
    Table,
)
from tallyhouse.sources.tables import read_table, read_tables

FOREIGN_KEY_PARENTS = {
    "shop_id": SHOPS,
    "product_id": STOCK_COUNTS,
    "vendor_id": VENDORS,
    "employer_id": EMPLOYEES,
}
CHILD_TABLES = (EMPLOYEES, STOCK_COUNTS, DELIVERIES, VISITS)


def audit_foreign_keys(read_fn: Callable[[Table], DataFrame]) -> DataFrame:
    """Count the null and orphaned references in each foreign key column.

    Each child table is scanned once and aggregated to its distinct ids before the join.
    """

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        df = read_fn(table)
        fk_columns = [name for name in table.columns if name in FOREIGN_KEY_PARENTS]
        references = df.unpivot([], fk_columns, "child_column", "id").withColumn(
            "weight", F.lit(1)
        )
        # Add a placeholder row with a null weight per column so that empty tables still appear in the report.
        placeholders = df.sparkSession.range(1).select(
            F.explode(F.lit(fk_columns)).alias("child_column")
        )
        return union_all([references, placeholders]).withColumn(
            "child_table", F.lit(table.name)
        )

    parent_ids = union_all(
        read_fn(parent).selectExpr(
            f"'{name}' AS child_column", "id", "true AS is_known"
        )
        for name, parent in FOREIGN_KEY_PARENTS.items()
    )
    return (
        union_all(map(unpivot_foreign_keys, CHILD_TABLES))
        .groupBy("child_table", "child_column", "id")
        .agg(F.count("weight").alias("uses"))
        .join(parent_ids, ["child_column", "id"], "left")
        .withColumn("is_orphan", F.expr("id IS NOT NULL AND is_known IS NULL"))
        .groupBy("child_table", "child_column")
        .agg(
            F.sum("uses").alias("total_rows"),
            F.expr("sum(IF(id IS NULL, uses, 0)) AS null_rows"),
            F.expr("sum(IF(is_orphan, uses, 0)) AS orphan_rows"),
            F.count_if("is_orphan").alias("orphan_values"),
            F.expr("min(IF(is_orphan, struct(-uses, id), NULL)).id AS worst_value"),
        )
    )


def count_cross_shop_references(
    visits: DataFrame,
    deliveries: DataFrame,
    stock_counts: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Count each shop's visits and deliveries that reference another shop's product or employee."""
    visit_refs = visits.unpivot("shop_id", ["product_id", "employer_id"], "link", "id")
    delivery_refs = deliveries.selectExpr(
        "shop_id",
        "'product_id' AS link",
        "product_id AS id",
        "1 AS delivery",
        "deliv_count",
    )
    shop_lookup = union_all(
        [
            stock_counts.selectExpr("'product_id' AS link", "id", "shop_id AS home"),
            employees.selectExpr("'employer_id' AS link", "id", "shop_id AS home"),
        ]
    )
    return (
        union_all([visit_refs, delivery_refs])
        .filter(not_null("shop_id"))
        .groupBy("shop_id", "link", "id")
        .agg(
            F.expr("count_if(delivery IS NULL) AS visits"),
            F.count("delivery").alias("deliveries"),
            F.expr("coalesce(sum(deliv_count), 0) AS units"),
        )
        .join(shop_lookup, ["link", "id"], "left")
        .withColumn("foreign_link", F.expr("IF(home != shop_id, link, NULL)"))
        .groupBy("shop_id")
        .agg(
            F.expr("sum(IF(link = 'product_id', visits, 0)) AS visit_count"),
            F.expr(
                "sum(IF(foreign_link = 'product_id', visits, 0)) AS foreign_product_visits"
            ),
            F.expr(
                "sum(IF(foreign_link = 'employer_id', visits, 0)) AS foreign_employer_visits"
            ),
            F.sum("deliveries").alias("deliveries"),
            F.expr(
                "sum(IF(foreign_link = 'product_id', deliveries, 0)) AS foreign_deliveries"
            ),
            F.expr("sum(IF(foreign_link = 'product_id', units, 0)) AS foreign_units"),
        )
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table that reference a missing shop, product, vendor or employee."""
    return audit_foreign_keys(partial(read_table, spark, data_dir))


def cross_shop_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-shop references per shop; the marts silently drop deliveries with such references."""
    return count_cross_shop_references(
        *read_tables(spark, data_dir, VISITS, DELIVERIES, STOCK_COUNTS, EMPLOYEES)
    )
